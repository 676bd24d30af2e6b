"""Number and time formatting for reports and alerts. Null numbers become empty strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, when

from pulsemill.functions.dates import SECONDS_PER_DAY


def format_float(pattern: str, value: Column) -> Column:
    """Format `value` with a printf-style floating-point pattern."""
    return when(value.isNull(), "").otherwise(
        format_string(pattern, value.cast("double"))
    )


def format_compact(value: Column) -> Column:
    """Format millions as '1.2M', thousands as '12K' and smaller values as whole numbers."""
    return (
        when(F.abs(value) >= 1e6, format_string("%.1fM", value / 1e6))
        .when(F.abs(value) >= 1e3, format_string("%.0fK", value / 1e3))
        .otherwise(format_float("%.0f", value))
    )


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. 0.123 as '12.3%'."""
    return format_float("%.1f%%", fraction * 100)


def format_percent_change(change: Column) -> Column:
    """Format a relative change as a signed percentage, e.g. 0.012 as '+1.2%'."""
    return format_float("%+.1f%%", change * 100)


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as 'HH:MM', wrapping at 24 hours."""
    minutes = floor(seconds % SECONDS_PER_DAY / 60)
    return format_string("%02d:%02d", floor(minutes / 60), minutes % 60)
