"""Anomaly detection and alerting with robust bounds from the median absolute deviation (MAD)."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    expr,
    format_string,
    lag,
    size,
    sort_array,
    when,
)

from pulsemill.functions.dates import second_of_day
from pulsemill.functions.formatting import format_time_of_day, format_float
from pulsemill.functions.measures import sorted_quantile
from pulsemill.operators.combine import union_all
from pulsemill.operators.slots import SLOT_DURATION
from pulsemill.operators.timeline import to_long
from pulsemill.runtime import repartition_across_cores

# Scales the MAD of normally distributed data to its standard deviation.
MAD_TO_SIGMA = 1.4826

# Margin by which a value must exceed a bound, so floating-point error does not trigger alerts.
_TOLERANCE = 1e-9

IS_ALERT = "status IN ('below', 'above')"


@dataclass(frozen=True)
class AlertRule:
    """Parameters for computing a value's expected range from the preceding values.

    threshold: half-width of the range, in robust standard deviations.
    window: number of preceding values in the lookback window.
    smoothing: number of rows in the moving average of the bounds; 1 disables smoothing.
    min_values: minimum number of non-missing values in the window; defaults to `window`.
    """

    threshold: float = 3.0
    window: int = 30
    smoothing: int = 3
    min_values: int | None = None

    def __post_init__(self) -> None:
        if self.threshold < 0 or self.window < 1 or self.smoothing < 1:
            raise ValueError(
                f"{self} needs a threshold from 0, and window and smoothing from 1"
            )
        if self.min_values is not None and not 1 <= self.min_values <= self.window:
            raise ValueError(f"{self} needs min_values between 1 and the window")


AlertRules = Mapping[str, AlertRule]

# User counts get a wider range than activity metrics.
USER_COUNT_RULE = AlertRule(threshold=4.5)
ACTIVITY_RULE = AlertRule(threshold=4.0)
DEFAULT_RULES: AlertRules = {
    "users_feed": USER_COUNT_RULE,
    "users_messenger": USER_COUNT_RULE,
    "views": ACTIVITY_RULE,
    "likes": ACTIVITY_RULE,
    "ctr": ACTIVITY_RULE,
    "messages": ACTIVITY_RULE,
}


def with_mad_bounds(
    series: DataFrame, keys: Sequence[Column | str], order_col: str, rule: AlertRule
) -> DataFrame:
    """Add the expected range of each `value`, computed only from preceding rows in its series.

    Adds `median_value`, `mad`, `raw_lower`, `raw_upper` and the smoothed `lower_bound` and
    `upper_bound`. Infinite values and NaN are treated as missing. Each series has one row per day.
    """
    series_window = Window.partitionBy(*keys).orderBy(order_col)
    finite_value = expr("if(abs(value) < double('inf'), double(value), NULL)")
    history = collect_list(finite_value).over(
        series_window.rowsBetween(-rule.window, -1)
    )
    has_enough_history = size(history) >= (rule.min_values or rule.window)
    deviations = expr("sort_array(transform(_earlier, v -> abs(v - median_value)))")
    median = col("median_value")
    half_width = col("mad") * (rule.threshold * MAD_TO_SIGMA)
    smoothing_window = series_window.rowsBetween(1 - rule.smoothing, 0)
    return (
        repartition_across_cores(series, *keys)
        .withColumn("_earlier", when(has_enough_history, sort_array(history)))
        .withColumn("median_value", sorted_quantile("_earlier", 0.5))
        .withColumn("_deviations", deviations)
        .withColumn("mad", sorted_quantile("_deviations", 0.5))
        .drop("_earlier", "_deviations")
        .withColumns(
            {"raw_lower": median - half_width, "raw_upper": median + half_width}
        )
        .withColumns(
            {
                "lower_bound": avg("raw_lower").over(smoothing_window),
                "upper_bound": avg("raw_upper").over(smoothing_window),
            }
        )
    )


def with_status(bounds_df: DataFrame) -> DataFrame:
    """Add `status`: 'ok', 'below', 'above', or 'insufficient_data', which is not an alert."""
    return bounds_df.selectExpr(
        "*",
        f"""CASE
            WHEN value IS NULL OR isnan(value) OR lower_bound IS NULL THEN 'insufficient_data'
            WHEN lower_bound - value > {_TOLERANCE} THEN 'below'
            WHEN value - upper_bound > {_TOLERANCE} THEN 'above'
            ELSE 'ok'
        END AS status""",
    )


def detect_anomalies(slots: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Return bounds and status for each slot and each metric in `rules`.

    The baseline is the same time of day on previous days. Slots with no events must already be
    gap-filled.
    """
    metrics_by_rule = defaultdict(list)
    for metric, rule in rules.items():
        metrics_by_rule[rule].append(metric)
    series_keys = ["metric", second_of_day("slot_start")]
    bounds_df = union_all(
        with_mad_bounds(
            to_long(slots, ["slot_start"], metrics), series_keys, "slot_start", rule
        )
        for rule, metrics in metrics_by_rule.items()
    )
    return with_status(bounds_df)


def with_deviations(status_df: DataFrame) -> DataFrame:
    """Add an alert's deviation from the breached bound and the day-over-day change, in percent.

    Breaching a zero or negative bound counts as a 100 percent deviation.
    """
    bound = expr(
        "CASE status WHEN 'below' THEN lower_bound WHEN 'above' THEN upper_bound END"
    )
    series_window = Window.partitionBy("metric", second_of_day("slot_start")).orderBy(
        "slot_start"
    )
    value = col("value")
    prev_value = lag("value").over(series_window)
    deviation_pct = when(bound > 0, 100 * F.abs(value - bound) / bound).when(
        bound <= 0, 100.0
    )
    change_pct = when(prev_value > 0, 100 * (value - prev_value) / prev_value)
    return status_df.withColumns(
        {"deviation_pct": deviation_pct, "change_pct": change_pct}
    )


def build_alert_records(
    status_df: DataFrame, slot_duration: timedelta = SLOT_DURATION
) -> DataFrame:
    """Filter the output of `with_deviations` to alerts and add notification text columns."""
    start_sec = second_of_day("slot_start")
    end_sec = start_sec + int(slot_duration.total_seconds())
    alerts = status_df.filter(IS_ALERT).withColumns(
        {
            "slot_label": concat_ws(
                " - ", format_time_of_day(start_sec), format_time_of_day(end_sec)
            ),
            "value_text": _format_metric_value("value"),
            "expected_range": concat_ws(
                " - ",
                _format_metric_value("lower_bound"),
                _format_metric_value("upper_bound"),
            ),
        }
    )
    message = format_string(
        "%s is %s in the slot %s UTC, %.1f%% %s the expected range %s%s",
        "metric",
        "value_text",
        "slot_label",
        "deviation_pct",
        "status",
        "expected_range",
        format_float(" (%+.1f%% from yesterday)", col("change_pct")),
    )
    return alerts.withColumn("message", message)


def _format_metric_value(column: str) -> Column:
    value = col(column)
    as_percent = format_float("%.2f%%", value * 100)
    as_count = format_float("%.0f", value)
    return when(col("metric") == "ctr", as_percent).otherwise(as_count)
