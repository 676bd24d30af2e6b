"""Build the daily report from daily metrics: week-over-week comparisons and formatted text."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    date_format,
    expr,
    format_string,
    lit,
    row_number,
    when,
)

from pulsemill.functions.dates import DAY, WEEK, Period
from pulsemill.functions.formatting import (
    format_percent_change,
    format_compact,
    format_float,
    format_percent,
)
from pulsemill.operators.combine import columns_except, union_with_label, union_all
from pulsemill.operators.daily_metrics import SERVICE_MIXES
from pulsemill.operators.timeline import fill_date_gaps, to_long, week_over_week

REPORT_DAYS = 14
SECTIONS = ("dau", "new_users", "activity", "retention", "feed", "messenger", "sources")

_DAY_COLUMNS = ("date", "week_status")
_PERCENT_METRICS = ("ctr", "ctr_per_user")
_RATE_METRICS = (
    "posts_per_user",
    "views_per_user",
    "likes_per_user",
    "sender_to_receiver_ratio",
    "messages_per_sender",
)


def get_last_two_weeks(daily_df: DataFrame, run_date: date) -> DataFrame:
    """Return the last 14 complete days, zero-filled and labelled `previous` or `current`."""
    filled_df = fill_date_gaps(daily_df, Period.before(run_date, REPORT_DAYS))
    return filled_df.selectExpr(
        "date",
        f"if(date >= DATE '{run_date - WEEK}', 'current', 'previous') AS week_status",
        *columns_except(daily_df, "date"),
    )


def build_period_overlay(two_weeks_df: DataFrame, run_date: date) -> DataFrame:
    """Unpivot `get_last_two_weeks` output and align both weeks on the current week's `chart_date`.

    `labelled` flags the first and last day of the current week, where charts show a data label.
    """
    return _unpivot_metrics(two_weeks_df).select(
        "date",
        "metric",
        "week_status",
        expr("if(week_status = 'previous', date_add(date, 7), date) AS chart_date"),
        "value",
        col("date").isin(run_date - WEEK, run_date - DAY).alias("labelled"),
    )


def report_series(section_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union each section's `get_last_two_weeks` output, one row per section, metric and date."""
    return union_with_label(
        "section",
        {section: _unpivot_metrics(df) for section, df in section_dfs.items()},
    )


def report_lines(series_df: DataFrame, run_date: date) -> DataFrame:
    """Compare yesterday's `report_series` values with a week earlier and add display columns."""
    wow_df = week_over_week(
        series_df, Period.before(run_date, 1), keys=["section", "metric"]
    )
    direction_sql = """CASE
        WHEN value > previous_value THEN 'up'
        WHEN value < previous_value THEN 'down'
        ELSE 'flat'
    END"""
    display_cols = {"direction": expr(direction_sql), "value_text": _format_value()}
    return wow_df.drop(*_DAY_COLUMNS).withColumns(display_cols)


def digest(
    lines_df: DataFrame,
    retention_df: DataFrame,
    sources_df: DataFrame,
    metric_order: Sequence[str],
) -> DataFrame:
    """Build the report digest: one `text` row per `section` and `item`, in display order.

    Takes the `report_lines` output, the single-row retention summary and one day's breakdown by
    traffic source. Metrics are sorted by `metric_order` and sources by descending DAU. `line` is
    the row number within each section.
    """

    def format_percent_col(column: str) -> Column:
        return format_percent(col(column))

    def format_cohort(prefix: str) -> Column:
        cohort_date_text = date_format(f"{prefix}_cohort", "' ('MMM dd')'")
        return concat_ws(
            "", format_percent_col(f"{prefix}_retention"), cohort_date_text
        )

    rate_text = when(
        col("metric").isin(*_RATE_METRICS), format_float("%.2f", col("value"))
    )
    value_text = rate_text.otherwise(col("value_text"))
    wow_text = when(
        col("wow").isNotNull(), concat(format_percent_change(col("wow")), lit(" WoW"))
    )
    retention_cols = {
        "mean_retention": format_percent_col("mean_retention"),
        "best_cohort": format_cohort("best"),
        "worst_cohort": format_cohort("worst"),
        "spread": format_float("%.1f pp", col("spread_pp")),
        "yesterday_users": format_compact(col("yesterday_users")),
        "returning_users": format_compact(col("returning_users")),
        "returning_share": format_percent_col("returning_share"),
    }
    source_text = format_string(
        "%s of users (%s): %s feed only, %s messenger only, %s both",
        format_percent_col("dau_share"),
        format_compact(col("total_dau")),
        *(format_percent_col(f"{mix}_share") for mix in SERVICE_MIXES),
    )
    retention_lines_df = to_long(
        retention_df.withColumns(retention_cols), [], retention_cols, "string"
    )

    def get_sort_key(column: str, order: Iterable[str]) -> Column:
        return array_position(lit(list(order)), col(column))

    metric_text = concat_ws(", ", value_text, wow_text)
    section_dfs = (
        lines_df.select(
            "section", get_sort_key("metric", metric_order), "metric", metric_text
        ),
        retention_lines_df.select(
            lit("retention"), get_sort_key("metric", retention_cols), "*"
        ),
        sources_df.select(lit("sources"), -col("total_dau"), "source", source_text),
    )
    digest_df = union_all(
        df.toDF("section", "line", "item", "text") for df in section_dfs
    )
    line_number = row_number().over(
        Window.partitionBy("section").orderBy("line", "item")
    )
    return digest_df.withColumn("line", line_number).orderBy(
        get_sort_key("section", SECTIONS), "line"
    )


def _unpivot_metrics(two_weeks_df: DataFrame) -> DataFrame:
    return to_long(
        two_weeks_df, _DAY_COLUMNS, columns_except(two_weeks_df, *_DAY_COLUMNS)
    )


def _format_value() -> Column:
    value = col("value")
    is_percent = col("metric").isin(*_PERCENT_METRICS)
    return when(is_percent, format_percent(value)).otherwise(format_compact(value))
