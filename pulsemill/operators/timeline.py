"""Time series helpers for daily tables: gap filling, unpivoting and period-over-period comparison.

A daily table has one row per date and key, so a per-key window is bounded by the number of dates.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag

from pulsemill.functions.dates import Period
from pulsemill.functions.measures import relative_change
from pulsemill.operators.combine import columns_except, union_all


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per `date` in `period`, which must be bounded at both ends."""
    offsets_df = spark.range(0, period.days, numPartitions=1)
    return offsets_df.selectExpr(f"date_add(DATE '{period.first}', int(id)) AS date")


def fill_date_gaps(
    daily_df: DataFrame, period: Period, keys: Sequence[str] = (), filler: str = "0"
) -> DataFrame:
    """Return exactly one row for every date in `period` and every key in `daily_df`.

    On missing dates, every measure is set to `filler`, a SQL expression that may reference the
    keys. Rows outside the period are dropped, but their keys still appear in the output.
    """
    if keys:
        # Each row expands to cover the gap after it; a key's first row also covers the leading gap.
        window_sql = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date)"
        date_ranges_df = daily_df.selectExpr(
            "*",
            f"greatest(nvl2(lag(date) {window_sql}, date, NULL), DATE '{period.first}') AS _first",
            f"least(date_sub(lead(date) {window_sql}, 1), DATE '{period.last}') AS _last",
        ).filter("_first <= _last")
        days_df = date_ranges_df.selectExpr(
            "*", "explode(sequence(_first, _last)) AS _day"
        )
    else:
        days_df = build_date_spine(daily_df.sparkSession, period).toDF("_day")
        days_df = days_df.join(daily_df, expr("_day = date"), "left")
    measure_cols = columns_except(daily_df, *keys, "date")
    fill_exprs = (
        f"if(_day = date, {name}, {filler}) AS {name}" for name in measure_cols
    )
    return days_df.selectExpr(*keys, "_day AS date", *fill_exprs)


def with_sentinel_row(daily_df: DataFrame) -> DataFrame:
    """Append a sentinel row dated `date.min`, with nulls in all other columns.

    This lets `fill_date_gaps` fill the keys derived from that row even if `daily_df` is empty.
    """
    return union_all(
        [daily_df, build_date_spine(daily_df.sparkSession, Period.of_day(date.min))]
    )


def to_long(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    metrics: Collection[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot `metrics` into (metric, value) rows. Unlike `unpivot`, preserves the partitioning."""
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS {value_type})" for name in metrics
    )
    return wide_df.selectExpr(
        *id_cols, f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
    )


def with_previous_value(
    long_df: DataFrame, lag_days: int, keys: Sequence[str]
) -> DataFrame:
    """Add `previous_value`, each key's `value` lagged by `lag_days`. Dates must have no gaps."""
    window = Window.partitionBy(*keys).orderBy("date")
    return long_df.withColumn("previous_value", lag("value", lag_days).over(window))


def week_over_week(
    long_df: DataFrame, period: Period, keys: Sequence[str]
) -> DataFrame:
    """Return the rows in `period` with the value a week earlier and the relative change `wow`."""
    lagged_df = with_previous_value(long_df, 7, keys).filter(period.has_date())
    return lagged_df.withColumn("wow", relative_change("value", "previous_value"))
