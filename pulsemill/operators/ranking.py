"""Exact order statistics for groups of any size, computed from frequency tables.

The `frequency` column is a row weight: the number of identical rows it represents. The statistical
operators accept both weighted and unweighted input. User metrics have low cardinality, so their
frequency tables are much smaller than the raw data.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from pulsemill.functions.measures import named
from pulsemill.operators.combine import with_group_stats
from pulsemill.runtime import has_at_most_rows, materialize

# Up to this many rows, sorting a whole group in one task is cheaper than range partitioning it.
MAX_WINDOW_ROWS = 250_000

# Cap on the number of range partitions; beyond it, the partitions get larger instead.
_MAX_RANGES = 20_000

MEDIAN = {"median": Fraction(1, 2)}
QUARTILES = {"q25": Fraction(1, 4), "q50": Fraction(1, 2), "q75": Fraction(3, 4)}


def get_frequency_expr(df: DataFrame) -> str:
    """Return the SQL expression for the row weight: `frequency` if present, otherwise 1."""
    return "frequency" if "frequency" in df.columns else "1L"


def tally(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per distinct combination of `columns`, with its `frequency`."""
    return df.groupBy(*columns).agg(expr(f"sum({get_frequency_expr(df)}) AS frequency"))


def with_running_count(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count: str = "frequency",
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add the exclusive running sum of `count` (`below`) and its group total (`total`).

    `counts_df` must have one row per group and value. Large inputs are range partitioned; each
    partition is summed independently and then offset by the totals of the preceding partitions.
    """
    counts_df = materialize(counts_df)
    if has_at_most_rows(counts_df, max_window_rows):
        return _with_window_counts(counts_df, group_cols, value_col, count)

    num_partitions = min(math.ceil(counts_df.count() / max_window_rows), _MAX_RANGES)
    partitioned_df = counts_df.repartitionByRange(
        num_partitions, *group_cols, value_col
    )
    # Range boundaries are sampled, so materialize to keep them stable across the two reads below.
    ranged_df = materialize(partitioned_df.withColumn("_range", spark_partition_id()))
    range_keys = [*group_cols, "_range"]
    subtotals_df = ranged_df.groupBy(*range_keys).agg(F.sum(count).alias("subtotal"))
    offsets_df = _with_window_counts(subtotals_df, group_cols, "_range", "subtotal")
    local_counts_df = _with_window_counts(ranged_df, range_keys, value_col, count).drop(
        "total"
    )
    joined_df = with_group_stats(
        local_counts_df,
        offsets_df.selectExpr(*range_keys, "below AS _offset", "total"),
        range_keys,
    )
    return joined_df.withColumn("below", expr("below + _offset")).drop(
        "_range", "_offset"
    )


def _with_window_counts(
    counts_df: DataFrame, group_cols: Sequence[str], value_col: str, count: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "below": F.sum(count).over(running_window) - col(count),
            "total": F.sum(count).over(full_window),
        }
    )


def exact_quantiles(
    df: DataFrame,
    column: str,
    levels: Mapping[str, Fraction],
    group_cols: Sequence[str],
    interpolate: bool = True,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Compute exact quantiles per group, with one column per named level. Nulls are ignored.

    Quantile q of n sorted values is at zero-based position q * (n - 1). Fractional positions are
    interpolated linearly, or take the lower value if `interpolate` is false.
    """
    counts_df = tally(df.filter(f"{column} IS NOT NULL"), [*group_cols, column])
    ranked_df = with_running_count(
        counts_df, group_cols, column, max_window_rows=max_window_rows
    )

    def value_at_sql(position: str) -> str:
        return f"max({column}) FILTER (WHERE below <= {position})"

    def quantile_sql(level: Fraction) -> str:
        numerator = f"(total - 1) * {level.numerator}"
        denominator = level.denominator
        low = value_at_sql(f"{numerator} div {denominator}")
        high = value_at_sql(f"{numerator} div {denominator} + 1")
        fraction = f"max({numerator} % {denominator}) / {denominator}"
        return f"{low} + (double({high}) - {low}) * {fraction}" if interpolate else low

    return ranked_df.groupBy(*group_cols).agg(
        *named({name: quantile_sql(q) for name, q in levels.items()})
    )
