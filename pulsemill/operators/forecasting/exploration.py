"""Exploratory analysis for model selection: weekly seasonality and correlations."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    lit,
    rank,
    struct,
    weekday,
    when,
)

from pulsemill.functions.dates import iso_weekday
from pulsemill.functions.measures import named
from pulsemill.operators.forecasting.series import SERIES_KEYS

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def weekday_profile(series: DataFrame, excluded_event: str = "flashmob") -> DataFrame:
    """Compute the mean and median per weekday, both with and without `excluded_event` days."""
    non_event_scope = when(
        ~array_contains("events", excluded_event), f"without_{excluded_event}"
    )
    scopes = array_compact(array(lit("all_days"), non_event_scope))
    agg_exprs = {
        "day_count": "count(*)",
        "mean_value": "avg(value)",
        "median_value": "median(value)",
    }
    return (
        series.withColumn("scope", explode(scopes))
        .groupBy(*SERIES_KEYS, "scope", iso_weekday().alias("day_of_week"))
        .agg(*named(agg_exprs))
    )


def seasonal_matrix(series: DataFrame) -> DataFrame:
    """Pivot each series into seven-day blocks from its first date, with one column per weekday."""
    day_offset = datediff("date", F.min("date").over(Window.partitionBy(*SERIES_KEYS)))
    blocks = series.withColumn("block_start", date_sub("date", day_offset % 7))
    with_weekday = blocks.withColumn(
        "weekday", get(lit(list(WEEKDAYS)), weekday("date"))
    )
    return (
        with_weekday.groupBy(*SERIES_KEYS, "block_start")
        .pivot("weekday", list(WEEKDAYS))
        .max("value")
    )


def compute_correlations(
    daily_metrics: DataFrame, variables: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute pairwise Pearson, Spearman and Kendall (tau-b) correlations per group.

    The variables must not contain nulls. All three coefficients are null if either is constant.

    Kendall's concordant and discordant pairs are counted without a self-join. Two distinct ranks of
    y share a binary prefix and first differ at a bit where the greater has a 1. So for each bit, a
    running count partitioned by the higher bits and ordered by x covers all pairs that first differ
    at that bit.
    """
    rank_structs = {}
    for name in variables:
        rank_window = Window.partitionBy(*by).orderBy(name)
        count_below = rank().over(rank_window) - 1
        count_at_or_below = count("*").over(rank_window)
        rank_structs[name] = struct(
            col(name).cast("double").alias("value"),
            count_below.alias("below"),
            ((count_below + count_at_or_below + 1) / 2).alias("rank"),
        )
    ranked = daily_metrics.withColumns(
        {**rank_structs, "days": count("*").over(Window.partitionBy(*by))}
    )

    pair_structs = ", ".join(
        f"struct('{a}' AS variable_a, '{b}' AS variable_b, {a} AS x, {b} AS y)"
        for a, b in combinations(variables, 2)
    )
    pair_keys = [*by, "variable_a", "variable_b"]
    paired = ranked.selectExpr(*by, "days", f"inline(array({pair_structs}))")
    bit_rows = paired.selectExpr("*", "explode(sequence(0, int(log2(days)))) AS bit")

    sign = expr("2 * bit_get(y.below, bit) - 1")
    lower_x_window = (
        Window.partitionBy(*pair_keys, "bit", expr("shiftright(y.below, bit + 1)"))
        .orderBy("x.below")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # Concordant minus discordant pairs between this row and rows with lower x and the opposite bit.
    net_concordant = (
        sign * count("*").over(lower_x_window) - F.sum(sign).over(lower_x_window)
    ) / 2

    dedup_filter = "FILTER (WHERE bit = 0)"

    def build_pearson_sql(field: str) -> str:
        stddev_product = f"stddev_pop(x.{field}) {dedup_filter} * stddev_pop(y.{field}) {dedup_filter}"
        return f"try_divide(covar_pop(x.{field}, y.{field}) {dedup_filter}, {stddev_product})"

    tau_b_denominator = (
        f"sqrt(double(sum(x.below) {dedup_filter}) * sum(y.below) {dedup_filter})"
    )
    correlation_exprs = {
        "pearson": build_pearson_sql("value"),
        "spearman": build_pearson_sql("rank"),
        "kendall": f"try_divide(coalesce(sum(balance), 0), {tau_b_denominator})",
    }
    correlations = (
        bit_rows.withColumn("balance", net_concordant)
        .groupBy(*pair_keys)
        .agg(*named(correlation_exprs))
    )
    # Clip to [-1, 1], since floating-point error can push a perfect correlation just out of range.
    clipped_exprs = {
        name: f"sign({name}) * least(abs({name}), 1)" for name in correlation_exprs
    }
    return correlations.select(*pair_keys, *named(clipped_exprs))
