"""Experiment diagnostics: sample ratio mismatch, covariate balance and metric distributions."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
)

from pulsemill.functions.distributions import normal_two_sided_p
from pulsemill.functions.measures import named
from pulsemill.operators.combine import with_group_stats
from pulsemill.operators.experiments.units import ALPHA, EXPERIMENT_KEYS, per_arm
from pulsemill.operators.ranking import QUARTILES, exact_quantiles, tally
from pulsemill.operators.segments import (
    SEGMENT_KEYS,
    explode_segments,
    get_top_segments,
)
from pulsemill.operators.timeline import to_long
from pulsemill.runtime import materialize

_TERTILE_LEVELS = {"low": Fraction(1, 3), "medium": Fraction(2, 3)}


def arm_sizes(units: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Count the users in each arm and the users that appear in both."""
    membership = units.groupBy(*by, "user_id").agg(
        *per_arm({"member": "bool_or(arm = '{arm}')"})
    )
    return membership.groupBy(*by).agg(
        *per_arm({"users": "count_if({arm}_member)"}),
        expr("count_if(control_member AND test_member) AS users_in_both"),
    )


def split_check(
    sizes: DataFrame, alpha: float = ALPHA, max_gap_pct: float = 5.0
) -> DataFrame:
    """Check `arm_sizes` for sample ratio mismatch against a 50/50 split and for arm overlap."""
    gap = expr("abs(double(control_users - test_users))")
    total = expr("control_users + test_users")
    passed = (
        (col("users_in_both") == 0)
        & (col("p_value") >= alpha)
        & (col("gap_pct") <= max_gap_pct)
    )
    return (
        sizes.withColumn("chi_square", try_divide(gap * gap, total))
        .withColumn("p_value", normal_two_sided_p(sqrt("chi_square")))
        .withColumn("gap_pct", try_divide(100 * gap, total))
        .withColumn("passed", coalesce(passed, lit(False)))
    )


def covariate_balance(
    profiles: DataFrame,
    dimensions: Sequence[str],
    top_cities: int = 10,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute each segment's share of each arm, limiting cities to the `top_cities` largest."""
    segments = materialize(
        explode_segments(profiles, dimensions)
        .groupBy(*by, *SEGMENT_KEYS)
        .agg(count("*").alias("size"), *per_arm({"users": "count(*) {in_arm}"}))
    )
    cities = get_top_segments(
        segments.filter("dimension = 'city'"), "size", top_cities, by
    )
    arm_counts = cities.unionByName(segments.filter("dimension <> 'city'")).selectExpr(
        *by,
        *SEGMENT_KEYS,
        "stack(2, 'control', control_users, 'test', test_users) AS (arm, users)",
    )
    share = col("users") / F.sum("users").over(
        Window.partitionBy(*by, "arm", "dimension")
    )
    return arm_counts.filter("users > 0").select(
        *by, "arm", *SEGMENT_KEYS, "users", share.alias("share")
    )


def metric_histogram(
    units: DataFrame,
    metrics: Sequence[str],
    bins: int = 50,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Count each arm's units in equal-width bins spanning both arms. Empty bins are omitted."""
    chart_keys = [*by, "metric"]
    value_counts = tally(
        to_long(units, [*by, "arm"], metrics), [*chart_keys, "arm", "value"]
    )
    return _build_histogram(value_counts, chart_keys, ["arm"], bins)


def segment_histogram(
    profiles: DataFrame,
    metric: str,
    dimensions: Sequence[str],
    bins: int = 50,
    top_cities: int = 10,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute a `metric_histogram` per segment, with bin edges shared within each dimension.

    Cities are limited to the `top_cities` largest.
    """
    segments = explode_segments(profiles.withColumnRenamed(metric, "value"), dimensions)
    value_counts = materialize(tally(segments, [*by, *SEGMENT_KEYS, "arm", "value"]))
    cities = value_counts.filter("dimension = 'city'")
    group_keys = [*by, *SEGMENT_KEYS]
    largest_cities = get_top_segments(
        tally(cities, group_keys), "frequency", top_cities, by
    )
    flagged = with_group_stats(
        value_counts,
        largest_cities.selectExpr(*group_keys, "true AS is_large"),
        group_keys,
    )
    filtered = flagged.filter("is_large OR dimension <> 'city'")
    return _build_histogram(filtered, [*by, "dimension"], ["segment", "arm"], bins)


def _build_histogram(
    value_counts: DataFrame,
    chart_keys: Sequence[str],
    series_keys: Sequence[str],
    bins: int,
) -> DataFrame:
    """Bin a frequency table of `value`, using the same bin edges for all series of a chart."""
    value_counts = materialize(value_counts)
    range_exprs = {"low": "min(value)", "span": "max(value) - min(value)"}
    ranges = value_counts.groupBy(*chart_keys).agg(*named(range_exprs))
    # The epsilon stops floating-point error from putting a value on a bin edge in the lower bin.
    bin_index = f"floor({bins:d} * (value - low) / span + 1e-9)"
    return (
        with_group_stats(value_counts, ranges, chart_keys)
        .withColumn(
            "bin", expr(f"int(if(span = 0, 0, least({bin_index}, {bins - 1})))")
        )
        .groupBy(*chart_keys, *series_keys, "bin")
        .agg(
            expr(f"max(low + span * bin / {bins}) AS bin_low"),
            expr(f"max(low + span * (bin + 1) / {bins}) AS bin_high"),
            F.sum("frequency").alias("users"),
        )
    )


def quantile_segments(
    units: DataFrame,
    metrics: Sequence[str] = ("views", "likes"),
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Label each unit with its within-arm tertile (low, medium or high) per metric and combined.

    Tied values share a segment, so tertile sizes can be uneven. `units` is read twice.
    """
    arm_keys = [*by, "arm"]
    values = to_long(units, arm_keys, metrics)
    tertiles = exact_quantiles(
        values, "value", _TERTILE_LEVELS, [*arm_keys, "metric"], interpolate=False
    )
    threshold_exprs = {
        f"{metric}_{tertile}": f"max({tertile}) FILTER (WHERE metric = '{metric}')"
        for metric in metrics
        for tertile in _TERTILE_LEVELS
    }
    segment_exprs = {f"{metric}_segment": f"""CASE
            WHEN {metric} <= {metric}_low THEN 'low'
            WHEN {metric} <= {metric}_medium THEN 'medium'
            ELSE 'high'
        END""" for metric in metrics}
    return (
        with_group_stats(
            units, tertiles.groupBy(*arm_keys).agg(*named(threshold_exprs)), arm_keys
        )
        .select(*units.columns, *named(segment_exprs))
        .withColumn("combined_segment", concat_ws("-", *segment_exprs))
    )


def approx_arm_quantiles(
    units: DataFrame,
    metrics: Sequence[str],
    accuracy: int = 2_000,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Approximate per-arm quartiles in one pass, with relative rank error up to 1 / `accuracy`."""
    levels = [float(level) for level in QUARTILES.values()]
    summary = (
        to_long(units, [*by, "arm"], metrics)
        .groupBy(*by, "arm", "metric")
        .agg(
            *named(
                {
                    "users": "count(*)",
                    "min_value": "min(value)",
                    "max_value": "max(value)",
                }
            ),
            percentile_approx("value", levels, accuracy).alias("quartiles"),
        )
    )
    quartiles = named({name: f"quartiles[{i}]" for i, name in enumerate(QUARTILES)})
    return summary.select(
        *by, "arm", "metric", "users", "min_value", *quartiles, "max_value"
    )
