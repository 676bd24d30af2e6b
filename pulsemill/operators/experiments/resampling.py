"""Bootstrap confidence intervals, permutation tests and power analysis, built on `replicate_sums`.

Each operator reads `units` more than once, so pass a stored or materialized table; a frequency
table from `tally` is the cheapest. After resampling, each group has one row per replicate
regardless of its number of users.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from pulsemill.functions.distributions import normal_cdf, normal_quantile
from pulsemill.functions.measures import named, sorted_quantile
from pulsemill.operators.combine import full_join_all, with_group_stats
from pulsemill.operators.experiments import moments
from pulsemill.operators.experiments import ordered_replicates as ordered
from pulsemill.operators.experiments.replicates import (
    BOOTSTRAP,
    PERMUTATION,
    POISSON,
    replicate_sums,
)
from pulsemill.operators.experiments.significance import (
    SAMPLE_SIZE_COLUMNS,
    linearized_welch_test,
    mann_whitney_p_value,
    with_t_test,
)
from pulsemill.operators.experiments.units import ALPHA, EXPERIMENT_KEYS, per_arm
from pulsemill.operators.ranking import get_frequency_expr

_MEAN_DIFF = (
    "try_divide(test_total, test_users) - try_divide(control_total, control_users)"
)
_VARIANCE = moments.sample_variance(
    "{arm}_squares - try_divide(pow({arm}_total, 2), {arm}_users)",
    scale="{arm}_squares",
)
_ARM_MOMENTS = {"mean": "try_divide({arm}_total, {arm}_users)", "variance": _VARIANCE}
_POWER_SUMS = dict(zip(("users", "total", "squares"), map(ordered.power_sum, range(3))))

TESTS = ("welch", "pooled", "mann_whitney")


@dataclass(frozen=True)
class Statistic:
    """A statistic defined by a `per_arm` formula over `users`, `total`, `squares` and `terms`."""

    formula: str
    terms: Mapping[str, Callable[[ordered.Resample], np.ndarray]]


def quantile_statistic(name: str, level: float) -> Statistic:
    """Build a `Statistic` for an arm's exact, linearly interpolated quantile."""
    formula = f"if({{arm}}_users > 0, {{arm}}_{name}, NULL)"
    return Statistic(formula, {name: ordered.quantile(level)})


STATISTICS = {
    "mean": Statistic(_ARM_MOMENTS["mean"], {}),
    "std": Statistic(f"if({{arm}}_users > 1, sqrt({_VARIANCE}), NULL)", {}),
    "q10": quantile_statistic("q10", 0.1),
    "q25": quantile_statistic("q25", 0.25),
    "median": quantile_statistic("median", 0.5),
    "q75": quantile_statistic("q75", 0.75),
    "q90": quantile_statistic("q90", 0.9),
}


def bootstrap_mean_diff(
    units: DataFrame,
    column: str,
    replicates: int = 9_999,
    seed: int = 0,
    alpha: float = ALPHA,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute the difference in means with its bias-corrected and accelerated (BCa) interval."""
    sums = replicate_sums(
        units, {"users": "1", "total": column}, by, BOOTSTRAP, replicates, seed
    )
    draws = sums.groupBy(*by).agg(
        expr(f"sort_array(collect_list({_MEAN_DIFF})) AS draws")
    )
    # Draws tied with the observed difference get a weight of 0.5.
    count_below = "aggregate(draws, 0d, (n, draw) -> n + (1 - sign(rint((draw - mean_diff) * 1e12))) / 2)"
    bias = col("bias")
    acceleration = col("acceleration")

    def adjust_level(level: float) -> Column:
        z = bias + NormalDist().inv_cdf(level)
        adjusted_level = normal_cdf(bias + try_divide(z, 1 - acceleration * z))
        return when(col("std_error").isNotNull(), adjusted_level)

    return (
        full_join_all(_compute_mean_diff_stats(units, column, by), draws, by=by)
        .withColumn("bias", normal_quantile(expr(count_below) / replicates))
        .withColumns(
            {"low": adjust_level(alpha / 2), "high": adjust_level(1 - alpha / 2)}
        )
        .select(
            *by,
            lit(replicates).alias("replicates"),
            "mean_diff",
            "std_error",
            sorted_quantile("draws", "low").alias("ci_low"),
            sorted_quantile("draws", "high").alias("ci_high"),
        )
    )


def _compute_mean_diff_stats(
    units: DataFrame, column: str, by: Sequence[str]
) -> DataFrame:
    """Compute the observed difference in means, its standard error and the BCa acceleration.

    For a mean, the jackknife estimate of the acceleration reduces to third central moments.
    """
    frequency = get_frequency_expr(units)
    power_sum_exprs = {
        f"s{k}": f"sum(pow({column}, {k}) * {frequency})" for k in range(4)
    }
    arm_sums = units.groupBy(*by, "arm").agg(*named(power_sum_exprs))
    sum_sq_dev = "abs(s2 - s1 * s1 / s0)"
    sum_cubed_dev = "(s3 - 3 * s1 * s2 / s0 + 2 * pow(s1, 3) / s0 / s0)"
    moment_exprs = {
        "mean": "max(s1 / s0) {in_arm}",
        "noise": f"max(try_divide({sum_sq_dev}, s0 * (s0 - 1))) {{in_arm}}",
        "spread": f"max({sum_sq_dev} / pow(s0, 2)) {{in_arm}}",
        "skew": f"max({sum_cubed_dev} / pow(s0, 3)) {{in_arm}}",
    }
    skewness = (
        "try_divide(test_skew - control_skew, pow(control_spread + test_spread, 1.5))"
    )
    return (
        arm_sums.groupBy(*by)
        .agg(*per_arm(moment_exprs))
        .selectExpr(
            *by,
            "test_mean - control_mean AS mean_diff",
            "sqrt(control_noise + test_noise) AS std_error",
            f"coalesce({skewness} / 6, 0) AS acceleration",
        )
    )


def bootstrap_statistics(
    units: DataFrame,
    column: str,
    statistics: Mapping[str, Statistic],
    replicates: int = 9_999,
    seed: int = 0,
    alpha: float = ALPHA,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute each `statistic` for both arms, and the difference with its percentile interval.

    The interval is null unless both arms have at least two units.
    """
    terms = _POWER_SUMS | dict(
        term for stat in statistics.values() for term in stat.terms.items()
    )
    sums = ordered.ordered_replicate_sums(
        units, column, ordered.per_arm_terms(terms), by, replicates, seed
    )
    statistic_structs = [
        struct(lit(name).alias("statistic"), *per_arm({"value": statistic.formula}))
        for name, statistic in statistics.items()
    ]
    observed_filter = f"FILTER (WHERE replicate = {ordered.OBSERVED_REPLICATE})"
    resampled_filter = f"FILTER (WHERE replicate > {ordered.OBSERVED_REPLICATE} AND least({', '.join(SAMPLE_SIZE_COLUMNS)}) >= 2)"
    summary_exprs = {
        "control_value": f"max(control_value) {observed_filter}",
        "test_value": f"max(test_value) {observed_filter}",
        "difference": f"max(test_value - control_value) {observed_filter}",
        "ci_low": f"percentile(test_value - control_value, {alpha / 2}d) {resampled_filter}",
        "ci_high": f"percentile(test_value - control_value, {1 - alpha / 2}d) {resampled_filter}",
    }
    values = sums.select("*", inline(array(*statistic_structs)))
    return values.groupBy(*by, "statistic").agg(*named(summary_exprs))


def bootstrap_ratio_diff(
    units: DataFrame,
    replicates: int = 10_000,
    seed: int = 0,
    alpha: float = ALPHA,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute the pooled CTR difference and its percentile interval, with fixed arm sizes."""
    return _bootstrap_ratio_interval(
        units, BOOTSTRAP, replicates, seed, alpha, by
    ).drop("diff_std")


def poisson_bootstrap(
    units: DataFrame,
    replicates: int = 9_999,
    seed: int = 0,
    alpha: float = ALPHA,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute the pooled CTR difference with its Poisson bootstrap interval and standard error."""
    return _bootstrap_ratio_interval(units, POISSON, replicates, seed, alpha, by).drop(
        "significant"
    )


def _bootstrap_ratio_interval(
    units: DataFrame,
    scheme: str,
    replicates: int,
    seed: int,
    alpha: float,
    by: Sequence[str],
) -> DataFrame:
    sums = replicate_sums(
        units, {"likes": "likes", "views": "views"}, by, scheme, replicates, seed
    )
    summary_exprs = {
        "ci_low": f"percentile(ctr_diff, {alpha / 2}d)",
        "ci_high": f"percentile(ctr_diff, {1 - alpha / 2}d)",
        "diff_std": "stddev(ctr_diff)",
    }
    intervals = moments.with_pooled_ctr(sums).groupBy(*by).agg(*named(summary_exprs))
    observed = moments.with_pooled_ctr(moments.ratio_sums(units, by))
    return full_join_all(observed, intervals, by=by).selectExpr(
        *by,
        f"{replicates} AS replicates",
        "ctr_diff",
        *summary_exprs,
        "ci_low > 0 OR ci_high < 0 AS significant",
    )


def permutation_test(
    units: DataFrame,
    column: str,
    replicates: int = 10_000,
    seed: int = 0,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Run a two-sided permutation test on the difference in means.

    The p-value is the fraction of permutations with a difference at least as extreme as observed.
    """
    observed = moments.group_moments(units, column, by).selectExpr(
        *by, *SAMPLE_SIZE_COLUMNS, "test_mean - control_mean AS mean_diff"
    )
    sums = replicate_sums(
        units, {"users": "1", "total": column}, by, PERMUTATION, replicates, seed
    )
    # Floating-point sums depend on summation order, so use a tolerance to preserve ties.
    tolerance = (
        "1e-12 * (abs(test_total) + abs(control_total)) / (test_users + control_users)"
    )
    permuted_diffs = sums.selectExpr(*by, f"abs({_MEAN_DIFF}) + {tolerance} AS dealt")
    return (
        with_group_stats(permuted_diffs, observed, by)
        .groupBy(*by, *SAMPLE_SIZE_COLUMNS, "mean_diff")
        .agg(expr("avg(int(dealt >= abs(mean_diff))) AS p_value"))
        .select(
            *by,
            *SAMPLE_SIZE_COLUMNS,
            lit(replicates).alias("replicates"),
            "mean_diff",
            "p_value",
        )
    )


def linearized_mde(
    units: DataFrame, ctr_change: float = 0.01, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Convert a change in pooled CTR to an `effect` in linearized likes per user."""
    mean_views = try_divide("control_views", "control_users")
    return moments.ratio_sums(units, by).select(
        *by, (mean_views * ctr_change).alias("effect")
    )


def estimate_power(
    units: DataFrame,
    column: str,
    effects: DataFrame,
    replicates: int = 10_000,
    seed: int = 0,
    alpha: float = ALPHA,
    center: bool = False,
    by: Sequence[str] = EXPERIMENT_KEYS,
    pooled: bool = False,
) -> DataFrame:
    """Estimate t-test power by adding each group's `effect` to the bootstrapped test arm.

    The effect is added to the observed difference between arms, unless `center` is set to remove
    that difference first. Uses Welch's t-test unless `pooled` is set.
    """
    shifts = effects.selectExpr(*by, "effect AS shift")
    if center:
        shifts = with_group_stats(shifts, moments.group_moments(units, column, by), by)
        shifts = shifts.selectExpr(*by, "shift - (test_mean - control_mean) AS shift")
    terms = {"users": "1", "total": column, "squares": f"pow({column}, 2)"}
    resampled = replicate_sums(units, terms, by, BOOTSTRAP, replicates, seed)
    shifted = (
        with_group_stats(resampled, shifts, by)
        .select("*", *per_arm(_ARM_MOMENTS))
        .withColumn("test_mean", expr("test_mean + shift"))
    )
    summary_exprs = {
        "power": f"if(count(p_value) > 0, count_if(p_value < {alpha}d) / count(*), NULL)",
        "mean_p_value": "avg(p_value)",
        "mean_effect": "avg(mean_diff)",
        "effect_std": "stddev_pop(mean_diff)",
    }
    return with_t_test(shifted, pooled).groupBy(*by).agg(*named(summary_exprs))


def estimate_power_by_test(
    units: DataFrame,
    column: str,
    effects: DataFrame,
    tests: Sequence[str] = TESTS,
    replicates: int = 10_000,
    seed: int = 0,
    alpha: float = ALPHA,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Like `estimate_power`, but compare several `TESTS` on the same replicates, by `method`.

    Undefined p-values are treated as 1. Groups with fewer than two units in either arm are dropped.
    """
    if unknown := set(tests) - set(TESTS):
        raise ValueError(f"there is no test {', '.join(sorted(unknown))}")
    shifted = with_group_stats(units, effects, by).withColumn(
        column, expr(f"{column} + if(arm = 'test', effect, 0)")
    )
    terms = ordered.per_arm_terms(_POWER_SUMS) | ordered.RANK_TERMS
    resampled = (
        ordered.ordered_replicate_sums(shifted, column, terms, by, replicates, seed)
        .filter(
            (col("replicate") > ordered.OBSERVED_REPLICATE)
            & (least(*SAMPLE_SIZE_COLUMNS) >= 2)
        )
        .select("*", *per_arm(_ARM_MOMENTS), explode(lit(list(tests))).alias("method"))
    )
    method = col("method")
    p_value = when(method == "mann_whitney", mann_whitney_p_value()).otherwise(
        col("p_value")
    )
    test_results = with_t_test(resampled, method == "pooled").withColumn(
        "p", coalesce(p_value, lit(1))
    )
    summary_exprs = {"power": f"avg(int(p < {alpha}d))", "mean_p_value": "avg(p)"}
    return test_results.groupBy(*by, "method").agg(*named(summary_exprs))


def simulate_aa_pvalues(
    units: DataFrame,
    replicates: int = 10_000,
    seed: int = 0,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Simulate A/A tests, returning the linearized Welch `p_value` of each random permutation.

    The p-values should be uniformly distributed. Undefined p-values are treated as 1. Groups with
    fewer than two units in either arm are dropped.
    """
    permuted_sums = replicate_sums(
        units, moments.ratio_terms(), by, PERMUTATION, replicates, seed
    )
    test_results = linearized_welch_test(
        permuted_sums.filter(least(*SAMPLE_SIZE_COLUMNS) >= 2)
    )
    return test_results.selectExpr(*by, "replicate", "coalesce(p_value, 1) AS p_value")


def pvalue_ecdf(
    pvalues: DataFrame,
    bins: int = 30,
    alpha: float = ALPHA,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Compute p-value density and ECDF in equal-width bins, and the fraction below `alpha`."""
    ecdf_exprs = (
        f"avg(int(p_value <= {edge} / {bins}))" for edge in range(1, bins + 1)
    )
    curves = pvalues.groupBy(*by).agg(
        expr(f"array(0d, {', '.join(ecdf_exprs)}) AS shares"),
        expr(f"count_if(p_value < {alpha}d) / count(*) AS false_positive_rate"),
    )
    return curves.selectExpr("*", f"explode(sequence(1, {bins})) AS bin").selectExpr(
        *by,
        "bin",
        f"bin / {bins} AS bin_high",
        f"{bins} * (shares[bin] - shares[bin - 1]) AS density",
        "shares[bin] AS ecdf",
        "false_positive_rate",
    )
