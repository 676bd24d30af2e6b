"""Significance tests comparing the control and test arms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, lit, try_divide, when

from pulsemill.functions.distributions import (
    normal_cdf,
    normal_two_sided_p,
    t_two_sided_p,
    with_t_critical,
)
from pulsemill.functions.measures import named
from pulsemill.operators.combine import full_join_all, with_group_stats
from pulsemill.operators.experiments import moments
from pulsemill.operators.experiments.units import ALPHA, EXPERIMENT_KEYS, per_arm
from pulsemill.operators.ranking import (
    MEDIAN,
    exact_quantiles,
    get_frequency_expr,
    with_running_count,
)

SAMPLE_SIZE_COLUMNS = ("control_users", "test_users")
T_TEST_COLUMNS = ("mean_diff", "t_stat", "dof", "p_value")

_PAIR_COUNT = "nullif(double(control_users) * test_users, 0)"

_POOLED_DOF = "double(control_users + test_users - 2)"
_POOLED_VARIANCE = f"""try_divide(
    if(control_users = 1, 0, (control_users - 1) * control_variance)
        + if(test_users = 1, 0, (test_users - 1) * test_variance),
    {_POOLED_DOF}
)"""
_POOLED_STD_ERROR = f"sqrt({_POOLED_VARIANCE} * (try_divide(1, control_users) + try_divide(1, test_users)))"

_CONTROL_MEAN_VARIANCE = "try_divide(control_variance, control_users)"
_TEST_MEAN_VARIANCE = "try_divide(test_variance, test_users)"
_WELCH_STD_ERROR = f"sqrt({_CONTROL_MEAN_VARIANCE} + {_TEST_MEAN_VARIANCE})"
_WELCH_DOF = f"""try_divide(
    pow({_CONTROL_MEAN_VARIANCE} + {_TEST_MEAN_VARIANCE}, 2),
    try_divide(pow({_CONTROL_MEAN_VARIANCE}, 2), control_users - 1)
        + try_divide(pow({_TEST_MEAN_VARIANCE}, 2), test_users - 1)
)"""


def with_t_test(arm_moments: DataFrame, pooled: Column | bool = False) -> DataFrame:
    """Add `std_error` and `T_TEST_COLUMNS`, using Student's t-test if `pooled`, else Welch's."""

    def choose_formula(pooled_sql: str, welch_sql: str) -> Column:
        return when(lit(pooled), expr(pooled_sql)).otherwise(expr(welch_sql))

    return (
        arm_moments.withColumns(
            {
                "mean_diff": expr("test_mean - control_mean"),
                "std_error": choose_formula(_POOLED_STD_ERROR, _WELCH_STD_ERROR),
                "dof": choose_formula(_POOLED_DOF, _WELCH_DOF),
            }
        )
        .withColumn("t_stat", try_divide("mean_diff", "std_error"))
        .withColumn("p_value", t_two_sided_p(col("t_stat"), col("dof")))
    )


def t_test(
    units: DataFrame,
    column: str,
    by: Sequence[str] = EXPERIMENT_KEYS,
    pooled: bool = False,
) -> DataFrame:
    """Run a two-sample t-test on `column` and return the results with the per-arm moments."""
    return with_t_test(moments.group_moments(units, column, by), pooled)


def with_effect_size(test_results: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add the confidence interval, `cohens_d` and `achieved_power` to `t_test` results.

    Power is computed post hoc at the observed effect size, using the normal approximation to the
    noncentral t distribution (Abramowitz and Stegun, 26.7.10).
    """
    shift = "critical * (1 - 1 / (4 * dof))"
    scale = "sqrt(1 + critical * critical / (2 * dof))"
    tail_probs = (
        normal_cdf(expr(f"({sign}t_stat - {shift}) / {scale}")) for sign in "+-"
    )
    effect_columns = {
        "ci_low": expr("mean_diff - critical * std_error"),
        "ci_high": expr("mean_diff + critical * std_error"),
        "cohens_d": expr(f"try_divide(mean_diff, sqrt({_POOLED_VARIANCE}))"),
        "achieved_power": when(
            col("t_stat").isNotNull(), least(sum(tail_probs), lit(1.0))
        ),
    }
    return (
        with_t_critical(test_results, "critical", "dof", alpha)
        .withColumns(effect_columns)
        .drop("critical")
    )


def levene_test(
    units: DataFrame, column: str, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run Levene's test for equal variances, centred on each arm's exact median.

    With two arms, the F statistic is the square of Student's t on the absolute deviations.
    """
    arm_keys = [*by, "arm"]
    with_medians = with_group_stats(
        units, exact_quantiles(units, column, MEDIAN, arm_keys), arm_keys
    )
    deviations = with_medians.withColumn("deviation", expr(f"abs({column} - median)"))
    return t_test(deviations, "deviation", by, pooled=True).selectExpr(
        *by, "t_stat * t_stat AS levene_w", "p_value AS levene_p"
    )


def variance_check(
    units: DataFrame,
    column: str,
    by: Sequence[str] = EXPERIMENT_KEYS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Return the per-arm moments of `column` with Levene's test and an `equal_variances` flag."""
    arm_moments = moments.group_moments(units, column, by)
    with_levene = full_join_all(arm_moments, levene_test(units, column, by), by=by)
    return with_levene.withColumn("equal_variances", col("levene_p") >= alpha)


def linearized_t_test(
    unit_metrics: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS, alpha: float = ALPHA
) -> DataFrame:
    """Run the primary t-test on `linearized_likes`: pooled if Levene's test passes, else Welch's."""
    equal_variances = col("equal_variances")
    test_results = with_t_test(
        variance_check(unit_metrics, "linearized_likes", by, alpha),
        pooled=equal_variances,
    )
    return test_results.select(
        *by,
        "mean_diff",
        "levene_p",
        when(equal_variances, "pooled").otherwise("welch").alias("method"),
        "t_stat",
        "dof",
        "p_value",
        (col("p_value") < alpha).alias("significant"),
    )


def linearized_welch_test(sums: DataFrame) -> DataFrame:
    """Run Welch's test on linearized likes for each `ratio_sums` row, without rescanning units."""
    return with_t_test(moments.with_linearized_moments(sums))


def cumulative_pvalue(
    user_days: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run the linearized Welch test on the cumulative data as of the end of each day."""
    test_results = linearized_welch_test(moments.cumulative_ratio_sums(user_days, by))
    is_testable = least(*SAMPLE_SIZE_COLUMNS) >= 2
    return test_results.select(
        *by,
        "date",
        *SAMPLE_SIZE_COLUMNS,
        *(when(is_testable, col(name)).alias(name) for name in T_TEST_COLUMNS),
    )


def segment_tests(
    units: DataFrame, by: Sequence[str], min_std_error: float = 1e-9
) -> DataFrame:
    """Run the linearized Welch test on groups with at least two units per arm and a control view.

    Test statistics are null when the standard error is below `min_std_error`. P-values are not
    corrected for multiple comparisons.
    """
    is_testable = (least(*SAMPLE_SIZE_COLUMNS) >= 2) & (col("control_views") > 0)
    test_results = linearized_welch_test(
        moments.ratio_sums(units, by).filter(is_testable)
    )
    has_variance = col("std_error") >= min_std_error
    statistics = (
        when(has_variance, col(name)).alias(name)
        for name in ("t_stat", "dof", "p_value")
    )
    return test_results.select(*by, *SAMPLE_SIZE_COLUMNS, "mean_diff", *statistics)


def delta_method_test(
    units: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run a z-test on the pooled CTRs, using the delta method for user-level randomization.

    To first order, a pooled rate has the variance of mean(likes - rate * views) / mean(views),
    with the rate and the denominator held constant.
    """
    arm_moments = moments.with_linearized_moments(
        moments.ratio_sums(units, by), "{arm}_ctr"
    )
    variance = "try_divide({arm}_variance * {arm}_users, pow({arm}_views, 2))"
    estimates = arm_moments.select(
        "*", *per_arm({"ctr_variance": variance})
    ).selectExpr(
        *by,
        "control_ctr",
        "test_ctr",
        "ctr_diff",
        "sqrt(control_ctr_variance + test_ctr_variance) AS std_error",
    )
    z_stat = try_divide("ctr_diff", "std_error")
    return estimates.withColumns(
        {"z_stat": z_stat, "p_value": normal_two_sided_p(z_stat)}
    )


def mann_whitney(
    units: DataFrame, column: str, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run the Mann-Whitney U test (normal approximation with tie and continuity corrections).

    `u_stat` counts the test-control pairs where the test value is greater, with ties counting half.
    It is derived from counts per distinct value, which avoids a cross join or ranking every unit.
    """
    value_counts = (
        units.filter(f"{column} IS NOT NULL")
        .groupBy(*by, column)
        .agg(
            *per_arm(
                {"count": f"coalesce(sum({get_frequency_expr(units)}) {{in_arm}}, 0)"}
            )
        )
    )
    tie_count = "double(control_count + test_count)"
    agg_exprs = {
        "control_users": "sum(control_count)",
        "test_users": "sum(test_count)",
        "wins": "sum(test_count * (below + control_count / 2))",
        "ties": f"sum(pow({tie_count}, 3) - {tie_count})",
        "distinct_values": "count(*)",
    }
    running_counts = with_running_count(value_counts, by, column, count="control_count")
    effect_sizes = {
        "common_language": f"wins / {_PAIR_COUNT}",
        "rank_biserial": f"2 * wins / {_PAIR_COUNT} - 1",
    }
    u_stat = expr(f"if({_PAIR_COUNT} IS NULL, NULL, wins) AS u_stat")
    rank_sums = running_counts.groupBy(*by).agg(*named(agg_exprs))
    return rank_sums.select(
        *by,
        *SAMPLE_SIZE_COLUMNS,
        u_stat,
        mann_whitney_p_value().alias("p_value"),
        *named(effect_sizes),
    )


def mann_whitney_p_value() -> Column:
    """Return the U test p-value from `SAMPLE_SIZE_COLUMNS`, `wins`, `ties` and `distinct_values`."""
    n = "double(control_users + test_users)"
    variance = f"{_PAIR_COUNT} / 12 * ({n} + 1 - try_divide(ties, {n} * ({n} - 1)))"
    z = f"try_divide(greatest(abs(wins - {_PAIR_COUNT} / 2) - 0.5, 0), sqrt({variance}))"
    return normal_two_sided_p(expr(f"if(distinct_values > 1, {z}, NULL)"))


def bucket_tests(buckets: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS) -> DataFrame:
    """Run the Levene, Welch and Mann-Whitney tests on the per-bucket CTRs from `bucket_ctr`."""
    u_test = mann_whitney(buckets, "ctr", by).selectExpr(
        *by, "u_stat", "p_value AS mann_whitney_p"
    )
    test_results = full_join_all(
        t_test(buckets, "ctr", by), levene_test(buckets, "ctr", by), u_test, by=by
    )
    return test_results.selectExpr(
        *by,
        "control_users AS control_buckets",
        "test_users AS test_buckets",
        "mean_diff",
        "levene_p",
        "t_stat",
        "dof",
        "p_value AS welch_p",
        "u_stat",
        "mann_whitney_p",
    )
