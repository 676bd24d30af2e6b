"""Variance reduction for experiment metrics: post-stratification and CUPED."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, struct

from pulsemill.functions.dates import utc_date
from pulsemill.functions.labels import gender_label
from pulsemill.functions.measures import (
    VIEWS_AND_LIKES,
    ctr_or_zero,
    named,
    sums,
    view_and_like_counts,
)
from pulsemill.operators.combine import look_up, union_all, with_group_stats
from pulsemill.operators.events import latest_row_per_key
from pulsemill.operators.experiments.significance import variance_check, with_t_test
from pulsemill.operators.experiments.units import EXPERIMENT_KEYS, UNIT_KEYS, per_arm
from pulsemill.operators.segments import DIMENSIONS, with_demographics
from pulsemill.runtime import materialize
from pulsemill.sources.schemas import PROFILE_COLUMNS

PRE_PERIOD_DAYS = 7

_CUPED_FIT_COLUMNS = ("control_theta", "test_theta", "control_corr", "test_corr")


def post_stratified_mean(
    events: DataFrame,
    feed: DataFrame,
    attribute: str = "gender",
    stratum: Column | None = None,
) -> DataFrame:
    """Compute each arm's mean CTR, both raw and reweighted by the stratum shares in all of `feed`.

    `stratum` is an expression on `attribute` and defaults to the gender label. A unit's stratum
    comes from its latest row. Empty strata contribute nothing; the weights are not renormalized.
    """
    stratum = (gender_label() if stratum is None else stratum).alias("stratum")
    stratum_sizes = materialize(
        feed.groupBy(stratum).agg(count_distinct("user_id").alias("size"))
    )
    weights = stratum_sizes.select(
        "stratum",
        (col("size") / stratum_sizes.select(F.sum("size")).scalar()).alias("weight"),
    )
    stratum_means = (
        latest_row_per_key(events, UNIT_KEYS, [attribute], **VIEWS_AND_LIKES)
        .groupBy("experiment", "arm", stratum)
        .agg(count("*").alias("users"), avg(ctr_or_zero()).alias("mean"))
    )
    agg_exprs = {
        "users": "sum(users)",
        "raw_mean": "sum(mean * users) / sum(users)",
        "stratified_mean": "sum(mean * weight)",
    }
    weighted = with_group_stats(stratum_means, weights, ["stratum"])
    return weighted.groupBy("experiment", "arm").agg(*named(agg_exprs))


def explode_pre_period_days(
    experiments: DataFrame, days: int = PRE_PERIOD_DAYS
) -> DataFrame:
    """Return one row per distinct `start_date` and each `date` in the preceding `days` days."""
    date_expr = f"explode(sequence(start_date - {days:d}, start_date - 1)) AS date"
    return experiments.select("start_date").distinct().selectExpr("*", date_expr)


def pre_period_covariate(
    events: DataFrame, feed: DataFrame, pre_period_days: DataFrame
) -> DataFrame:
    """Return each unit's `ctr`, its pre-period `hist_ctr`, and the `basis` of that value.

    `pre_period_days` is the output of `explode_pre_period_days`. The basis is 'user' for users with
    pre-period events. For the rest, `hist_ctr` is imputed from rows with the same six attributes
    ('segment'), falling back to the mean over all segments ('overall'). Experiments with the same
    start date share their pre-period aggregates.
    """
    # A struct makes the join key null-safe: null fields compare equal, so missing attributes match.
    segment_key = struct(*DIMENSIONS).alias("peers")
    pre_period_counts = (
        with_demographics(feed.select("*", utc_date()).join(pre_period_days, "date"))
        .groupBy("start_date", "user_id", *DIMENSIONS)
        .agg(*view_and_like_counts())
        .select("start_date", "user_id", segment_key, "views", "likes")
    )
    latest = latest_row_per_key(
        events, [*UNIT_KEYS, "start_date"], PROFILE_COLUMNS, **VIEWS_AND_LIKES
    )
    experiment_ctr = with_demographics(latest).select(
        *UNIT_KEYS, "start_date", segment_key, ctr_or_zero()
    )
    history = materialize(pre_period_counts)

    def aggregate_ctr(key: str, output_column: str) -> DataFrame:
        totals = history.groupBy("start_date", key).agg(*sums("views", "likes"))
        return totals.select("start_date", key, ctr_or_zero().alias(output_column))

    segment_ctr = aggregate_ctr("peers", "segment_ctr")
    overall_ctr = segment_ctr.groupBy("start_date").agg(
        avg("segment_ctr").alias("overall_ctr")
    )
    user_ctr = aggregate_ctr("user_id", "user_ctr")
    units = materialize(
        experiment_ctr.join(user_ctr, ["start_date", "user_id"], "left")
    )
    cold_start_units = units.filter("user_ctr IS NULL")
    cold_start_units = look_up(
        cold_start_units, segment_ctr, ["start_date", "peers"], spread_by="user_id"
    )
    cold_start_units = with_group_stats(cold_start_units, overall_ctr, ["start_date"])
    return union_all(
        [units.filter("user_ctr IS NOT NULL"), cold_start_units]
    ).selectExpr(
        *UNIT_KEYS,
        "ctr",
        "coalesce(user_ctr, segment_ctr, overall_ctr) AS hist_ctr",
        """CASE
            WHEN user_ctr IS NOT NULL THEN 'user'
            WHEN segment_ctr IS NOT NULL THEN 'segment'
            ELSE 'overall'
        END AS basis""",
    )


def cuped_adjust(
    units: DataFrame, y: str, x: str, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Add the CUPED `adjusted` value y - theta * x and fit statistics, per unit and `variant`.

    'pooled' uses one regression slope for both arms, which keeps the difference in means unbiased.
    'per_arm' uses each arm's sample covariance divided by its population variance, which biases
    the difference when the two slopes differ. Theta is 0 where `x` is constant.
    """

    def build_theta_sql(variance_func: str, filter_clause: str = "") -> str:
        slope = f"try_divide(covar_samp({x}, {y}) {filter_clause}, {variance_func}({x}) {filter_clause})"
        return f"if(min({x}) {filter_clause} = max({x}) {filter_clause}, 0, {slope})"

    has_variance = " AND ".join(
        f"min({name}) {{in_arm}} < max({name}) {{in_arm}}" for name in (x, y)
    )
    stddev_product = f"stddev({x}) {{in_arm}} * stddev({y}) {{in_arm}}"
    correlation = f"if({has_variance}, try_divide(covar_samp({x}, {y}) {{in_arm}}, {stddev_product}), NULL)"
    fit_stats = units.groupBy(*by).agg(
        *per_arm(
            {"own_theta": build_theta_sql("var_pop", "{in_arm}"), "corr": correlation}
        ),
        expr(f"{build_theta_sql('var_samp')} AS shared_theta"),
    )
    variants = fit_stats.selectExpr(
        *by,
        """stack(2,
            'per_arm', control_own_theta, test_own_theta,
            'pooled', shared_theta, shared_theta
        ) AS (variant, control_theta, test_theta)""",
        "control_corr",
        "test_corr",
    )
    adjusted = expr(f"{y} - if(arm = 'control', control_theta, test_theta) * {x}")
    return with_group_stats(units, variants, by).withColumn("adjusted", adjusted)


def cuped_test(
    units: DataFrame, y: str, x: str, by: Sequence[str] = EXPERIMENT_KEYS
) -> DataFrame:
    """Run Levene's and Welch's tests on both `cuped_adjust` variants. Scans `units` repeatedly."""
    keys = [*by, "variant", *_CUPED_FIT_COLUMNS]
    test_results = with_t_test(
        variance_check(cuped_adjust(units, y, x, by), "adjusted", keys)
    )
    return test_results.select(
        *keys, "mean_diff", "levene_p", "t_stat", "dof", "p_value"
    )
