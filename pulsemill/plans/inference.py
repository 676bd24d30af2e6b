"""Power analysis and significance testing for A/B tests of the feed's click-through rate (CTR).

Each job processes all listed experiments, or all experiments in one `phase`, in a single run.
Resampling jobs are deterministic for a given `seed`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from pulsemill.defaults import BASELINE_END
from pulsemill.functions.dates import Period
from pulsemill.functions.measures import ctr_or_zero, view_and_like_counts
from pulsemill.operators.combine import union_with_label
from pulsemill.operators.experiments import (
    diagnostics,
    moments,
    resampling,
    significance,
    units,
    variance_reduction,
)
from pulsemill.operators.experiments.significance import (
    SAMPLE_SIZE_COLUMNS,
    T_TEST_COLUMNS,
)
from pulsemill.operators.experiments.units import ALPHA, UNIT_KEYS
from pulsemill.operators.quality import count_values
from pulsemill.operators.ranking import tally
from pulsemill.operators.segments import SEGMENT_KEYS
from pulsemill.operators.timeline import to_long
from pulsemill.plans.trials import AB_PHASE, ExperimentSet, aggregate_units
from pulsemill.runtime import map_concurrently, materialize, run_concurrently
from pulsemill.sources import logs
from pulsemill.sources.store import TableStore

_PER_METRIC = ("experiment", "metric")


def experiment_sizing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    ctr_change: float = 0.01,
    alpha: float = ALPHA,
    replicates: int = 10_000,
    seed: int = 0,
    baseline_end: date = BASELINE_END,
    pooled: bool = False,
) -> DataFrame:
    """Estimate each experiment's power to detect `ctr_change` by resampling its users.

    Writes `baseline_ctr` (per user, through `baseline_end`), `split_check` (review it alongside
    the result) and the returned `experiment_sizing`. Uses Welch's t-test unless `pooled` is set.
    """
    experiments = ExperimentSet(spark, source)
    store = TableStore(spark, target)
    baseline = units.baseline_ctr(
        logs.read_feed(spark, source, Period(last=baseline_end))
    )
    units_df, _ = run_concurrently(
        spark,
        lambda: materialize(experiments.units()),
        lambda: store.replace("baseline_ctr", baseline),
    )
    srm_check, unit_counts = run_concurrently(
        spark,
        lambda: store.replace(
            "split_check", _check_sample_ratio(experiments, units_df, alpha)
        ),
        lambda: materialize(aggregate_units(units_df)),
    )
    effects = resampling.linearized_mde(unit_counts, ctr_change)
    metrics_df = units.with_ctr_metrics(unit_counts)
    power = resampling.estimate_power(
        metrics_df, "linearized_likes", effects, replicates, seed, alpha, pooled=pooled
    )
    sizing = (
        srm_check.select("experiment", *SAMPLE_SIZE_COLUMNS)
        .join(
            effects.withColumnRenamed("effect", "mde_linearized"), "experiment", "left"
        )
        .join(power, "experiment", "left")
    )
    return store.replace("experiment_sizing", sizing)


def power_by_test(
    spark: SparkSession,
    source: str,
    tests: Sequence[str] = resampling.TESTS,
    ctr_change: float = 0.01,
    alpha: float = ALPHA,
    replicates: int = 10_000,
    seed: int = 0,
    wanted_power: float = 0.8,
) -> DataFrame:
    """Estimate the power of each test to detect `ctr_change` using linearized likes."""
    experiments = ExperimentSet(spark, source)
    unit_counts = materialize(experiments.tally())
    effects = resampling.linearized_mde(unit_counts, ctr_change)
    metrics_df = units.with_ctr_metrics(unit_counts)
    power = resampling.estimate_power_by_test(
        metrics_df, "linearized_likes", effects, tests, replicates, seed, alpha
    )
    method_col = explode(lit(list(tests))).alias("method")
    comparison = (
        experiments.complete(moments.ratio_sums(unit_counts))
        .select("experiment", method_col, *SAMPLE_SIZE_COLUMNS)
        .join(
            effects.withColumnRenamed("effect", "mde_linearized"), "experiment", "left"
        )
        .join(power, ["experiment", "method"], "left")
    )
    return comparison.withColumn("sufficient", col("power") > wanted_power)


def experiment_readout(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    phase: str | None = None,
    alpha: float = ALPHA,
    experiment_list: str | None = None,
) -> DataFrame:
    """Check each experiment for sample ratio mismatch (SRM) and t-test its linearized likes.

    A failed SRM check is reported but does not suppress the test. Writes `experiment_units`
    (per-unit metrics), `unit_profile` (their value counts) and the returned `experiment_readout`.
    `experiment_list` is an optional path that overrides the source's experiment list.
    """
    experiments = ExperimentSet(spark, source, phase, experiment_list)
    store = TableStore(spark, target)
    metrics_df = units.with_ctr_metrics(materialize(experiments.units()))

    def write_readout() -> DataFrame:
        unit_counts = tally(metrics_df, ["experiment", "arm", "linearized_likes"])
        test_results = significance.linearized_t_test(unit_counts, alpha=alpha)
        pooled_ctr = moments.with_pooled_ctr(moments.ratio_sums(metrics_df))
        readout = (
            _check_sample_ratio(experiments, metrics_df, alpha)
            .selectExpr("experiment", *SAMPLE_SIZE_COLUMNS, "passed AS split_ok")
            .join(pooled_ctr.select("experiment", "ctr_diff"), "experiment", "left")
            .join(test_results, "experiment", "left")
        )
        return store.replace("experiment_readout", readout.fillna({"method": "welch"}))

    readout, _, _ = run_concurrently(
        spark,
        write_readout,
        lambda: store.replace("experiment_units", metrics_df),
        lambda: store.replace("unit_profile", count_values(metrics_df)),
    )
    return readout


def variance_check(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE
) -> DataFrame:
    """Compute per-arm means and variances of user metrics and run Levene's test."""
    experiments = ExperimentSet(spark, source, phase)
    metrics = ["views", "likes", "ctr", "smoothed_ctr"]
    long_df = _unpivot_metrics(materialize(experiments.tally()), metrics)
    checks = significance.variance_check(long_df, "value", _PER_METRIC)
    # An arm with no views has no smoothed CTR, but its units still count toward the sample size.
    sample_sizes = {
        name: F.max(name).over(Window.partitionBy("experiment"))
        for name in SAMPLE_SIZE_COLUMNS
    }
    return experiments.complete(checks.withColumns(sample_sizes), metric=metrics)


def ctr_t_test(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on raw and smoothed user CTR, with CI, effect size and achieved power."""
    experiments = ExperimentSet(spark, source, phase)
    metrics = ["ctr", "smoothed_ctr"]
    long_df = _unpivot_metrics(materialize(experiments.tally()), metrics)
    test_results = significance.with_effect_size(
        significance.t_test(long_df, "value", _PER_METRIC), alpha
    )
    output_columns = [
        *_PER_METRIC,
        *T_TEST_COLUMNS,
        "ci_low",
        "ci_high",
        "cohens_d",
        "achieved_power",
    ]
    return experiments.complete(test_results.select(*output_columns), metric=metrics)


def mann_whitney_test(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE
) -> DataFrame:
    """Run the Mann-Whitney U test of whether user CTR tends to be higher in one arm."""
    experiments = ExperimentSet(spark, source, phase)
    user_ctr = experiments.units().select("*", ctr_or_zero())
    return experiments.complete(significance.mann_whitney(user_ctr, "ctr"))


def delta_method_test(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE
) -> DataFrame:
    """Test the pooled CTR difference, using the delta method for user-level randomization."""
    experiments = ExperimentSet(spark, source, phase)
    return experiments.complete(significance.delta_method_test(experiments.units()))


def bucket_ctr(
    spark: SparkSession,
    source: str,
    phase: str | None = AB_PHASE,
    buckets: int = units.NUM_BUCKETS,
) -> DataFrame:
    """Aggregate likes, views and CTR by arm and hash bucket."""
    return units.bucket_ctr(ExperimentSet(spark, source, phase).units(), buckets)


def bucket_tests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    phase: str | None = AB_PHASE,
    buckets: int = units.NUM_BUCKETS,
) -> DataFrame:
    """Hash users into buckets, write `bucket_ctr`, and run Levene, Welch and Mann-Whitney tests."""
    experiments = ExperimentSet(spark, source, phase)
    store = TableStore(spark, target)
    buckets_df = store.replace(
        "bucket_ctr", units.bucket_ctr(experiments.units(), buckets)
    )
    return experiments.complete(significance.bucket_tests(buckets_df))


def cumulative_pvalue(
    spark: SparkSession, source: str, phase: str | None = None
) -> DataFrame:
    """Compute each experiment's p-value by date, using all data up to and including that date."""
    user_days = (
        ExperimentSet(spark, source, phase)
        .events.groupBy(*UNIT_KEYS, "date")
        .agg(*view_and_like_counts())
    )
    return significance.cumulative_pvalue(user_days)


def experiment_by_segment(
    spark: SparkSession, source: str, phase: str | None = None
) -> DataFrame:
    """Run the linearized t-test within each operating system, source, country and city."""
    events = ExperimentSet(spark, source, phase).events
    segment_units = units.segment_units(events, ["os", "source", "country", "city"])
    return significance.segment_tests(segment_units, by=["experiment", *SEGMENT_KEYS])


def post_stratified_mean(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE
) -> DataFrame:
    """Compute each arm's mean CTR, reweighted to the gender distribution of all feed users."""
    events = ExperimentSet(spark, source, phase).events
    return variance_reduction.post_stratified_mean(
        events, logs.read_feed(spark, source)
    )


def cuped_test(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE
) -> DataFrame:
    """Test CUPED-adjusted user CTR, using each user's CTR in the prior week as the covariate."""
    experiments = ExperimentSet(spark, source, phase)
    test_results = variance_reduction.cuped_test(
        materialize(experiments.covariates()), "ctr", "hist_ctr"
    )
    return experiments.complete(test_results, variant=["per_arm", "pooled"])


def bootstrap_mean_diff(
    spark: SparkSession,
    source: str,
    phase: str | None = AB_PHASE,
    replicates: int = 9_999,
    seed: int = 0,
) -> DataFrame:
    """Compute the BCa bootstrap confidence interval for the difference in mean user CTR."""
    experiments = ExperimentSet(spark, source, phase)
    result = resampling.bootstrap_mean_diff(
        materialize(experiments.tally()), "ctr", replicates, seed
    )
    return experiments.complete(result, replicates=[replicates])


def bootstrap_by_statistic(
    spark: SparkSession,
    source: str,
    phase: str | None = AB_PHASE,
    statistics: Sequence[str] = ("q25", "median", "q75", "std"),
    confidence: float = 1 - ALPHA,
    replicates: int = 9_999,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap confidence intervals for differences in the quantiles or spread of user CTR.

    These detect heterogeneous effects, where gains and losses across users cancel out in the mean.
    """
    if unknown := set(statistics) - resampling.STATISTICS.keys():
        raise ValueError(f"there is no statistic {', '.join(sorted(unknown))}")
    experiments = ExperimentSet(spark, source, phase)
    user_ctr = experiments.units().select("*", ctr_or_zero())
    selected_stats = {name: resampling.STATISTICS[name] for name in statistics}
    result = resampling.bootstrap_statistics(
        user_ctr, "ctr", selected_stats, replicates, seed, 1 - confidence
    )
    return experiments.complete(result, statistic=list(selected_stats))


def bootstrap_ratio_diff(
    spark: SparkSession,
    source: str,
    phase: str | None = AB_PHASE,
    replicates: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a confidence interval for the difference in pooled CTR, with fixed arm sizes."""
    experiments = ExperimentSet(spark, source, phase)
    result = resampling.bootstrap_ratio_diff(
        materialize(experiments.tally()), replicates, seed
    )
    return experiments.complete(result, replicates=[replicates])


def poisson_bootstrap(
    spark: SparkSession,
    source: str,
    phase: str | None = AB_PHASE,
    replicates: int = 9_999,
    seed: int = 0,
) -> DataFrame:
    """Run a Poisson bootstrap on the difference in pooled CTR."""
    experiments = ExperimentSet(spark, source, phase)
    result = resampling.poisson_bootstrap(
        materialize(experiments.tally()), replicates, seed
    )
    return experiments.complete(result, replicates=[replicates])


def permutation_test(
    spark: SparkSession,
    source: str,
    phase: str | None = AB_PHASE,
    replicates: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Run a permutation test on the difference in mean user CTR."""
    experiments = ExperimentSet(spark, source, phase)
    result = resampling.permutation_test(
        materialize(experiments.tally()), "ctr", replicates, seed
    )
    return experiments.complete(result, replicates=[replicates])


def aa_false_positive_rate(
    spark: SparkSession,
    source: str,
    phase: str | None = AB_PHASE,
    replicates: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Validate the primary test by computing its p-value ECDF over A/A splits of real users."""
    pvalues = resampling.simulate_aa_pvalues(
        ExperimentSet(spark, source, phase).tally(), replicates, seed
    )
    return resampling.pvalue_ecdf(pvalues)


def experiment_test_comparison(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE, seed: int = 0
) -> DataFrame:
    """Compare the estimates and significance of twelve tests run on the same users.

    No multiple-comparison correction is applied.
    """
    experiments = ExperimentSet(spark, source, phase)
    units_df = materialize(experiments.units())
    metrics_df, buckets_df = run_concurrently(
        spark,
        lambda: units.with_ctr_metrics(materialize(aggregate_units(units_df))),
        lambda: materialize(units.bucket_ctr(units_df)),
    )

    def run_cuped() -> DataFrame:
        covariates = materialize(experiments.covariates())
        adjusted = variance_reduction.cuped_adjust(covariates, "ctr", "hist_ctr")
        return significance.t_test(adjusted.filter("variant = 'per_arm'"), "adjusted")

    def run_bucket_mann_whitney() -> DataFrame:
        mean_diffs = significance.t_test(buckets_df, "ctr").select(
            "experiment", "mean_diff"
        )
        return significance.mann_whitney(buckets_df, "ctr").join(
            mean_diffs, "experiment"
        )

    # Method name -> (estimate column, test function).
    methods = {
        "cuped": ("mean_diff", run_cuped),
        "welch_ctr": ("mean_diff", lambda: significance.t_test(metrics_df, "ctr")),
        "welch_smoothed_ctr": (
            "mean_diff",
            lambda: significance.t_test(metrics_df, "smoothed_ctr"),
        ),
        "linearized": ("mean_diff", lambda: significance.linearized_t_test(metrics_df)),
        "delta": ("ctr_diff", lambda: significance.delta_method_test(metrics_df)),
        "mann_whitney": (
            "rank_biserial",
            lambda: significance.mann_whitney(metrics_df, "ctr"),
        ),
        "bucket_welch": ("mean_diff", lambda: significance.t_test(buckets_df, "ctr")),
        "bucket_mann_whitney": ("mean_diff", run_bucket_mann_whitney),
        "permutation": (
            "mean_diff",
            lambda: resampling.permutation_test(metrics_df, "ctr", seed=seed),
        ),
        "bootstrap_mean": (
            "mean_diff",
            lambda: resampling.bootstrap_mean_diff(metrics_df, "ctr", seed=seed),
        ),
        "bootstrap_ratio": (
            "ctr_diff",
            lambda: resampling.bootstrap_ratio_diff(metrics_df, seed=seed),
        ),
        "poisson": (
            "ctr_diff",
            lambda: resampling.poisson_bootstrap(metrics_df, seed=seed),
        ),
    }

    def run_method(method: str) -> DataFrame:
        estimate_col, test_fn = methods[method]
        result = test_fn()
        significance_cols = (
            ["p_value"] if "p_value" in result.columns else ["ci_low", "ci_high"]
        )
        return materialize(
            result.selectExpr(
                "experiment", f"{estimate_col} AS estimate", *significance_cols
            )
        )

    results = union_with_label(
        "method", dict(zip(methods, map_concurrently(spark, run_method, methods)))
    )
    comparison = results.select(
        *("experiment", "method", "estimate", "p_value", "ci_low", "ci_high"),
        expr(f"coalesce(p_value < {ALPHA}d, ci_low > 0 OR ci_high < 0) AS significant"),
    )
    return experiments.complete(comparison, method=list(methods))


def _check_sample_ratio(
    experiments: ExperimentSet, units_df: DataFrame, alpha: float
) -> DataFrame:
    return diagnostics.split_check(
        experiments.complete(diagnostics.arm_sizes(units_df)), alpha
    )


def _unpivot_metrics(unit_counts: DataFrame, metrics: list[str]) -> DataFrame:
    return to_long(
        units.with_ctr_metrics(unit_counts), ["experiment", "arm", "frequency"], metrics
    )
