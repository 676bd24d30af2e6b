"""Jobs that assign and profile A/B test participants and validate the randomization.

Experiment jobs process all listed experiments in one run, or only those in the given `phase`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pulsemill.functions.measures import VIEWS_AND_LIKES, ctr_or_zero
from pulsemill.operators.experiments import diagnostics, units
from pulsemill.operators.experiments.units import UNIT_KEYS
from pulsemill.operators.segments import DIMENSIONS
from pulsemill.plans.trials import AB_PHASE, ExperimentSet
from pulsemill.runtime import materialize
from pulsemill.sources import logs
from pulsemill.sources.store import TableStore


def assign_groups(
    spark: SparkSession,
    source: str,
    salt: str = "exp_mess_1",
    groups: int = 4,
    bucket_salt: str = units.BUCKET_SALT,
    buckets: int = units.NUM_BUCKETS,
) -> DataFrame:
    """Assign each feed user to a group and a bucket using salted hashes of the user ID."""
    users = logs.read_feed(spark, source).select("user_id").distinct()
    assignments = units.assign_groups(users, salt, groups)
    return units.assign_groups(assignments, bucket_salt, buckets, name="bucket")


def experiment_units(
    spark: SparkSession, source: str, phase: str | None = None
) -> DataFrame:
    """Return each participant's views and likes, with raw, smoothed and linearized CTR."""
    return units.with_ctr_metrics(
        materialize(ExperimentSet(spark, source, phase).units())
    )


def experiment_profiles(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE
) -> DataFrame:
    """Return each participant's latest attributes, activity, and whether they are new to the feed."""
    experiments = ExperimentSet(spark, source, phase)
    return units.experiment_profiles(experiments.events, experiments.whole_feed())


def experiment_user_days(
    spark: SparkSession, source: str, phase: str | None = None
) -> DataFrame:
    """Return each participant's activity and latest attributes per experiment day."""
    return units.experiment_user_days(ExperimentSet(spark, source, phase).events)


def arm_daily_metrics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    phase: str | None = None,
) -> DataFrame:
    """Write the `experiment_user_days` table and return daily users and engagement per arm."""
    user_days = experiment_user_days(spark, source, phase)
    stored_user_days = TableStore(spark, target).replace(
        "experiment_user_days", user_days
    )
    return units.arm_daily_metrics(stored_user_days)


def split_check(
    spark: SparkSession,
    source: str,
    phase: str | None = None,
    alpha: float = units.ALPHA,
) -> DataFrame:
    """Check the randomization for users in both arms and for sample ratio mismatch (SRM)."""
    experiments = ExperimentSet(spark, source, phase)
    return diagnostics.split_check(
        experiments.complete(diagnostics.arm_sizes(experiments.events)), alpha
    )


def covariate_balance(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE
) -> DataFrame:
    """Compare the arms by new-user status, demographics, OS, traffic source and location."""
    experiments = ExperimentSet(spark, source, phase)
    attributes = units.get_unit_attributes(experiments.events, experiments.whole_feed())
    return diagnostics.covariate_balance(attributes, ["user_status", *DIMENSIONS])


def metric_histogram(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE, bins: int = 50
) -> DataFrame:
    """Compute histograms of user metrics per arm, for the whole experiment and for each day."""
    faceted_events = ExperimentSet(spark, source, phase).events.withColumn(
        "facet", expr("stack(2, date, NULL)")
    )
    activity = units.aggregate_unit_activity(
        faceted_events, [*UNIT_KEYS, "facet"]
    ).withColumn("facet", expr("coalesce(string(facet), 'all')"))
    metrics = ["posts", "views", "likes", "ctr"]
    return diagnostics.metric_histogram(
        activity, metrics, bins, by=["experiment", "facet"]
    )


def ctr_histogram_by_segment(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE, bins: int = 50
) -> DataFrame:
    """Compute user CTR histograms per arm, by each attribute and by views/likes tertile pair.

    Use this to find the segments that cause a bimodal CTR distribution in an arm.
    """
    experiments = ExperimentSet(spark, source, phase)
    profiles = materialize(
        units.get_unit_attributes(
            experiments.events, experiments.whole_feed(), **VIEWS_AND_LIKES
        )
    )
    tertiles = diagnostics.quantile_segments(profiles)
    units_with_ctr = tertiles.select(
        "*", ctr_or_zero(), col("combined_segment").alias("views_likes")
    )
    dimensions = ["user_status", *DIMENSIONS, "views_likes"]
    return diagnostics.segment_histogram(units_with_ctr, "ctr", dimensions, bins)


def quantile_segments(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE
) -> DataFrame:
    """Assign participants to low, medium and high tertiles of views and likes within their arm."""
    return diagnostics.quantile_segments(
        materialize(ExperimentSet(spark, source, phase).units())
    )


def approx_arm_quantiles(
    spark: SparkSession, source: str, phase: str | None = None
) -> DataFrame:
    """Compute approximate quartiles of views, likes and CTR per arm."""
    units_with_ctr = (
        ExperimentSet(spark, source, phase).units().select("*", ctr_or_zero())
    )
    return diagnostics.approx_arm_quantiles(units_with_ctr, ["views", "likes", "ctr"])


def pre_period_covariate(
    spark: SparkSession, source: str, phase: str | None = AB_PHASE
) -> DataFrame:
    """Return each participant's CTR in the pre-experiment week, imputed from similar users if missing."""
    return ExperimentSet(spark, source, phase).covariates().drop("ctr")
