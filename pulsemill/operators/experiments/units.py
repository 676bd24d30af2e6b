"""Build experiment units and their metrics from the feed log."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, try_divide, when

from pulsemill.functions.dates import utc_date
from pulsemill.functions.hashing import hash_bucket
from pulsemill.functions.measures import (
    ctr,
    ctr_or_zero,
    named,
    sums,
    view_and_like_counts,
)
from pulsemill.operators.combine import columns_except, with_group_stats
from pulsemill.operators.events import latest_row_per_key
from pulsemill.operators.ranking import get_frequency_expr
from pulsemill.operators.segments import (
    DIMENSIONS,
    SEGMENT_KEYS,
    explode_segments,
    with_demographics,
)
from pulsemill.sources.schemas import PROFILE_COLUMNS

ALPHA = 0.05
ARMS = ("control", "test")
EXPERIMENT_KEYS = ("experiment",)
UNIT_KEYS = ("experiment", "arm", "user_id")

# Default bucket count and salt for hashing users into buckets.
NUM_BUCKETS = 50
BUCKET_SALT = "exp_1"


def per_arm(sql_templates: Mapping[str, str]) -> list[Column]:
    """Expand each SQL template into one column per arm, aliased `<arm>_<name>`.

    In a template, `{arm}` is the arm name and `{in_arm}` filters an aggregate to that arm's rows.
    """
    return named(
        {
            f"{arm}_{name}": template.format(
                arm=arm, in_arm=f"FILTER (WHERE arm = '{arm}')"
            )
            for name, template in sql_templates.items()
            for arm in ARMS
        }
    )


def assign_groups(
    users: DataFrame, salt: str, num_groups: int, name: str = "assigned_group"
) -> DataFrame:
    """Assign groups deterministically by hashing `user_id` and `salt`; a new salt re-randomizes."""
    return users.withColumn(name, hash_bucket("user_id", salt, num_groups))


def explode_arm_days(experiments: DataFrame) -> DataFrame:
    """Return one row per experiment, `arm` and `date`, with the arm's `exp_group`."""
    arms = experiments.filter("start_date <= end_date").selectExpr(
        "experiment",
        "start_date",
        "end_date",
        "stack(2, 'control', control_group, 'test', test_group) AS (arm, exp_group)",
    )
    return arms.selectExpr("*", "explode(sequence(start_date, end_date)) AS date")


def join_arm_events(feed: DataFrame, arm_days: DataFrame) -> DataFrame:
    """Join feed rows to `explode_arm_days` output, matching only experiments active on that date."""
    return feed.select("*", utc_date()).join(arm_days, ["exp_group", "date"])


def experiment_units(events: DataFrame) -> DataFrame:
    """Count views and likes per experiment, arm and user from `join_arm_events` output."""
    return events.groupBy(*UNIT_KEYS).agg(*view_and_like_counts())


def segment_units(events: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute `experiment_units` per segment, segmenting each event by its own attribute values."""
    profile_counts = (
        with_demographics(events)
        .groupBy(*UNIT_KEYS, *dimensions)
        .agg(*view_and_like_counts())
    )
    return (
        explode_segments(profile_counts, dimensions)
        .groupBy(*UNIT_KEYS, *SEGMENT_KEYS)
        .agg(*sums("views", "likes"))
    )


def baseline_ctr(feed: DataFrame) -> DataFrame:
    """Compute each user's views, likes and CTR, regardless of experiment assignment."""
    return (
        feed.groupBy("user_id").agg(*view_and_like_counts()).select("*", ctr_or_zero())
    )


def with_ctr_metrics(
    units: DataFrame, by: Sequence[str] = EXPERIMENT_KEYS, prior_views: float = 5.0
) -> DataFrame:
    """Add three user-level click-through rate metrics.

    `ctr` is the user's raw rate. `smoothed_ctr` shrinks it towards the pooled rate of the user's
    arm, using `prior_views` as a pseudo-count. `linearized_likes` is actual likes minus those
    expected at the control arm's pooled rate; its mean tracks the pooled rate and can be t-tested.
    """
    frequency = get_frequency_expr(units)
    pooled_rate = f"try_divide(sum(likes * {frequency}) {{in_arm}}, sum(views * {frequency}) {{in_arm}})"
    rates = units.groupBy(*by).agg(*per_arm({"rate": pooled_rate}))
    arm_rate = expr("if(arm = 'control', control_rate, test_rate)")
    smoothed_ctr = try_divide(
        col("likes") + arm_rate * prior_views, col("views") + prior_views
    )
    return with_group_stats(units, rates, by).select(
        *columns_except(units, "ctr"),
        ctr_or_zero(),
        smoothed_ctr.alias("smoothed_ctr"),
        expr("likes - views * control_rate AS linearized_likes"),
    )


def get_unit_attributes(
    events: DataFrame, feed: DataFrame, **agg_exprs: str
) -> DataFrame:
    """Return each unit's latest attributes and `user_status`.

    The status is 'existing' for users first seen before the experiment started, otherwise 'new',
    so `feed` must cover the full history. `agg_exprs` are passed to `latest_row_per_key`.
    """
    first_seen = feed.groupBy("user_id").agg(F.min("time").alias("first_time"))
    latest = with_demographics(
        latest_row_per_key(
            events, [*UNIT_KEYS, "start_date"], PROFILE_COLUMNS, **agg_exprs
        )
    )
    status = when(utc_date("first_time") < col("start_date"), "existing").otherwise(
        "new"
    )
    return latest.join(first_seen, "user_id", "left").select(
        *UNIT_KEYS, *DIMENSIONS, status.alias("user_status"), *agg_exprs
    )


def experiment_profiles(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Join each unit's activity metrics to its attributes from `get_unit_attributes`."""
    activity = events.groupBy(*UNIT_KEYS).agg(
        count_distinct("post_id").alias("posts"),
        *view_and_like_counts(),
        count_distinct("date").alias("active_days"),
    )
    return activity.join(get_unit_attributes(events, feed), list(UNIT_KEYS)).select(
        *UNIT_KEYS,
        *DIMENSIONS,
        "posts",
        "views",
        "likes",
        ctr_or_zero(),
        "active_days",
        "user_status",
    )


def experiment_user_days(events: DataFrame) -> DataFrame:
    """Return activity metrics and the latest attributes per unit and date."""
    keys = [*UNIT_KEYS, "date"]
    attributes = with_demographics(
        latest_row_per_key(events, keys, PROFILE_COLUMNS)
    ).drop("time")
    return aggregate_unit_activity(events, keys).join(attributes, keys)


def aggregate_unit_activity(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the distinct post count, views, likes and CTR per key."""
    counts = events.groupBy(*keys).agg(
        count_distinct("post_id").alias("posts"), *view_and_like_counts()
    )
    return counts.select("*", ctr_or_zero())


def arm_daily_metrics(user_days: DataFrame) -> DataFrame:
    """Compute daily user counts and engagement metrics for each arm."""
    daily_totals = user_days.groupBy("experiment", "arm", "date").agg(
        count("*").alias("users"), *sums("views", "likes")
    )
    per_user_exprs = {
        "views_per_user": "views / users",
        "likes_per_user": "likes / users",
    }
    return daily_totals.select("*", ctr(), *named(per_user_exprs))


def bucket_ctr(
    units: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    salt: str = BUCKET_SALT,
    by: Sequence[str] = EXPERIMENT_KEYS,
) -> DataFrame:
    """Hash each arm's users into buckets and compute bucket CTRs, which are approximately normal."""
    bucketed = assign_groups(units, salt, num_buckets, name="bucket")
    return (
        bucketed.groupBy(*by, "arm", "bucket")
        .agg(*sums("likes", "views"))
        .select("*", ctr())
    )
