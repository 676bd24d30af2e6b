"""Acquisition cohort analysis, comparing a campaign's cohort with previous cohorts.

Events are pre-aggregated to user-days, or salted, before shuffling by user, so a very active user
does not become a hot key. Medians are computed across cohorts, with one cohort per week.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    weekday,
    when,
)

from pulsemill.functions.dates import Period, utc_date
from pulsemill.functions.measures import ctr, named, sums, view_and_like_counts
from pulsemill.operators.combine import columns_except, salted_join, with_group_stats
from pulsemill.operators.events import union_logs, earliest_row_per_key, service_name
from pulsemill.operators.segments import (
    SEGMENT_KEYS,
    explode_segments,
    get_top_segments,
    with_demographics,
)
from pulsemill.runtime import materialize

GEO_DIMENSIONS = ("country", "city")
MATRIX_MEASURES = (
    "users",
    "ctr",
    "views_per_user",
    "likes_per_user",
    "views_per_cohort_user",
    "likes_per_cohort_user",
    "retention",
)


@dataclass(frozen=True)
class Campaign:
    """A one-day paid acquisition campaign on a single traffic source.

    A user's cohort is the date of their first feed event from that source. The campaign's cohort
    (the target) is compared with previous cohorts that started on the same weekday.
    """

    source: str
    day: date

    def is_source(self) -> Column:
        """Return whether a row comes from the campaign's traffic source."""
        return col("source") == self.source

    def compares(self, cohort: Column) -> Column:
        """Return whether `cohort` is the target or a previous cohort on the same weekday."""
        return (cohort <= self.day) & (weekday(cohort) == self.day.weekday())

    def cohort_type(self) -> Column:
        """Label the `cohort` column as 'target' or 'previous'."""
        return expr(
            f"if(cohort = DATE '{self.day}', 'target', 'previous') AS cohort_type"
        )


def new_users_by_source(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the date and traffic source of each user's first event in each service."""
    first_events = earliest_row_per_key(
        union_logs(feed, messages), ["is_feed", "user_id"], ["source"]
    )
    return first_events.select(
        service_name(), "user_id", utc_date().alias("first_date"), "source"
    )


def campaign_profile(feed: DataFrame, campaign: Campaign) -> DataFrame:
    """Break down the source's campaign-day visitors, both new and returning, by segment."""
    visitors = (
        feed.filter(campaign.is_source() & Period.of_day(campaign.day).has_time())
        .groupBy("user_id", "gender", "age", "os", "country", "city")
        .agg(*view_and_like_counts())
    )
    segments = materialize(
        explode_segments(
            with_demographics(visitors),
            ["gender", "age_group", "os", "country", "city"],
        )
        .groupBy(*SEGMENT_KEYS)
        .agg(count_distinct("user_id").alias("users"), *sums("views", "likes"))
    )
    totals = segments.groupBy("dimension").agg(F.sum("users").alias("total"))
    return with_group_stats(segments, totals, ["dimension"]).select(
        *SEGMENT_KEYS,
        "users",
        expr("users / total AS user_share"),
        "views",
        "likes",
        ctr(),
    )


def cohort_members(feed: DataFrame, campaign: Campaign) -> DataFrame:
    """Return the `cohort` of each user in the target cohort or a previous comparison cohort."""
    first_seen = (
        _filter_acquisition_events(feed, campaign)
        .groupBy("user_id")
        .agg(F.min("time").alias("time"))
    )
    return _filter_compared_cohorts(first_seen, campaign)


def first_day_user_metrics(feed: DataFrame, campaign: Campaign) -> DataFrame:
    """Return each cohort member's first-day metrics, using only events from the campaign source."""
    user_days = (
        _cohort_day_interactions(feed, campaign)
        .groupBy("user_id", "cohort")
        .agg(count("*").alias("posts"), *sums("views", "likes"))
    )
    first_days = user_days.join(
        cohort_members(feed, campaign), ["user_id", "cohort"], "left_semi"
    )
    return first_days.select("*", ctr())


def first_day_comparison(feed: DataFrame, campaign: Campaign) -> DataFrame:
    """Compare the target cohort's first-day metrics with the median of the previous cohorts."""
    interactions = _cohort_day_interactions(feed, campaign)
    members = cohort_members(feed, campaign)
    first_days = salted_join(
        interactions, members, ["user_id", "cohort"], "post_id", "left_semi"
    )
    totals = first_days.groupBy("cohort").agg(
        count_distinct("user_id").alias("users"),
        count_distinct("post_id").alias("posts"),
        *sums("views", "likes"),
    )
    per_user_exprs = {
        f"{name}_per_user": f"{name} / users" for name in ("posts", "views", "likes")
    }
    cohorts = totals.select("*", ctr(), *named(per_user_exprs))
    return _median_across_cohorts(
        cohorts, campaign, [], columns_except(cohorts, "cohort"), prefix=""
    )


def cohort_matrix(feed: DataFrame, campaign: Campaign, horizon: int) -> DataFrame:
    """Compute retention and engagement per compared cohort for lifetimes of 0 to `horizon` days."""
    cohort_counts = (
        _member_daily_activity(feed, campaign, horizon)
        .groupBy("cohort", "lifetime")
        .agg(count("*").alias("users"), *sums("views", "likes"))
    )
    return _with_cohort_size(cohort_counts).selectExpr(
        "cohort",
        "lifetime",
        "users",
        "users / cohort_size AS retention",
        "try_divide(likes, views) AS ctr",
        "views / users AS views_per_user",
        "likes / users AS likes_per_user",
        "views / cohort_size AS views_per_cohort_user",
        "likes / cohort_size AS likes_per_cohort_user",
    )


def cohort_comparison(matrix: DataFrame, campaign: Campaign) -> DataFrame:
    """Compute `cohort_matrix` medians per lifetime, across the cohorts active at that lifetime."""
    return _median_across_cohorts(matrix, campaign, ["lifetime"], MATRIX_MEASURES)


def rolling_retention(
    feed: DataFrame, campaign: Campaign, horizon: int = 14
) -> DataFrame:
    """Compute the median share of a cohort active on or after each lifetime, up to `horizon`."""
    max_lifetimes = (
        _member_daily_activity(feed, campaign, horizon)
        .groupBy("user_id", "cohort")
        .agg(F.max("lifetime").alias("reach"))
    )
    retention_rates = (
        max_lifetimes.selectExpr(
            "cohort", "reach", f"explode(sequence(0, {horizon:d})) AS lifetime"
        )
        .groupBy("cohort", "lifetime")
        .agg(expr("count_if(reach >= lifetime) / count(*) AS rolling_retention"))
    )
    return _median_across_cohorts(
        retention_rates, campaign, ["lifetime"], ["rolling_retention"]
    )


def retention_by_segment(
    feed: DataFrame,
    campaign: Campaign,
    horizon: int,
    dimensions: Sequence[str] = ("gender", "os"),
) -> DataFrame:
    """Compute median retention per segment, assigning each event by its own attribute values."""
    member_days = _member_daily_activity(
        with_demographics(feed), campaign, horizon, dimensions
    )
    return _segment_retention(explode_segments(member_days, dimensions), campaign)


def top_segments(df: DataFrame, dimensions: Sequence[str], k: int = 3) -> DataFrame:
    """Return the top `k` non-null values of each dimension by distinct users (`segment_users`)."""
    user_segments = explode_segments(
        df.select("user_id", *dimensions), dimensions, keep_null=True
    )
    segment_sizes = (
        user_segments.filter("segment IS NOT NULL")
        .groupBy(*SEGMENT_KEYS)
        .agg(count_distinct("user_id").alias("segment_users"))
    )
    return get_top_segments(segment_sizes, "segment_users", k)


def retention_top_segments(
    feed: DataFrame,
    campaign: Campaign,
    horizon: int,
    dimensions: Sequence[str] = GEO_DIMENSIONS,
    k: int = 3,
) -> DataFrame:
    """Compute `retention_by_segment` for the `top_segments`, over users acquired in one of them."""
    user_days = materialize(
        with_demographics(feed)
        .groupBy("user_id", utc_date(), *dimensions)
        .agg(F.min(when(campaign.is_source(), col("time"))).alias("time"))
    )
    # Safe to broadcast: at most k rows per dimension.
    top_k = broadcast(materialize(top_segments(user_days, dimensions, k)))
    visits = explode_segments(user_days, dimensions, keep_null=True)

    first_visits = earliest_row_per_key(
        visits.filter("time IS NOT NULL"), ["user_id", "dimension"], ["segment"]
    )
    members = _filter_compared_cohorts(first_visits, campaign).join(
        top_k, list(SEGMENT_KEYS), "left_semi"
    )
    member_visits = visits.join(top_k, list(SEGMENT_KEYS)).join(
        members.drop("segment"), ["user_id", "dimension"]
    )
    return _segment_retention(
        _with_lifetime(member_visits, horizon), campaign, carried=["segment_users"]
    )


def _filter_acquisition_events(feed: DataFrame, campaign: Campaign) -> DataFrame:
    return feed.filter(campaign.is_source() & Period(last=campaign.day).has_time())


def _filter_compared_cohorts(first_seen: DataFrame, campaign: Campaign) -> DataFrame:
    members = first_seen.withColumn("cohort", utc_date()).drop("time")
    return members.filter(campaign.compares(col("cohort")))


def _cohort_day_interactions(feed: DataFrame, campaign: Campaign) -> DataFrame:
    """Count views and likes per user and post on the start date of each compared cohort."""
    return (
        _filter_acquisition_events(feed, campaign)
        .filter(campaign.compares(utc_date()))
        .groupBy("user_id", utc_date().alias("cohort"), "post_id")
        .agg(*view_and_like_counts())
    )


def _member_daily_activity(
    feed: DataFrame, campaign: Campaign, horizon: int, attributes: Sequence[str] = ()
) -> DataFrame:
    """Count views and likes per member, lifetime and `attributes` in a single scan of the feed."""
    user_days = feed.groupBy("user_id", utc_date(), *attributes).agg(
        bool_or(campaign.is_source()).alias("from_source"), *view_and_like_counts()
    )
    cohort = expr("min(if(from_source, date, NULL))").over(
        Window.partitionBy("user_id")
    )
    members = user_days.withColumn("cohort", cohort).filter(
        campaign.compares(col("cohort"))
    )
    return _with_lifetime(members, horizon)


def _with_lifetime(member_days: DataFrame, horizon: int) -> DataFrame:
    lifetime_df = member_days.withColumn("lifetime", datediff("date", "cohort"))
    return lifetime_df.filter(col("lifetime").between(0, horizon))


def _with_cohort_size(cohort_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    first_day_users = expr("max(if(lifetime = 0, users, NULL))")
    return cohort_counts.withColumn(
        "cohort_size", first_day_users.over(Window.partitionBy(*by, "cohort"))
    )


def _segment_retention(
    member_days: DataFrame, campaign: Campaign, carried: Sequence[str] = ()
) -> DataFrame:
    cohort_counts = member_days.groupBy(
        *SEGMENT_KEYS, *carried, "cohort", "lifetime"
    ).agg(count_distinct("user_id").alias("users"))
    retention_rates = _with_cohort_size(cohort_counts, SEGMENT_KEYS).selectExpr(
        "*", "users / cohort_size AS retention"
    )
    keys = [*SEGMENT_KEYS, "lifetime", *carried]
    medians = _median_across_cohorts(
        retention_rates.filter("retention IS NOT NULL"), campaign, keys, ["retention"]
    )
    return medians.select(*SEGMENT_KEYS, *columns_except(medians, *SEGMENT_KEYS))


def _median_across_cohorts(
    cohorts: DataFrame,
    campaign: Campaign,
    by: Sequence[str],
    measures: Sequence[str],
    prefix: str = "median_",
) -> DataFrame:
    return cohorts.groupBy(campaign.cohort_type(), *by).agg(
        count("*").alias("cohorts_count"),
        *named({f"{prefix}{name}": f"median({name})" for name in measures}),
    )
