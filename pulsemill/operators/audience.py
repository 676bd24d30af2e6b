"""Audience composition, drop analysis by segment, and weekly retention and churn."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    expr,
    lag,
    lead,
)

from pulsemill.functions.dates import Period, floor_time, utc_date, week_start
from pulsemill.functions.measures import (
    ctr,
    named,
    relative_change,
    sums,
    view_and_like_counts,
)
from pulsemill.operators.events import (
    union_logs,
    earliest_row_per_key,
    service_name,
    services_used,
)
from pulsemill.operators.segments import (
    DIMENSIONS,
    SEGMENT_KEYS,
    explode_segments,
    with_demographics,
)
from pulsemill.sources.schemas import PROFILE_COLUMNS

# SQL predicate that selects the user-weeks in each audience.
AUDIENCES = {
    "feed": "in_feed",
    "messenger": "in_messenger",
    "both": "in_feed AND in_messenger",
    "feed_only": "NOT in_messenger",
    "messenger_only": "NOT in_feed",
}


def daily_users_per_service(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count distinct active users per date and service. Users of both services count in each."""
    grouped = union_logs(feed, messages).groupBy(utc_date(), "is_feed")
    user_counts = grouped.agg(count_distinct("user_id").alias("users"))
    return user_counts.select("date", service_name(), "users")


def user_activity_hourly(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return services used, profile attributes and activity metrics per `hour_start` and user."""
    return _aggregate_user_activity(
        feed, messages, "hour_start", floor_time(timedelta(hours=1))
    )


def user_activity_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the same metrics as `user_activity_hourly`, per `date` and user."""
    return _aggregate_user_activity(feed, messages, "date", utc_date())


def _aggregate_user_activity(
    feed: DataFrame, messages: DataFrame, period_col: str, period_start: Column
) -> DataFrame:
    events = union_logs(feed, messages).withColumns(
        {period_col: period_start, "is_message": ~col("is_feed")}
    )
    keys = [period_col, "user_id"]
    # Attributes are wide and counts need a row per post or receiver, so aggregate them separately.
    # Both sides end up partitioned by the join keys, so the join needs no extra shuffle.
    attributes = with_demographics(
        earliest_row_per_key(events, keys, PROFILE_COLUMNS, prefer=["is_message"])
    )
    interactions = events.groupBy(
        *keys, "is_feed", coalesce("post_id", "receiver_id")
    ).agg(count("*").alias("actions"), *view_and_like_counts())
    counts = interactions.groupBy(*keys).agg(
        expr("count_if(is_feed) AS posts"),
        *sums("views", "likes"),
        expr("sum(if(is_feed, 0, actions)) AS messages"),
        expr("count_if(NOT is_feed) AS receivers"),
    )
    segment_expr = "CASE WHEN messages = 0 THEN 'feed' WHEN posts = 0 THEN 'messenger' ELSE 'both' END"
    return counts.join(attributes, keys).select(
        *keys,
        expr(segment_expr).alias("segment"),
        *DIMENSIONS,
        "posts",
        "views",
        "likes",
        ctr(),
        "messages",
        "receivers",
    )


def audience_drop_by_segment(
    user_days: DataFrame, day: date, margin: int = 3
) -> DataFrame:
    """Compare each segment's user count on `day` with its mean over `margin` days on either side.

    `user_days` is the output of `user_activity_daily`. Segments that lost their audience have a
    `relative_change` near -1.
    """
    if margin < 1:
        raise ValueError(
            "the day of a drop needs at least one day on either side to compare with"
        )
    service_days = user_days.filter(Period.around(day, margin).has_date()).selectExpr(
        f"date = DATE '{day}' AS on_drop_day",
        *DIMENSIONS,
        "explode(if(segment = 'both', array('feed', 'messenger'), array(segment))) AS service",
    )
    agg_exprs = {
        "drop_day_users": "count_if(on_drop_day)",
        "usual_users": f"count_if(NOT on_drop_day) / {2 * margin}",
    }
    segments = (
        explode_segments(service_days)
        .groupBy("service", *SEGMENT_KEYS)
        .agg(*named(agg_exprs))
    )
    return segments.withColumn(
        "relative_change", relative_change("drop_day_users", "usual_users")
    )


def weekly_flow(events: DataFrame) -> DataFrame:
    """Count new, retained and churned users per week, relative to the previous week.

    Reactivated users count as new. `gone_users` is negative, for use in a stacked chart.
    """
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    user_weeks = events.select("user_id", week_start(utc_date())).distinct()
    retention_flags = user_weeks.select(
        "week_start",
        lag("week_start")
        .over(user_window)
        .eqNullSafe(date_sub("week_start", 7))
        .alias("stayed"),
        lead("week_start")
        .over(user_window)
        .eqNullSafe(date_add("week_start", 7))
        .alias("stays"),
    )
    transitions = retention_flags.selectExpr("""stack(2,
            week_start, if(stayed, 'retained', 'new'),
            date_add(week_start, 7), if(stays, NULL, 'gone')
        ) AS (week_start, move)""")
    agg_exprs = {
        "new_users": "count_if(move = 'new')",
        "retained_users": "count_if(move = 'retained')",
        "gone_users": "-count_if(move = 'gone')",
    }
    return (
        transitions.groupBy("week_start")
        .agg(*named(agg_exprs))
        .filter("new_users + retained_users > 0")
    )


def audience_weeks(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per user, week and matching audience in `AUDIENCES`."""
    grouped = union_logs(feed, messages).groupBy("user_id", week_start(utc_date()))
    stack_args = ", ".join(
        f"'{name}', {predicate}" for name, predicate in AUDIENCES.items()
    )
    candidates = grouped.agg(*services_used()).selectExpr(
        "user_id",
        "week_start",
        f"stack({len(AUDIENCES)}, {stack_args}) AS (audience, belongs)",
    )
    return candidates.filter("belongs").drop("belongs")


def weekly_lifecycle(user_weeks: DataFrame) -> DataFrame:
    """Count new, returning and dormant users per audience and week from `audience_weeks`.

    Unlike in `weekly_flow`, a user is new only once, and `gone_users` (negative) counts all
    previous members of the audience who are absent from it that week.
    """
    first_week = F.min("week_start").over(Window.partitionBy("audience", "user_id"))
    weekly_counts = (
        user_weeks.withColumn("is_new", col("week_start") == first_week)
        .groupBy("audience", "week_start")
        .agg(
            *named(
                {
                    "new_users": "count_if(is_new)",
                    "retained_users": "count_if(NOT is_new)",
                }
            )
        )
    )
    cumulative_users = F.sum("new_users").over(
        Window.partitionBy("audience").orderBy("week_start")
    )
    return weekly_counts.withColumn(
        "gone_users", expr("new_users + retained_users") - cumulative_users
    )
