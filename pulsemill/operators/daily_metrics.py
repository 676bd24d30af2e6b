"""Daily audience, activity and retention metrics.

A user is active on a day if they generated any event; receiving a message does not count. Outputs
only cover dates present in the input; `report.get_last_two_weeks` fills in missing dates.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    expr,
    lit,
    struct,
    when,
)

from pulsemill.functions.dates import WEEK, Period, utc_date
from pulsemill.functions.labels import or_unknown
from pulsemill.functions.measures import ctr_or_zero, named, view_and_like_counts
from pulsemill.operators.events import union_logs, services_used

SERVICE_MIXES = ("feed_only", "messenger_only", "both_services")

_DAU_AGGREGATES = {
    "total_dau": "count(*)",
    "feed_only_dau": "count_if(NOT in_messenger)",
    "messenger_only_dau": "count_if(NOT in_feed)",
    "both_services_dau": "count_if(in_feed AND in_messenger)",
}


def compact_history(user_days: DataFrame, since: date) -> DataFrame:
    """Compact `active_user_days` before `since` to the rows needed to identify existing users.

    Keeps the first date for each combination of services, so at most three earlier rows per user.
    Rows from `since` onward are unchanged.
    """
    recent_date = when(col("date") >= since, col("date"))
    grouped = user_days.groupBy("user_id", "in_feed", "in_messenger", recent_date)
    return grouped.agg(F.min("date").alias("date")).select(*user_days.columns)


def dau_by_service(user_days: DataFrame) -> DataFrame:
    """Compute DAU from `active_user_days`, in total and by the services used."""
    return user_days.groupBy("date").agg(*named(_DAU_AGGREGATES))


def dau_by_source(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute `dau_by_service` per traffic source, attributing each user-day to its first event."""
    visits = (
        union_logs(feed, messages)
        .groupBy(utc_date(), "user_id", "source")
        .agg(F.min("time").alias("time"), *services_used())
    )
    user_days = visits.groupBy("date", "user_id").agg(
        F.min(struct("time", "source")).getField("source").alias("source"),
        bool_or("in_feed").alias("in_feed"),
        bool_or("in_messenger").alias("in_messenger"),
    )
    return user_days.groupBy("date", or_unknown("source")).agg(*named(_DAU_AGGREGATES))


def source_mix(source_dau: DataFrame) -> DataFrame:
    """Add each source's share of total DAU and its service mix to the `dau_by_source` output."""
    daily_total = F.sum("total_dau").over(Window.partitionBy("date"))
    share_exprs = {f"{name}_share": f"{name}_dau / total_dau" for name in SERVICE_MIXES}
    return source_dau.select(
        "*", (col("total_dau") / daily_total).alias("dau_share"), *named(share_exprs)
    )


def new_users_daily(user_days: DataFrame) -> DataFrame:
    """Count first-time users, overall and per service, on dates with at least one new user overall.

    `user_days` must cover the full history. `both_first_users` counts all users of both services
    on that day, and `both_first_time_users` counts those who used both in a day for the first time.
    """
    usage_predicates = {
        "all_new_users": "true",
        "feed_new_users": "in_feed",
        "messenger_new_users": "in_messenger",
        "both_first_time_users": "in_feed AND in_messenger",
    }
    first_use_flags = {
        name: f"date = min(if({predicate}, date, NULL)) OVER (PARTITION BY user_id)"
        for name, predicate in usage_predicates.items()
    }
    agg_exprs = {
        "all_new_users": "count_if(all_new_users)",
        "feed_new_users": "count_if(feed_new_users)",
        "messenger_new_users": "count_if(messenger_new_users)",
        "both_first_users": "count_if(in_feed AND in_messenger)",
        "both_first_time_users": "count_if(both_first_time_users)",
    }
    daily = (
        user_days.select("*", *named(first_use_flags))
        .groupBy("date")
        .agg(*named(agg_exprs))
    )
    return daily.filter("all_new_users > 0")


def activity_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute views, likes, CTR and messages per date."""
    daily = union_logs(feed, messages).groupBy(utc_date()).agg(*_activity_counts())
    return daily.select("date", "views", "likes", ctr_or_zero(), "messages")


def activity_by_segment(
    feed: DataFrame, messages: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count users, views, likes and messages per date and segment.

    `by` lists string columns; null values are reported as unknown.
    """
    grouped = union_logs(feed, messages).groupBy(*map(or_unknown, by), utc_date())
    return grouped.agg(count_distinct("user_id").alias("users"), *_activity_counts())


def _activity_counts() -> list[Column]:
    return [*view_and_like_counts(), expr("count_if(NOT is_feed) AS messages")]


def feed_per_user(feed_fact: DataFrame) -> DataFrame:
    """Average the per-user feed metrics for each date, weighting all users equally."""
    agg_exprs = {
        f"{name}_per_user": f"avg({name})"
        for name in ("posts", "views", "likes", "ctr")
    }
    return feed_fact.select("*", ctr_or_zero()).groupBy("date").agg(*named(agg_exprs))


def messenger_daily(messages: DataFrame) -> DataFrame:
    """Compute distinct senders and receivers per date, their ratio, and messages per sender."""
    participants = messages.select(
        utc_date(),
        expr("stack(2, user_id, true, receiver_id, false) AS (user_id, is_sender)"),
    )
    user_days = participants.groupBy("date", "user_id").agg(
        *named({"sent": "count_if(is_sender)", "received": "count_if(NOT is_sender)"})
    )
    sender_count = "count_if(sent > 0)"
    receiver_count = "count_if(received > 0)"
    agg_exprs = {
        "sender_dau": sender_count,
        "receiver_dau": receiver_count,
        "sender_to_receiver_ratio": f"{sender_count} / {receiver_count}",
        "messages_per_sender": f"sum(sent) / {sender_count}",
    }
    return user_days.groupBy("date").agg(*named(agg_exprs))


def cohort_retention_counts(
    activity: DataFrame, cohort_period: Period, horizon: int = 7
) -> DataFrame:
    """Count active users per cohort (first active date) and lifetime of 0 to `horizon` days.

    `activity` has `user_id` and `date` for the full history and may contain duplicates. A single
    shuffle aggregates it to each user's first day and an activity bitmap of the relevant days.
    """
    num_words = math.ceil((cohort_period.days + horizon) / 64)
    bitmap_exprs = (
        f"bit_or(if(shiftright(day, 6) = {word}, shiftleft(1L, day), 0))"
        for word in range(num_words)
    )
    user_bitmaps = (
        activity.withColumn("day", datediff("date", lit(cohort_period.first)))
        .groupBy("user_id")
        .agg(
            F.min("day").alias("first_day"),
            array(*map(expr, bitmap_exprs)).alias("active"),
        )
    )
    return (
        user_bitmaps.filter(col("first_day").between(0, cohort_period.days - 1))
        .withColumn("lifetime", expr(f"explode(sequence(0, {horizon:d}))"))
        .withColumn("day", expr("first_day + lifetime"))
        .filter("bit_get(active[shiftright(day, 6)], day % 64) = 1")
        .groupBy(
            date_add(lit(cohort_period.first), "first_day").alias("cohort"), "lifetime"
        )
        .agg(count("*").alias("users"))
    )


def retention_pivot(counts: DataFrame, horizon: int = 7) -> DataFrame:
    """Pivot `cohort_retention_counts` to a row per cohort and a retention column per lifetime."""
    cohort_size, *retained_counts = (
        f"sum(if(lifetime = {day}, users, 0))" for day in range(horizon + 1)
    )
    rate_exprs = {
        f"day_{day}": f"{users} / {cohort_size}"
        for day, users in enumerate(retained_counts, start=1)
    }
    return counts.groupBy("cohort").agg(
        *named({"cohort_users": cohort_size, **rate_exprs})
    )


def retention_summary(pivot: DataFrame, rate_col: str = "day_7") -> DataFrame:
    """Return one row with the mean, best and worst retention. Ties go to the earliest cohort."""
    return pivot.selectExpr(
        f"avg({rate_col}) AS mean_retention",
        f"min_by(cohort, struct(1 - {rate_col}, cohort)) AS best_cohort",
        f"max({rate_col}) AS best_retention",
        f"min_by(cohort, struct({rate_col}, cohort)) AS worst_cohort",
        f"min({rate_col}) AS worst_retention",
        f"100 * (max({rate_col}) - min({rate_col})) AS spread_pp",
    )


def returning_audience(activity: DataFrame, day: date) -> DataFrame:
    """Return one row counting users active on `day`, and those also active in the prior 7 days."""
    users = (
        activity.filter(Period(day - WEEK, day).has_date())
        .groupBy("user_id")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    returning_count = "count_if(first_date < last_date)"
    return users.filter(col("last_date") == day).selectExpr(
        "count(*) AS yesterday_users",
        f"{returning_count} AS returning_users",
        f"try_divide({returning_count}, count(*)) AS returning_share",
    )
