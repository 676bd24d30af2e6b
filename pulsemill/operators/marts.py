"""Daily activity marts: fact tables rolled up by date and user attributes.

A mart is grouped by date and by every column of `users` except `user_id`; users missing from that
table get null attributes. Every measure is additive or is stored with its sum and count, so a mart
can be rolled up to any coarser grain. Each row also has a matching row seven days later holding
its new-user count, which preserves the retention denominator even when no users returned.

If `users` provides each user's `first_date`, the facts only need to cover the requested dates and
the dates one week earlier.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    inline,
    struct,
    when,
)

from pulsemill.functions.dates import utc_date
from pulsemill.functions.measures import IS_LIKE, IS_VIEW, named, ratio_or_zero, sums
from pulsemill.operators.combine import columns_except
from pulsemill.operators.events import union_logs, services_used
from pulsemill.runtime import materialize, estimate_task_count
from pulsemill.sources.schemas import PROFILE_COLUMNS

# Numerators and denominators of the two averages. Used for further roll-ups, not for reporting.
ROLL_UP_COLUMNS = (
    "like_delay_sum",
    "like_delay_users",
    "message_gap_sum",
    "message_gap_users",
)

_IS_NEW = "int(lifetime = 0)"
_IS_DAY_7 = "int(lifetime = 7)"
_LAGGED_NEW_USERS = (
    None  # Sentinel: computed from the date-shifted rows in `_aggregate_measures`.
)

# User-day columns that the marts read from each fact table.
_FEED_COLUMNS = ("views", "likes", "posts", "avg_view_to_like_seconds")
_MESSENGER_COLUMNS = (
    "messages_sent",
    "messages_received",
    "avg_time_between_messages_sent",
)

# Control totals used to audit the marts, and the expression summed for each total in each mart.
_TOTAL_COLUMNS = (
    "users",
    "new_users",
    "day_7_users",
    "new_users_7_days_ago",
    "event_count",
)
_TOTAL_EXPRS_BY_MART = {
    "mart_app_daily": (
        "total_users",
        "new_users_lifetime_0",
        "users_lifetime_7d",
        "new_users_7_days_ago",
        "views + likes + messages_sent",
    ),
    "mart_feed_daily": (
        "feed_users",
        "feed_new_users_lifetime_0",
        "feed_users_lifetime_7d",
        "feed_new_users_7_days_ago",
        "views + likes",
    ),
    "mart_messenger_daily": (
        "total_senders",
        "new_users_lifetime_0",
        "users_lifetime_7d",
        "new_messenger_users_7_days_ago",
        "messages_sent",
    ),
}


def mart_app_daily(
    feed_fact: DataFrame, messenger_fact: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Build the app mart: active users by service, new and returning users, and activity.

    A user who only receives a message still counts as a messenger user.
    """
    feed_rows = feed_fact.selectExpr(
        "date", "user_id", "true AS is_feed", "views", "likes", "0 AS messages_sent"
    )
    messenger_rows = messenger_fact.selectExpr(
        "date",
        "user_id",
        "false AS is_feed",
        "0 AS views",
        "0 AS likes",
        "messages_sent",
    )
    user_days = (
        feed_rows.unionByName(messenger_rows)
        .groupBy("date", "user_id")
        .agg(*services_used(), *sums("views", "likes", "messages_sent"))
    )
    return _build_app_mart(*_join_users(user_days, users))


def _build_app_mart(user_days: DataFrame, attributes: Sequence[str]) -> DataFrame:
    measures = {
        "total_users": "1",
        "feed_only_users": "int(NOT in_messenger)",
        "messenger_only_users": "int(NOT in_feed)",
        "both_services_users": "int(in_feed AND in_messenger)",
        "messenger_users": "int(in_messenger)",
        "new_users_lifetime_0": _IS_NEW,
        "users_lifetime_7d": _IS_DAY_7,
        "new_users_7_days_ago": _LAGGED_NEW_USERS,
        "views": "views",
        "likes": "likes",
        "messages_sent": "messages_sent",
    }
    return _aggregate_measures(user_days, attributes, measures)


def mart_app_daily_from_logs(
    feed: DataFrame, messages: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Build `mart_app_daily` from raw logs, skipping the facts' per-post and per-peer work."""
    feed_rows = feed.select(
        utc_date(),
        "user_id",
        *named({"views": f"if({IS_VIEW}, 1, 0)", "likes": f"if({IS_LIKE}, 1, 0)"}),
    )
    participants = messages.select(
        utc_date(),
        F.expr("stack(2, user_id, 1, receiver_id, 0) AS (user_id, messages_sent)"),
    )
    return mart_app_daily(feed_rows, participants, users)


def mart_feed_daily(feed_fact: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Build the feed mart: active, new and returning users, activity, and mean per-user like delay."""
    return _build_feed_mart(
        *_join_users(feed_fact.select("date", "user_id", *_FEED_COLUMNS), users)
    )


def _build_feed_mart(user_days: DataFrame, attributes: Sequence[str]) -> DataFrame:
    measures = {
        "views": "views",
        "likes": "likes",
        "posts": "posts",
        "feed_users": "1",
        "feed_new_users_lifetime_0": _IS_NEW,
        "feed_users_lifetime_7d": _IS_DAY_7,
        "feed_new_users_7_days_ago": _LAGGED_NEW_USERS,
    }
    delay_measures = {
        "like_delay_sum": "avg_view_to_like_seconds",
        "like_delay_users": "int(avg_view_to_like_seconds IS NOT NULL)",
    }
    mart = _aggregate_measures(user_days, attributes, measures | delay_measures)
    return mart.withColumn("avg_view_to_like_seconds", ratio_or_zero(*delay_measures))


def mart_messenger_daily(
    messenger_fact: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Build the messenger mart: senders, receivers, new and returning users, and message intervals.

    The interval is the mean of per-user averages. `all_receivers` counts every user who received
    a message; `total_receivers` counts only those who sent none.
    """
    user_days = messenger_fact.select("date", "user_id", *_MESSENGER_COLUMNS)
    return _build_messenger_mart(*_join_users(user_days, users))


def _build_messenger_mart(user_days: DataFrame, attributes: Sequence[str]) -> DataFrame:
    measures = {
        "total_senders": "int(messages_sent > 0)",
        "total_receivers": "int(messages_sent = 0)",
        "all_receivers": "int(messages_received > 0)",
        "new_users_lifetime_0": _IS_NEW,
        "users_lifetime_7d": _IS_DAY_7,
        "new_messenger_users_7_days_ago": _LAGGED_NEW_USERS,
        "messages_sent": "messages_sent",
    }
    gap_measures = {
        "message_gap_sum": "avg_time_between_messages_sent",
        "message_gap_users": "int(avg_time_between_messages_sent IS NOT NULL)",
    }
    mart = _aggregate_measures(user_days, attributes, measures | gap_measures)
    return mart.withColumn(
        "avg_time_between_messages_sent", ratio_or_zero(*gap_measures)
    )


def build_marts(
    feed_fact: DataFrame, messenger_fact: DataFrame, users: DataFrame
) -> dict[str, DataFrame]:
    """Build all three marts, keyed by table name, joining the facts to `users` only once."""
    fact_rows = union_logs(
        feed_fact.select("date", "user_id", *_FEED_COLUMNS),
        messenger_fact.select("date", "user_id", *_MESSENGER_COLUMNS),
    )
    user_days = (
        fact_rows.repartition(
            estimate_task_count(fact_rows.sparkSession, fact_rows.count()), "user_id"
        )
        .groupBy("date", "user_id")
        .agg(*services_used(), *sums(*_FEED_COLUMNS, *_MESSENGER_COLUMNS))
    )
    days_by_user = materialize(_collect_user_days(user_days, users))
    attributes = _get_attribute_columns(users)
    return {
        "mart_app_daily": _build_app_mart(_explode_user_days(days_by_user), attributes),
        "mart_feed_daily": _build_feed_mart(
            _explode_user_days(days_by_user, "in_feed"), attributes
        ),
        "mart_messenger_daily": _build_messenger_mart(
            _explode_user_days(days_by_user, "in_messenger"), attributes
        ),
    }


def summarize_user_history(
    feed: DataFrame, messages: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Summarize the history the marts need into one row per user, scanning each log once.

    Each row has the user's latest `attributes` and first-seen dates: `first_in_feed`,
    `first_in_messenger` (as sender or receiver) and `first_in_app`.
    """
    sender_attributes = (f"if(acts, {name}, NULL) AS {name}" for name in attributes)
    participants = messages.selectExpr(
        "*", "stack(2, user_id, true, receiver_id, false) AS (who, acts)"
    )
    events = union_logs(
        feed.selectExpr("user_id", "true AS acts", "time", *attributes),
        participants.selectExpr("who AS user_id", "acts", "time", *sender_attributes),
    )
    user_versions = events.groupBy("user_id", "acts", "is_feed", *attributes).agg(
        F.min("time").alias("first_time"), F.max("time").alias("time")
    )
    first_date = utc_date("first_time")
    is_feed = col("is_feed")
    first_dates = {
        "feed": when(is_feed, first_date),
        "messenger": when(~is_feed, first_date),
        "app": first_date,
    }
    users = user_versions.groupBy("user_id").agg(
        *(
            F.min(date_col).alias(f"first_in_{service}")
            for service, date_col in first_dates.items()
        ),
        F.max(struct("acts", "time", *attributes)).alias("latest"),
    )
    return users.select("*", *(f"latest.{name}" for name in attributes)).drop("latest")


def compute_daily_totals(mart_name: str, mart: DataFrame) -> DataFrame:
    """Compute daily row, user, cohort and event totals, using a schema shared by all marts."""
    agg_exprs = {
        total: f"sum({measure})"
        for total, measure in zip(_TOTAL_COLUMNS, _TOTAL_EXPRS_BY_MART[mart_name])
    }
    return mart.groupBy("date").agg(count("*").alias("row_count"), *named(agg_exprs))


def drop_empty_rows(mart: DataFrame) -> DataFrame:
    """Drop mart rows with no active users and no new-user cohort from a week earlier."""
    count_columns = [name for name, data_type in mart.dtypes if data_type == "bigint"]
    return mart.filter(greatest(*count_columns) > 0)


def _get_attribute_columns(users: DataFrame | None) -> list[str]:
    return [] if users is None else columns_except(users, "user_id", "first_date")


def _join_users(
    user_days: DataFrame, users: DataFrame | None
) -> tuple[DataFrame, list[str]]:
    """Return the user-days enriched with `first_date` and user attributes, and the attribute names.

    Each user has one row per day, so neither the window nor the join has hot keys. At the full
    grain, users in the same task would rarely share a mart row and partial aggregation would be
    ineffective, so they are first co-located by profile.
    """
    enriched_df = user_days
    attributes = _get_attribute_columns(users)
    if set(PROFILE_COLUMNS) <= set(attributes):
        return _explode_user_days(_collect_user_days(user_days, users)), attributes
    if users is None or "first_date" not in users.columns:
        enriched_df = enriched_df.withColumn(
            "first_date", F.min("date").over(Window.partitionBy("user_id"))
        )
    if users is not None:
        enriched_df = enriched_df.join(users, "user_id", "left")
    return enriched_df, attributes


def _collect_user_days(user_days: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per user, with their attributes and a `days` array of at most one per date.

    Attributes are thus shuffled once per user instead of once per user-day. Users with the same
    profile are co-located, so their days are partially aggregated before the next shuffle; the
    rebalance hint splits skewed profiles.
    """
    day_struct = struct(*columns_except(user_days, "user_id"))
    days_by_user = user_days.groupBy("user_id").agg(
        collect_list(day_struct).alias("days")
    )
    enriched_df = days_by_user.join(users, "user_id", "left").drop("user_id")
    return enriched_df.hint("rebalance", *_get_attribute_columns(users))


def _explode_user_days(
    days_by_user: DataFrame, flag_field: str | None = None
) -> DataFrame:
    """Explode `days` to one row per user-day with `first_date`, filtered on `flag_field` if given."""
    if flag_field:
        days_by_user = days_by_user.withColumn(
            "days", F.filter("days", lambda day: day[flag_field])
        )
    if "first_date" not in days_by_user.columns:
        days_by_user = days_by_user.withColumn("first_date", array_min("days.date"))
    return days_by_user.select(*columns_except(days_by_user, "days"), inline("days"))


def _aggregate_measures(
    user_days: DataFrame, attributes: Sequence[str], measures: Mapping[str, str | None]
) -> DataFrame:
    """Sum each measure by date and `attributes`. Measure expressions may reference `lifetime`.

    Each user-day is duplicated with its date shifted a week forward (`is_echo`), which avoids a
    self-join on the mart.
    """
    user_days = user_days.withColumn("lifetime", datediff("date", "first_date"))
    agg_exprs = {
        name: (
            f"sum(if(is_echo, {_IS_NEW}, 0))"
            if expr is _LAGGED_NEW_USERS
            else f"sum(if(is_echo, 0, coalesce({expr}, 0)))"
        )
        for name, expr in measures.items()
    }
    return (
        user_days.selectExpr("*", "explode(array(false, true)) AS is_echo")
        .groupBy(F.expr("if(is_echo, date_add(date, 7), date) AS date"), *attributes)
        .agg(*named(agg_exprs))
    )
