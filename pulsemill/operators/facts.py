"""Build the four daily fact tables.

Each log is first pre-aggregated to one row per day and pair: user and post (a contact), or sender
and receiver (an edge). The fact tables roll these up, so every distinct count becomes a plain
count. All steps are hash aggregates with partial aggregation before the shuffle, so hot keys such
as a viral post or a crawler do not cause skew. Pre-aggregates from separate batches can be merged,
which the streaming jobs rely on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from pulsemill.functions.dates import utc_date
from pulsemill.functions.measures import (
    IS_LIKE,
    IS_VIEW,
    mean_interval_seconds,
    named,
    seconds_between,
)
from pulsemill.runtime import materialize
from pulsemill.sources import schemas

# Event count expression for each fact table, used to reconcile it with its source log.
EVENT_COUNTS = {
    "fact_daily_feed": "views + likes",
    "fact_daily_posts": "views + likes",
    "fact_daily_messenger": "messages_sent",
    "fact_user_connections": "messages_count",
}

# User-post contact measures, as name -> (aggregate function, input expression per feed row).
_CONTACT_MEASURES = {
    "actions": ("sum", "1"),
    "views": ("sum", f"if({IS_VIEW}, 1, 0)"),
    "likes": ("sum", f"if({IS_LIKE}, 1, 0)"),
    "first_action_time": ("min", "time"),
    "last_action_time": ("max", "time"),
    "first_view_time": ("min", f"if({IS_VIEW}, time, NULL)"),
    "last_view_time": ("max", f"if({IS_VIEW}, time, NULL)"),
    "first_like_time": ("min", f"if({IS_LIKE}, time, NULL)"),
    "last_like_time": ("max", f"if({IS_LIKE}, time, NULL)"),
}

# Expressions that derive these timestamps when a contact has one view and at most one like.
_IMPLIED_TIMES = {
    "last_view_time": "first_view_time",
    "last_like_time": "first_like_time",
    "first_action_time": "least(first_view_time, first_like_time)",
    "last_action_time": "greatest(first_view_time, first_like_time)",
}


def post_contacts(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate action counts and first/last timestamps per date, user, post and `by` columns."""
    agg_exprs = {
        name: f"{agg_func}({input_expr})"
        for name, (agg_func, input_expr) in _CONTACT_MEASURES.items()
    }
    return feed.groupBy(utc_date(), "user_id", "post_id", *by).agg(*named(agg_exprs))


def nullify_derivable_times(contacts: DataFrame) -> DataFrame:
    """Shrink `post_contacts` rows by nulling timestamps derivable from the first view and like."""
    nullified = {
        name: expr(f"nullif({name}, {derived_expr})")
        for name, derived_expr in _IMPLIED_TIMES.items()
    }
    return contacts.withColumns(nullified)


def with_implied_times(contacts: DataFrame) -> DataFrame:
    """Restore the timestamps nulled by `nullify_derivable_times`; complete rows are unchanged."""
    restored = {
        name: expr(f"coalesce({name}, {derived_expr})")
        for name, derived_expr in _IMPLIED_TIMES.items()
    }
    return contacts.withColumns(restored)


def materialize_by_date(contacts: DataFrame) -> DataFrame:
    """Materialize contacts range-partitioned by date, user and post, which splits hot days or users.

    The upstream aggregate leaves contacts hash-partitioned, so each fact table would shuffle nearly
    all of them. With range partitioning, most of a user's or post's daily rows are partially
    aggregated before the shuffle.
    """
    partitioned = nullify_derivable_times(contacts).repartitionByRange(
        "date", "user_id", "post_id"
    )
    return with_implied_times(materialize(partitioned))


def merge_post_contacts(parts: DataFrame) -> DataFrame:
    """Merge `post_contacts` from multiple batches into one row per date, user and post."""
    return parts.groupBy("date", "user_id", "post_id").agg(*_contact_merge_aggs())


def fact_daily_feed(contacts: DataFrame) -> DataFrame:
    """Aggregate first/last times, counts, mean intervals and view-to-like time per date and user.

    View-to-like time is averaged over the user's feed rows, so posts are weighted by action count.
    """
    delay = seconds_between("first_view_time", "first_like_time")
    weight = when(delay.isNotNull(), col("actions"))
    user_days = contacts.groupBy("date", "user_id").agg(
        *_contact_merge_aggs(),
        count("*").alias("posts"),
        try_divide(F.sum(delay * weight), F.sum(weight)).alias(
            "avg_view_to_like_seconds"
        ),
    )
    return user_days.withColumns(_feed_interval_columns()).selectExpr(
        *schemas.FACT_DAILY_FEED.names
    )


def fact_daily_posts(contacts: DataFrame) -> DataFrame:
    """Aggregate reach, mean intervals and view-to-like time per date and post.

    View-to-like time runs from the post's first view to its first like by any user.
    """
    post_days = contacts.groupBy("date", "post_id").agg(
        *_contact_merge_aggs(),
        expr("count_if(views > 0) AS unique_viewers"),
        expr("count_if(likes > 0) AS unique_likers"),
    )
    delay = {
        "avg_view_to_like_seconds": seconds_between(
            "first_view_time", "first_like_time"
        )
    }
    return post_days.withColumns(_feed_interval_columns() | delay).selectExpr(
        *schemas.FACT_DAILY_POSTS.names
    )


def _contact_merge_aggs() -> list[Column]:
    return named(
        {
            name: f"{agg_func}({name})"
            for name, (agg_func, _) in _CONTACT_MEASURES.items()
        }
    )


def _feed_interval_columns() -> dict[str, Column]:
    return {
        "avg_time_between_views": mean_interval_seconds(
            "first_view_time", "last_view_time", "views"
        ),
        "avg_time_between_likes": mean_interval_seconds(
            "first_like_time", "last_like_time", "likes"
        ),
    }


def message_edges(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate message count and first/last time per date, sender, receiver and `by` columns."""
    single_messages = messages.select(
        utc_date(),
        col("user_id").alias("sender_id"),
        "receiver_id",
        *by,
        lit(1).alias("messages_count"),
        col("time").alias("first_time"),
        col("time").alias("last_time"),
    )
    return merge_message_edges(single_messages, by)


def merge_message_edges(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge `message_edges` from multiple batches into one row per edge, date and `by` columns."""
    return parts.groupBy("date", "sender_id", "receiver_id", *by).agg(
        F.sum("messages_count").alias("messages_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def fact_user_connections(edges: DataFrame) -> DataFrame:
    """Return message counts per date, sender and receiver."""
    return edges.selectExpr(*schemas.FACT_USER_CONNECTIONS.names)


def fact_daily_messenger(edges: DataFrame) -> DataFrame:
    """Aggregate sent and received metrics per date and user, including users who only received.

    Each edge is unpivoted into a sender row and a receiver row, so a single aggregation computes
    both sides without a join.
    """
    unpivot_expr = (
        "stack(2, 'sent', sender_id, 'received', receiver_id) AS (side, user_id)"
    )
    return aggregate_messenger_sides(edges.selectExpr("*", unpivot_expr))


def aggregate_messenger_sides(endpoints: DataFrame) -> DataFrame:
    """Build `fact_daily_messenger` from edges already unpivoted to `user_id` and `side`."""
    agg_exprs, interval_columns = {}, {}
    for side in ("sent", "received"):
        first_col = f"first_{side}_time"
        last_col = f"last_{side}_time"
        count_col = f"messages_{side}"
        side_filter = f"FILTER (WHERE side = '{side}')"
        agg_exprs[first_col] = f"min(first_time) {side_filter}"
        agg_exprs[last_col] = f"max(last_time) {side_filter}"
        agg_exprs[count_col] = f"coalesce(sum(messages_count) {side_filter}, 0)"
        agg_exprs[f"users_{side}"] = f"count(*) {side_filter}"
        interval_columns[f"avg_time_between_{count_col}"] = mean_interval_seconds(
            first_col, last_col, count_col
        )
    user_days = endpoints.groupBy("date", "user_id").agg(*named(agg_exprs))
    return user_days.withColumns(interval_columns).selectExpr(
        *schemas.FACT_DAILY_MESSENGER.names
    )


def build_feed_facts(contacts: DataFrame) -> dict[str, DataFrame]:
    """Return both feed fact tables, keyed by table name."""
    return {
        "fact_daily_feed": fact_daily_feed(contacts),
        "fact_daily_posts": fact_daily_posts(contacts),
    }


def build_message_facts(edges: DataFrame) -> dict[str, DataFrame]:
    """Return both messenger fact tables, keyed by table name."""
    return {
        "fact_daily_messenger": fact_daily_messenger(edges),
        "fact_user_connections": fact_user_connections(edges),
    }
