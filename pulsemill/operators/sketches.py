"""Approximate distinct counts using HyperLogLog sketches.

Sketches are bounded in size and merge losslessly, so no user IDs are shuffled, regardless of how
many users a day or a post has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
)

from pulsemill.functions.dates import utc_date
from pulsemill.functions.measures import IS_LIKE, IS_VIEW, view_and_like_counts
from pulsemill.operators.events import union_logs, service_name


def approx_active_users(
    feed_df: DataFrame, messages_df: DataFrame, precision: int = 15
) -> DataFrame:
    """Estimate DAU, WAU and stickiness (DAU / WAU) per service and for the whole `app`.

    The standard error is about 1.04 / sqrt(2 ** precision), 0.6% by default.
    """
    log_sketches_df = (
        union_logs(feed_df, messages_df)
        .groupBy("is_feed", utc_date())
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("user_id", precision).alias("users"),
        )
    )
    daily_df = (
        log_sketches_df.withColumn(
            "service", explode(array(service_name(), lit("app")))
        )
        .groupBy("service", "date")
        .agg(F.sum("rows").alias("event_count"), hll_union_agg("users").alias("users"))
    )
    rolling_7d_window = (
        Window.partitionBy("service").orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    estimates_df = daily_df.select(
        "service",
        "date",
        "event_count",
        hll_sketch_estimate("users").alias("dau"),
        hll_sketch_estimate(hll_union_agg("users").over(rolling_7d_window)).alias(
            "wau"
        ),
    )
    return estimates_df.selectExpr("*", "dau / wau AS stickiness")


def approx_post_reach(feed_df: DataFrame, precision: int = 13) -> DataFrame:
    """Return exact view and like counts and approximate distinct viewers and likers per post."""
    post_sketches_df = feed_df.groupBy("post_id").agg(
        *view_and_like_counts(),
        hll_sketch_agg(expr(f"if({IS_VIEW}, user_id, NULL)"), precision).alias(
            "viewers"
        ),
        hll_sketch_agg(expr(f"if({IS_LIKE}, user_id, NULL)"), precision).alias(
            "likers"
        ),
    )
    return post_sketches_df.selectExpr(
        "post_id",
        "views",
        "likes",
        "least(hll_sketch_estimate(viewers), views) AS unique_viewers",
        "least(hll_sketch_estimate(likers), likes) AS unique_likers",
    )
