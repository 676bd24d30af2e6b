"""The user and date dimensions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    date_add,
    date_format,
    greatest,
    lit,
    month,
    quarter,
    struct,
    weekofyear,
    year,
)

from pulsemill.functions.dates import DAY, Period, iso_weekday, utc_date
from pulsemill.operators.events import union_logs, latest_row_per_key
from pulsemill.operators.timeline import build_date_spine
from pulsemill.sources.schemas import USER_ATTRIBUTES


def dim_users(feed: DataFrame, messages: DataFrame, version: date) -> DataFrame:
    """Build the user dimension, taking all attributes from each user's latest row in either log."""
    latest = latest_row_per_key(
        union_logs(feed, messages), ["user_id"], USER_ATTRIBUTES
    )
    return latest.select("user_id", *USER_ATTRIBUTES, lit(version).alias("version"))


def upsert_dim_users(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert `batch` into `stored`, keeping the highest version per user. Ties go to the batch.

    `stored` may contain multiple rows per user. The `outcome` column records whether the batch
    `inserted` or `updated` the user, or the stored row was `kept`.
    """
    candidates = stored.withColumn("from_batch", lit(False)).unionByName(
        batch.withColumn("from_batch", lit(True))
    )
    deduplicated = candidates.groupBy("user_id").agg(
        F.max(struct("version", "from_batch", *USER_ATTRIBUTES)).alias("winner"),
        bool_and("from_batch").alias("is_new"),
    )
    outcome = "CASE WHEN is_new THEN 'inserted' WHEN from_batch THEN 'updated' ELSE 'kept' END"
    merged = deduplicated.select("user_id", "is_new", "winner.*")
    return merged.selectExpr(
        "user_id", *USER_ATTRIBUTES, "version", f"{outcome} AS outcome"
    )


def restate_dim_users(
    stored: DataFrame,
    feed: DataFrame,
    messages: DataFrame,
    users: DataFrame,
    user_days: DataFrame,
) -> DataFrame:
    """Restate the dimension for `users` with late-arriving rows on already loaded dates.

    The logs must contain all rows for those dates. They determine a user's attributes unless
    `user_days` shows activity on a later date. Versions never decrease.
    """
    latest = latest_row_per_key(
        union_logs(feed, messages), ["user_id"], USER_ATTRIBUTES
    )
    last_active_dates = user_days.groupBy("user_id").agg(F.max("date").alias("date"))
    affected_rows = latest.select("*", utc_date()).join(users, "user_id", "left_semi")
    batch = affected_rows.join(
        last_active_dates, ["user_id", "date"], "left_semi"
    ).join(stored.select("user_id", "version"), "user_id", "left")
    versioned = batch.withColumn("version", greatest("version", date_add("date", 1)))
    return upsert_dim_users(stored, versioned.select(*stored.columns))


def dim_dates(spark: SparkSession, start: date, days: int = 730) -> DataFrame:
    """Build the date dimension: one row per calendar day, with ISO weekday and week number."""
    return build_date_spine(spark, Period(start, start + (days - 1) * DAY)).select(
        "date",
        iso_weekday().alias("day_of_week"),
        date_format("date", "EEEE").alias("day_name"),
        month("date").alias("month"),
        date_format("date", "MMMM").alias("month_name"),
        quarter("date").alias("quarter"),
        year("date").alias("year"),
        (iso_weekday() >= 6).alias("is_weekend"),
        weekofyear("date").alias("week_number"),
    )
