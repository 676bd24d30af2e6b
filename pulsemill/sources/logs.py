"""Readers for a source directory, where each table is a `<name>.parquet` file or directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pulsemill.functions.dates import ALL_TIME, DaySet, Period
from pulsemill.sources import schemas
from pulsemill.sources.files import FILE_ID

FEED = "feed_actions"
MESSAGES = "message_actions"
LATE_FEED = "late_feed_actions"
EXPERIMENTS = "experiments"

SCHEMAS = {FEED: schemas.FEED_ACTIONS, MESSAGES: schemas.MESSAGE_ACTIONS}


def table_path(source: str, name: str) -> str:
    """Return the path of a table in a source directory."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_events(
    spark: SparkSession,
    path: str,
    schema: StructType,
    period: Period | DaySet = ALL_TIME,
    file_format: str = "parquet",
    idle_files: Collection[str] = (),
) -> DataFrame:
    """Read the rows of an event log whose `time` falls within `period`.

    Timezone-naive timestamps are read as UTC. If the log is partitioned by `date` (the UTC date of
    `time`), partitions outside the period are pruned. Files listed in `idle_files` are skipped.
    """
    events_df = (
        spark.read.schema(schema)
        .option("timeZone", "UTC")
        .load(path, format=file_format)
    )
    if "date" in events_df.columns:
        events_df = events_df.filter(period.has_date())
    if idle_files:
        events_df = events_df.filter(
            f"{FILE_ID} NOT IN ({', '.join(map(repr, idle_files))})"
        )
    return events_df.filter(period.has_time()).selectExpr(*schema.names)


def read_feed(
    spark: SparkSession, source: str, period: Period | DaySet = ALL_TIME
) -> DataFrame:
    """Read feed events (views and likes)."""
    return read_events(spark, table_path(source, FEED), schemas.FEED_ACTIONS, period)


def read_messages(
    spark: SparkSession, source: str, period: Period | DaySet = ALL_TIME
) -> DataFrame:
    """Read sent-message events."""
    return read_events(
        spark, table_path(source, MESSAGES), schemas.MESSAGE_ACTIONS, period
    )


def read_logs(
    spark: SparkSession, source: str, period: Period | DaySet = ALL_TIME
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message events for the same period."""
    return read_feed(spark, source, period), read_messages(spark, source, period)


def read_late_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read all feed events that arrived after their date had been loaded."""
    return read_events(spark, table_path(source, LATE_FEED), schemas.FEED_ACTIONS)


def read_stored_users(spark: SparkSession, source: str) -> DataFrame:
    """Read the raw user dimension, which may contain duplicates and multiple versions per user."""
    return spark.read.schema(schemas.DIM_USERS).parquet(
        table_path(source, "stored_users")
    )


def read_experiments(
    spark: SparkSession, path: str, phase: str | None = None
) -> DataFrame:
    """Read the experiments table, optionally filtered to one phase."""
    experiments_df = spark.read.schema(schemas.EXPERIMENTS).parquet(path)
    return experiments_df.filter(col("phase") == phase) if phase else experiments_df


def read_special_days(spark: SparkSession, source: str) -> DataFrame:
    """Read known campaigns, flash mobs and outages with their start and end dates."""
    return spark.read.schema(schemas.SPECIAL_DAYS).parquet(
        table_path(source, "special_days")
    )
