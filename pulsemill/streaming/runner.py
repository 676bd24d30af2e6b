"""Streaming readers for the logs and a runner that writes a stream to a table store."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsemill.sources import logs, schemas
from pulsemill.sources.store import TableStore

# A foreachBatch callback that takes the micro-batch DataFrame and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    interval: processing-time trigger interval, such as '15 minutes'. If unset, the query processes
        all available files and then stops.
    files_per_batch: maximum number of files to read from each log per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def stream_feed(spark: SparkSession, source: str, config: Pace) -> DataFrame:
    """Read the feed log as a file stream."""
    return _stream(
        spark, logs.table_path(source, logs.FEED), schemas.FEED_ACTIONS, config
    )


def stream_messages(spark: SparkSession, source: str, config: Pace) -> DataFrame:
    """Read the message log as a file stream."""
    return _stream(
        spark, logs.table_path(source, logs.MESSAGES), schemas.MESSAGE_ACTIONS, config
    )


def _stream(
    spark: SparkSession, path: str, schema: StructType, config: Pace
) -> DataFrame:
    # By default, Spark skips new files whose modification time is more than a week old.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    if config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
    # File streams require a directory or glob. Convert to a glob so a single file also works.
    return reader.parquet(re.sub(r"(.)$", r"[\1]", path))


def reading_once(handle_batch: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache each batch while it runs, avoiding repeated source reads."""

    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handle_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return wrapper


def run_stream(
    store: TableStore,
    name: str,
    df: DataFrame,
    handle_batch: BatchHandler,
    config: Pace,
) -> None:
    """Run a streaming query with `handle_batch`, resuming from the checkpoint for `name`.

    The checkpoint is kept in the store because it is only valid together with the store's tables.
    """
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    query = writer.start(checkpointLocation=store.path(f"checkpoints/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()
