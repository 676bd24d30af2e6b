"""Structured Streaming jobs over the event logs.

Each job processes the files added since its last run on the same `target`, then returns the stored
result. If `pace` sets a trigger interval, the job keeps running instead.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pulsemill.operators.anomalies import DEFAULT_RULES, AlertRules
from pulsemill.operators.combine import union_with_label
from pulsemill.operators.dimensions import upsert_dim_users
from pulsemill.operators.events import union_logs
from pulsemill.operators.facts import EVENT_COUNTS
from pulsemill.plans.loading import rebuild_marts
from pulsemill.runtime import map_concurrently, run_concurrently
from pulsemill.sources import schemas
from pulsemill.sources.store import TableStore
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming import sinks, users
from pulsemill.streaming.runner import (
    Pace,
    reading_once,
    run_stream,
    stream_feed,
    stream_messages,
)

# Spark cannot prune columns across a batch handler, so each stream selects its columns up front.
_SLOT_COLUMNS = ("user_id", "time", "action", "is_feed")
_FACT_COLUMNS = (*_SLOT_COLUMNS, "post_id", "receiver_id")


def stream_slot_metrics(
    spark: SparkSession, source: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Incrementally update the six monitoring metrics for each 15-minute slot."""
    store = TableStore(spark, target)
    events = _stream_events(spark, source, pace).select(*_SLOT_COLUMNS)
    run_stream(
        store, "slot_metrics", events, partial(sinks.restate_slot_metrics, store), pace
    )
    return store.latest("slot_metrics", schemas.SLOT_METRICS)


def stream_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
    rules: AlertRules | None = None,
) -> DataFrame:
    """Raise alerts as slots close, and revise them when late data changes an anomaly status.

    Slot history and alerts are stored in the `alerting` subdirectory of the target.
    """
    store = TableStore(spark, TableStore(spark, target).path("alerting"))

    def handle_batch(events: DataFrame, batch_id: int) -> None:
        sinks.restate_slot_metrics(store, events, batch_id)
        sinks.revise_alerts(store, {**DEFAULT_RULES, **(rules or {})})

    events = _stream_events(spark, source, pace).select(*_SLOT_COLUMNS)
    run_stream(store, "alerts", events, handle_batch, pace)
    return store.read("alerts", schemas.SLOT_ALERTS)


def stream_warehouse(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
    buckets: int | None = None,
    refresh_marts: bool = False,
) -> DataFrame:
    """Incrementally update the four daily fact tables and return row and event counts per date.

    Each micro-batch recomputes only the affected users and posts, and overwrites the partitions
    that contain them. A partition is one date, or one bucket of a date if the warehouse was created
    with `buckets`. With `refresh_marts`, each batch also upserts `dim_users` and rebuilds the marts.
    """
    warehouse = Warehouse(spark, target)
    if buckets:
        warehouse.divide_dates(buckets)

    @reading_once
    def handle_batch(events: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: sinks.restate_feed_facts(
                warehouse, events.filter("is_feed"), batch_id
            ),
            lambda: sinks.restate_message_facts(
                warehouse, events.filter("NOT is_feed"), batch_id
            ),
        )
        if refresh_marts:
            state_store = TableStore(spark, warehouse.path("parts"))
            users.upsert_users(state_store, events, batch_id)
            latest_users = users.live_users(state_store).drop("last_seen")
            warehouse.load(
                "dim_users",
                upsert_dim_users(warehouse.table("dim_users"), latest_users),
            )
            rebuild_marts(warehouse)

    attributes = schemas.USER_ATTRIBUTES if refresh_marts else ()
    events = _stream_events(spark, source, pace).select(*_FACT_COLUMNS, *attributes)
    run_stream(warehouse, "facts", events, handle_batch, pace)

    def read_event_counts(table_name: str) -> DataFrame:
        return warehouse.table(table_name).selectExpr(
            "date", f"{EVENT_COUNTS[table_name]} AS events"
        )

    counts_by_table = dict(
        zip(EVENT_COUNTS, map_concurrently(spark, read_event_counts, EVENT_COUNTS))
    )
    return (
        union_with_label("table_name", counts_by_table)
        .groupBy("table_name", "date")
        .agg(count("*").alias("row_count"), F.sum("events").alias("event_count"))
    )


def stream_dim_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = Pace(),
    compact_every: int = users.COMPACT_EVERY,
) -> DataFrame:
    """Upsert each user's latest attributes and `last_seen` time on every micro-batch.

    Use `streaming.users.live_users` to read the dimension, including while the stream is running.
    """
    store = TableStore(spark, target)
    events = _stream_events(spark, source, pace).select(
        "user_id", "time", *schemas.USER_ATTRIBUTES
    )
    handle_batch = partial(users.upsert_users, store, compact_every=compact_every)
    run_stream(store, "live_users", events, handle_batch, pace)
    return users.live_users(store)


def _stream_events(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    return union_logs(
        stream_feed(spark, source, pace), stream_messages(spark, source, pace)
    )
