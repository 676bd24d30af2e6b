"""The streaming user dimension, `live_users`, updated after every micro-batch.

The table is partitioned by batch ID and merged on read by `live_users`. Most partitions are deltas
with only that batch's users, so write cost scales with the batch. Periodic compaction writes a full
snapshot that supersedes earlier partitions. The compaction interval affects cost, never results.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add

from pulsemill.functions.dates import utc_date
from pulsemill.operators.combine import union_all
from pulsemill.operators.events import latest_row_per_key
from pulsemill.sources.schemas import LIVE_USERS, USER_ATTRIBUTES
from pulsemill.sources.store import TableStore

COMPACT_EVERY = 16

_TABLE = "live_users"


def upsert_users(
    store: TableStore,
    events: DataFrame,
    batch_id: int,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Upsert users from a batch of `union_logs` events, skipping already committed batches."""
    if store.read_note(_commit_marker_path(batch_id)):
        return
    is_full_snapshot = batch_id % compact_every == 0
    if is_full_snapshot:
        events = union_all(
            [events, _as_events(_read(store, _list_active_batches(store)))]
        )
    store.replace(f"{_TABLE}/batch={batch_id}", _latest_users(events))
    store.write_note(_commit_marker_path(batch_id), {"has_everyone": is_full_snapshot})


def live_users(store: TableStore) -> DataFrame:
    """Return the latest record for each user as of the last committed batch.

    Stored records are ranked by their original event time, so a late-arriving row cannot overwrite
    newer attributes.
    """
    batch_ids = _list_active_batches(store)
    users_df = _read(store, batch_ids)
    return _latest_users(_as_events(users_df)) if len(batch_ids) > 1 else users_df


def _commit_marker_path(batch_id: int) -> str:
    return f"{_TABLE}/batch={batch_id}/_receipt"


def _list_active_batches(store: TableStore) -> list[int]:
    """List committed batch IDs, newest first, back to and including the latest full snapshot."""
    batch_ids = []
    for batch_id in store.numbered(_TABLE, "batch"):
        if commit_marker := store.read_note(_commit_marker_path(batch_id)):
            batch_ids.append(batch_id)
            if commit_marker["has_everyone"]:
                break
    return batch_ids


def _read(store: TableStore, batch_ids: list[int]) -> DataFrame:
    return store.read_partitions(_TABLE, LIVE_USERS, "batch", batch_ids)


def _as_events(users_df: DataFrame) -> DataFrame:
    return users_df.withColumnRenamed("last_seen", "time")


def _latest_users(events: DataFrame) -> DataFrame:
    audit_cols = {"last_seen": col("time"), "version": date_add(utc_date(), 1)}
    users_df = latest_row_per_key(events, ["user_id"], USER_ATTRIBUTES).withColumns(
        audit_cols
    )
    return users_df.select(*LIVE_USERS.names)
