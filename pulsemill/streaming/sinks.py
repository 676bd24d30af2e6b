"""Micro-batch sinks that update the fact tables, slot metrics and alerts.

Exact distinct counts cannot be updated from totals alone, so each batch is reduced to partial
aggregates, and the affected slots, user-days and post-days are recomputed from all their partials.
State is stored in tables rather than executor memory, so rows can arrive arbitrarily late.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, xxhash64

from pulsemill.functions.dates import DaySet, second_of_day, utc_date
from pulsemill.operators import anomalies, facts, slots
from pulsemill.operators.anomalies import IS_ALERT, AlertRules
from pulsemill.operators.combine import broadcast_if_small, union_all
from pulsemill.runtime import map_concurrently, materialize
from pulsemill.sources import schemas
from pulsemill.sources.store import TableStore
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming.parts import cell_id, write_batch_part


class _PairSpec(NamedTuple):
    """Defines how a log is stored as partial aggregates per entity pair.

    `ends` maps the log's two ID columns to their entity types. `reduce` aggregates log rows into
    stored pairs, also grouping by the given columns; `restore` fills in values omitted in storage;
    `merge` combines partial aggregates from multiple batches.
    """

    name: str
    ends: Mapping[str, str]
    reduce: Callable[[DataFrame, Sequence[str]], DataFrame]
    restore: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]

    def owner(self) -> Column:
        """Return the entity key, a (`kind`, `id`) struct, for the endpoint selected by `end`."""
        structs = (
            f"struct('{kind}' AS kind, {id_col} AS id)"
            for id_col, kind in self.ends.items()
        )
        return expr(f"if(end = 0, {', '.join(structs)})")


_CONTACTS = _PairSpec(
    "post_contacts",
    {"user_id": "user", "post_id": "post"},
    lambda feed, keys: facts.nullify_derivable_times(facts.post_contacts(feed, keys)),
    facts.with_implied_times,
    facts.merge_post_contacts,
)
_EDGES = _PairSpec(
    "message_edges",
    {"user_id": "user", "receiver_id": "user"},
    facts.message_edges,
    lambda edges: edges,
    facts.merge_message_edges,
)


def restate_feed_facts(warehouse: Warehouse, feed: DataFrame, batch_id: int) -> None:
    """Update both feed fact tables from a batch of feed rows."""

    def build_facts(
        user_contacts_df: DataFrame, post_contacts_df: DataFrame
    ) -> dict[str, DataFrame]:
        return {
            "fact_daily_feed": facts.fact_daily_feed(user_contacts_df),
            "fact_daily_posts": facts.fact_daily_posts(post_contacts_df),
        }

    def read_late_rows(dates: list[date]) -> DataFrame:
        return warehouse.late_feed.read(DaySet.of(dates))

    _restate_facts(warehouse, _CONTACTS, feed, batch_id, build_facts, read_late_rows)


def restate_message_facts(
    warehouse: Warehouse, messages: DataFrame, batch_id: int
) -> None:
    """Update both messenger fact tables from a batch of messages."""

    def build_facts(sent_df: DataFrame, received_df: DataFrame) -> dict[str, DataFrame]:
        sides_df = sent_df.selectExpr(
            "*", "'sent' AS side", "sender_id AS user_id"
        ).union(received_df.selectExpr("*", "'received'", "receiver_id"))
        return {
            "fact_daily_messenger": facts.aggregate_messenger_sides(sides_df),
            "fact_user_connections": facts.fact_user_connections(sent_df),
        }

    _restate_facts(warehouse, _EDGES, messages, batch_id, build_facts)


def restate_slot_metrics(store: TableStore, events: DataFrame, batch_id: int) -> None:
    """Update `slot_metrics` from a batch of `union_logs` events."""
    visits_df = materialize(slots.slot_visits(events)).select(
        "*", utc_date("slot_start")
    )
    slot_of_day = floor(
        second_of_day("slot_start") / slots.SLOT_DURATION.total_seconds()
    )
    sort_cols = {"cell": cell_id(col("date"), slot_of_day)}
    _, batch_df, state_df = write_batch_part(
        store, "slot_visits", visits_df, sort_cols, ["user_id"], batch_id
    )
    updated_df = slots.aggregate_slot_metrics(
        slots.merge_slot_visits(batch_df.unionByName(state_df))
    )
    existing_df = store.latest("slot_metrics", schemas.SLOT_METRICS)
    unchanged_df = existing_df.join(
        batch_df.select("slot_start").distinct(), "slot_start", "left_anti"
    )
    store.publish(
        "slot_metrics", updated_df.unionByName(unchanged_df).hint("rebalance")
    )


def revise_alerts(store: TableStore, rules: AlertRules) -> None:
    """Overwrite `alerts` with the anomalies in all closed slots; the latest slot is still open.

    The history has only 96 rows per day regardless of traffic, so it is re-evaluated in full. This
    also retracts alerts that late-arriving rows reveal to be false positives.
    """
    history_df = store.latest("slot_metrics", schemas.SLOT_METRICS)
    results_df = anomalies.detect_anomalies(slots.get_closed_slots(history_df), rules)
    alerts_df = results_df.filter(IS_ALERT).withColumnRenamed("status", "direction")
    store.replace("alerts", alerts_df.select(*schemas.SLOT_ALERTS.names))


def _restate_facts(
    warehouse: Warehouse,
    spec: _PairSpec,
    events_df: DataFrame,
    batch_id: int,
    build_facts: Callable[[DataFrame, DataFrame], Mapping[str, DataFrame]],
    read_extra_rows: Callable[[list[date]], DataFrame] | None = None,
) -> None:
    """Store each pair once per endpoint and recompute the fact rows of the affected `owner` keys.

    Pairs are clustered by `owner`, so they are pre-aggregated before the next shuffle, while range
    partitioning still splits hot keys across tasks. Only dates with existing rows need merging. A
    failed batch may have left a fact's date partition partially overwritten, so a retry recomputes
    the affected dates in full.
    """

    def explode_endpoints(df: DataFrame) -> DataFrame:
        return df.selectExpr("*", "explode(array(0, 1)) AS end")

    def aggregate_pairs(df: DataFrame) -> DataFrame:
        return spec.reduce(df, ("end", "owner", "cell"))

    attempt_marker = f"attempts/{spec.name}/batch={batch_id}"
    is_retry = warehouse.exists(attempt_marker)
    warehouse.create(attempt_marker)
    sort_cols = {
        "cell": cell_id(utc_date(), xxhash64(spec.owner())),
        "owner": spec.owner(),
    }
    dates, batch_df, state_df = write_batch_part(
        warehouse,
        spec.name,
        explode_endpoints(events_df),
        sort_cols,
        spec.ends,
        batch_id,
        aggregate_pairs,
        is_retry,
    )
    if read_extra_rows:
        state_df = union_all(
            [
                state_df,
                aggregate_pairs(
                    explode_endpoints(read_extra_rows(dates)).withColumns(sort_cols)
                ),
            ]
        )
    # Safe to collect: at most one row per date.
    merge_dates = [row.date for row in state_df.select("date").distinct().collect()]
    needs_merge = DaySet.of(merge_dates).has_date()
    updates_df = batch_df.filter(needs_merge)
    inserts_df = batch_df.filter(~needs_merge)
    if not merge_dates:
        state_df = state_df.limit(0)
    elif not is_retry:
        affected_keys_df = broadcast_if_small(
            updates_df.select("date", "owner").distinct()
        )
        state_df = materialize(
            state_df.join(affected_keys_df, affected_keys_df.columns, "left_semi")
        )

    def merge_endpoint_pairs(end: int) -> DataFrame:
        merged_df = spec.merge(
            spec.restore(updates_df.unionByName(state_df).filter(f"end = {end}"))
        )
        return merged_df.union(
            spec.restore(inserts_df.filter(f"end = {end}")).select(*merged_df.columns)
        )

    fact_updates = build_facts(merge_endpoint_pairs(0), merge_endpoint_pairs(1))
    map_concurrently(
        warehouse.spark,
        lambda fact: warehouse.upsert(fact, fact_updates[fact], dates),
        fact_updates,
    )
