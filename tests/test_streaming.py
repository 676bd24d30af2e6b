"""Streams end up with the batch result, however the rows are cut, ordered and replayed."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pulsemill.functions.dates import DAY, utc_date
from pulsemill.operators import facts
from pulsemill.operators.anomalies import DEFAULT_RULES, AlertRule
from pulsemill.operators.events import union_logs
from pulsemill.operators.marts import ROLL_UP_COLUMNS
from pulsemill.plans import dashboard_sql, streams, streams_sql, warehouse_sql
from pulsemill.plans.warehouse import late_rows_reload
from pulsemill.sources import logs
from pulsemill.sources.schemas import SLOT_METRICS
from pulsemill.sources.store import TableStore
from pulsemill.sources.warehouse import FACT_KEYS, MARTS, Warehouse
from pulsemill.streaming import sinks, users
from pulsemill.streaming.runner import Pace
from tests.building import (
    generate_dirty_tables,
    append_source_files,
    like,
    message,
    view,
)
from tests.comparing import assert_same_rows, index_by_key, run_sql
from tests.metering import count_rows_read, count_rows_shuffled

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Each job, and the last thing it does with a micro-batch.
FINAL_STEP_BY_JOB = {
    "stream_slot_metrics": sinks.restate_slot_metrics,
    "stream_alerts": sinks.revise_alerts,
    "stream_warehouse": sinks.restate_feed_facts,
    "stream_dim_users": users.upsert_users,
}


def deliveries():
    """The awkward logs in three parts: the older days, the newer days, and late rows of both."""
    tables = generate_dirty_tables()

    def part_of(position, row):
        return (
            2
            if position % 400 == 0
            else int(row["time"] >= datetime(2025, 9, 5, 19, 20))
        )

    names = ("feed_actions", "message_actions")
    return [
        {
            n: [row for at, row in enumerate(tables[n]) if part_of(at, row) == part]
            for n in names
        }
        for part in range(3)
    ]


@pytest.mark.parametrize("name", FINAL_STEP_BY_JOB)
def test_batches_late_rows_and_a_replay_change_nothing(
    spark, tmp_path, target, monkeypatch, name
):
    job = getattr(streams, name)
    step = FINAL_STEP_BY_JOB[name]
    folder = tmp_path / "source"
    older, newer, late = deliveries()
    source = append_source_files(folder, **older)
    job(spark, source, target)
    append_source_files(folder, **newer)
    append_source_files(folder)
    append_source_files(folder, **late)

    def stop_before_commit(*arguments, **options):
        step(*arguments, **options)
        raise ConnectionError("stopped")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(f"{step.__module__}.{step.__name__}", stop_before_commit)
        job(spark, source, target, ONE_FILE_PER_BATCH)
    assert not spark.streams.active

    result = job(spark, source, target, ONE_FILE_PER_BATCH)
    assert_same_rows(result, run_sql(source, getattr(streams_sql, name.upper())))
    if job is streams.stream_warehouse:
        for fact in FACT_KEYS:
            complete_days = (
                Warehouse(spark, target).table(fact).filter("date < DATE '2025-09-09'")
            )
            assert_same_rows(
                complete_days, run_sql(source, getattr(warehouse_sql, fact.upper()))
            )


def test_late_rows_withdraw_a_false_alert(spark, tmp_path, target):
    slot = datetime(2025, 8, 10, 12)
    folder = tmp_path / "source"
    rules = dict.fromkeys(DEFAULT_RULES, AlertRule(window=2))
    usual = [view(1, slot - age * DAY) for age in (1, 2)]
    source = append_source_files(
        folder, feed_actions=[*usual, view(1, "2025-08-10 12:15")]
    )
    alerts = streams.stream_alerts(spark, source, target, rules=rules)
    assert set(index_by_key(alerts, "slot_start", "metric")) == {
        (slot, "users_feed"),
        (slot, "views"),
    }

    append_source_files(folder, feed_actions=[view(1, slot)])
    assert streams.stream_alerts(spark, source, target, rules=rules).isEmpty()


def test_each_batchs_users_are_visible_at_once(spark, make_logs, target):
    store = TableStore(spark, target)
    batches = [
        ([view(1, "2025-08-01", city="Mill")], {1: "Mill"}),
        (
            [view(1, "2025-08-03", city="Ford"), view(2, "2025-08-03")],
            {1: "Ford", 2: "Harbour"},
        ),
        ([view(1, "2025-08-02", city="Late")], {1: "Ford", 2: "Harbour"}),
        ([view(3, "2025-08-04")], {1: "Ford", 2: "Harbour", 3: "Harbour"}),
        ([view(2, "2025-08-04", city=None)], {1: "Ford", 2: None, 3: "Harbour"}),
    ]
    for batch_id, (rows, cities) in enumerate(batches):
        users.upsert_users(store, make_logs(rows)[0], batch_id, compact_every=3)
        live = index_by_key(users.live_users(store), "user_id")
        assert {user: row["city"] for user, row in live.items()} == cities


@pytest.mark.parametrize(
    "restate",
    [sinks.restate_slot_metrics, sinks.restate_feed_facts, sinks.restate_message_facts],
)
def test_one_row_after_a_large_day_reads_a_small_part_of_it(
    spark, make_logs, target, restate
):
    def events(numbers):
        times = {n: datetime(2025, 8, 1) + timedelta(seconds=2 * n) for n in numbers}
        feed = [view(n, time, post=n) for n, time in times.items()]
        both = union_logs(
            *make_logs(feed, [message(n, n + 1, time) for n, time in times.items()])
        )
        wanted = {
            sinks.restate_feed_facts: "is_feed",
            sinks.restate_message_facts: "NOT is_feed",
        }
        return both.filter(wanted.get(restate, "true"))

    warehouse = Warehouse(spark, target)
    one_row = events([12_345])
    warehouse.divide_dates(32)
    restate(warehouse, events(range(40_000)), 0)
    assert count_rows_read(spark, lambda: restate(warehouse, one_row, 1)) < 10_000
    table, counted = {
        sinks.restate_slot_metrics: (
            warehouse.latest("slot_metrics", SLOT_METRICS),
            "views",
        ),
        sinks.restate_feed_facts: (warehouse.table("fact_daily_posts"), "views"),
        sinks.restate_message_facts: (
            warehouse.table("fact_daily_messenger"),
            "messages_sent",
        ),
    }[restate]
    assert table.groupBy().sum(counted).first()[0] == 40_001


@pytest.mark.parametrize("batch_id", [0, 1])
def test_rows_of_a_new_date_are_shuffled_once_for_each_end(
    spark, make_logs, target, batch_id
):
    warehouse = Warehouse(spark, target)
    if batch_id:
        sinks.restate_feed_facts(warehouse, make_logs([view(1, "2025-07-31")])[0], 0)
    rows = [
        view(user, "2025-08-01", post) for user in range(100) for post in range(200)
    ]
    feed, _ = make_logs(rows)
    moved = count_rows_shuffled(
        spark, lambda: sinks.restate_feed_facts(warehouse, feed, batch_id)
    )
    assert moved < 2.2 * len(rows)
    for name, expected in facts.build_feed_facts(facts.post_contacts(feed)).items():
        assert_same_rows(
            warehouse.table(name).filter("date = DATE '2025-08-01'"), expected
        )


def test_a_hot_post_is_spread_over_the_tasks_of_a_batch(spark, make_logs, target):
    warehouse = Warehouse(spark, target)
    viewers = 40_000
    feed, _ = make_logs([view(user, "2025-08-01") for user in range(viewers)])
    sinks.restate_feed_facts(warehouse, feed, 0)
    of_post = spark.read.parquet(warehouse.path("parts/post_contacts")).filter(
        "end = 1"
    )
    per_file = of_post.groupBy("_metadata.file_path").count().collect()
    assert max(count for _, count in per_file) < viewers / 2
    assert warehouse.table("fact_daily_posts").first().unique_viewers == viewers


def test_implied_times_of_contacts_come_back(spark, awkward):
    contacts = facts.post_contacts(logs.read_feed(spark, awkward))
    for stored in (contacts, facts.nullify_derivable_times(contacts)):
        assert_same_rows(facts.with_implied_times(stored), contacts)


def test_streamed_loads_keep_late_deliveries_and_refresh_the_marts(
    spark, tmp_path, target
):
    folder = tmp_path / "source"
    late = [view(1, "2025-08-01"), view(9, "2025-08-01")]
    source = append_source_files(
        folder, feed_actions=[view(1, "2025-08-01")], late_feed_actions=late
    )
    streams.stream_warehouse(spark, source, target, buckets=2, refresh_marts=True)
    late_rows_reload(spark, source, target)
    moved = [like(1, "2025-08-01 12:00", city="Mill")]
    append_source_files(
        folder, feed_actions=moved, message_actions=[message(2, 1, "2025-08-02")]
    )
    streams.stream_warehouse(spark, source, target, refresh_marts=True)

    append_source_files(folder, feed_actions=late)
    for name in MARTS:
        stored = Warehouse(spark, target).table(name).drop(*ROLL_UP_COLUMNS)
        assert_same_rows(stored, run_sql(source, getattr(dashboard_sql, name.upper())))


def test_a_running_stream_picks_up_files_however_old_they_look(spark, tmp_path, target):
    folder = tmp_path / "source"
    store = TableStore(spark, target)
    source = append_source_files(folder, feed_actions=[view(1, "2025-08-01")])
    append_source_files(tmp_path / "archive", feed_actions=[view(2, "2025-08-02")])
    (archived,) = (tmp_path / "archive" / "feed_actions.parquet").iterdir()
    os.utime(archived, (0, 0))

    def wait_for_slots(count):
        deadline = time.monotonic() + 120
        while store.latest("slot_metrics", SLOT_METRICS).count() < count:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            streams.stream_slot_metrics, spark, source, target, Pace("1 second")
        )
        try:
            wait_for_slots(1)
            (folder / "feed_actions.parquet" / "restored.parquet").hardlink_to(archived)
            wait_for_slots(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert running.result().count() == 2


def test_logs_in_date_folders_can_be_streamed(spark, make_logs, tmp_path):
    rows = make_logs(
        [view(1, "2025-08-01"), view(2, "2025-08-02")], [message(3, 1, "2025-08-02")]
    )
    for name, log in zip((logs.FEED, logs.MESSAGES), rows):
        log.select("*", utc_date()).write.partitionBy("date").parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert set(
        index_by_key(streams.stream_dim_users(spark, str(tmp_path)), "user_id")
    ) == {1, 2, 3}
