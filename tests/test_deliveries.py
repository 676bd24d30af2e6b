"""Tests for schema errors, late-arriving rows and date-partitioned ingestion: no data loss, duplicates or silent nulls."""

import shutil
from itertools import permutations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulsemill.defaults import RUN_DATE
from pulsemill.functions.dates import DAY, Period
from pulsemill.operators import marts
from pulsemill.plans import (
    dashboard_sql,
    experiments,
    tables,
    tables_sql,
    warehouse_sql,
)
from pulsemill.plans import warehouse as jobs
from pulsemill.plans.loading import FEED_FACTS, MESSAGE_FACTS, WarehouseLoader
from pulsemill.sources import logs
from pulsemill.sources.store import TableStore
from pulsemill.sources.validation import ValidationError
from pulsemill.sources.warehouse import MARTS, Warehouse
from tests.building import append_source_files, like, message, view
from tests.comparing import assert_same_rows, index_by_key, to_records, run_sql
from tests.metering import count_rows_read

YESTERDAY = RUN_DATE - DAY


def make_two_day_source(source_dir):
    """Create a source whose logs each have one file for each of the two days before the run date."""
    for day in ("2025-09-07", "2025-09-08"):
        source = append_source_files(
            source_dir,
            feed_actions=[view(1, day)],
            message_actions=[message(2, 1, day)],
        )
    return source


def corrupt_latest_file(source, log, column, new_type=None):
    """Drop a column from a log's latest file, or cast it to `new_type` if given."""
    path = max(Path(logs.table_path(source, log)).iterdir())
    table = pq.read_table(path)
    corrupted = table.drop_columns(column)
    if new_type:
        corrupted = corrupted.append_column(column, table[column].cast(new_type))
    pq.write_table(corrupted, path)


def get_file_mtimes(root):
    return {
        path: path.stat().st_mtime_ns for path in Path(root).glob("*/date=*/*.parquet")
    }


@pytest.mark.parametrize(
    ("log", "column", "new_type", "failing"),
    [
        (logs.FEED, "action", None, FEED_FACTS),
        (logs.FEED, "city", None, ["dim_users"]),
        (logs.MESSAGES, "receiver_id", pa.string(), MESSAGE_FACTS),
    ],
)
def test_schema_mismatch_fails_only_dependent_tables(
    spark, tmp_path, target, log, column, new_type, failing
):
    source = make_two_day_source(tmp_path / "source")
    corrupt_latest_file(source, log, column, new_type)
    jobs.warehouse_daily_load(spark, source, target)
    for name, entry in index_by_key(
        spark.read.parquet(f"{target}/load_log"), "table_name"
    ).items():
        assert (entry["status"] == "failed") == (name in failing)
        if name in failing:
            assert (
                entry["reason"].startswith(f"column {column} is")
                and "part-001" in entry["reason"]
            )
            row_count = Warehouse(spark, target).table(name).count()
            assert entry["rows_before"] == entry["rows_after"] == row_count > 0
    assert Warehouse(spark, target).table("dim_users").filter("city IS NULL").isEmpty()


def test_load_skips_files_for_other_dates(spark, tmp_path, target):
    loader = WarehouseLoader(make_two_day_source(tmp_path), Warehouse(spark, target))
    period = Period.of_day(YESTERDAY)
    loader.require(period)
    assert count_rows_read(spark, loader.read_feed(period).toArrow) == 1


@pytest.mark.parametrize(
    "job",
    [
        jobs.warehouse_backfill,
        jobs.dim_users_upsert,
        tables.copy_table_checked,
        tables.ingest_logs_by_date,
    ],
)
def test_missing_column_in_one_file_fails_job_before_writing(
    spark, tmp_path, target, job
):
    source = make_two_day_source(tmp_path / "source")
    corrupt_latest_file(source, logs.FEED, "city")
    with pytest.raises(ValidationError, match="column city is missing"):
        job(spark, source, target)
    assert not Path(target).exists()


@pytest.mark.parametrize(
    "order", list(permutations(["first", "second", "nightly"]))[::2]
)
def test_late_rows_are_preserved_regardless_of_load_order(
    spark, tmp_path, target, order
):
    source = make_two_day_source(tmp_path / "source")
    late_batches = {
        "first": [view(1, "2025-09-08"), view(9, "2025-09-08")],
        "second": [
            like(1, "2025-09-08 01:00", city="Mill"),
            view(1, "2025-09-07", city="Ford"),
        ],
    }
    paths = {
        name: logs.table_path(
            append_source_files(tmp_path / name, late_feed_actions=rows), logs.LATE_FEED
        )
        for name, rows in late_batches.items()
    }
    jobs.warehouse_daily_load(spark, source, target)
    reports = {}
    for step in order:
        if step == "nightly":
            jobs.warehouse_daily_load(spark, source, target)
        else:
            reports[step] = jobs.late_rows_reload(
                spark, source, target, paths[step]
            ).toArrow()
    assert_same_rows(
        jobs.late_rows_reload(spark, source, target, paths["first"]), reports["first"]
    )

    full_source = append_source_files(
        tmp_path / "source", feed_actions=late_batches["first"] + late_batches["second"]
    )
    warehouse = Warehouse(spark, target)
    for name in ("fact_daily_feed", "fact_daily_posts", "dim_users"):
        expected = run_sql(full_source, getattr(warehouse_sql, name.upper()))
        assert_same_rows(warehouse.table(name), expected)


def test_marts_are_refreshed_when_late_rows_affect_other_dates(spark, tmp_path, target):
    on_time_rows = [view(1, "2025-09-01"), view(2, "2025-09-02"), view(2, "2025-09-08")]
    late_rows = [
        view(1, "2025-09-03", city="Moved"),
        view(2, "2025-09-01", city="Outdated"),
        view(3, "2025-09-09"),
    ]
    messages = [message(4, 1, "2025-09-07"), message(4, 5, "2025-09-08")]
    source = append_source_files(
        tmp_path / "source",
        feed_actions=on_time_rows,
        message_actions=messages,
        late_feed_actions=late_rows,
    )
    for _ in range(2):
        audit = jobs.marts_follow_loads(spark, source, target)
        assert_same_rows(audit, run_sql(source, warehouse_sql.MARTS_FOLLOW_LOADS))
    jobs.warehouse_daily_load(spark, source, target, refresh_marts=True)

    full_source = append_source_files(
        tmp_path / "at_once",
        feed_actions=on_time_rows + late_rows,
        message_actions=messages,
    )
    for name in MARTS:
        mart_df = Warehouse(spark, target).table(name).drop(*marts.ROLL_UP_COLUMNS)
        assert_same_rows(
            mart_df, run_sql(full_source, getattr(dashboard_sql, name.upper()))
        )


def test_ingested_logs_work_as_source_with_partition_pruning(spark, awkward, target):
    tables.ingest_logs_by_date(spark, awkward, target)
    feed = logs.read_feed(spark, awkward).union(logs.read_late_feed(spark, awkward))
    assert_same_rows(logs.read_feed(spark, target), feed)
    assert_same_rows(
        logs.read_messages(spark, target), logs.read_messages(spark, awkward)
    )
    assert logs.read_late_feed(spark, target).isEmpty()
    assert len(to_records(experiments.split_check(spark, target))) == 7

    day_df = logs.read_feed(spark, target, Period.of_day(YESTERDAY))
    assert (
        0 < count_rows_read(spark, day_df.toArrow) == day_df.count() < feed.count() / 20
    )


def test_incremental_ingest_is_idempotent_after_partial_failure(
    spark, tmp_path, target, monkeypatch
):
    source_dir = tmp_path / "source"
    source = make_two_day_source(source_dir)
    tables.ingest_logs_by_date(spark, source, target)
    mtimes_before = get_file_mtimes(target)
    late_rows = [view(1, "2025-09-08"), view(5, "2025-08-01")]
    for _ in range(2):
        append_source_files(source_dir, late_feed_actions=late_rows)

    def fail_on_second_file(
        file_system, file, destination, original_move=TableStore._move
    ):
        if "date=2025-09-08" in destination.toString():
            raise ConnectionError("stopped")
        original_move(file_system, file, destination)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(TableStore, "_move", staticmethod(fail_on_second_file))
        tables.ingest_logs_by_date(spark, source, target)

    expected = run_sql(source, tables_sql.INGEST_LOGS_BY_DATE)
    assert_same_rows(tables.ingest_logs_by_date(spark, source, target), expected)
    mtimes_after = get_file_mtimes(target)
    changed_partitions = {
        path.parent.name for path, _ in mtimes_after.items() - mtimes_before.items()
    }
    assert mtimes_before.items() < mtimes_after.items() and changed_partitions == {
        "date=2025-08-01",
        "date=2025-09-08",
    }

    rebatched_source = append_source_files(
        tmp_path / "recut", late_feed_actions=late_rows[::-1] * 2
    )
    copied_source = str(shutil.copytree(source_dir, tmp_path / "copied"))
    delivery_path = logs.table_path(rebatched_source, logs.LATE_FEED)
    assert_same_rows(
        tables.ingest_logs_by_date(spark, copied_source, target, delivery_path),
        expected,
    )
    assert get_file_mtimes(target) == mtimes_after


def test_ingest_rejects_target_equal_to_source(spark, tmp_path):
    with pytest.raises(ValueError, match="must not be the folder"):
        tables.ingest_logs_by_date(
            spark, make_two_day_source(tmp_path), f"file://{tmp_path}/"
        )
