"""Test log readers, table validation and table storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from pulsemill import runtime
from pulsemill.functions.dates import Period, utc_date
from pulsemill.plans import tables
from pulsemill.sources import logs, schemas
from pulsemill.sources.csv_files import read_csv
from pulsemill.sources.store import TableStore
from pulsemill.sources.validation import ValidationError, validate_table
from pulsemill.sources.warehouse import Warehouse
from tests.building import append_source_files, message, view
from tests.comparing import assert_same_rows, index_by_key, get_single_row, to_records


def test_read_feed_prunes_date_partitions(spark, awkward, tmp_path):
    feed = logs.read_feed(spark, awkward)
    feed_path = logs.table_path(str(tmp_path), logs.FEED)
    feed.select("*", utc_date()).write.partitionBy("date").parquet(feed_path)
    # Deliberately corrupt test file: the read fails unless its partition is pruned.
    Path(feed_path, "date=2025-07-10", "broken.parquet").write_text("not parquet")
    august = Period.of_month(date(2025, 8, 1))
    assert_same_rows(
        logs.read_feed(spark, str(tmp_path), august), feed.filter(august.has_time())
    )


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_read_events_supports_other_file_formats(spark, awkward, target, file_format):
    messages = logs.read_messages(spark, awkward)
    messages.write.save(target, format=file_format)
    actual_df = logs.read_events(
        spark, target, schemas.MESSAGE_ACTIONS, file_format=file_format
    )
    assert_same_rows(actual_df, messages)


def test_validate_table_reports_all_errors(make_logs):
    _, messages = make_logs()
    invalid_df = messages.drop("city").withColumn("age", lit("old"))
    assert validate_table(invalid_df, schemas.MESSAGE_ACTIONS) == [
        "column age is string, not int",
        "column city is missing",
        "it has no rows",
    ]


def test_warehouse_load_rejects_schema_mismatch(spark, target):
    with pytest.raises(
        ValidationError, match="fact_user_connections: column date is missing"
    ):
        Warehouse(spark, target).load("fact_user_connections", spark.range(1))
    assert not Path(target).exists()


def test_replace_partitions_overwrites_only_matching_dates(spark, target):
    store = TableStore(spark, target)
    day1 = date(2025, 8, 1)
    day2 = date(2025, 8, 2)

    def make_df(*rows):
        return spark.createDataFrame(rows, "date date, n int")

    store.replace_partitions(
        "daily", make_df((day1, 1), (day2, 2), (day2, 3)), ["date"]
    )
    store.replace_partitions("daily", make_df((day2, 4)), ["date"])
    assert_same_rows(
        store.read("daily", make_df().schema), make_df((day1, 1), (day2, 4))
    )


def test_failed_publish_keeps_previous_snapshot(spark, target):
    store = TableStore(spark, target)
    df = spark.range(5)
    assert store.latest("numbers", df.schema).isEmpty()
    store.publish("numbers", df)
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            "numbers", df.selectExpr("if(id < 4, id, raise_error('stopped')) AS id")
        )
    assert store.latest("numbers", df.schema).count() == 5
    store.publish("numbers", store.latest("numbers", df.schema).filter("id > 2"))
    assert store.latest("numbers", df.schema).count() == 2


def test_store_defaults_to_unique_root_in_shared_dir(spark):
    assert TableStore(spark).root.startswith(runtime.get_shared_dir(spark))
    assert TableStore(spark).root != TableStore(spark).root


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_evaluates_once_without_caching(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(batch.num_rows)
            yield batch

    df = runtime.materialize(spark.range(100).mapInArrow(count_rows, "id long"))
    assert (df.count(), df.filter("id < 10").count(), rows_evaluated.value) == (
        100,
        10,
        100,
    )
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results, df = [], spark.range(3)
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(df.count())
        )
    assert results == [3]


def test_union_of_copied_and_rejected_rows_equals_source(spark, awkward, target):
    for _ in range(2):
        tables.copy_table_checked(spark, awkward, target)
    copied_df, rejected_df = (
        spark.read.parquet(f"{target}/feed_{name}") for name in ("copy", "rejects")
    )
    columns = schemas.FEED_ACTIONS.names
    combined_df = copied_df.select(columns).union(rejected_df.select(columns))
    assert_same_rows(combined_df, logs.read_feed(spark, awkward))
    for row in to_records(rejected_df):
        out_of_range_cols = [
            name for name in tables.CODE_RANGES if not 0 <= (row[name] or 0) <= 255
        ]
        assert row["offending_columns"] == ",".join(out_of_range_cols)


def test_copy_rejects_schema_mismatch(spark, make_logs, tmp_path, target):
    feed, _ = make_logs([view(1, "2025-08-01")])
    invalid_df = feed.withColumn("age", col("age").cast("string"))
    invalid_df.write.parquet(logs.table_path(str(tmp_path), logs.FEED))
    with pytest.raises(ValidationError, match="column age is string"):
        tables.copy_table_checked(spark, str(tmp_path), target)
    assert not Path(target).exists()


def test_csv_export_round_trips_special_strings(spark, tmp_path, target):
    # Synthetic edge-case strings chosen to stress CSV quoting, escaping and null handling.
    values = [
        *(
            "null",
            "NULL",
            "\\N",
            " ",
            " x ",
            "\t",
            ",",
            '"',
            '""',
            '","',
            "\\",
            '\\"',
            "a\\",
        ),
        *(
            "\n",
            "\r",
            "\r\n",
            "a\r\nb\rc\n",
            "\0",
            "#x",
            "\ufeffx",
            "\u00e9",
            " ",
            "\U0001f600",
        ),
        "long " * 20_000,
        None,
    ]
    rows = [
        message(n, 0, "2025-08-31 23:59:59.000001", city=value)
        for n, value in enumerate(values)
    ]
    source = append_source_files(
        tmp_path / "source", message_actions=[*rows, message(99, 0, "2025-09-01")]
    )
    for _ in range(2):
        exported_df = tables.export_csv(spark, source, target)
    assert index_by_key(exported_df, "user_id") == {row["user_id"]: row for row in rows}


@pytest.mark.parametrize("content", ["id,n\n1,x\n", "id,n\n1,2,3\n", "n,id\n1,2\n"])
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    # Deliberately malformed test files: wrong type, extra field and reordered header.
    (tmp_path / "rows.csv").write_text(content)
    schema = spark.range(1).selectExpr("id", "1 AS n").schema
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), schema).collect()


def test_csv_export_date_range_can_span_months(spark, tmp_path):
    rows = [
        message(n, 0, day)
        for n, day in enumerate(["2025-07-30", "2025-07-31", "2025-08-02"])
    ]
    source = append_source_files(tmp_path, message_actions=rows)
    date_range = {"first_day": date(2025, 7, 31), "last_day": date(2025, 8, 1)}
    exported_df = tables.export_csv(spark, source, **date_range)
    assert get_single_row(exported_df)["user_id"] == 1
