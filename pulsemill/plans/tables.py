"""Jobs that ingest, copy, export and profile the raw logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsemill.defaults import RUN_DATE
from pulsemill.functions.dates import DAY, Period, month_start, utc_date
from pulsemill.functions.measures import named
from pulsemill.operators import quality
from pulsemill.operators.combine import union_with_label
from pulsemill.runtime import map_concurrently, run_concurrently
from pulsemill.sources import logs
from pulsemill.sources.copying import copy_table
from pulsemill.sources.csv_files import read_csv, write_csv
from pulsemill.sources.dated_log import LATE, ON_TIME, DatedLog
from pulsemill.sources.files import require_columns
from pulsemill.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from pulsemill.sources.store import TableStore

# The typed copy of the feed stores each of these columns as an unsigned byte.
CODE_RANGES = {"gender": (0, 255), "age": (0, 255), "exp_group": (0, 255)}

# Optional tables that a source directory may contain alongside the logs.
_SIDE_TABLES = ("experiments.parquet", "special_days.parquet", "stored_users.parquet")


def ingest_logs_by_date(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
) -> DataFrame:
    """Append both logs and late feed rows, unchanged, to a date-partitioned store.

    Returns statistics per service and date. Any other job can use the store as its source and then
    reads only the partitions it needs. `delivery` is the path to the late rows and defaults to the
    source's late feed, if present. Previously ingested files are skipped, and nothing is written if
    any file is missing a column.
    """
    store = TableStore(spark, target)
    source_store = TableStore(spark, source)
    if store.is_same_folder(source_store):
        raise ValueError(
            "the store by date must not be the folder that it is filled from"
        )
    feed, messages = (
        DatedLog(store, name, schema) for name, schema in logs.SCHEMAS.items()
    )
    inputs = [
        (feed, logs.table_path(source, logs.FEED), ON_TIME),
        (messages, logs.table_path(source, logs.MESSAGES), ON_TIME),
    ]
    if delivery or source_store.exists(f"{logs.LATE_FEED}.parquet"):
        inputs.append((feed, delivery or logs.table_path(source, logs.LATE_FEED), LATE))
    validated_batches = map_concurrently(
        spark, lambda args: DatedLog.examine(*args), inputs
    )

    def append_batches(log: DatedLog) -> None:
        for (target_log, _, _), batch in zip(inputs, validated_batches):
            if target_log is log:
                log.add(batch)

    def copy_side_tables() -> None:
        existing_tables = filter(source_store.exists, _SIDE_TABLES)
        store.replace_all(
            {
                name: spark.read.parquet(source_store.path(name))
                for name in existing_tables
            }
        )
        # Late rows are merged into the stored feed, so the late feed table is left empty.
        store.create(f"{logs.LATE_FEED}.parquet")

    run_concurrently(
        spark,
        lambda: append_batches(feed),
        lambda: append_batches(messages),
        copy_side_tables,
    )
    agg_exprs = {
        "row_count": "count(*)",
        "late_rows": f"count_if(kind = '{LATE}')",
        "users": "count(DISTINCT user_id)",
        "first_time": "min(time)",
        "last_time": "max(time)",
    }
    stored_logs = {
        "feed": feed.read_with_kind(),
        "messenger": messages.read_with_kind(),
    }
    return (
        union_with_label("service", stored_logs)
        .groupBy("service", "date")
        .agg(*named(agg_exprs))
    )


def copy_table_checked(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the feed log to a typed table, quarantine invalid rows, and reconcile counts by month.

    Nothing is written if any log file has a missing column or a type mismatch.
    Rejected rows are written in full to `feed_rejects`, along with their `offending_columns`.
    """
    require_columns(spark, logs.table_path(source, logs.FEED), FEED_ACTIONS)

    store = TableStore(spark, target)
    month_cols = ["month_start"]
    feed = logs.read_feed(spark, source).select("*", month_start(utc_date()))
    copied_df, rejected_df = copy_table(store, "feed", feed, CODE_RANGES, month_cols)

    dfs_by_label = {
        "source_rows": feed,
        "copied_rows": copied_df,
        "rejected_rows": rejected_df,
    }
    labeled_df = union_with_label(
        "counted", {name: df.select(*month_cols) for name, df in dfs_by_label.items()}
    )
    count_exprs = {name: f"count_if(counted = '{name}')" for name in dfs_by_label}
    return labeled_df.groupBy(*month_cols).agg(*named(count_exprs))


def export_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Export the full message log as CSV partitioned by month, and read back a date range.

    The range defaults to the last complete calendar month as of `run_date`.
    """
    last_month = Period.of_month(run_date.replace(day=1) - DAY)
    period = Period(first_day or last_month.first, last_day or last_month.last)
    path = TableStore(spark, target).path("message_actions_csv")
    messages = logs.read_messages(spark, source).select("*", month_start(utc_date()))
    write_csv(messages, path, partition_by=["month_start"])

    partition_filter = col("month_start").between(
        period.first.replace(day=1), period.last
    )
    exported_df = read_csv(spark, path, messages.schema).filter(
        partition_filter & period.has_time()
    )
    return exported_df.select(*MESSAGE_ACTIONS.names)


def profile_table(spark: SparkSession, source: str) -> DataFrame:
    """Profile the raw feed log: duplicate, null, zero and negative counts, and summary stats."""
    return quality.profile_table(logs.read_feed(spark, source))
