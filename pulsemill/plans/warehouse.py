"""Jobs that build the star schema and load it incrementally."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from pulsemill.defaults import CALENDAR_START, RUN_DATE
from pulsemill.functions.dates import ALL_TIME, DAY, Period, utc_date
from pulsemill.operators import dimensions, facts, marts
from pulsemill.operators.combine import union_with_label
from pulsemill.plans.loading import (
    FEED_FACTS,
    LOADED_TABLES,
    WarehouseLoader,
    collect_event_dates,
    rebuild_marts,
)
from pulsemill.runtime import map_concurrently, run_concurrently
from pulsemill.sources import logs
from pulsemill.sources.dated_log import LATE
from pulsemill.sources.schemas import FEED_ACTIONS
from pulsemill.sources.validation import ValidationError, validate_table
from pulsemill.sources.warehouse import FACT_KEYS, MARTS, SCHEMAS, Warehouse

logger = logging.getLogger(__name__)

_LOAD_LOG = """array<struct<
    table_name string, status string, extracted_rows bigint,
    rows_before bigint, rows_after bigint, reason string
>>"""


def warehouse_backfill(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    calendar_start: date = CALENDAR_START,
) -> DataFrame:
    """Backfill the star schema and its marts from all complete days and return a table summary.

    Nothing is written if a source file in that period is missing a column. Writes are idempotent,
    so an interrupted run can simply be retried. Later dates in the target are left unchanged and
    are excluded from both the marts and the summary.
    """
    warehouse = Warehouse(spark, target)
    period = Period.before(run_date)
    loader = WarehouseLoader(source, warehouse)
    loader.require(period)
    tables = loader.extract(period) | {
        "dim_dates": dimensions.dim_dates(spark, calendar_start)
    }
    loader.load_history(tables)
    rebuild_marts(warehouse, period)
    summaries = map_concurrently(
        spark, lambda name: _summarize_table(warehouse, name, period), tables
    )
    return union_with_label("table_name", dict(zip(tables, summaries)))


def warehouse_daily_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    strict: bool = False,
    refresh_marts: bool = False,
) -> DataFrame:
    """Load yesterday's data into the warehouse at `target`, validating each table independently.

    A table fails validation if its extract is empty, or if a required column is missing or has the
    wrong type in a source file. A failed table is left unchanged and does not block the others.
    The reason is logged and recorded in the `load_log` table, and with `strict` the job raises at
    the end. A table with no history is first backfilled with the days before yesterday. Rerunning
    the same date, even after an interruption, produces the same rows and the same report.
    """
    warehouse = Warehouse(spark, target)
    day = run_date - DAY
    loader = WarehouseLoader(source, warehouse)
    history_period = Period.before(day)
    errors, daily_errors = run_concurrently(
        spark,
        lambda: loader.problems(history_period, loader.without_history()),
        lambda: loader.problems(Period.of_day(day)),
    )
    if tables_to_backfill := [
        name for name in loader.without_history() if name not in errors
    ]:
        loader.load_history(
            loader.merged(loader.extract(history_period, tables_to_backfill))
        )

    errors |= daily_errors
    extracts, row_counts = run_concurrently(
        spark,
        lambda: loader.extract(
            Period.of_day(day), [n for n in LOADED_TABLES if n not in errors]
        ),
        lambda: _count_table_rows(
            dict(
                zip(
                    LOADED_TABLES,
                    map_concurrently(spark, warehouse.table, LOADED_TABLES),
                )
            ),
            day,
        ),
    )
    validation_results = map_concurrently(
        spark, lambda n: validate_table(extracts[n], SCHEMAS[n]), extracts
    )
    errors |= {
        name: "; ".join(messages)
        for name, messages in zip(extracts, validation_results)
        if messages
    }
    for name, reason in errors.items():
        logger.warning("%s was not loaded: %s", name, reason)

    rows_before_key = f"rows_before/run_date={run_date}"
    if not warehouse.exists(rows_before_key):
        warehouse.write_note(
            rows_before_key, {name: total for name, (total, _) in row_counts.items()}
        )
    valid_extracts = {
        name: extract for name, extract in extracts.items() if name not in errors
    }
    warehouse.load_all(loader.merged(valid_extracts))

    log_df = _build_load_log(
        warehouse,
        day,
        valid_extracts,
        errors,
        warehouse.read_note(rows_before_key),
        row_counts,
    )
    stored_log_df = warehouse.replace(f"load_log/run_date={run_date}", log_df)
    if refresh_marts:
        rebuild_marts(warehouse)
    if strict and errors:
        raise ValidationError(
            f"some tables were not loaded; see {warehouse.path('load_log')}"
        )
    return stored_log_df.drop("reason")


def marts_follow_loads(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    delivery: str | None = None,
) -> DataFrame:
    """Run a backfill, a nightly load and a late-data load, auditing the marts after each stage.

    Each stage refreshes the three marts and records their daily totals in `mart_log`. Stages that
    are already logged are skipped, so an interrupted job can resume. `delivery` is the path of the
    late-arriving feed rows and defaults to the source's late feed. Late rows that fall on the run
    date are deferred until that date is loaded.
    """
    warehouse = Warehouse(spark, target)
    period = Period.before(run_date)
    path = delivery or logs.table_path(source, logs.LATE_FEED)
    late_delivery = warehouse.late_feed.examine(path, LATE)

    def run_backfill() -> DataFrame:
        warehouse_backfill(spark, source, warehouse.root, run_date - DAY)
        return _compute_mart_totals(warehouse)

    def run_nightly_load() -> DataFrame:
        warehouse_daily_load(spark, source, warehouse.root, run_date)
        rebuild_marts(warehouse, period)
        return _compute_mart_totals(warehouse)

    def run_late_load() -> DataFrame:
        late_df = logs.read_events(spark, path, FEED_ACTIONS, period)
        warehouse.late_feed.add(late_delivery)
        WarehouseLoader(source, warehouse).restate(
            late_df, collect_event_dates(late_df)
        )
        rebuild_marts(warehouse, period)
        return _compute_mart_totals(warehouse)

    log_prefix = f"mart_log/run_date={run_date}"
    totals_by_stage = {
        "backfill": warehouse.once(f"{log_prefix}/load=backfill", run_backfill),
        "nightly": warehouse.once(f"{log_prefix}/load=nightly", run_nightly_load),
        "late": warehouse.once(
            f"{log_prefix}/load=late_{late_delivery.checksum:x}", run_late_load
        ),
    }
    return union_with_label("stage", totals_by_stage)


def fact_daily_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    days: int | None = None,
) -> DataFrame:
    """Load daily feed activity per user, for all complete days or the last `days`."""
    return _write_fact(
        spark, source, target, "fact_daily_feed", Period.before(run_date, days)
    )


def fact_daily_posts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    days: int | None = None,
) -> DataFrame:
    """Load daily reach and timing metrics per post, for all complete days or the last `days`."""
    return _write_fact(
        spark, source, target, "fact_daily_posts", Period.before(run_date, days)
    )


def fact_daily_messenger(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    days: int | None = None,
) -> DataFrame:
    """Load daily sent and received metrics per user, for all complete days or the last `days`."""
    return _write_fact(
        spark, source, target, "fact_daily_messenger", Period.before(run_date, days)
    )


def fact_user_connections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    days: int | None = None,
) -> DataFrame:
    """Load daily sender-receiver message counts, for all complete days or the last `days`."""
    period = Period.before(run_date, days)
    return _write_fact(spark, source, target, "fact_user_connections", period)


def dim_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Rebuild the user dimension with each user's latest attributes across all complete days."""
    warehouse = Warehouse(spark, target)
    feed_df, messages_df = WarehouseLoader(source, warehouse).read_logs(
        Period.before(run_date)
    )
    warehouse.load("dim_users", dimensions.dim_users(feed_df, messages_df, run_date))
    return warehouse.table("dim_users")


def dim_users_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert yesterday's users into the user dimension, keeping each user's highest version.

    The existing rows are the union of the raw `stored_users` table and the warehouse's current
    dimension. The result is published as a new snapshot, so the previous one stays readable during
    the write. Nothing is merged if a user column is missing or has the wrong type in any of
    yesterday's files.
    """
    warehouse = Warehouse(spark, target)
    yesterday = Period.before(run_date, 1)
    loader = WarehouseLoader(source, warehouse)
    loader.require(yesterday, ["dim_users"])
    updates_df = dimensions.dim_users(*loader.read_logs(yesterday), run_date)
    existing_df = logs.read_stored_users(spark, source).unionByName(
        warehouse.table("dim_users")
    )
    return warehouse.publish(
        "dim_users", dimensions.upsert_dim_users(existing_df, updates_df)
    )


def late_rows_reload(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    delivery: str | None = None,
    refresh_marts: bool = False,
) -> DataFrame:
    """Restate both feed facts for dates with late-arriving rows and return the changed user-days.

    `delivery` is the path of the late rows and defaults to the source's late feed. The rows are
    persisted in the warehouse, so later rebuilds of those dates include them. The metrics from
    before the reload are persisted too, so replaying a delivery is a no-op that returns the same
    report. Facts with no history are first backfilled from the log. If the user dimension exists,
    it is also updated from the late rows.
    """
    warehouse = Warehouse(spark, target)
    join_keys = ["date", "user_id"]
    loader = WarehouseLoader(source, warehouse)
    path = delivery or logs.table_path(source, logs.LATE_FEED)
    late_delivery = warehouse.late_feed.examine(path, LATE)
    if tables_to_backfill := loader.without_history(FEED_FACTS):
        loader.require(ALL_TIME, tables_to_backfill)
        loader.load_history(loader.extract(ALL_TIME, tables_to_backfill))
    late_df = logs.read_events(spark, path, FEED_ACTIONS)
    affected_dates = collect_event_dates(late_df)

    def compute_baseline() -> DataFrame:
        affected_keys_df = late_df.select(utc_date(), "user_id").distinct()
        return affected_keys_df.join(
            warehouse.on_dates("fact_daily_feed", affected_dates), join_keys, "left"
        ).select(
            *join_keys,
            expr("views IS NULL AS is_new"),
            expr("coalesce(views, 0) AS views_before"),
            expr("coalesce(likes, 0) AS likes_before"),
        )

    def compute_changes() -> DataFrame:
        return baseline_df.join(
            warehouse.on_dates("fact_daily_feed", affected_dates), join_keys
        ).select(
            *baseline_df.columns,
            "posts",
            "views",
            "likes",
            "first_view_time",
            "last_view_time",
        )

    partition = f"delivery={late_delivery.checksum:x}"
    baseline_df = warehouse.once(f"before_late_rows/{partition}", compute_baseline)
    warehouse.late_feed.add(late_delivery)
    loader.restate(late_df, affected_dates)
    if refresh_marts:
        rebuild_marts(warehouse)
    return warehouse.once(f"late_row_changes/{partition}", compute_changes)


def _write_fact(
    spark: SparkSession, source: str, target: str | None, name: str, period: Period
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    if name in FEED_FACTS:
        tables = facts.build_feed_facts(
            facts.post_contacts(WarehouseLoader(source, warehouse).read_feed(period))
        )
    else:
        tables = facts.build_message_facts(
            facts.message_edges(logs.read_messages(spark, source, period))
        )
    warehouse.load(name, tables[name])
    return warehouse.table(name).filter(period.has_date())


def _count_table_rows(
    tables: Mapping[str, DataFrame], day: date
) -> dict[str, tuple[int, int]]:
    """Count each table's total rows and the rows a load of `day` overwrites, in a single action."""
    overwrite_flags = {
        name: table.select(
            (col("date") == day if name in FACT_KEYS else lit(True)).alias("is")
        )
        for name, table in tables.items()
    }
    counts = (
        union_with_label("name", overwrite_flags)
        .groupBy("name")
        .agg(count("*"), count_if("is"))
        .collect()
    )
    return dict.fromkeys(tables, (0, 0)) | {
        name: (total, overwritten) for name, total, overwritten in counts
    }


def _build_load_log(
    warehouse: Warehouse,
    day: date,
    loaded_tables: Mapping[str, DataFrame],
    errors: Mapping[str, str],
    rows_before: Mapping[str, int],
    row_counts: Mapping[str, tuple[int, int]],
) -> DataFrame:
    """Build one load log row per table, recounting only the data that was just written."""
    tables_to_count = {name: warehouse.on_dates(name, [day]) for name in FACT_KEYS}
    tables_to_count["dim_users"] = warehouse.table("dim_users")
    tables_to_count["extracted_users"] = loaded_tables.get(
        "dim_users", tables_to_count["dim_users"].limit(0)
    )
    new_counts = {
        name: total
        for name, (total, _) in _count_table_rows(tables_to_count, day).items()
    }

    def build_entry(name: str) -> Column:
        extracted_rows = (
            new_counts[name if name in FACT_KEYS else "extracted_users"]
            if name in loaded_tables
            else 0
        )
        total, overwritten = row_counts[name]
        status = "loaded" if name in loaded_tables else "failed"
        rows_after = total - overwritten + new_counts[name]
        values = (
            name,
            status,
            extracted_rows,
            rows_before[name],
            rows_after,
            errors.get(name),
        )
        return struct(*map(lit, values))

    entries = array(*map(build_entry, LOADED_TABLES)).cast(_LOAD_LOG)
    return warehouse.spark.range(1, numPartitions=1).select(inline(entries))


def _compute_mart_totals(warehouse: Warehouse) -> DataFrame:
    return union_with_label(
        "mart",
        {
            name: marts.compute_daily_totals(name, warehouse.table(name))
            for name in MARTS
        },
    )


def _summarize_table(warehouse: Warehouse, name: str, period: Period) -> DataFrame:
    table = warehouse.table(name)
    date_col = "version" if name == "dim_users" else "date"
    events_expr = facts.EVENT_COUNTS.get(name)
    event_count_expr = (
        f"coalesce(sum({events_expr}), 0)" if events_expr else "bigint(NULL)"
    )
    return (table.filter(period.has_date()) if name in FACT_KEYS else table).selectExpr(
        "count(*) AS row_count",
        f"min({date_col}) AS first_date",
        f"max({date_col}) AS last_date",
        f"{event_count_expr} AS event_count",
    )
