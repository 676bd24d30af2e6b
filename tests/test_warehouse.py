"""Test facts, dimensions and marts on hand-computed cases, plus load idempotency and recovery."""

from datetime import date
from pathlib import Path

import pytest

from pulsemill.defaults import RUN_DATE
from pulsemill.functions.dates import DAY, Period
from pulsemill.operators import dimensions, facts, marts
from pulsemill.plans import dashboard_sql, warehouse_sql
from pulsemill.plans import warehouse as jobs
from pulsemill.plans.loading import FEED_FACTS, WarehouseLoader, rebuild_marts
from pulsemill.sources import logs
from pulsemill.sources.validation import ValidationError
from pulsemill.sources.warehouse import FACT_KEYS, Warehouse
from tests.building import (
    generate_dirty_tables,
    append_source_files,
    like,
    message,
    view,
)
from tests.comparing import assert_same_rows, index_by_key, get_single_row, run_sql
from tests.metering import count_rows_shuffled
from tests.plan_checks import get_physical_plan


@pytest.fixture(scope="module")
def last_days(tmp_path_factory):
    """Write the September rows of the dirty logs, plus late feed rows, and return the source path."""
    tables = generate_dirty_tables()
    table_names = ("feed_actions", "message_actions")
    recent_tables = {
        name: [row for row in tables[name] if row["time"].month == 9]
        for name in table_names
    }
    late_rows = [
        view(8_000, "2025-09-03 12:00"),
        like(0, "2025-09-05 19:10"),
        recent_tables[table_names[0]][0],
    ]
    return append_source_files(
        tmp_path_factory.mktemp("last_days"),
        late_feed_actions=late_rows,
        **recent_tables,
    )


def get_file_mtimes(target, table):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(target, table).glob("date=*/*.parquet")
    }


def assert_matches_full_rebuild(spark, source, target):
    warehouse = Warehouse(spark, target)
    for name in FACT_KEYS:
        assert_same_rows(
            warehouse.table(name), run_sql(source, getattr(warehouse_sql, name.upper()))
        )
    expected_users = run_sql(source, warehouse_sql.DIM_USERS).drop_columns("version")
    assert_same_rows(warehouse.table("dim_users").drop("version"), expected_users)


def test_avg_view_to_like_is_weighted_by_row_count(make_logs):
    time_prefix = "2025-08-01 00:"
    feed, _ = make_logs(
        [
            *(
                view(1, time_prefix + "00:00"),
                view(1, time_prefix + "00:10"),
                like(1, time_prefix + "00:30"),
            ),
            *(
                view(1, time_prefix + "01:40", post=2),
                like(1, time_prefix + "01:50", post=2),
            ),
        ]
    )
    row = get_single_row(facts.fact_daily_feed(facts.post_contacts(feed)))
    assert (row["posts"], row["views"], row["likes"]) == (2, 3, 2)
    assert (row["avg_time_between_views"], row["avg_time_between_likes"]) == (50, 80)
    assert row["avg_view_to_like_seconds"] == (3 * 30 + 2 * 10) / 5


def test_like_before_view_has_null_delay(make_logs):
    feed, _ = make_logs([like(1, "2025-08-01 10:00"), view(1, "2025-08-01 11:00")])
    for fact_df in facts.build_feed_facts(facts.post_contacts(feed)).values():
        averages = [
            value
            for name, value in get_single_row(fact_df).items()
            if name.startswith("avg")
        ]
        assert averages == [None] * 3


def test_receive_only_users_are_in_messenger_fact_but_not_dim_users(make_logs):
    feed, messages = make_logs(
        [], [message(0, 2, "2025-08-01"), message(1, 2, "2025-08-01")]
    )
    users = index_by_key(
        facts.fact_daily_messenger(facts.message_edges(messages)), "user_id"
    )
    assert set(users) == {0, 1, 2}
    assert (users[2]["users_received"], users[2]["messages_sent"]) == (2, 0)
    assert users[2]["avg_time_between_messages_received"] == 0
    assert set(
        index_by_key(dimensions.dim_users(feed, messages, RUN_DATE), "user_id")
    ) == {0, 1}


def test_fully_churned_cohort_keeps_retention_denominator(make_logs):
    mart = index_by_key(
        marts.mart_app_daily_from_logs(*make_logs([view(1, "2025-08-01")])), "date"
    )
    day_7_row = mart[date(2025, 8, 8)]
    assert (day_7_row["total_users"], day_7_row["new_users_7_days_ago"]) == (0, 1)


def test_date_dimension(spark):
    days = index_by_key(dimensions.dim_dates(spark, date(2025, 1, 1)), "date")
    assert len(days) == 730
    for day, row in days.items():
        assert row == {
            "date": day,
            "day_of_week": day.isoweekday(),
            "day_name": f"{day:%A}",
            "month": day.month,
            "month_name": f"{day:%B}",
            "quarter": (day.month + 2) // 3,
            "year": day.year,
            "is_weekend": day.isoweekday() > 5,
            "week_number": day.isocalendar().week,
        }


def test_upsert_dim_users_is_idempotent(spark, awkward):
    batch_df = dimensions.dim_users(*logs.read_logs(spark, awkward), RUN_DATE)
    existing_df = logs.read_stored_users(spark, awkward)
    merged_df = dimensions.upsert_dim_users(existing_df, batch_df).drop("outcome")
    assert_same_rows(
        dimensions.upsert_dim_users(merged_df, batch_df).drop("outcome"), merged_df
    )


def test_consecutive_daily_upserts_preserve_existing_users(spark, tmp_path, target):
    feed = [view(1, "2025-09-07"), view(2, "2025-09-08")]
    source = append_source_files(tmp_path / "source", feed_actions=feed)
    jobs.dim_users_upsert(spark, source, target, RUN_DATE - DAY)
    merged_df = jobs.dim_users_upsert(spark, source, target).select(
        "user_id", "outcome"
    )
    assert dict(merged_df.collect()) == {1: "kept", 2: "inserted"}


def test_backfill_is_idempotent(spark, last_days, target):
    for _ in range(2):
        jobs.warehouse_backfill(spark, last_days, target)
    assert_matches_full_rebuild(spark, last_days, target)
    for name in ("mart_app_daily", "mart_feed_daily", "mart_messenger_daily"):
        mart_df = spark.read.parquet(f"{target}/{name}").drop(*marts.ROLL_UP_COLUMNS)
        assert_same_rows(
            mart_df, run_sql(last_days, getattr(dashboard_sql, name.upper()))
        )


def test_results_exclude_later_dates_already_in_target(spark, last_days, target):
    jobs.warehouse_backfill(spark, last_days, target, RUN_DATE + DAY)
    for job in (jobs.warehouse_backfill, jobs.fact_daily_posts):
        expected = run_sql(last_days, getattr(warehouse_sql, job.__name__.upper()))
        assert_same_rows(job(spark, last_days, target), expected)
    mart_df = Warehouse(spark, target).table("mart_app_daily")
    assert_same_rows(mart_df, run_sql(last_days, dashboard_sql.MART_APP_DAILY))


def test_extracts_reuse_materialized_aggregate_without_rescanning_logs(
    spark, last_days, target
):
    extracts = WarehouseLoader(last_days, Warehouse(spark, target)).extract(
        Period.before(RUN_DATE)
    )
    assert not any(
        "FileScan" in get_physical_plan(extract) for extract in extracts.values()
    )


def test_contacts_are_partially_aggregated_before_fact_shuffles(
    spark, tmp_path, target
):
    days = [f"2025-08-{day:02d}" for day in range(1, 21)]
    feed = [
        view(user, day, post)
        for day in days
        for user in range(16)
        for post in range(16)
    ]
    loader = WarehouseLoader(
        append_source_files(tmp_path / "source", feed_actions=feed),
        Warehouse(spark, target),
    )
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        extracts = loader.extract(Period.before(RUN_DATE), FEED_FACTS)
    finally:
        spark.conf.unset(coalesce_conf_key)
    for fact_df in extracts.values():
        assert (
            count_rows_shuffled(spark, fact_df.toArrow)
            < 2 * fact_df.count()
            == 2 * 16 * len(days)
        )


def test_rebuild_marts_shuffles_facts_once(spark, make_logs, target):
    user_days = [
        (user, f"2025-08-{day:02d}") for user in range(300) for day in range(1, 21)
    ]
    feed, messages = make_logs(
        [view(user, day) for user, day in user_days],
        [message(user, user, day) for user, day in user_days],
    )
    warehouse = Warehouse(spark, target)
    warehouse.load_all(
        {
            "fact_daily_feed": facts.fact_daily_feed(facts.post_contacts(feed)),
            "fact_daily_messenger": facts.fact_daily_messenger(
                facts.message_edges(messages)
            ),
            "dim_users": dimensions.dim_users(feed, messages, RUN_DATE),
        }
    )
    fact_row_count = 2 * len(user_days)
    assert (
        count_rows_shuffled(spark, lambda: rebuild_marts(warehouse))
        < 1.2 * fact_row_count
    )
    app_mart_df = warehouse.table("mart_app_daily")
    assert app_mart_df.groupBy().sum("both_services_users").first()[0] == len(user_days)


def test_daily_load_matches_full_rebuild_after_failure(
    spark, last_days, target, monkeypatch
):
    jobs.warehouse_daily_load(spark, last_days, target, RUN_DATE - DAY)
    mtimes_before = get_file_mtimes(target, "fact_daily_feed")

    def fail_on_posts_fact(warehouse, name, df, original_load=Warehouse.load):
        if name == "fact_daily_posts":
            raise ConnectionError("stopped")
        original_load(warehouse, name, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "load", fail_on_posts_fact)
        jobs.warehouse_daily_load(spark, last_days, target)
    for _ in range(2):
        report_df = jobs.warehouse_daily_load(spark, last_days, target)
        assert_same_rows(
            report_df, run_sql(last_days, warehouse_sql.WAREHOUSE_DAILY_LOAD)
        )

    assert_matches_full_rebuild(spark, last_days, target)
    assert mtimes_before.items() < get_file_mtimes(target, "fact_daily_feed").items()


def test_first_daily_load_preserves_previously_upserted_users(spark, tmp_path, target):
    source = append_source_files(
        tmp_path / "source",
        feed_actions=[view(1, "2025-09-01"), view(2, "2025-09-08")],
        stored_users=[{"user_id": 3, "version": date(2025, 7, 1)}],
    )
    jobs.dim_users_upsert(spark, source, target)
    jobs.warehouse_daily_load(spark, source, target)
    assert set(
        index_by_key(Warehouse(spark, target).table("dim_users"), "user_id")
    ) == {1, 2, 3}


def test_empty_extract_logs_failure_without_blocking_other_tables(
    spark, tmp_path, target
):
    source = append_source_files(
        tmp_path / "source",
        feed_actions=[view(1, "2025-09-08")],
        message_actions=[message(2, 3, "2025-09-07")],
    )
    with pytest.raises(ValidationError, match="some tables were not loaded"):
        jobs.warehouse_daily_load(spark, source, target, strict=True)
    load_log = index_by_key(spark.read.parquet(f"{target}/load_log"), "table_name")
    outcomes = {
        key: (row["status"], row["reason"], row["rows_after"])
        for key, row in load_log.items()
    }
    assert outcomes == {
        "fact_daily_feed": ("loaded", None, 1),
        "fact_daily_posts": ("loaded", None, 1),
        "fact_daily_messenger": ("failed", "it has no rows", 2),
        "fact_user_connections": ("failed", "it has no rows", 1),
        "dim_users": ("loaded", None, 2),
    }


def test_late_rows_reload_is_idempotent_and_rewrites_only_affected_partitions(
    spark, last_days, target
):
    jobs.warehouse_backfill(spark, last_days, target, RUN_DATE + DAY)
    mtimes_before = get_file_mtimes(target, "fact_daily_feed")
    for _ in range(2):
        changed_df = jobs.late_rows_reload(spark, last_days, target)

    full_feed_df = logs.read_feed(spark, last_days).union(
        logs.read_late_feed(spark, last_days)
    )
    for name, expected in facts.build_feed_facts(
        facts.post_contacts(full_feed_df)
    ).items():
        assert_same_rows(Warehouse(spark, target).table(name), expected)
    rewritten_files = (
        get_file_mtimes(target, "fact_daily_feed").items() - mtimes_before.items()
    )
    affected_partitions = {
        f"date={day}" for day, _ in index_by_key(changed_df, "date", "user_id")
    }
    assert {path.parent.name for path, _ in rewritten_files} == affected_partitions
