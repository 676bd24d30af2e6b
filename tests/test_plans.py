"""Tests for predicate pushdown, column pruning and the physical plan checks."""

import re

import pytest

from pulsemill.plans import dashboard, inference, monitoring, report
from pulsemill.plans.tables import ingest_logs_by_date
from pulsemill.plans.trials import ExperimentSet
from pulsemill.sources import logs
from tests.building import append_source_files, experiment, view
from tests.comparing import assert_same_rows
from tests.metering import count_rows_read
from tests.plan_checks import get_physical_plan, find_scalability_issues


@pytest.fixture
def feed_scan(spark, sample):
    """Yield a function that returns the untruncated feed FileScan line of a job's physical plan."""
    conf_key = "spark.sql.maxMetadataStringLength"
    spark.conf.set(conf_key, 100_000)
    yield lambda job: re.search(
        r"FileScan .*/feed_actions.*", get_physical_plan(job(spark, sample))
    ).group()
    spark.conf.unset(conf_key)


def test_report_prunes_columns_and_pushes_down_time_filter(feed_scan):
    scan = feed_scan(report.dau_by_service)
    assert "ReadSchema: struct<user_id:bigint,time:timestamp>" in scan
    assert (
        "GreaterThanOrEqual(time,2025-08-2" in scan
        and "LessThan(time,2025-09-0" in scan
    )


def test_experiment_prunes_columns_and_pushes_down_time_filter(feed_scan):
    scan = feed_scan(inference.delta_method_test)
    assert (
        "GreaterThanOrEqual(time,2025-08-0" in scan
        and "LessThan(time,2025-08-0" in scan
    )
    assert "city" not in scan and "post_id" not in scan


def test_days_between_experiments_and_unused_groups_are_not_read(
    spark, tmp_path, target
):
    experiment_rows = [
        experiment("early", "ab", (1, 2), "2025-08-01", "2025-08-02"),
        experiment("late", "ab", (1, 3), "2025-08-20", "2025-08-20"),
    ]
    feed_rows = [view(1, f"2025-08-{day:02d}") for day in range(1, 31)]
    source = append_source_files(
        tmp_path / "source", feed_actions=feed_rows, experiments=experiment_rows
    )
    ingest_logs_by_date(spark, source, target)
    events_df = ExperimentSet(spark, target).events
    assert count_rows_read(spark, events_df.toArrow) == 3 + len(experiment_rows)
    assert re.search(
        r"BroadcastHashJoin \[exp_group#\d+, date#\d+\]", get_physical_plan(events_df)
    )
    assert re.search(r"exp_group#\d+ IN \(1,2,3\)", get_physical_plan(events_df))


def test_large_experiment_table_is_not_broadcast(spark, awkward, limit_broadcasts):
    expected = ExperimentSet(spark, awkward).covariates().toArrow()
    limit_broadcasts(0)
    experiments = ExperimentSet(spark, awkward)
    assert "Broadcast" not in get_physical_plan(experiments.events)
    assert_same_rows(experiments.covariates(), expected)


def test_kpi_breakdown_uses_no_window_functions(spark, sample):
    assert "Window" not in get_physical_plan(dashboard.kpi_breakdown(spark, sample))


def test_same_slot_bounds_pushes_down_slot_filter_per_day(feed_scan):
    assert (
        feed_scan(monitoring.same_slot_bounds).count("And(GreaterThanOrEqual(time")
        == 60
    )


def test_detects_scalability_issues(spark, sample):
    feed_df = logs.read_feed(spark, sample)

    def find_issues(expression):
        return find_scalability_issues(
            get_physical_plan(feed_df.selectExpr(expression))
        )

    assert find_issues("count(DISTINCT time)") == []
    assert find_issues("min(time) OVER (PARTITION BY user_id)") == [
        "raw log rows are shuffled"
    ]
    assert "a window without partitions" in find_issues("rank() OVER (ORDER BY time)")
