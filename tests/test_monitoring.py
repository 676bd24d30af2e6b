"""Tests for anomaly detection bounds, alert rules and the alert job."""

from datetime import UTC, datetime, timedelta, timezone

import pytest

from pulsemill.functions.dates import DAY
from pulsemill.operators import anomalies, slots
from pulsemill.operators.anomalies import AlertRule
from pulsemill.plans import monitoring, monitoring_sql
from tests.building import append_source_files, like, view
from tests.comparing import assert_same_rows, index_by_key, to_records, run_sql

SLOT = datetime(2025, 9, 9, 19)


def detect_statuses(spark, values, rule):
    rows = [("a", day, value) for day, value in enumerate(values)]
    series_df = spark.createDataFrame(rows, "key string, day int, value double")
    bounds_df = anomalies.with_mad_bounds(series_df, ["key"], "day", rule)
    return to_records(anomalies.with_status(bounds_df).orderBy("day"))


@pytest.fixture
def outage(tmp_path):
    """Write a source with 9-11 viewers and 2 likes in the 19:00 slot each day, but none today."""
    rows = []
    for days_ago in range(1, 60):
        rows += [
            view(user_id, SLOT - days_ago * DAY) for user_id in range(9 + days_ago % 3)
        ]
        rows += [like(user_id, SLOT - days_ago * DAY) for user_id in range(2)]
    return append_source_files(tmp_path / "source", feed_actions=rows)


def test_bounds_use_only_preceding_values(spark):
    rows = detect_statuses(
        spark, [10.0, 12.0, 14.0, 100.0], AlertRule(window=3, smoothing=1)
    )
    assert [row["status"] for row in rows] == ["insufficient_data"] * 3 + ["above"]
    assert (rows[3]["lower_bound"], rows[3]["upper_bound"]) == pytest.approx(
        (3.1044, 20.8956)
    )


@pytest.mark.parametrize("missing", [None, float("inf"), float("nan")])
def test_missing_value_gives_insufficient_data_unless_min_values_is_met(spark, missing):
    values = [10.0, missing, 14.0, 12.0]
    assert (
        detect_statuses(spark, values, AlertRule(window=3))[3]["status"]
        == "insufficient_data"
    )
    assert (
        detect_statuses(spark, values, AlertRule(window=3, min_values=2))[3][
            "median_value"
        ]
        == 12
    )


def test_any_deviation_from_constant_series_alerts(spark):
    rows = detect_statuses(spark, [0.1, 0.1, 0.1, 0.1, 0.1, 0.099], AlertRule(window=2))
    assert [row["status"] for row in rows[2:]] == ["ok", "ok", "ok", "below"]


def test_get_last_complete_slot():
    expected = SLOT.replace(tzinfo=UTC)
    assert slots.get_last_complete_slot(datetime(2025, 9, 9, 19, 15)) == expected
    non_utc_time = datetime(2025, 9, 9, 22, 29, 59, tzinfo=timezone(timedelta(hours=3)))
    assert slots.get_last_complete_slot(non_utc_time) == expected
    assert (
        slots.get_last_complete_slot(datetime(2025, 9, 10, 0, 5)).isoformat()[8:16]
        == "09T23:45"
    )


def test_total_outage_alerts_once_across_reruns(spark, outage, target):
    for _ in range(2):
        statuses = index_by_key(monitoring.alert_run(spark, outage, target), "metric")
    assert statuses["ctr"]["status"] == "insufficient_data"
    alerts = index_by_key(spark.read.parquet(f"{target}/alerts"), "metric")
    assert set(alerts) == {"users_feed", "views", "likes"}
    assert alerts["views"]["message"] == (
        "views is 0 in the slot 19:00 - 19:15 UTC, 100.0% below the expected range 4 - 16"
        " (-100.0% from yesterday)"
    )
    chart_counts_df = (
        spark.read.parquet(f"{target}/alert_charts").groupBy("metric").count()
    )
    assert dict(chart_counts_df.collect()) == dict.fromkeys(alerts, 30)


def test_rerun_with_per_metric_rule_removes_stale_alerts(spark, outage, target):
    monitoring.alert_run(spark, outage, target)
    lenient_rule = AlertRule(threshold=8, window=9, smoothing=1)
    monitoring.alert_run(spark, outage, target, rules={"views": lenient_rule})
    assert set(index_by_key(spark.read.parquet(f"{target}/alerts"), "metric")) == {
        "users_feed",
        "likes",
    }


def test_alert_history_has_message_for_every_alert(spark, awkward):
    alerts_query = (
        f"FROM ({monitoring_sql.DETECT_ANOMALIES}) WHERE status IN ('below', 'above')"
    )
    expected = run_sql(awkward, alerts_query)
    history = monitoring.alert_history(spark, awkward).toArrow()
    assert_same_rows(history.select(expected.column_names), expected)
    for alert in to_records(history):
        assert alert["deviation_pct"] > 0
        assert f"in the slot {alert['slot_start']:%H:%M} - " in alert["message"]


def test_alert_history_ignores_incomplete_last_slot(spark, tmp_path):
    times = [
        SLOT - days_ago * DAY + timedelta(minutes=n)
        for days_ago in range(40)
        for n in range(30)
    ]
    steady_views = [
        view(1, time) for time in times if time < SLOT + timedelta(minutes=20)
    ]
    source = append_source_files(tmp_path, feed_actions=steady_views)
    assert (
        not monitoring.detect_anomalies(spark, source)
        .filter("status = 'below'")
        .isEmpty()
    )
    assert monitoring.alert_history(spark, source).isEmpty()
