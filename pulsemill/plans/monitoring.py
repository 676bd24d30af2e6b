"""Product monitoring jobs: metrics per 15-minute slot, their expected ranges, and alerts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from pulsemill.defaults import LAUNCH_DATE, NOW, RUN_DATE
from pulsemill.functions.dates import DAY, Period, utc_date
from pulsemill.operators import anomalies, slots
from pulsemill.operators.anomalies import (
    DEFAULT_RULES,
    IS_ALERT,
    USER_COUNT_RULE,
    AlertRule,
    AlertRules,
)
from pulsemill.operators.combine import columns_except
from pulsemill.operators.events import union_logs, service_name
from pulsemill.operators.timeline import fill_date_gaps
from pulsemill.runtime import materialize
from pulsemill.sources import logs
from pulsemill.sources.store import TableStore

# Days of same-slot history shown in an alert's chart.
CHART_DAYS = 30

_BAND = ("value", "lower_bound", "upper_bound")
_VERDICT = ("slot_start", "metric", *_BAND, "status")


def alert_run(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime = NOW,
    rules: AlertRules | None = None,
) -> DataFrame:
    """Check the last complete slot against the same slot on earlier days, and write alerts.

    `rules` overrides the default rules per metric. The slot's partitions of `alerts` and
    `alert_charts` are overwritten, so reruns are idempotent and never duplicate alerts.
    """
    rules = {**DEFAULT_RULES, **(rules or {})}
    slot = slots.get_last_complete_slot(now)
    history = materialize(_load_slot_history(spark, source, slot, rules))
    status_df = anomalies.with_deviations(anomalies.detect_anomalies(history, rules))
    chart_df = materialize(
        _filter_to_chart_period(status_df, slot).select(
            "metric", "slot_start", *_BAND, "status", "deviation_pct", "change_pct"
        )
    )

    current_slot_df = chart_df.filter(col("slot_start") == slot)
    alerts = anomalies.build_alert_records(current_slot_df)
    partition = f"slot={slot:%Y%m%dT%H%M}"
    TableStore(spark, target).replace_all(
        {
            f"alerts/{partition}": alerts,
            f"alert_charts/{partition}": chart_df.join(alerts, "metric", "left_semi"),
        }
    )
    return current_slot_df


def slot_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute six monitoring metrics per 15-minute slot, zero-filling slots with no events."""
    return slots.fill_missing_slots(
        materialize(slots.slot_metrics(*logs.read_logs(spark, source)))
    )


def same_slot_bounds(
    spark: SparkSession, source: str, now: datetime = NOW, threshold: float = 3.0
) -> DataFrame:
    """Return a month of daily values for the last complete slot, with raw and smoothed bounds."""
    slot = slots.get_last_complete_slot(now)
    rules = dict.fromkeys(DEFAULT_RULES, AlertRule(threshold))
    status_df = anomalies.detect_anomalies(
        _load_slot_history(spark, source, slot, rules), rules
    )
    bounds = _filter_to_chart_period(status_df, slot).drop("status")
    return bounds.select("metric", *columns_except(bounds, "metric"))


def detect_anomalies(
    spark: SparkSession, source: str, rules: AlertRules | None = None
) -> DataFrame:
    """Backtest the alert rules on every historical slot, to tune them or find past incidents."""
    rules = {**DEFAULT_RULES, **(rules or {})}
    status_df = anomalies.detect_anomalies(slot_metrics(spark, source), rules)
    return status_df.select(*_VERDICT)


def alert_history(
    spark: SparkSession, source: str, rules: AlertRules | None = None
) -> DataFrame:
    """Return every alert the rules trigger over the full history, with deviations and message.

    The slot containing the latest event is still incomplete, so it is excluded.
    """
    history = materialize(slots.slot_metrics(*logs.read_logs(spark, source)))
    rules = {**DEFAULT_RULES, **(rules or {})}
    status_df = anomalies.detect_anomalies(slots.get_closed_slots(history), rules)
    return anomalies.build_alert_records(
        anomalies.with_deviations(status_df.select(*_VERDICT))
    )


def city_anomalies(
    spark: SparkSession,
    source: str,
    first_day: date = LAUNCH_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Detect local outages and spikes: out-of-range daily active users per city and service."""
    period = Period(first_day, run_date - DAY)
    keys = ["city", "service"]
    daily_users = (
        union_logs(*logs.read_logs(spark, source, period))
        .filter("city IS NOT NULL")
        .groupBy("city", "is_feed", utc_date())
        .agg(count_distinct("user_id").alias("value"))
        .select("city", service_name(), "date", "value")
    )
    series = fill_date_gaps(daily_users, period, keys)
    status_df = anomalies.with_status(
        anomalies.with_mad_bounds(series, keys, "date", USER_COUNT_RULE)
    )
    return status_df.filter(IS_ALERT).selectExpr(
        *keys,
        "date",
        "value AS users",
        "lower_bound",
        "upper_bound",
        "status AS direction",
    )


def _load_slot_history(
    spark: SparkSession, source: str, slot: datetime, rules: AlertRules
) -> DataFrame:
    """Load enough same-slot history for every charted value to have bounds (60 days by default)."""
    lookback_days = max(
        rule.window + max(rule.smoothing, CHART_DAYS) for rule in rules.values()
    )
    feed, messages = logs.read_logs(
        spark, source, slots.get_history_period(slot, lookback_days)
    )
    return slots.get_same_slot_history(feed, messages, slot, lookback_days)


def _filter_to_chart_period(status_df: DataFrame, slot: datetime) -> DataFrame:
    return status_df.filter(
        slots.get_history_period(slot, CHART_DAYS).has_time("slot_start")
    )
