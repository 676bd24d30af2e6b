"""Audience analysis jobs: active user drops, weekly retention and churn, and approximate reach."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.defaults import DROP_DATE
from pulsemill.functions.dates import Period
from pulsemill.operators import audience, sketches
from pulsemill.sources import logs
from pulsemill.sources.store import TableStore


def audience_drop_study(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    drop_date: date = DROP_DATE,
    margin: int = 3,
) -> DataFrame:
    """Break down a one-day drop by comparing each segment's users with the surrounding days.

    Writes two tables for drill-down: `daily_users`, per service over the full history, and
    `user_days`, covering the month of the drop plus any comparison days outside it.
    """
    _, user_days_df = TableStore(spark, target).replace_all(
        {
            "daily_users": daily_users_per_service(spark, source),
            "user_days": user_activity_daily(spark, source, drop_date, margin),
        }
    )
    return audience.audience_drop_by_segment(user_days_df, drop_date, margin)


def daily_users_per_service(spark: SparkSession, source: str) -> DataFrame:
    """Count daily active users per service over the full history, for spotting drops."""
    return audience.daily_users_per_service(*logs.read_logs(spark, source))


def user_activity_daily(
    spark: SparkSession, source: str, drop_date: date = DROP_DATE, margin: int = 3
) -> DataFrame:
    """Aggregate daily user activity in both services for the drop's month and comparison days."""
    month = Period.of_month(drop_date)
    comparison_period = Period.around(drop_date, margin)
    analysis_period = Period(
        min(month.first, comparison_period.first),
        max(month.last, comparison_period.last),
    )
    return audience.user_activity_daily(*logs.read_logs(spark, source, analysis_period))


def user_activity_hourly(
    spark: SparkSession, source: str, drop_date: date = DROP_DATE, margin: int = 3
) -> DataFrame:
    """Aggregate hourly user activity in both services within `margin` days of `drop_date`."""
    feed_df, messages_df = logs.read_logs(
        spark, source, Period.around(drop_date, margin)
    )
    return audience.user_activity_hourly(feed_df, messages_df)


def audience_decomposition(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count new, retained and dormant users per week for each of the five audiences.

    The result is also written to the `audience_weeks` table.
    """
    lifecycle_df = audience.weekly_lifecycle(
        audience.audience_weeks(*logs.read_logs(spark, source))
    )
    return TableStore(spark, target).replace("audience_weeks", lifecycle_df)


def weekly_flow(spark: SparkSession, source: str) -> DataFrame:
    """Count new, retained and churned feed users relative to the previous week."""
    return audience.weekly_flow(logs.read_feed(spark, source))


def approx_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimate DAU, WAU and stickiness per service over the full history."""
    return sketches.approx_active_users(*logs.read_logs(spark, source))


def approx_post_reach(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct viewers and likers per post over the full history."""
    return sketches.approx_post_reach(logs.read_feed(spark, source))
