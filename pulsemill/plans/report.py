"""Jobs that build the daily report and the tables for its sections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.defaults import RUN_DATE
from pulsemill.functions.dates import DAY, WEEK, Period, utc_date
from pulsemill.operators import daily_metrics, facts, report, timeline
from pulsemill.operators.combine import full_join_all
from pulsemill.operators.events import active_user_days, union_logs
from pulsemill.operators.report import REPORT_DAYS
from pulsemill.runtime import map_concurrently, materialize
from pulsemill.sources import logs
from pulsemill.sources.store import TableStore

# Number of recent cohorts in the retention section. Only cohorts a full week old are included.
REPORTED_COHORTS = 8


def daily_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compare yesterday's DAU, new user, activity, feed and messenger metrics week over week.

    Writes the result to `report_lines`, the underlying two weeks of data to `report_series`, and
    the `report_retention` and `report_sources` sections, all in the run date's `report_date`
    partition.
    """
    store = TableStore(spark, target)
    partition = f"report_date={run_date}"
    tables, _ = _build_report_tables(spark, source, run_date)
    series, _, _ = store.replace_all(
        {f"{name}/{partition}": tables[name] for name in tables}
    )
    return store.replace(
        f"report_lines/{partition}", report.report_lines(series, run_date)
    )


def report_digest(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Format all seven sections of the daily report as lines of text for posting to a chat."""
    tables, metrics = _build_report_tables(spark, source, run_date)
    series, retention, sources = map_concurrently(spark, materialize, tables.values())
    source_mix = sources.filter(Period.before(run_date, 1).has_date())
    return report.digest(
        report.report_lines(series, run_date), retention, source_mix, metrics
    )


def dau_by_service(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return two weeks of daily active users, split into feed only, messenger only and both."""
    feed, messages = logs.read_logs(spark, source, Period.before(run_date, REPORT_DAYS))
    daily_df = daily_metrics.dau_by_service(active_user_days(feed, messages))
    return report.get_last_two_weeks(daily_df, run_date)


def new_users_daily(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return two weeks of daily new users, overall and per service, based on the full history."""
    feed, messages = logs.read_logs(spark, source, Period.before(run_date))
    daily_df = daily_metrics.new_users_daily(active_user_days(feed, messages))
    return report.get_last_two_weeks(daily_df, run_date)


def activity_daily(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return two weeks of daily views, likes, CTR and messages."""
    feed, messages = logs.read_logs(spark, source, Period.before(run_date, REPORT_DAYS))
    return report.get_last_two_weeks(
        daily_metrics.activity_daily(feed, messages), run_date
    )


def activity_week_overlay(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return daily views, likes, CTR and messages, aligning last week with this week for charts."""
    return report.build_period_overlay(
        activity_daily(spark, source, run_date), run_date
    )


def feed_per_user(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return two weeks of daily per-user averages of posts, views, likes and CTR."""
    feed = logs.read_feed(spark, source, Period.before(run_date, REPORT_DAYS))
    daily_df = daily_metrics.feed_per_user(
        facts.fact_daily_feed(facts.post_contacts(feed))
    )
    return report.get_last_two_weeks(daily_df, run_date)


def messenger_daily(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return two weeks of daily senders, receivers and messages per sender."""
    messages = logs.read_messages(spark, source, Period.before(run_date, REPORT_DAYS))
    return report.get_last_two_weeks(daily_metrics.messenger_daily(messages), run_date)


def cohort_retention_counts(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count daily active users in the first week of each of the eight latest complete cohorts."""
    return _retention_counts(
        _read_user_dates(spark, source, Period.before(run_date)), run_date
    )


def retention_pivot(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return day-1 to day-7 retention of the eight latest complete cohorts across both services."""
    return daily_metrics.retention_pivot(
        cohort_retention_counts(spark, source, run_date)
    )


def retention_summary(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return mean, best and worst day-7 retention, and yesterday's share of returning users."""
    history = _read_user_dates(spark, source, Period.before(run_date))
    recent = _read_user_dates(
        spark, source, Period(run_date - DAY - WEEK, run_date - DAY)
    )
    return _build_retention_section(history, recent, run_date)


def dau_by_source(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one week of DAU by traffic source, with shares and a breakdown by service."""
    feed, messages = logs.read_logs(spark, source, Period.before(run_date, 7))
    return daily_metrics.source_mix(daily_metrics.dau_by_source(feed, messages))


def week_over_week_by_city(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each city's daily users, views, likes and messages week over week."""
    period = Period.before(run_date, REPORT_DAYS)
    city_keys = ["country", "city"]
    daily_df = daily_metrics.activity_by_segment(
        *logs.read_logs(spark, source, period), by=city_keys
    )
    filled_df = timeline.fill_date_gaps(daily_df, period, city_keys)
    metrics = ["users", "views", "likes", "messages"]
    long_df = timeline.to_long(
        filled_df, [*city_keys, "date"], metrics, value_type="bigint"
    )
    return timeline.week_over_week(
        long_df, Period.before(run_date, 7), [*city_keys, "metric"]
    )


def _build_report_tables(
    spark: SparkSession, source: str, run_date: date
) -> tuple[dict[str, DataFrame], list[str]]:
    """Return the report tables and ordered metric names, scanning the full history only once."""
    history = active_user_days(*logs.read_logs(spark, source, Period.before(run_date)))
    user_days = materialize(
        daily_metrics.compact_history(history, _cohort_period(run_date).first)
    )
    new_users = daily_metrics.new_users_daily(user_days).drop("both_first_time_users")
    sections = {
        "dau": report.get_last_two_weeks(
            daily_metrics.dau_by_service(user_days), run_date
        ),
        "new_users": report.get_last_two_weeks(new_users, run_date),
        "activity": activity_daily(spark, source, run_date),
        "feed": feed_per_user(spark, source, run_date),
        "messenger": messenger_daily(spark, source, run_date),
    }
    tables = {
        "report_series": report.report_series(sections),
        "report_retention": _build_retention_section(user_days, user_days, run_date),
        "report_sources": dau_by_source(spark, source, run_date),
    }
    return tables, [
        metric for section in sections.values() for metric in section.columns
    ]


def _cohort_period(run_date: date) -> Period:
    return Period.before(run_date - WEEK, REPORTED_COHORTS)


def _retention_counts(history: DataFrame, run_date: date) -> DataFrame:
    return daily_metrics.cohort_retention_counts(history, _cohort_period(run_date))


def _build_retention_section(
    history: DataFrame, recent: DataFrame, run_date: date
) -> DataFrame:
    pivot_df = daily_metrics.retention_pivot(_retention_counts(history, run_date))
    returning_df = daily_metrics.returning_audience(recent, run_date - DAY)
    return full_join_all(daily_metrics.retention_summary(pivot_df), returning_df)


def _read_user_dates(spark: SparkSession, source: str, period: Period) -> DataFrame:
    return union_logs(*logs.read_logs(spark, source, period)).select(
        "user_id", utc_date()
    )
