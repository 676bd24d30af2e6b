"""Cohort analysis jobs that measure the retention of users acquired by an advertising campaign."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.defaults import CAMPAIGN_DATE, CAMPAIGN_SOURCE, RUN_DATE
from pulsemill.functions.dates import DAY, Period
from pulsemill.operators import cohorts
from pulsemill.operators.cohorts import Campaign
from pulsemill.sources import logs
from pulsemill.sources.store import TableStore


def campaign_study(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    traffic_source: str = CAMPAIGN_SOURCE,
    campaign_date: date = CAMPAIGN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compare the campaign cohort, day by day, with earlier cohorts from the same weekday.

    Writes the `cohort_matrix` and `cohort_comparison` tables and returns the latter.
    """
    store = TableStore(spark, target)
    matrix_df = store.replace(
        "cohort_matrix",
        cohort_matrix(spark, source, traffic_source, campaign_date, run_date),
    )
    comparison_df = cohorts.cohort_comparison(
        matrix_df, Campaign(traffic_source, campaign_date)
    )
    return store.replace("cohort_comparison", comparison_df)


def new_users_by_source(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's first-seen date and first-touch traffic source per service."""
    return cohorts.new_users_by_source(*logs.read_logs(spark, source))


def campaign_profile(
    spark: SparkSession,
    source: str,
    traffic_source: str = CAMPAIGN_SOURCE,
    campaign_date: date = CAMPAIGN_DATE,
) -> DataFrame:
    """Break down the campaign-day audience by gender, age, operating system and location."""
    feed_df = logs.read_feed(spark, source, Period.of_day(campaign_date))
    return cohorts.campaign_profile(feed_df, Campaign(traffic_source, campaign_date))


def first_day_comparison(
    spark: SparkSession,
    source: str,
    traffic_source: str = CAMPAIGN_SOURCE,
    campaign_date: date = CAMPAIGN_DATE,
) -> DataFrame:
    """Compare the campaign cohort's first-day metrics with the median of earlier cohorts."""
    feed_df = logs.read_feed(spark, source, Period(last=campaign_date))
    return cohorts.first_day_comparison(
        feed_df, Campaign(traffic_source, campaign_date)
    )


def first_day_user_metrics(
    spark: SparkSession,
    source: str,
    traffic_source: str = CAMPAIGN_SOURCE,
    campaign_date: date = CAMPAIGN_DATE,
) -> DataFrame:
    """Compute first-day engagement per user for the campaign cohort and earlier cohorts."""
    feed_df = logs.read_feed(spark, source, Period(last=campaign_date))
    return cohorts.first_day_user_metrics(
        feed_df, Campaign(traffic_source, campaign_date)
    )


def cohort_matrix(
    spark: SparkSession,
    source: str,
    traffic_source: str = CAMPAIGN_SOURCE,
    campaign_date: date = CAMPAIGN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compute retention and engagement by cohort and lifetime.

    Lifetime is capped at the number of days from `campaign_date` to `run_date`.
    """
    feed_df = logs.read_feed(spark, source, Period(last=run_date))
    campaign = Campaign(traffic_source, campaign_date)
    return cohorts.cohort_matrix(feed_df, campaign, (run_date - campaign_date).days)


def rolling_retention(
    spark: SparkSession,
    source: str,
    traffic_source: str = CAMPAIGN_SOURCE,
    campaign_date: date = CAMPAIGN_DATE,
    horizon: int = 14,
) -> DataFrame:
    """Compute the share of a cohort active on or after each lifetime day, up to `horizon`."""
    feed_df = logs.read_feed(spark, source, Period(last=campaign_date + horizon * DAY))
    return cohorts.rolling_retention(
        feed_df, Campaign(traffic_source, campaign_date), horizon
    )


def retention_by_segment(
    spark: SparkSession,
    source: str,
    traffic_source: str = CAMPAIGN_SOURCE,
    campaign_date: date = CAMPAIGN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Compare campaign retention with earlier cohorts, by gender and by operating system."""
    feed_df = logs.read_feed(spark, source, Period(last=run_date))
    campaign = Campaign(traffic_source, campaign_date)
    return cohorts.retention_by_segment(
        feed_df, campaign, (run_date - campaign_date).days
    )


def top_segments(spark: SparkSession, source: str, top: int = 3) -> DataFrame:
    """Return the top countries and cities by number of feed users over the full history."""
    return cohorts.top_segments(
        logs.read_feed(spark, source), cohorts.GEO_DIMENSIONS, top
    )


def retention_top_segments(
    spark: SparkSession,
    source: str,
    traffic_source: str = CAMPAIGN_SOURCE,
    campaign_date: date = CAMPAIGN_DATE,
    run_date: date = RUN_DATE,
    top: int = 3,
) -> DataFrame:
    """Compare campaign retention with earlier cohorts in the top countries and cities."""
    campaign = Campaign(traffic_source, campaign_date)
    horizon = (run_date - campaign_date).days
    return cohorts.retention_top_segments(
        logs.read_feed(spark, source), campaign, horizon, k=top
    )
