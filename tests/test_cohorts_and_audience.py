"""Tests for cohort retention, weekly churn, audience drop attribution and sketch accuracy."""

from datetime import date, datetime

import pytest

from pulsemill.functions.dates import DAY, WEEK, Period
from pulsemill.operators import audience, cohorts, daily_metrics, sketches
from pulsemill.plans import audience as jobs
from pulsemill.plans import audience_sql, campaign, campaign_sql
from tests.building import view
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    get_single_row,
    to_records,
    run_sql,
)

FRIDAY = datetime(2025, 8, 15)
CAMPAIGN = cohorts.Campaign("ads", FRIDAY.date())


def test_rolling_retention_ignores_activity_beyond_horizon(make_logs):
    visits = {1: (0, 3), 2: (0, 20)}
    feed, _ = make_logs(
        [
            view(user, FRIDAY + lifetime * DAY)
            for user in visits
            for lifetime in visits[user]
        ]
    )
    curve = to_records(cohorts.rolling_retention(feed, CAMPAIGN).orderBy("lifetime"))
    assert [row["median_rolling_retention"] for row in curve] == [1] + [0.5] * 3 + [
        0
    ] * 11


def test_cohort_is_assigned_by_campaign_source_but_retention_counts_all_sources(
    make_logs,
):
    organic_views = [
        view(1, FRIDAY + lifetime * DAY, source="organic") for lifetime in (-3, 2)
    ]
    feed, _ = make_logs(
        [view(1, FRIDAY), *organic_views, view(2, FRIDAY - DAY), view(2, FRIDAY)]
    )
    matrix = index_by_key(cohorts.cohort_matrix(feed, CAMPAIGN, horizon=5), "lifetime")
    assert {lifetime: row["users"] for lifetime, row in matrix.items()} == {0: 1, 2: 1}


def test_campaign_study_writes_cohort_matrix(spark, awkward, target):
    campaign.campaign_study(spark, awkward, target)
    stored_df = spark.read.parquet(f"{target}/cohort_matrix")
    assert_same_rows(stored_df, run_sql(awkward, campaign_sql.COHORT_MATRIX))


def test_retention_counts_support_long_date_ranges(spark):
    first_cohort = date(2025, 1, 1)
    visits = {1: (0, 0, 63, 64, 130), 2: (70, 71, 200), 3: (-1, 0, 5)}
    rows = [
        (user, first_cohort + offset * DAY)
        for user in visits
        for offset in visits[user]
    ]
    activity = spark.createDataFrame(rows, "user_id bigint, date date")
    counts = daily_metrics.cohort_retention_counts(
        activity, Period(first_cohort, first_cohort + 90 * DAY), 64
    )
    second_cohort = first_cohort + 70 * DAY
    expected = {
        (first_cohort, 0),
        (first_cohort, 63),
        (first_cohort, 64),
        (second_cohort, 0),
        (second_cohort, 1),
    }
    assert set(index_by_key(counts, "cohort", "lifetime")) == expected
    assert {row["users"] for row in to_records(counts)} == {1}


def test_reactivated_users_count_as_new_in_flow_but_not_in_lifecycle(make_logs):
    visits = {1: (0, 1, 2), 2: (0, 2), 3: (0,)}
    logs = make_logs(
        [view(user, FRIDAY + week * WEEK) for user in visits for week in visits[user]]
    )

    def collect_counts(weekly_df):
        sorted_df = weekly_df.orderBy("week_start").select(
            "new_users", "retained_users", "gone_users"
        )
        return [tuple(row) for row in sorted_df.collect()]

    assert collect_counts(audience.weekly_flow(logs[0])) == [
        (3, 0, 0),
        (0, 1, -2),
        (1, 1, 0),
    ]
    lifecycle = audience.weekly_lifecycle(audience.audience_weeks(*logs)).filter(
        "audience = 'feed'"
    )
    assert collect_counts(lifecycle) == [(3, 0, 0), (0, 1, -2), (0, 2, -1)]


def test_audience_drop_is_attributed_to_affected_city(make_logs):
    days = [FRIDAY + offset * DAY for offset in range(-3, 4)]
    rows = [view(1, day, city="Mill") for day in days if day != FRIDAY]
    user_days = audience.user_activity_daily(
        *make_logs(rows + [view(2, day) for day in days])
    )
    segments = index_by_key(
        audience.audience_drop_by_segment(user_days, FRIDAY.date()),
        "dimension",
        "segment",
    )
    assert segments["city", "Mill"]["relative_change"] == -1
    assert segments["city", "Harbour"]["relative_change"] == 0
    assert segments["os", "iOS"]["relative_change"] == -0.5


def assert_estimates_close(estimated, exact, keys, approx_columns):
    estimated = index_by_key(estimated, *keys)
    exact = index_by_key(exact, *keys)
    assert estimated.keys() == exact.keys()
    for key, row in exact.items():
        for column, value in row.items():
            expected = (
                pytest.approx(value, rel=0.05, abs=2)
                if column in approx_columns and value
                else value
            )
            assert estimated[key][column] == expected


def test_approx_active_users_is_within_tolerance(spark, source):
    exact = run_sql(source, audience_sql.EXACT_ACTIVE_USERS)
    assert_estimates_close(
        jobs.approx_active_users(spark, source),
        exact,
        ["service", "date"],
        ["dau", "wau"],
    )


def test_approx_post_reach_is_within_tolerance(spark, source):
    exact = run_sql(source, audience_sql.EXACT_POST_REACH)
    approx_columns = ["unique_viewers", "unique_likers"]
    assert_estimates_close(
        jobs.approx_post_reach(spark, source), exact, ["post_id"], approx_columns
    )


def test_approx_post_reach_is_within_tolerance_at_high_cardinality(spark):
    viewers = spark.range(600_000).selectExpr("id % 200000 AS user_id")
    feed = viewers.selectExpr("user_id", "1 AS post_id", "'view' AS action")
    post = get_single_row(sketches.approx_post_reach(feed))
    assert post["unique_viewers"] == pytest.approx(200_000, rel=0.05)
    assert post["unique_likers"] == 0
