"""End-to-end job tests on small synthetic datasets with hand-calculated expected values."""

from datetime import date, datetime
from math import sqrt

import pytest

from pulsemill.functions.dates import DAY
from pulsemill.plans import (
    audience,
    campaign,
    experiments,
    forecasts,
    inference,
    monitoring,
    report,
)
from tests.building import (
    append_source_files,
    experiment,
    like,
    message,
    make_special_day,
    view,
)
from tests.comparing import index_by_key, get_single_row, to_records

AB_EXPERIMENTS = [experiment("trial", "ab", (1, 2), "2025-08-10", "2025-08-16")]
YESTERDAY = date(2025, 9, 8)


def acts(user_id, time, views, likes=0, **overrides):
    return [view(user_id, time, **overrides)] * views + [
        like(user_id, time, **overrides)
    ] * likes


def approx_values(row, *columns):
    return pytest.approx([row[column] for column in columns])


@pytest.fixture(scope="module")
def trial(tmp_path_factory):
    """Build an A/B test with 1, 2 and 6 views per control user and 2, 4 and 12 per test user.

    One user in each arm enters the experiment on its second day.
    """
    day_1 = "2025-08-10"
    day_2 = "2025-08-11"
    male_attrs = {"gender": 0, "city": "Mill"}
    feed = [
        *acts(1, day_1, 1, 1),
        *acts(2, day_1, 2, 1),
        *acts(3, day_2, 6, 1, **male_attrs),
        *acts(4, day_1, 2, 2, exp_group=2),
        *acts(5, day_1, 4, 2, exp_group=2, city="Ford"),
        *acts(6, day_2, 12, 6, exp_group=2, **male_attrs),
        *acts(1, "2025-08-03", 4, 1),
        *acts(7, "2025-08-09", 4, 3, exp_group=4),
        *acts(8, "2025-08-09", 10, 1, exp_group=4, **male_attrs),
        *acts(2, "2025-08-02", 5, 5),
    ]
    return append_source_files(
        tmp_path_factory.mktemp("trial"), feed_actions=feed, experiments=AB_EXPERIMENTS
    )


def test_pre_period_covariate_falls_back_from_user_to_segment_to_overall(spark, trial):
    rows = index_by_key(experiments.pre_period_covariate(spark, trial), "user_id")
    assert {
        user_id: (row["basis"], row["hist_ctr"]) for user_id, row in rows.items()
    } == {
        1: ("user", 1 / 4),
        2: ("segment", 4 / 8),
        3: ("segment", 1 / 10),
        4: ("segment", 4 / 8),
        5: ("overall", pytest.approx((4 / 8 + 1 / 10) / 2)),
        6: ("segment", 1 / 10),
    }


def test_levene_uses_absolute_deviations_from_median(spark, trial):
    views = index_by_key(inference.variance_check(spark, trial), "metric")["views"]
    # Absolute deviations 1, 0, 4 and 2, 0, 8 give sums of squares of 25/6 between arms
    # and 130/3 within arms.
    assert [7, 28, 5 / 13] == approx_values(
        views, "control_variance", "test_variance", "levene_w"
    )
    # With four degrees of freedom, the two-sided t-test p-value is 1 - s (3 - s^2) / 2,
    # where s^2 = F / (F + 4).
    assert views["levene_p"] == pytest.approx(1 - sqrt(5 / 57) * (3 - 5 / 57) / 2)


def test_linearized_mean_diff_cumulative_and_by_segment(spark, trial):
    days = index_by_key(inference.cumulative_pvalue(spark, trial), "date")
    assert [2, 0] == approx_values(days[date(2025, 8, 10)], "test_users", "mean_diff")
    # With a control CTR of 1/3, linearized likes are 2/3, 1/3, -1 (control) and 4/3, 2/3, 2 (test).
    expected = [4 / 3, 4 / 3 / sqrt((7 / 9 + 4 / 9) / 3)]
    assert expected == approx_values(days[date(2025, 8, 11)], "mean_diff", "t_stat")
    segments = index_by_key(inference.experiment_by_segment(spark, trial), "dimension")
    assert segments.keys() == {"os", "source", "country"}
    assert expected == approx_values(segments["os"], "mean_diff", "t_stat")


def test_post_stratified_mean_uses_population_weights(spark, trial):
    control = index_by_key(inference.post_stratified_mean(spark, trial), "arm")[
        "control"
    ]
    assert [5 / 9, 3 / 4 * 5 / 8 + 1 / 6 * 3 / 8] == approx_values(
        control, "raw_mean", "stratified_mean"
    )


def test_experiment_profiles_covariate_balance_and_daily_metrics(spark, trial):
    profiles = index_by_key(experiments.experiment_profiles(spark, trial), "user_id")
    assert {
        user_id for user_id, row in profiles.items() if row["user_status"] == "existing"
    } == {1, 2}
    balance = index_by_key(
        experiments.covariate_balance(spark, trial), "arm", "dimension", "segment"
    )
    assert [2, 2 / 3] == approx_values(
        balance["control", "user_status", "existing"], "users", "share"
    )
    assert (
        index_by_key(experiments.experiment_user_days(spark, trial), "user_id")[6][
            "ctr"
        ]
        == 1 / 2
    )
    daily_metrics = index_by_key(
        experiments.arm_daily_metrics(spark, trial), "arm", "date"
    )
    first_day = daily_metrics["test", date(2025, 8, 10)]
    assert [2, 4 / 6, 3] == approx_values(first_day, "users", "ctr", "views_per_user")


def test_histogram_bins_and_bucketed_ctr(spark, trial):
    histogram_df = experiments.metric_histogram(spark, trial).filter(
        "facet = 'all' AND metric = 'views'"
    )
    assert set(index_by_key(histogram_df, "arm", "bin")) == {
        *(("control", bin_index) for bin_index in (0, 4, 22)),
        *(("test", bin_index) for bin_index in (4, 13, 49)),
    }
    # Users 1 and 2 share bucket 7; users 5 and 6 share bucket 6.
    assert (
        index_by_key(inference.bucket_ctr(spark, trial), "arm", "bucket")["control", 7][
            "ctr"
        ]
        == 2 / 3
    )
    bucket_stats = get_single_row(inference.bucket_tests(spark, trial))
    assert [2, 3 / 4 - 5 / 12, 3] == approx_values(
        bucket_stats, "control_buckets", "mean_diff", "u_stat"
    )


def test_ctr_histogram_shows_bimodal_segment(spark, tmp_path):
    feed = []
    for user_id in range(40):
        os_name = ("iOS", "Android")[user_id % 2]
        in_test_arm = user_id >= 20
        likes = (1, 9)[user_id % 4 // 2] if in_test_arm and os_name == "Android" else 5
        feed += acts(
            user_id, "2025-08-10", 10, likes, os=os_name, exp_group=1 + in_test_arm
        )
    source = append_source_files(
        tmp_path, feed_actions=feed, experiments=AB_EXPERIMENTS
    )
    os_histogram_df = experiments.ctr_histogram_by_segment(spark, source).filter(
        "dimension = 'os'"
    )
    bins = index_by_key(os_histogram_df, "segment", "arm", "bin")
    assert {key: row["users"] for key, row in bins.items()} == {
        ("iOS", "control", 25): 10,
        ("iOS", "test", 25): 10,
        ("Android", "control", 25): 10,
        ("Android", "test", 0): 5,
        ("Android", "test", 49): 5,
    }


@pytest.fixture(scope="module")
def cohorts(tmp_path_factory):
    """Build the campaign cohort, two earlier Friday cohorts and organic users in two larger cities."""
    feed = [
        *acts(1, "2025-08-01", 2, 1),
        *acts(2, "2025-08-01", 2, post=2),
        view(1, "2025-08-02"),
        *acts(3, "2025-08-08", 2, 1),
        view(3, "2025-08-09", source="organic"),
        view(4, "2025-08-14", source="organic"),
        *acts(4, "2025-08-15", 3, 1),
        *(view(user_id, "2025-08-15") for user_id in (5, 6)),
        view(7, "2025-08-15", city="Hamlet", gender=0),
        *(view(4, "2025-08-16"), view(7, "2025-08-16", city="Hamlet", gender=0)),
        *(
            view(user_id, "2025-08-20", source="organic", city="Ford")
            for user_id in (8, 9)
        ),
        *(
            view(user_id, "2025-08-20", source="organic", city="Mill")
            for user_id in (10, 11)
        ),
    ]
    messages = [message(4, 1, "2025-08-20")]
    return append_source_files(
        tmp_path_factory.mktemp("cohorts"), feed_actions=feed, message_actions=messages
    )


def test_retention_by_top_cities_and_gender(spark, cohorts):
    top_cities_df = campaign.top_segments(spark, cohorts).filter("dimension = 'city'")
    assert set(index_by_key(top_cities_df, "segment")) == {"Harbour", "Ford", "Mill"}

    def get_day_1_retention(job, dimension):
        retention_df = job(spark, cohorts).filter(
            f"dimension = '{dimension}' AND lifetime = 1"
        )
        return {
            (row.segment, row.cohort_type): row.median_retention
            for row in retention_df.collect()
        }

    assert get_day_1_retention(campaign.retention_top_segments, "city") == {
        ("Harbour", "previous"): (1 / 2 + 1) / 2,
        ("Harbour", "target"): 1 / 3,
    }
    assert get_day_1_retention(campaign.retention_by_segment, "gender") == {
        ("female", "previous"): 3 / 4,
        ("female", "target"): 1 / 3,
        ("male", "target"): 1,
    }


def test_first_day_metrics_acquisition_source_and_campaign_profile(spark, cohorts):
    comparison = index_by_key(
        campaign.first_day_comparison(spark, cohorts), "cohort_type"
    )
    metric_columns = "cohorts_count", "users", "ctr", "posts_per_user"
    assert [2, 3 / 2, (1 / 4 + 1 / 2) / 2, 1] == approx_values(
        comparison["previous"], *metric_columns
    )
    assert [1, 4, 1 / 6, 1 / 4] == approx_values(comparison["target"], *metric_columns)
    user_metrics = index_by_key(
        campaign.first_day_user_metrics(spark, cohorts), "user_id"
    )[4]
    assert (user_metrics["cohort"], user_metrics["ctr"]) == (date(2025, 8, 15), 1 / 3)
    new_users = index_by_key(
        campaign.new_users_by_source(spark, cohorts), "service", "user_id"
    )
    assert (new_users["feed", 4]["source"], new_users["messenger", 4]["source"]) == (
        "organic",
        "ads",
    )
    profile = index_by_key(
        campaign.campaign_profile(spark, cohorts), "dimension", "segment"
    )
    assert [3, 3 / 4, 1 / 5] == approx_values(
        profile["city", "Harbour"], "users", "user_share", "ctr"
    )


@pytest.fixture(scope="module")
def fortnight(tmp_path_factory):
    """Build about two weeks of activity for two users.

    User 1 is an existing feed user who first sent a message yesterday; user 2 is new to both services.
    """
    feed = [
        view(1, "2025-08-24 10:05"),
        like(1, "2025-08-24 10:55", post=2, city="Mill"),
        *acts(1, "2025-09-01", 4),
        *acts(1, "2025-09-08", 5),
        view(2, "2025-09-08"),
    ]
    messages = [
        message(sender, receiver, "2025-09-08")
        for sender, receiver in [(1, 2), (1, 2), (1, 3), (2, 4)]
    ]
    return append_source_files(
        tmp_path_factory.mktemp("fortnight"),
        feed_actions=feed,
        message_actions=messages,
    )


def test_report_metrics_for_yesterday(spark, fortnight):
    new_users = index_by_key(report.new_users_daily(spark, fortnight), "date")[
        YESTERDAY
    ]
    assert list(new_users.values())[2:] == [1, 1, 2, 2, 2]
    messenger = index_by_key(report.messenger_daily(spark, fortnight), "date")[
        YESTERDAY
    ]
    assert list(messenger.values())[2:] == [2, 3, 2 / 3, 2]
    city_wow = index_by_key(
        report.week_over_week_by_city(spark, fortnight), "date", "metric"
    )
    assert [6, 4, 1 / 2] == approx_values(
        city_wow[YESTERDAY, "views"], "value", "previous_value", "wow"
    )
    overlay = index_by_key(
        report.activity_week_overlay(spark, fortnight), "date", "metric"
    )
    previous_week = overlay[date(2025, 9, 1), "views"]
    assert (previous_week["chart_date"], previous_week["value"]) == (YESTERDAY, 4)


def test_daily_users_per_service_and_hourly_user_activity(spark, fortnight):
    services = index_by_key(
        audience.daily_users_per_service(spark, fortnight), "date", "service"
    )
    assert services[YESTERDAY, "messenger"]["users"] == 2
    hourly_row = get_single_row(audience.user_activity_hourly(spark, fortnight))
    assert (hourly_row["hour_start"], hourly_row["segment"]) == (
        datetime(2025, 8, 24, 10),
        "feed",
    )
    assert (
        hourly_row["city"],
        hourly_row["posts"],
        hourly_row["ctr"],
        hourly_row["messages"],
    ) == ("Harbour", 2, 1, 0)


@pytest.fixture(scope="module")
def ten_weeks(tmp_path_factory):
    """Build ten weeks of one user's daily views: one Monday-Thursday, two on Fridays, three at weekends."""
    days = [datetime(2025, 7, 1) + offset * DAY for offset in range(70)]
    feed = [
        row
        for day in days
        for row in acts(1, day, (1, 1, 1, 1, 2, 3, 3)[day.weekday()])
    ]
    special_days = [make_special_day("flashmob", "2025-07-04", "2025-07-05")]
    return append_source_files(
        tmp_path_factory.mktemp("ten_weeks"),
        feed_actions=feed,
        special_days=special_days,
    )


def test_kendall_tau_handles_ties(spark, ten_weeks):
    correlations_df = forecasts.series_correlations(spark, ten_weeks)
    pairs = index_by_key(correlations_df, "segment", "variable_a", "variable_b")
    # Each of the 10 Fridays forms 40 concordant and 20 discordant pairs. Across all pairs of days,
    # 1,400 are untied on actions and 600 are untied on is_friday.
    expected_tau = (10 * 40 - 10 * 20) / sqrt(1_400 * 600)
    assert pairs["all", "actions", "is_friday"]["kendall"] == pytest.approx(
        expected_tau
    )
    assert pairs["all", "actions", "users"]["kendall"] is None


def test_daily_series_weekday_profile_and_seasonal_matrix(spark, ten_weeks):
    days = index_by_key(forecasts.load_series(spark, ten_weeks), "segment", "date")
    friday = days["all", date(2025, 7, 4)]
    assert list(friday.values())[2:] == [2, 1, 5, False, True, True, False, False]
    actions_filter = "metric = 'actions' AND segment = 'all'"
    weekday_df = forecasts.weekday_profile(spark, ten_weeks).filter(actions_filter)
    profile = index_by_key(weekday_df, "scope", "day_of_week")
    assert [9, 3] == approx_values(
        profile["without_flashmob", 6], "day_count", "median_value"
    )
    weeks = to_records(
        forecasts.seasonal_matrix(spark, ten_weeks).filter(actions_filter)
    )
    assert [list(week.values())[3:] for week in weeks] == [[1, 1, 1, 1, 2, 3, 3]] * 10


def test_city_anomalies_flags_day_with_no_activity(spark, tmp_path):
    days = [
        datetime(2025, 7, 1) + offset * DAY
        for offset in range(70)
        if offset not in (5, 50)
    ]
    source = append_source_files(tmp_path, feed_actions=[view(1, day) for day in days])
    anomaly = get_single_row(monitoring.city_anomalies(spark, source))
    assert list(anomaly.values()) == [
        "Harbour",
        "feed",
        date(2025, 8, 20),
        0,
        1,
        1,
        "below",
    ]
