"""Tests for the filters, output tables and text of the dashboard and daily report."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from pulsemill.defaults import RUN_DATE
from pulsemill.functions.dates import DAY, Period
from pulsemill.operators.report import SECTIONS
from pulsemill.operators.timeline import fill_date_gaps
from pulsemill.plans import dashboard, dashboard_sql, report, report_sql, warehouse
from tests.building import append_source_files, like, message, view
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    get_single_row,
    to_records,
    run_sql,
)

YESTERDAY = RUN_DATE - DAY


@pytest.fixture(scope="module")
def three_users(tmp_path_factory):
    """Create a source with three users: returning female on iOS, new male on Android, receiver-only."""
    male_attrs = {"gender": 0, "os": "Android", "source": "organic"}
    return append_source_files(
        tmp_path_factory.mktemp("three_users"),
        feed_actions=[
            *(
                view(1, "2025-09-01"),
                view(1, "2025-09-08"),
                like(1, "2025-09-08 00:01"),
            ),
            *(
                view(2, "2025-09-08", **male_attrs),
                view(2, "2025-09-08", post=2, **male_attrs),
            ),
        ],
        message_actions=[message(2, 3, "2025-09-08", **male_attrs)],
    )


def test_fills_date_gaps_for_every_key(spark):
    day = date(2025, 8, 1)
    rows = [
        ("a", day + DAY, 5),
        ("a", day + 9 * DAY, 1),
        (None, day - DAY, 7),
        ("b", day, None),
    ]
    daily_df = spark.createDataFrame(rows, "key string, date date, n bigint")
    filled = index_by_key(
        fill_date_gaps(daily_df, Period(day, day + 2 * DAY), ["key"]), "key", "date"
    )
    zero_counts = {
        (key, day + offset * DAY): 0 for key in ("a", "b", None) for offset in range(3)
    }
    expected = zero_counts | {("a", day + DAY): 5, ("b", day): None}
    assert {key: row["n"] for key, row in filled.items()} == expected


def test_filters_apply_to_every_tab(spark, three_users):
    female_filters = {"gender": ["female"], "age_group": ["25-40", "56+"]}
    breakdown = index_by_key(
        dashboard.kpi_breakdown(spark, three_users, filters=female_filters), "dimension"
    )
    assert breakdown["os"]["segment"] == "iOS"
    assert (breakdown["os"]["retention_7d"], breakdown["os"]["ctr"]) == (1, 1)

    feed = index_by_key(
        dashboard.kpi_feed_daily(spark, three_users, filters=female_filters), "date"
    )
    assert (feed[YESTERDAY]["users"], feed[YESTERDAY]["unique_posts"]) == (1, 1)

    cards = index_by_key(
        dashboard.kpi_cards(spark, three_users, filters=female_filters), "tab", "metric"
    )
    assert (
        cards["feed", "unique_posts"]["wow"],
        cards["messenger", "senders"]["value"],
    ) == (0, 0)
    assert (
        get_single_row(
            dashboard.source_os_matrix(spark, three_users, filters=female_filters)
        )["ios_users"]
        == 1
    )

    unknown_os_filters = {"os": ["unknown"]}
    messenger = get_single_row(
        dashboard.kpi_messenger_daily(spark, three_users, filters=unknown_os_filters)
    )
    assert (messenger["senders"], messenger["receivers"]) == (0, 1)
    trend = dashboard.kpi_app_trend(spark, three_users, filters=unknown_os_filters)
    assert {row["source"] for row in to_records(trend)} == {"unknown"}


def test_rejects_unknown_filter_dimension(spark, three_users):
    with pytest.raises(ValueError, match="cannot filter on planet"):
        dashboard.kpi_app_trend(spark, three_users, filters={"planet": ["Mars"]})


def test_refresh_writes_all_tabs_and_overwrites_previous_output(
    spark, awkward, three_users, target
):
    dashboard.dashboard_refresh(spark, three_users, target)
    dashboard.dashboard_refresh(spark, awkward, target)
    cards, trends, breakdowns = (
        spark.read.parquet(f"{target}/kpi_{name}")
        for name in ("cards", "trends", "breakdowns")
    )
    assert_same_rows(cards, dashboard.kpi_cards(spark, awkward))
    assert (cards.count(), trends.count()) == (8 + 12 + 8, (8 + 12 + 8) * 30)

    cards_by_key = index_by_key(cards, "tab", "metric")
    for tab in ("feed", "messenger"):
        kpis_by_date = index_by_key(
            run_sql(awkward, getattr(dashboard_sql, f"KPI_{tab.upper()}_DAILY")), "date"
        )
        for metric in kpis_by_date[YESTERDAY].keys() - {"date"}:
            expected = (
                kpis_by_date[YESTERDAY][metric],
                kpis_by_date[YESTERDAY - 7 * DAY][metric],
            )
            card = cards_by_key[tab, metric]
            assert (card["value"], card["previous_value"]) == pytest.approx(expected)

    additive_df = breakdowns.filter(
        col("metric").isin("total_users", "views", "senders")
    )
    totals = to_records(additive_df.groupBy("tab", "metric", "dimension").sum("value"))
    assert len(totals) == 3 * 6
    assert all(
        row["sum(value)"] == cards_by_key[row["tab"], row["metric"]]["value"]
        for row in totals
    )


def test_refresh_from_warehouse_matches_refresh_from_logs(spark, three_users, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    direct_path = str(tmp_path / "direct")
    warehouse.warehouse_daily_load(spark, three_users, warehouse_path)
    dashboard.dashboard_refresh(
        spark, three_users, warehouse_path, warehouse=warehouse_path
    )
    dashboard.dashboard_refresh(spark, three_users, direct_path)
    for name in ("kpi_trends", "kpi_breakdowns"):
        assert_same_rows(
            *(
                spark.read.parquet(f"{root}/{name}")
                for root in (warehouse_path, direct_path)
            )
        )


def test_daily_report_overwrites_only_its_date_partition(spark, awkward, target):
    for run_date in (YESTERDAY, RUN_DATE, RUN_DATE):
        report.daily_report(spark, awkward, target, run_date)

    def read_partition(name):
        return spark.read.parquet(f"{target}/report_{name}/report_date={RUN_DATE}")

    assert spark.read.parquet(f"{target}/report_lines").count() == 2 * 20
    assert read_partition("series").count() == 14 * 20
    assert_same_rows(
        read_partition("retention"), run_sql(awkward, report_sql.RETENTION_SUMMARY)
    )
    assert_same_rows(
        read_partition("sources"), run_sql(awkward, report_sql.DAU_BY_SOURCE)
    )


def test_digest_formats_all_seven_sections(spark, three_users):
    lines = index_by_key(report.report_digest(spark, three_users), "section", "item")
    texts = {key: line["text"] for key, line in lines.items()}
    assert len({section for section, _ in texts}) == 7
    assert texts["dau", "total_dau"] == "2, +100.0% WoW"
    assert texts["activity", "ctr"] == "33.3%"
    assert texts["feed", "views_per_user"] == "1.50, +50.0% WoW"
    assert texts["retention", "best_cohort"] == "100.0% (Sep 01)"
    assert texts["retention", "returning_share"] == "50.0%"
    assert texts["sources", "organic"] == (
        "50.0% of users (1): 0.0% feed only, 0.0% messenger only, 100.0% both"
    )


def test_digest_is_sorted_in_display_order(spark, three_users):
    lines = [
        tuple(line[:3]) for line in report.report_digest(spark, three_users).collect()
    ]
    assert lines[:2] == [("dau", 1, "total_dau"), ("dau", 2, "feed_only_dau")]
    assert tuple(dict.fromkeys(section for section, _, _ in lines)) == SECTIONS
    activity = [line[1:] for line in lines if line[0] == "activity"]
    assert activity == list(enumerate(["views", "likes", "ctr", "messages"], 1))
