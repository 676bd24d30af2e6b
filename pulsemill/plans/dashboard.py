"""Jobs that build the data marts and the product dashboard tables.

`filters` restricts a job to users in the given segments, e.g. {"os": ["iOS"], "gender": ["female"]}.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pulsemill.defaults import RUN_DATE
from pulsemill.functions.dates import DAY, WEEK, DaySet, Period
from pulsemill.functions.labels import or_unknown
from pulsemill.operators import facts, kpis, marts
from pulsemill.operators.combine import union_with_label
from pulsemill.operators.events import union_logs, latest_row_per_key
from pulsemill.operators.segments import (
    DIMENSIONS,
    SEGMENT_KEYS,
    Filters,
    explode_segments,
    filter_segments,
    with_demographics,
)
from pulsemill.operators.timeline import with_sentinel_row
from pulsemill.plans.loading import WarehouseLoader
from pulsemill.runtime import materialize, run_concurrently
from pulsemill.sources import logs
from pulsemill.sources.schemas import PROFILE_COLUMNS
from pulsemill.sources.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
    warehouse: str | None = None,
) -> DataFrame:
    """Rebuild the marts and every tab's cards, trends and breakdowns; return the overview cards.

    The tables `kpi_cards`, `kpi_trends` and `kpi_breakdowns` hold all three tabs in long format.
    Given a `warehouse` that is loaded through yesterday, only yesterday is read from the logs.
    """
    yesterday = Period.before(run_date, 1)
    if warehouse:
        source_store = Warehouse(spark, warehouse)
        contacts = materialize(
            facts.post_contacts(
                WarehouseLoader(source, source_store).read_feed(yesterday)
            )
        )
        feed_fact, messenger_fact, users, post_activity = _read_inputs_from_warehouse(
            source_store, run_date
        )
    else:
        feed_fact, messenger_fact, users, contacts = _build_inputs_from_logs(
            spark, source, run_date
        )
        post_activity = contacts.filter(
            Period.before(run_date, 2 * kpis.TREND_DAYS).has_date()
        )
    target_store = Warehouse(spark, target)
    new_marts = marts.build_marts(feed_fact, messenger_fact, users)
    target_store.load_all(new_marts)
    stored_marts = [
        marts.drop_empty_rows(target_store.table(name)) for name in new_marts
    ]

    viewed_posts = kpis.get_viewed_posts(contacts.filter(yesterday.has_date()), users)
    segmented = (
        _segment_previous_day(table, run_date)
        for table in (*stored_marts, viewed_posts)
    )
    breakdowns = _stack_kpi_values(
        _build_tab_kpis(*segmented, by=SEGMENT_KEYS), by=SEGMENT_KEYS
    ).drop("is_count")
    trends = _build_kpi_trends(
        _build_tab_kpis(*stored_marts, post_activity.filter("views > 0")), run_date
    )
    stored_trends, _ = target_store.replace_all(
        {"kpi_trends": trends, "kpi_breakdowns": breakdowns}
    )

    cards = target_store.replace(
        "kpi_cards", kpis.kpi_cards(stored_trends, run_date, by=["tab"])
    )
    return cards.filter("tab = 'overview'").drop("tab")


def mart_app_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh the app mart: daily active users per service, cohorts and activity by user attributes."""
    feed, messages = logs.read_logs(spark, source, Period.before(run_date))
    mart = marts.mart_app_daily_from_logs(
        feed, messages, _get_latest_profiles(feed, messages)
    )
    return _refresh_mart(spark, target, "mart_app_daily", mart)


def mart_feed_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh the feed mart: daily users, cohorts, activity and view-to-like time by user attributes."""
    feed, messages = logs.read_logs(spark, source, Period.before(run_date))
    mart = marts.mart_feed_daily(
        _build_feed_fact(feed), _get_latest_profiles(feed, messages)
    )
    return _refresh_mart(spark, target, "mart_feed_daily", mart)


def mart_messenger_daily(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Refresh the messenger mart: daily senders, receivers, cohorts and send intervals by user attributes."""
    feed, messages = logs.read_logs(spark, source, Period.before(run_date))
    mart = marts.mart_messenger_daily(
        _build_messenger_fact(messages), _get_latest_profiles(feed, messages)
    )
    return _refresh_mart(spark, target, "mart_messenger_daily", mart)


def kpi_cards(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    filters: Filters | None = None,
) -> DataFrame:
    """Return yesterday's KPIs and week-over-week change for all three tabs, without writing tables."""
    history_logs = logs.read_logs(spark, source, Period.before(run_date))
    users = materialize(
        marts.summarize_user_history(*history_logs, PROFILE_COLUMNS if filters else ())
    )
    if filters:
        users = with_demographics(users)
    user_columns = [
        "user_id",
        *(name for name in DIMENSIONS if name in (filters or {})),
    ]

    def get_users_with_first_date(service: str) -> DataFrame:
        return users.selectExpr(*user_columns, f"first_in_{service} AS first_date")

    feed, messages = logs.read_logs(
        spark, source, _get_same_weekday_dates(run_date, weeks=3)
    )
    contacts = materialize(facts.post_contacts(feed))
    feed_fact = facts.fact_daily_feed(contacts)
    messenger_fact = _build_messenger_fact(messages)
    user_dimensions = users.select(*user_columns) if filters else None
    tables = (
        marts.mart_app_daily(
            feed_fact, messenger_fact, get_users_with_first_date("app")
        ),
        marts.mart_feed_daily(feed_fact, get_users_with_first_date("feed")),
        marts.mart_messenger_daily(
            messenger_fact, get_users_with_first_date("messenger")
        ),
        kpis.get_viewed_posts(contacts, user_dimensions),
    )
    kpis_by_tab = _build_tab_kpis(
        *(filter_segments(table, filters) for table in tables)
    )
    return kpis.kpi_cards(
        _build_kpi_trends(kpis_by_tab, run_date), run_date, by=["tab"]
    )


def kpi_app_trend(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    filters: Filters | None = None,
) -> DataFrame:
    """Return 30 days of overview KPIs per traffic source, compared with the previous 30 days."""
    feed, messages = logs.read_logs(spark, source, Period.before(run_date))
    users = _get_users_with_dimensions(feed, messages, {"source", *(filters or {})})
    mart = filter_segments(
        marts.mart_app_daily_from_logs(feed, messages, users), filters
    )
    daily_kpis = kpis.kpi_app(
        mart.withColumn("source", or_unknown("source")), by=["source"]
    )
    return kpis.kpi_trend(
        kpis.unpivot_kpis(daily_kpis, by=["source"]), run_date, by=["source"]
    )


def kpi_feed_daily(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    filters: Filters | None = None,
) -> DataFrame:
    """Return the feed tab KPIs for every complete day with feed users."""
    feed = logs.read_feed(spark, source, Period.before(run_date))
    users = _get_users_for_filters(spark, source, run_date, filters)
    contacts = materialize(facts.post_contacts(feed))
    mart = filter_segments(
        marts.mart_feed_daily(facts.fact_daily_feed(contacts), users), filters
    )
    viewed_posts = filter_segments(kpis.get_viewed_posts(contacts, users), filters)
    return kpis.kpi_feed(mart, viewed_posts).filter("users > 0")


def kpi_messenger_daily(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    filters: Filters | None = None,
) -> DataFrame:
    """Return the messenger tab KPIs for every complete day with messages."""
    messages = logs.read_messages(spark, source, Period.before(run_date))
    users = _get_users_for_filters(spark, source, run_date, filters)
    mart = filter_segments(
        marts.mart_messenger_daily(_build_messenger_fact(messages), users), filters
    )
    return kpis.kpi_messenger(mart).filter("senders + receivers > 0")


def kpi_breakdown(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    filters: Filters | None = None,
) -> DataFrame:
    """Return yesterday's overview KPIs grouped separately by each of the six user dimensions."""
    users = marts.summarize_user_history(
        *logs.read_logs(spark, source, Period.before(run_date)), PROFILE_COLUMNS
    )
    mart = marts.mart_app_daily_from_logs(
        *logs.read_logs(spark, source, _get_same_weekday_dates(run_date, weeks=2)),
        users.selectExpr("user_id", *PROFILE_COLUMNS, "first_in_app AS first_date"),
    )
    segmented = _segment_previous_day(marts.drop_empty_rows(mart), run_date, filters)
    return kpis.kpi_app(segmented, SEGMENT_KEYS).drop("date")


def source_os_matrix(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    filters: Filters | None = None,
) -> DataFrame:
    """Return yesterday's user counts per traffic source, pivoted by operating system."""
    history_logs = logs.read_logs(spark, source, Period.before(run_date))
    yesterday_logs = logs.read_logs(spark, source, Period.before(run_date, 1))
    users = _get_users_with_dimensions(
        *history_logs, {"source", "os", *(filters or {})}
    )
    mart = filter_segments(
        marts.mart_app_daily_from_logs(*yesterday_logs, users), filters
    )
    return kpis.source_os_matrix(mart, run_date - DAY)


def _get_same_weekday_dates(run_date: date, weeks: int) -> DaySet:
    """Return yesterday and the same weekday in earlier weeks, `weeks` dates in total.

    The earliest date is only needed for its retention cohort.
    """
    return DaySet.of(run_date - DAY - weeks_ago * WEEK for weeks_ago in range(weeks))


def _build_inputs_from_logs(
    spark: SparkSession, source: str, run_date: date
) -> list[DataFrame]:
    """Build the feed and messenger facts, user profiles and user-post interactions from the logs."""
    feed, messages = logs.read_logs(spark, source, Period.before(run_date))

    def build_feed_tables() -> tuple[DataFrame, DataFrame]:
        contacts = materialize(facts.post_contacts(feed))
        return materialize(facts.fact_daily_feed(contacts)), contacts

    (feed_fact, contacts), messenger_fact, users = run_concurrently(
        spark,
        build_feed_tables,
        lambda: materialize(_build_messenger_fact(messages)),
        lambda: materialize(_get_latest_profiles(feed, messages)),
    )
    return [feed_fact, messenger_fact, users, contacts]


def _read_inputs_from_warehouse(
    warehouse: Warehouse, run_date: date
) -> list[DataFrame]:
    """Read the feed and messenger facts, user profiles and post fact from the warehouse."""
    is_complete_day = Period.before(run_date).has_date()
    return [
        warehouse.table("fact_daily_feed").filter(is_complete_day),
        warehouse.table("fact_daily_messenger").filter(is_complete_day),
        warehouse.table("dim_users").select("user_id", *PROFILE_COLUMNS),
        warehouse.table("fact_daily_posts"),
    ]


def _refresh_mart(
    spark: SparkSession, target: str | None, name: str, mart: DataFrame
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    warehouse.load(name, mart)
    return warehouse.table(name).drop(*marts.ROLL_UP_COLUMNS)


def _build_feed_fact(feed: DataFrame) -> DataFrame:
    return facts.fact_daily_feed(facts.post_contacts(feed))


def _build_messenger_fact(messages: DataFrame) -> DataFrame:
    return facts.fact_daily_messenger(facts.message_edges(messages))


def _get_latest_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    return latest_row_per_key(
        union_logs(feed, messages), ["user_id"], PROFILE_COLUMNS
    ).drop("time")


def _get_users_with_dimensions(
    feed: DataFrame, messages: DataFrame, dimensions: Collection[str]
) -> DataFrame:
    """Return users with only the given dimensions, so the mart's grain is no finer than needed."""
    users = with_demographics(_get_latest_profiles(feed, messages))
    return users.select("user_id", *(name for name in DIMENSIONS if name in dimensions))


def _get_users_for_filters(
    spark: SparkSession, source: str, run_date: date, filters: Filters | None
) -> DataFrame | None:
    """Return users with the dimensions used in `filters`, or None if there are no filters."""
    if not filters:
        return None
    feed, messages = logs.read_logs(spark, source, Period.before(run_date))
    return materialize(_get_users_with_dimensions(feed, messages, filters))


def _segment_previous_day(
    table: DataFrame, run_date: date, filters: Filters | None = None
) -> DataFrame:
    yesterday_rows = with_demographics(
        table.filter(Period.before(run_date, 1).has_date())
    )
    return explode_segments(filter_segments(yesterday_rows, filters))


def _build_tab_kpis(
    app_mart: DataFrame,
    feed_mart: DataFrame,
    messenger_mart: DataFrame,
    viewed_posts: DataFrame,
    by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    return {
        "overview": kpis.kpi_app(app_mart, by),
        "feed": kpis.kpi_feed(feed_mart, viewed_posts, by),
        "messenger": kpis.kpi_messenger(messenger_mart, by),
    }


def _stack_kpi_values(
    kpis_by_tab: Mapping[str, DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    return union_with_label(
        "tab", {tab: kpis.unpivot_kpis(table, by) for tab, table in kpis_by_tab.items()}
    )


def _build_kpi_trends(
    kpis_by_tab: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    kpi_values = _stack_kpi_values(
        {tab: with_sentinel_row(table) for tab, table in kpis_by_tab.items()}
    )
    return kpis.kpi_trend(kpi_values, run_date, by=["tab"])
