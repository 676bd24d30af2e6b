"""KPIs for the product dashboard's three tabs, computed from the marts.

Ratios are always computed after aggregation, so they are correct at any grain given by `by`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulsemill.functions.dates import Period
from pulsemill.functions.labels import or_unknown
from pulsemill.functions.measures import named
from pulsemill.operators.combine import salted_join
from pulsemill.operators.timeline import (
    fill_date_gaps,
    to_long,
    week_over_week,
    with_previous_value,
)

TREND_DAYS = 30

_OVERVIEW_KPIS = {
    "total_users": "sum(total_users)",
    "feed_only_users": "sum(feed_only_users)",
    "messenger_only_users": "sum(messenger_only_users)",
    "both_services_users": "sum(both_services_users)",
    "new_users": "sum(new_users_lifetime_0)",
    "retention_7d": "try_divide(sum(users_lifetime_7d), sum(new_users_7_days_ago))",
    "ctr": "try_divide(sum(likes), sum(views))",
    "messages_per_user": "try_divide(sum(messages_sent), sum(total_users))",
}
_FEED_KPIS = {
    "users": "sum(feed_users)",
    "new_users": "sum(feed_new_users_lifetime_0)",
    "retention_7d": "try_divide(sum(feed_users_lifetime_7d), sum(feed_new_users_7_days_ago))",
    "ctr": "try_divide(sum(likes), sum(views))",
    "unique_posts": "count(post_id)",
    "views": "sum(views)",
    "likes": "sum(likes)",
    "likes_per_post": "try_divide(sum(likes), count(post_id))",
    "posts_per_user": "try_divide(sum(posts), sum(feed_users))",
    "views_per_user": "try_divide(sum(views), sum(feed_users))",
    "likes_per_user": "try_divide(sum(likes), sum(feed_users))",
    "avg_view_to_like_seconds": "try_divide(sum(like_delay_sum), sum(like_delay_users))",
}
_MESSENGER_KPIS = {
    "senders": "sum(total_senders)",
    "receivers": "sum(all_receivers)",
    "new_users": "sum(new_users_lifetime_0)",
    "retention_7d": "try_divide(sum(users_lifetime_7d), sum(new_messenger_users_7_days_ago))",
    "receiver_sender_ratio": "try_divide(sum(all_receivers), sum(total_senders))",
    "messages_sent": "sum(messages_sent)",
    "messages_per_sender": "try_divide(sum(messages_sent), sum(total_senders))",
    "avg_time_between_messages": "try_divide(sum(message_gap_sum), sum(message_gap_users))",
}


def kpi_app(app_mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the eight overview tab KPIs, grouped by date and the `by` columns."""
    return app_mart.groupBy("date", *by).agg(*named(_OVERVIEW_KPIS))


def get_viewed_posts(
    post_contacts: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Return `post_contacts` rows with a view, joined to viewer attributes if `users` is given."""
    views = post_contacts.filter("views > 0").select("date", "user_id", "post_id")
    return (
        views
        if users is None
        else salted_join(views, users, ["user_id"], "post_id", "left")
    )


def kpi_feed(
    feed_mart: DataFrame, viewed_posts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the twelve feed tab KPIs, grouped by date and the `by` columns.

    Distinct post counts are not additive across users, so they come from `get_viewed_posts`
    rather than the mart.
    """
    distinct_posts = viewed_posts.select("date", *by, "post_id").distinct()
    combined_df = feed_mart.unionByName(distinct_posts, allowMissingColumns=True)
    return combined_df.groupBy("date", *by).agg(*named(_FEED_KPIS))


def kpi_messenger(messenger_mart: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the eight messenger tab KPIs, grouped by date and the `by` columns."""
    return messenger_mart.groupBy("date", *by).agg(*named(_MESSENGER_KPIS))


def unpivot_kpis(kpis: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot KPIs to one row per `metric`; `is_count` distinguishes counts from ratios."""
    metric_types = {
        name: dtype for name, dtype in kpis.dtypes if name not in ("date", *by)
    }
    count_metrics = [name for name, dtype in metric_types.items() if dtype == "bigint"]
    long_df = to_long(kpis, [*by, "date"], metric_types)
    return long_df.withColumn("is_count", col("metric").isin(count_metrics))


def kpi_trend(
    kpi_values: DataFrame,
    run_date: date,
    by: Sequence[str] = (),
    days: int = TREND_DAYS,
) -> DataFrame:
    """Return KPI values for the last `days` complete days, each with its value `days` days earlier.

    Expects `unpivot_kpis` output. On days without activity, counts are 0 and ratios are null.
    """
    keys = [*by, "metric", "is_count"]
    lookback_period = Period.before(run_date, 2 * days)
    filled_df = fill_date_gaps(
        kpi_values, lookback_period, keys, filler="if(is_count, 0, NULL)"
    )
    trend = with_previous_value(filled_df, days, keys).filter(
        Period.before(run_date, days).has_date()
    )
    return trend.select(*by, "date", "metric", "value", "previous_value")


def kpi_cards(trend: DataFrame, run_date: date, by: Sequence[str] = ()) -> DataFrame:
    """Return yesterday's value and week-over-week change for each KPI in `kpi_trend` output."""
    cards = week_over_week(trend, Period.before(run_date, 1), [*by, "metric"])
    return cards.select(*by, "metric", "value", "previous_value", "wow")


def source_os_matrix(app_mart: DataFrame, day: date) -> DataFrame:
    """Pivot one day's user counts to a row per traffic source and a column per operating system."""
    agg_exprs = {
        "android_users": "sum(if(os = 'Android', total_users, 0))",
        "ios_users": "sum(if(os = 'iOS', total_users, 0))",
        "other_users": "sum(if(os IN ('Android', 'iOS'), 0, total_users))",
        "total_users": "sum(total_users)",
    }
    active_df = app_mart.filter((col("date") == day) & (col("total_users") > 0))
    return active_df.groupBy(or_unknown("source")).agg(*named(agg_exprs))
