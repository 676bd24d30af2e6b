"""DuckDB reference queries for the mart and dashboard jobs."""

from pulsemill.plans.shared_sql import (
    COMPLETE_LOGS,
    PROFILE_COLUMNS,
    USERS_CTE,
    date_range_sql,
    explode_segments_sql,
)
from pulsemill.plans.warehouse_sql import FEED_FACT, MESSENGER_FACT

_LIFETIME = "date - min(date) OVER (PARTITION BY user_id) AS lifetime"

# One row per user and day for each service and for the app, with the user's lifetime and latest attributes.
_USER_DAYS = f"""
    {COMPLETE_LOGS}, {USERS_CTE}, {FEED_FACT}, {MESSENGER_FACT},
    feed_days AS (SELECT *, {_LIFETIME} FROM feed_fact LEFT JOIN users USING (user_id)),
    messenger_days AS (SELECT *, {_LIFETIME} FROM messenger_fact LEFT JOIN users USING (user_id)),
    app_days AS (
        SELECT *, views IS NOT NULL AS in_feed, messages_sent IS NOT NULL AS in_messenger,
            {_LIFETIME}
        FROM (SELECT * FROM feed_fact FULL JOIN messenger_fact USING (date, user_id))
        LEFT JOIN users USING (user_id)
    )"""

_NEW = "count(*) FILTER (lifetime = 0)"
_RETURNED = "count(*) FILTER (lifetime = 7)"
_SERVICE_COUNTS = {
    "total_users": "count(user_id)",
    "feed_only_users": "count(*) FILTER (in_feed AND NOT in_messenger)",
    "messenger_only_users": "count(*) FILTER (in_messenger AND NOT in_feed)",
    "both_services_users": "count(*) FILTER (in_feed AND in_messenger)",
}


def _mart_sql(days: str, measures: dict[str, str | None]) -> str:
    """Build a mart query over the user-day table `days`.

    A measure whose expression is None gets the size of the new-user cohort from seven days earlier.
    """
    aggregates = ", ".join(
        f"{expr} AS {name}" for name, expr in measures.items() if expr
    )
    output_columns = ", ".join(
        f"coalesce({name if expr else 'cohort_size'}, 0) AS {name}"
        for name, expr in measures.items()
    )
    join_keys = ["date", *PROFILE_COLUMNS.split(", ")]
    return f"""
    WITH {_USER_DAYS},
    today AS (SELECT date, {PROFILE_COLUMNS}, {aggregates} FROM {days} GROUP BY ALL),
    earlier AS (SELECT date + 7 AS date, {PROFILE_COLUMNS}, {_NEW} AS cohort_size FROM {days} GROUP BY ALL)
    SELECT {", ".join(f"coalesce(today.{key}, earlier.{key}) AS {key}" for key in join_keys)}, {output_columns}
    FROM today FULL JOIN earlier
        ON {" AND ".join(f"today.{key} IS NOT DISTINCT FROM earlier.{key}" for key in join_keys)}
    """


MART_APP_DAILY = _mart_sql(
    "app_days",
    {
        **_SERVICE_COUNTS,
        "messenger_users": "count(*) FILTER (in_messenger)",
        "new_users_lifetime_0": _NEW,
        "users_lifetime_7d": _RETURNED,
        "new_users_7_days_ago": None,
        "views": "sum(views)::BIGINT",
        "likes": "sum(likes)::BIGINT",
        "messages_sent": "sum(messages_sent)::BIGINT",
    },
)

MART_FEED_DAILY = _mart_sql(
    "feed_days",
    {
        "views": "sum(views)::BIGINT",
        "likes": "sum(likes)::BIGINT",
        "posts": "sum(posts)::BIGINT",
        "avg_view_to_like_seconds": "avg(avg_view_to_like_seconds)",
        "feed_users": "count(*)",
        "feed_new_users_lifetime_0": _NEW,
        "feed_users_lifetime_7d": _RETURNED,
        "feed_new_users_7_days_ago": None,
    },
)

MART_MESSENGER_DAILY = _mart_sql(
    "messenger_days",
    {
        "total_senders": "count(first_sent_time)",
        "total_receivers": "count(*) - count(first_sent_time)",
        "all_receivers": "count(first_received_time)",
        "new_users_lifetime_0": _NEW,
        "users_lifetime_7d": _RETURNED,
        "new_messenger_users_7_days_ago": None,
        "messages_sent": "sum(messages_sent)::BIGINT",
        "avg_time_between_messages_sent": "avg(avg_time_between_messages_sent)",
    },
)

# `app_days`, plus a day-7 row with a null user_id for each cohort member (the retention denominator).
_APP_ROWS = f"""
    {_USER_DAYS},
    app_rows AS (
        SELECT * FROM app_days
        UNION ALL BY NAME
        SELECT date + 7 AS date, {PROFILE_COLUMNS}, 1 AS cohort_member FROM app_days WHERE lifetime = 0
    )"""

_OVERVIEW = {
    **_SERVICE_COUNTS,
    "new_users": _NEW,
    "retention_7d": f"{_RETURNED} / sum(cohort_member)",
    "ctr": "sum(likes) / nullif(sum(views), 0)",
    "messages_per_user": "coalesce(sum(messages_sent), 0) / nullif(count(user_id), 0)",
}
_OVERVIEW_WIDE = ", ".join(f"{expr} AS {name}" for name, expr in _OVERVIEW.items())
_OVERVIEW_LONG = f"""
    unnest({list(_OVERVIEW)}) AS metric,
    unnest([{", ".join(_OVERVIEW.values())}]::DOUBLE[]) AS value"""

DASHBOARD_REFRESH = f"""
WITH {_APP_ROWS},
yesterday AS (SELECT {_OVERVIEW_LONG} FROM app_rows WHERE date = DATE '2025-09-08'),
earlier AS (SELECT {_OVERVIEW_LONG} FROM app_rows WHERE date = DATE '2025-09-01')
SELECT metric, yesterday.value, earlier.value AS previous_value,
    yesterday.value / nullif(earlier.value, 0) - 1 AS wow
FROM yesterday JOIN earlier USING (metric)
"""

KPI_APP_TREND = f"""
WITH {_APP_ROWS},
labelled AS (SELECT * REPLACE (coalesce(source, 'unknown') AS source) FROM app_rows),
spine AS (
    SELECT * FROM (SELECT DISTINCT source FROM labelled), {date_range_sql("2025-07-11", "2025-09-08")}
),
daily AS (
    SELECT source, date, {_OVERVIEW_LONG}
    FROM spine LEFT JOIN labelled USING (source, date)
    GROUP BY source, date
)
SELECT daily.*, earlier.value AS previous_value
FROM daily JOIN daily AS earlier USING (source, metric)
WHERE earlier.date = daily.date - 30
"""

KPI_BREAKDOWN = f"""
WITH {_APP_ROWS}
SELECT dimension, segment, {_OVERVIEW_WIDE}
FROM (
    SELECT *, {explode_segments_sql("gender", "age_group", "source", "os", "country", "city")}
    FROM app_rows WHERE date = DATE '2025-09-08'
)
GROUP BY dimension, segment
"""


def _retention(days: str) -> str:
    cohort_size_sql = (
        f"SELECT {_NEW} FROM {days} AS earlier WHERE earlier.date = {days}.date - 7"
    )
    return f"{_RETURNED} / nullif(({cohort_size_sql}), 0) AS retention_7d"


KPI_FEED_DAILY = f"""
WITH {_USER_DAYS},
viewed AS (
    SELECT date, count(DISTINCT post_id) FILTER (action = 'view') AS unique_posts
    FROM feed GROUP BY date
)
SELECT feed_days.date, count(*) AS users, {_NEW} AS new_users, {_retention("feed_days")},
    sum(likes) / nullif(sum(views), 0) AS ctr,
    unique_posts, sum(views)::BIGINT AS views, sum(likes)::BIGINT AS likes,
    sum(likes) / nullif(unique_posts, 0) AS likes_per_post,
    avg(posts) AS posts_per_user, avg(views) AS views_per_user, avg(likes) AS likes_per_user,
    avg(avg_view_to_like_seconds) AS avg_view_to_like_seconds
FROM feed_days JOIN viewed ON viewed.date = feed_days.date
GROUP BY feed_days.date, unique_posts
"""

KPI_MESSENGER_DAILY = f"""
WITH {_USER_DAYS}
SELECT date, count(first_sent_time) AS senders, count(first_received_time) AS receivers,
    {_NEW} AS new_users, {_retention("messenger_days")},
    receivers / senders AS receiver_sender_ratio,
    sum(messages_sent)::BIGINT AS messages_sent,
    sum(messages_sent) / senders AS messages_per_sender,
    avg(avg_time_between_messages_sent) AS avg_time_between_messages
FROM messenger_days
GROUP BY date
"""

SOURCE_OS_MATRIX = f"""
WITH {_USER_DAYS}
SELECT coalesce(source, 'unknown') AS source,
    count(*) FILTER (os = 'Android') AS android_users,
    count(*) FILTER (os = 'iOS') AS ios_users,
    count(*) - android_users - ios_users AS other_users,
    count(*) AS total_users
FROM app_days WHERE date = DATE '2025-09-08'
GROUP BY 1
"""
