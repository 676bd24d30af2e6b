"""DuckDB reference queries for the expected results of the warehouse jobs."""

from pulsemill.plans.shared_sql import (
    COMPLETE_LOGS,
    ATTRIBUTE_TIEBREAK_ORDER,
    LIKES,
    PROFILE_COLUMNS,
    USERS_CTE,
    VIEWS,
    logs,
)

# One row per row of the four fact tables, with the number of events it aggregates.
FACT_ROWS = f"""
    fact_rows AS (
        SELECT 'fact_daily_feed' AS table_name, date, {VIEWS} + {LIKES} AS events
        FROM feed GROUP BY date, user_id
        UNION ALL
        SELECT 'fact_daily_posts', date, {VIEWS} + {LIKES} FROM feed GROUP BY date, post_id
        UNION ALL
        SELECT 'fact_daily_messenger', date, sum(sent)
        FROM (
            SELECT date, user_id, 1 AS sent FROM messages
            UNION ALL
            SELECT date, receiver_id, 0 FROM messages
        )
        GROUP BY date, user_id
        UNION ALL
        SELECT 'fact_user_connections', date, count(*)
        FROM messages GROUP BY date, user_id, receiver_id
    ),
    fact_names AS (
        SELECT unnest([
            'fact_daily_feed', 'fact_daily_posts', 'fact_daily_messenger', 'fact_user_connections'
        ]) AS table_name
    )"""

WAREHOUSE_BACKFILL = f"""
WITH {COMPLETE_LOGS}, {FACT_ROWS}
SELECT table_name, count(date) AS row_count, min(date) AS first_date, max(date) AS last_date,
    coalesce(sum(events), 0)::BIGINT AS event_count
FROM fact_names LEFT JOIN fact_rows USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'dim_users', count(DISTINCT user_id), min(DATE '2025-09-09'), max(DATE '2025-09-09'), NULL
FROM log
UNION ALL
SELECT 'dim_dates', 730, DATE '2025-01-01', DATE '2025-01-01' + 729, NULL
"""

WAREHOUSE_DAILY_LOAD = f"""
WITH {COMPLETE_LOGS}, {FACT_ROWS},
sizes AS (
    SELECT table_name,
        count(*) FILTER (date = DATE '2025-09-08') AS extracted_rows,
        count(*) FILTER (date < DATE '2025-09-08') AS rows_before,
        count(date) AS rows_after
    FROM fact_names LEFT JOIN fact_rows USING (table_name)
    GROUP BY table_name
    UNION ALL
    SELECT 'dim_users',
        count(DISTINCT user_id) FILTER (date = DATE '2025-09-08'),
        count(DISTINCT user_id) FILTER (date < DATE '2025-09-08'),
        count(DISTINCT user_id)
    FROM log
)
SELECT table_name, if(extracted_rows > 0, 'loaded', 'failed') AS status,
    extracted_rows, rows_before, rows_after
FROM sizes
"""


def _feed_with_gaps_sql(key: str, delay_key: str) -> str:
    """Return SQL that adds two intervals, in seconds, to the feed rows.

    `gap` is the time since the previous action of the same type for the same date and `key`.
    `delay` is the time from the first view to the first like for the same date and `delay_key`.
    """
    return f"""
    SELECT *,
        epoch(time - lag(time) OVER (PARTITION BY date, {key}, action ORDER BY time)) AS gap,
        epoch(
            min(time) FILTER (action = 'like') OVER (PARTITION BY date, {delay_key})
                - min(time) FILTER (action = 'view') OVER (PARTITION BY date, {delay_key})
        ) AS delay
    FROM feed"""


FEED_FACT = f"""
    feed_fact AS (
        SELECT date, user_id,
            min(time) FILTER (action = 'view') AS first_view_time,
            min(time) FILTER (action = 'like') AS first_like_time,
            max(time) FILTER (action = 'view') AS last_view_time,
            max(time) FILTER (action = 'like') AS last_like_time,
            count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes,
            avg(gap) FILTER (action = 'view') AS avg_time_between_views,
            avg(gap) FILTER (action = 'like') AS avg_time_between_likes,
            avg(delay) FILTER (delay >= 0) AS avg_view_to_like_seconds
        FROM ({_feed_with_gaps_sql("user_id", "user_id, post_id")})
        GROUP BY date, user_id
    )"""

FACT_DAILY_FEED = f"WITH {COMPLETE_LOGS}, {FEED_FACT} SELECT * FROM feed_fact"

FACT_DAILY_POSTS = f"""
WITH {COMPLETE_LOGS}
SELECT date, post_id, min(time) AS first_action_time, max(time) AS last_action_time,
    {VIEWS} AS views, {LIKES} AS likes,
    count(DISTINCT user_id) FILTER (action = 'view') AS unique_viewers,
    count(DISTINCT user_id) FILTER (action = 'like') AS unique_likers,
    avg(gap) FILTER (action = 'view') AS avg_time_between_views,
    avg(gap) FILTER (action = 'like') AS avg_time_between_likes,
    avg(delay) FILTER (delay >= 0) AS avg_view_to_like_seconds
FROM ({_feed_with_gaps_sql("post_id", "post_id")})
GROUP BY date, post_id
"""


def _message_direction_sql(direction: str, owner: str, peer: str) -> str:
    return f"""
    SELECT date, owner AS user_id, min(time) AS first_{direction}_time, max(time) AS last_{direction}_time,
        count(DISTINCT peer) AS users_{direction}, count(*) AS messages_{direction},
        avg(gap) AS avg_time_between_messages_{direction}
    FROM (
        SELECT date, time, {owner} AS owner, {peer} AS peer,
            epoch(time - lag(time) OVER (PARTITION BY date, {owner} ORDER BY time)) AS gap
        FROM messages
    )
    GROUP BY date, owner"""


MESSENGER_FACT = f"""
    messenger_fact AS (
        SELECT * REPLACE (
            coalesce(users_sent, 0) AS users_sent,
            coalesce(messages_sent, 0) AS messages_sent,
            coalesce(users_received, 0) AS users_received,
            coalesce(messages_received, 0) AS messages_received
        )
        FROM ({_message_direction_sql("sent", "user_id", "receiver_id")})
        FULL JOIN ({_message_direction_sql("received", "receiver_id", "user_id")}) USING (date, user_id)
    )"""

FACT_DAILY_MESSENGER = (
    f"WITH {COMPLETE_LOGS}, {MESSENGER_FACT} SELECT * FROM messenger_fact"
)

FACT_USER_CONNECTIONS = f"""
WITH {COMPLETE_LOGS}
SELECT date, user_id AS sender_id, receiver_id, count(*) AS messages_count
FROM messages GROUP BY ALL
"""

DIM_USERS = f"""
WITH {COMPLETE_LOGS}, {USERS_CTE}
SELECT user_id, {PROFILE_COLUMNS}, exp_group, DATE '2025-09-09' AS version FROM users
"""

DIM_USERS_UPSERT = f"""
WITH {logs("date = DATE '2025-09-08'")}, {USERS_CTE},
candidates AS (
    SELECT user_id, {PROFILE_COLUMNS}, exp_group, version, 'kept' AS outcome FROM stored_users
    UNION ALL
    SELECT user_id, {PROFILE_COLUMNS}, exp_group, DATE '2025-09-09',
        if(user_id IN (SELECT user_id FROM stored_users), 'updated', 'inserted')
    FROM users
)
SELECT * FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY version DESC, outcome = 'kept', {ATTRIBUTE_TIEBREAK_ORDER}
) = 1
"""

LATE_ROWS_RELOAD = f"""
SELECT time::DATE AS date, user_id, bool_and(is_late) AS is_new,
    count(*) FILTER (action = 'view' AND NOT is_late) AS views_before,
    count(*) FILTER (action = 'like' AND NOT is_late) AS likes_before,
    count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes,
    min(time) FILTER (action = 'view') AS first_view_time,
    max(time) FILTER (action = 'view') AS last_view_time
FROM (
    SELECT *, false AS is_late FROM feed_actions
    UNION ALL
    SELECT *, true FROM late_feed_actions
)
GROUP BY ALL
HAVING bool_or(is_late)
"""


def _mart_totals_sql(stage: str, last_day: str, with_late_rows: bool) -> str:
    """Return SQL for the expected daily mart totals after a stage, computed from the raw logs."""
    return f"""(
    WITH log AS (
        SELECT *, time::DATE AS date
        FROM (
            SELECT *, 'mart_feed_daily' AS own_mart FROM feed_actions
            UNION ALL BY NAME
            SELECT *, 'mart_feed_daily' AS own_mart FROM late_feed_actions WHERE {with_late_rows}
            UNION ALL BY NAME
            SELECT *, 'mart_messenger_daily' AS own_mart FROM message_actions
        )
        WHERE date <= DATE '{last_day}'
    ),
    {USERS_CTE},
    presence AS (
        SELECT unnest([own_mart, 'mart_app_daily']) AS mart, date, user_id, true AS acted,
            action IN ('view', 'like') OR receiver_id IS NOT NULL AS is_event
        FROM log
        UNION ALL
        SELECT unnest([own_mart, 'mart_app_daily']), date, receiver_id, false, false
        FROM log WHERE receiver_id IS NOT NULL
    ),
    user_days AS (
        SELECT mart, date, user_id, bool_or(acted OR mart = 'mart_app_daily') AS counted,
            count(*) FILTER (is_event) AS events,
            date - min(date) OVER (PARTITION BY mart, user_id) AS lifetime
        FROM presence GROUP BY mart, date, user_id
    )
    SELECT '{stage}' AS stage, mart, date + shift AS date,
        count(DISTINCT ({PROFILE_COLUMNS})) AS row_count,
        count(*) FILTER (shift = 0 AND counted) AS users,
        count(*) FILTER (shift = 0 AND lifetime = 0) AS new_users,
        count(*) FILTER (shift = 0 AND lifetime = 7) AS day_7_users,
        count(*) FILTER (shift = 7 AND lifetime = 0) AS new_users_7_days_ago,
        sum(if(shift = 0, events, 0))::BIGINT AS event_count
    FROM (SELECT *, unnest([0, 7]) AS shift FROM user_days LEFT JOIN users USING (user_id))
    GROUP BY 1, 2, 3
    )"""


MARTS_FOLLOW_LOADS = f"""
{_mart_totals_sql("backfill", "2025-09-07", with_late_rows=False)}
UNION ALL {_mart_totals_sql("nightly", "2025-09-08", with_late_rows=False)}
UNION ALL {_mart_totals_sql("late", "2025-09-08", with_late_rows=True)}
"""
