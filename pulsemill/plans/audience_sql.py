"""Reference DuckDB queries for the audience jobs."""

from pulsemill.plans.shared_sql import (
    AGE_GROUP,
    ALL_LOGS,
    EARLIEST_FIRST,
    GENDER,
    LIKES,
    PROFILE_COLUMNS,
    VIEWS,
    logs,
    explode_segments_sql,
)

_DROP_WEEK_CTES = logs("date BETWEEN DATE '2025-08-21' AND DATE '2025-08-27'")
_DROP_MONTH_CTES = logs("date BETWEEN DATE '2025-08-01' AND DATE '2025-08-31'")

AUDIENCE_DROP_STUDY = f"""
WITH {_DROP_WEEK_CTES},
attributes AS (
    SELECT date, user_id, {PROFILE_COLUMNS} FROM log
    QUALIFY row_number() OVER (PARTITION BY date, user_id ORDER BY service, {EARLIEST_FIRST}) = 1
),
service_days AS (
    SELECT service, date, {explode_segments_sql("gender", "age_group", "source", "os", "country", "city")}
    FROM (SELECT DISTINCT service, date, user_id FROM log) JOIN attributes USING (date, user_id)
)
SELECT service, dimension, segment,
    count(*) FILTER (date = DATE '2025-08-24') AS drop_day_users,
    (count(*) - drop_day_users) / 6 AS usual_users,
    drop_day_users / nullif(usual_users, 0) - 1 AS relative_change
FROM service_days
GROUP BY service, dimension, segment
"""


def _user_activity_sql(ctes: str, period_col: str, period_expr: str) -> str:
    return f"""
    WITH {ctes},
    timed AS (SELECT *, {period_expr} AS period FROM log),
    attributes AS (
        SELECT period, user_id, {PROFILE_COLUMNS} FROM timed
        QUALIFY row_number() OVER (
            PARTITION BY period, user_id ORDER BY service, {EARLIEST_FIRST}
        ) = 1
    ),
    counts AS (
        SELECT period, user_id,
            if(count(DISTINCT service) = 2, 'both', min(service)) AS segment,
            count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes,
            count(receiver_id) AS messages, count(DISTINCT receiver_id) AS receivers
        FROM timed GROUP BY period, user_id
    )
    SELECT period AS {period_col}, user_id, segment, {GENDER} AS gender, {AGE_GROUP} AS age_group,
        source, os, country, city, posts, views, likes, likes / nullif(views, 0) AS ctr,
        counts.messages, receivers
    FROM counts JOIN attributes USING (period, user_id)
    """


USER_ACTIVITY_HOURLY = _user_activity_sql(
    _DROP_WEEK_CTES, "hour_start", "date_trunc('hour', time)"
)
USER_ACTIVITY_DAILY = _user_activity_sql(_DROP_MONTH_CTES, "date", "date")

DAILY_USERS_PER_SERVICE = f"""
WITH {ALL_LOGS} SELECT date, service, count(DISTINCT user_id) AS users FROM log GROUP BY ALL
"""

AUDIENCE_DECOMPOSITION = f"""
WITH {ALL_LOGS},
in_feed AS (SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week FROM feed),
in_messenger AS (SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week FROM messages),
user_weeks AS (
    SELECT 'feed' AS audience, * FROM in_feed
    UNION ALL SELECT 'messenger', * FROM in_messenger
    UNION ALL SELECT 'both', * FROM (FROM in_feed INTERSECT FROM in_messenger)
    UNION ALL SELECT 'feed_only', * FROM (FROM in_feed EXCEPT FROM in_messenger)
    UNION ALL SELECT 'messenger_only', * FROM (FROM in_messenger EXCEPT FROM in_feed)
),
so_far AS (
    SELECT audience, week_start, min(week) AS first_week, max(week) AS last_week
    FROM (SELECT DISTINCT audience, week AS week_start FROM user_weeks)
    JOIN user_weeks USING (audience)
    WHERE week <= week_start
    GROUP BY audience, week_start, user_id
)
SELECT audience, week_start,
    count(*) FILTER (first_week = week_start) AS new_users,
    count(*) FILTER (first_week < week_start AND last_week = week_start) AS retained_users,
    -count(*) FILTER (last_week < week_start) AS gone_users
FROM so_far
GROUP BY audience, week_start
"""

WEEKLY_FLOW = """
WITH user_weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', time)::DATE AS week_start, true AS seen
    FROM feed_actions
),
week_before AS (SELECT user_id, week_start + 7 AS week_start, true AS seen_before FROM user_weeks)
SELECT week_start,
    count(*) FILTER (seen_before IS NULL) AS new_users,
    count(*) FILTER (seen AND seen_before) AS retained_users,
    -count(*) FILTER (seen IS NULL) AS gone_users
FROM user_weeks FULL JOIN week_before USING (user_id, week_start)
GROUP BY ALL
HAVING count(seen) > 0
"""

# Exact baselines for the two approximate jobs.
EXACT_ACTIVE_USERS = f"""
WITH {ALL_LOGS},
activity AS (SELECT unnest([service, 'app']) AS service, date, user_id FROM log),
days AS (SELECT service, date, count(*) AS event_count FROM activity GROUP BY ALL)
SELECT days.*,
    count(DISTINCT user_id) FILTER (seen.date = days.date) AS dau,
    count(DISTINCT user_id) AS wau
FROM days JOIN (SELECT DISTINCT * FROM activity) AS seen
    ON seen.service = days.service AND seen.date BETWEEN days.date - 6 AND days.date
GROUP BY ALL
"""

EXACT_POST_REACH = f"""
SELECT post_id, {VIEWS} AS views, {LIKES} AS likes,
    count(DISTINCT user_id) FILTER (action = 'view') AS unique_viewers,
    count(DISTINCT user_id) FILTER (action = 'like') AS unique_likers
FROM feed_actions
GROUP BY post_id
"""
