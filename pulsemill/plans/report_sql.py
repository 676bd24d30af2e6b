"""Expected results of the report jobs, as DuckDB SQL queries."""

from pulsemill.plans.shared_sql import ALL_LOGS, LIKES, VIEWS, date_range_sql, logs

_REPORT_CTES = f"""
    {ALL_LOGS},
    days AS (
        SELECT date, if(date >= DATE '2025-09-02', 'current', 'previous') AS week_status
        FROM {date_range_sql("2025-08-26", "2025-09-08")}
    ),
    user_days AS (
        SELECT date, user_id,
            bool_or(service = 'feed') AS in_feed, bool_or(service = 'messenger') AS in_messenger,
            first(source ORDER BY time, source NULLS FIRST) AS source,
            min(date) OVER (PARTITION BY user_id) AS cohort
        FROM log GROUP BY date, user_id
    )"""

_DAU_COLUMNS = """
    count(user_id) AS total_dau,
    count(*) FILTER (in_feed AND NOT in_messenger) AS feed_only_dau,
    count(*) FILTER (in_messenger AND NOT in_feed) AS messenger_only_dau,
    count(*) FILTER (in_feed AND in_messenger) AS both_services_dau"""

DAU_BY_SERVICE = f"""
WITH {_REPORT_CTES}
SELECT date, week_status, {_DAU_COLUMNS} FROM days LEFT JOIN user_days USING (date) GROUP BY ALL
"""

NEW_USERS_DAILY = f"""
WITH {_REPORT_CTES},
firsts AS (
    SELECT user_id,
        min(date) FILTER (in_feed) AS first_feed,
        min(date) FILTER (in_messenger) AS first_message,
        min(date) FILTER (in_feed AND in_messenger) AS first_both
    FROM user_days GROUP BY user_id
),
counted AS (
    SELECT * FROM user_days JOIN firsts USING (user_id) WHERE date IN (SELECT cohort FROM user_days)
)
SELECT date, week_status,
    count(*) FILTER (date = cohort) AS all_new_users,
    count(*) FILTER (date = first_feed) AS feed_new_users,
    count(*) FILTER (date = first_message) AS messenger_new_users,
    count(*) FILTER (in_feed AND in_messenger) AS both_first_users,
    count(*) FILTER (date = first_both) AS both_first_time_users
FROM days LEFT JOIN counted USING (date)
GROUP BY date, week_status
"""

ACTIVITY_DAILY = f"""
WITH {_REPORT_CTES}
SELECT date, week_status, {VIEWS} AS views, {LIKES} AS likes,
    coalesce(likes / nullif(views, 0), 0) AS ctr, count(receiver_id) AS messages
FROM days LEFT JOIN log USING (date)
GROUP BY date, week_status
"""


def _unpivot_sql(query: str) -> str:
    metric_columns = "COLUMNS(* EXCLUDE (date, week_status))"
    wide_sql = f"SELECT date, week_status, {metric_columns}::DOUBLE FROM ({query})"
    return f"(UNPIVOT ({wide_sql}) ON {metric_columns} INTO NAME metric VALUE value)"


ACTIVITY_WEEK_OVERLAY = f"""
SELECT date, metric, week_status, if(week_status = 'current', date, date + 7) AS chart_date, value,
    date IN (DATE '2025-09-02', DATE '2025-09-08') AS labelled
FROM {_unpivot_sql(ACTIVITY_DAILY)}
"""

FEED_PER_USER = f"""
WITH {_REPORT_CTES},
feed_users AS (
    SELECT date, count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes,
        coalesce(likes / nullif(views, 0), 0) AS ctr
    FROM feed GROUP BY date, user_id
)
SELECT date, week_status,
    coalesce(avg(posts), 0) AS posts_per_user, coalesce(avg(views), 0) AS views_per_user,
    coalesce(avg(likes), 0) AS likes_per_user, coalesce(avg(ctr), 0) AS ctr_per_user
FROM days LEFT JOIN feed_users USING (date)
GROUP BY date, week_status
"""

MESSENGER_DAILY = f"""
WITH {_REPORT_CTES}
SELECT date, week_status,
    count(DISTINCT user_id) AS sender_dau, count(DISTINCT receiver_id) AS receiver_dau,
    coalesce(sender_dau / nullif(receiver_dau, 0), 0) AS sender_to_receiver_ratio,
    coalesce(count(user_id) / nullif(sender_dau, 0), 0) AS messages_per_sender
FROM days LEFT JOIN messages USING (date)
GROUP BY date, week_status
"""

DAILY_REPORT = f"""
WITH series AS (
    SELECT 'dau' AS section, * FROM {_unpivot_sql(DAU_BY_SERVICE)}
    UNION ALL SELECT 'new_users', * FROM {_unpivot_sql(NEW_USERS_DAILY)}
    UNION ALL SELECT 'activity', * FROM {_unpivot_sql(ACTIVITY_DAILY)}
    UNION ALL SELECT 'feed', * FROM {_unpivot_sql(FEED_PER_USER)}
    UNION ALL SELECT 'messenger', * FROM {_unpivot_sql(MESSENGER_DAILY)}
),
compared AS (
    SELECT section, metric,
        max(value) FILTER (date = DATE '2025-09-08') AS value,
        max(value) FILTER (date = DATE '2025-09-01') AS previous_value
    FROM series WHERE metric <> 'both_first_time_users'
    GROUP BY section, metric
)
SELECT *, value / nullif(previous_value, 0) - 1 AS wow,
    CASE sign(value - previous_value) WHEN 1 THEN 'up' WHEN -1 THEN 'down' ELSE 'flat' END
        AS direction,
    CASE
        WHEN metric LIKE 'ctr%' THEN printf('%.1f%%', floor(value * 1000 + 0.5) / 10)
        WHEN value >= 1e6 THEN printf('%.1fM', floor(value / 1e5 + 0.5) / 10)
        WHEN value >= 1e3 THEN printf('%.0fK', floor(value / 1e3 + 0.5))
        ELSE printf('%.0f', floor(value + 0.5))
    END AS value_text
FROM compared
"""

COHORT_RETENTION_COUNTS = f"""
WITH {_REPORT_CTES}
SELECT cohort, (date - cohort)::INT AS lifetime, count(*) AS users
FROM user_days WHERE cohort BETWEEN DATE '2025-08-25' AND DATE '2025-09-01' AND lifetime <= 7
GROUP BY ALL
"""

_DAILY_RETENTION_COLUMNS = ", ".join(
    f"count(*) FILTER (date = cohort + {day}) / cohort_users AS day_{day}"
    for day in range(1, 8)
)

RETENTION_PIVOT = f"""
WITH {_REPORT_CTES}
SELECT cohort, count(DISTINCT user_id) AS cohort_users, {_DAILY_RETENTION_COLUMNS}
FROM user_days WHERE cohort BETWEEN DATE '2025-08-25' AND DATE '2025-09-01'
GROUP BY cohort
"""

RETENTION_SUMMARY = f"""
WITH {_REPORT_CTES},
cohorts AS (
    SELECT avg(day_7) AS mean_retention,
        first(cohort ORDER BY day_7 DESC, cohort) AS best_cohort, max(day_7) AS best_retention,
        first(cohort ORDER BY day_7, cohort) AS worst_cohort, min(day_7) AS worst_retention,
        100 * (best_retention - worst_retention) AS spread_pp
    FROM ({RETENTION_PIVOT})
),
week_before AS (
    SELECT user_id FROM user_days WHERE date BETWEEN DATE '2025-09-01' AND DATE '2025-09-07'
),
audience AS (
    SELECT count(*) AS yesterday_users,
        count(*) FILTER (user_id IN (FROM week_before)) AS returning_users
    FROM user_days WHERE date = DATE '2025-09-08'
)
SELECT *, returning_users / nullif(yesterday_users, 0) AS returning_share FROM cohorts, audience
"""

DAU_BY_SOURCE = f"""
WITH {_REPORT_CTES}
SELECT date, coalesce(source, 'unknown') AS source, {_DAU_COLUMNS},
    total_dau / sum(total_dau) OVER (PARTITION BY date) AS dau_share,
    feed_only_dau / total_dau AS feed_only_share,
    messenger_only_dau / total_dau AS messenger_only_share,
    both_services_dau / total_dau AS both_services_share
FROM user_days WHERE date BETWEEN DATE '2025-09-02' AND DATE '2025-09-08'
GROUP BY 1, 2
"""

WEEK_OVER_WEEK_BY_CITY = f"""
WITH {logs("date BETWEEN DATE '2025-08-26' AND DATE '2025-09-08'")},
placed AS (
    SELECT * REPLACE (coalesce(country, 'unknown') AS country, coalesce(city, 'unknown') AS city)
    FROM log
),
spine AS (
    SELECT * FROM (SELECT DISTINCT country, city FROM placed), {date_range_sql("2025-08-26", "2025-09-08")}
),
daily AS (
    SELECT country, city, date,
        unnest(['users', 'views', 'likes', 'messages']) AS metric,
        unnest([count(DISTINCT user_id), {VIEWS}, {LIKES}, count(receiver_id)]) AS value
    FROM spine LEFT JOIN placed USING (country, city, date)
    GROUP BY country, city, date
)
SELECT daily.*, earlier.value AS previous_value,
    (daily.value - previous_value) / nullif(previous_value, 0) AS wow
FROM daily JOIN daily AS earlier USING (country, city, metric)
WHERE earlier.date = daily.date - 7
"""
