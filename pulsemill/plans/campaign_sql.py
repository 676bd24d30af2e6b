"""Reference DuckDB queries for the campaign jobs."""

from pulsemill.plans.shared_sql import ALL_LOGS, LIKES, VIEWS, explode_segments_sql

_COHORT_TYPE = "if(cohort = DATE '2025-08-15', 'target', 'previous') AS cohort_type"

# Feed events for users in the campaign cohort and the earlier comparison cohorts.
_COHORT_ACTIVITY_CTES = f"""
    {ALL_LOGS},
    members AS (
        SELECT user_id, min(date) AS cohort FROM feed WHERE source = 'ads' GROUP BY user_id
        HAVING isodow(cohort) = 5 AND cohort <= DATE '2025-08-15'
    ),
    member_rows AS (
        SELECT *, (date - cohort)::INT AS lifetime FROM feed JOIN members USING (user_id)
        WHERE lifetime BETWEEN 0 AND 25
    ),
    first_day_rows AS (SELECT * FROM member_rows WHERE lifetime = 0 AND source = 'ads')"""

COHORT_MATRIX = f"""
WITH {_COHORT_ACTIVITY_CTES},
sizes AS (SELECT cohort, count(*) AS size FROM members GROUP BY cohort)
SELECT cohort, lifetime, count(DISTINCT user_id) AS users, users / size AS retention,
    {LIKES} / nullif({VIEWS}, 0) AS ctr,
    {VIEWS} / users AS views_per_user, {LIKES} / users AS likes_per_user,
    {VIEWS} / size AS views_per_cohort_user, {LIKES} / size AS likes_per_cohort_user
FROM member_rows JOIN sizes USING (cohort)
GROUP BY cohort, lifetime, size
"""

CAMPAIGN_STUDY = f"""
SELECT {_COHORT_TYPE}, lifetime, count(*) AS cohorts_count,
    median(users) AS median_users,
    median(ctr) AS median_ctr,
    median(views_per_user) AS median_views_per_user,
    median(likes_per_user) AS median_likes_per_user,
    median(views_per_cohort_user) AS median_views_per_cohort_user,
    median(likes_per_cohort_user) AS median_likes_per_cohort_user,
    median(retention) AS median_retention
FROM ({COHORT_MATRIX})
GROUP BY ALL
"""

NEW_USERS_BY_SOURCE = f"""
WITH {ALL_LOGS}
SELECT service, user_id, date AS first_date, source FROM log
QUALIFY row_number() OVER (PARTITION BY service, user_id ORDER BY time, source NULLS FIRST) = 1
"""

CAMPAIGN_PROFILE = f"""
SELECT dimension, segment, count(DISTINCT user_id) AS users,
    users / sum(users) OVER (PARTITION BY dimension) AS user_share,
    {VIEWS} AS views, {LIKES} AS likes, likes / nullif(views, 0) AS ctr
FROM (
    SELECT user_id, action, {explode_segments_sql("gender", "age_group", "os", "country", "city")}
    FROM feed_actions WHERE time::DATE = DATE '2025-08-15' AND source = 'ads'
)
GROUP BY dimension, segment
"""

FIRST_DAY_COMPARISON = f"""
WITH {_COHORT_ACTIVITY_CTES},
cohorts AS (
    SELECT cohort, count(DISTINCT user_id) AS u, count(DISTINCT post_id) AS p,
        {VIEWS} AS v, {LIKES} AS l
    FROM first_day_rows GROUP BY cohort
)
SELECT {_COHORT_TYPE}, count(*) AS cohorts_count,
    median(u) AS users, median(p) AS posts, median(v) AS views, median(l) AS likes,
    median(l / nullif(v, 0)) AS ctr, median(p / u) AS posts_per_user,
    median(v / u) AS views_per_user, median(l / u) AS likes_per_user
FROM cohorts
GROUP BY ALL
"""

FIRST_DAY_USER_METRICS = f"""
WITH {_COHORT_ACTIVITY_CTES}
SELECT user_id, cohort, count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes,
    likes / nullif(views, 0) AS ctr
FROM first_day_rows
GROUP BY user_id, cohort
"""

ROLLING_RETENTION = f"""
WITH {_COHORT_ACTIVITY_CTES},
reaches AS (
    SELECT cohort, max(lifetime) AS reach FROM member_rows WHERE lifetime <= 14
    GROUP BY cohort, user_id
),
shares AS (
    SELECT cohort, day::INT AS lifetime, avg((reach >= day)::INT) AS share
    FROM reaches, range(15) AS days(day)
    GROUP BY ALL
)
SELECT {_COHORT_TYPE}, lifetime, count(*) AS cohorts_count,
    median(share) AS median_rolling_retention
FROM shares
GROUP BY ALL
"""

# Retention per cohort, segment and lifetime. Requires a preceding `segment_rows` CTE.
_SEGMENT_RETENTION_CTES = """
    cells AS (
        SELECT dimension, segment, cohort, lifetime, count(DISTINCT user_id) AS users
        FROM segment_rows GROUP BY ALL
    ),
    retentions AS (
        SELECT cells.*, cells.users / first_day.users AS retention
        FROM cells JOIN cells AS first_day USING (dimension, segment, cohort)
        WHERE first_day.lifetime = 0
    )"""

RETENTION_BY_SEGMENT = f"""
WITH {_COHORT_ACTIVITY_CTES},
segment_rows AS (SELECT *, {explode_segments_sql("gender", "os")} FROM member_rows),
{_SEGMENT_RETENTION_CTES}
SELECT dimension, segment, {_COHORT_TYPE}, lifetime, count(*) AS cohorts_count,
    median(retention) AS median_retention
FROM retentions
GROUP BY ALL
"""

_GEO_SEGMENTS = (
    "unnest(['country', 'city']) AS dimension, unnest([country, city]) AS segment"
)

TOP_SEGMENTS = f"""
SELECT dimension, segment, count(DISTINCT user_id) AS segment_users
FROM (SELECT user_id, {_GEO_SEGMENTS} FROM feed_actions)
WHERE segment IS NOT NULL
GROUP BY dimension, segment
QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY segment_users DESC, segment) <= 3
"""

RETENTION_TOP_SEGMENTS = f"""
WITH {_COHORT_ACTIVITY_CTES},
largest AS ({TOP_SEGMENTS}),
entries AS (
    SELECT * FROM (SELECT user_id, time, {_GEO_SEGMENTS} FROM feed WHERE source = 'ads')
    QUALIFY row_number() OVER (
        PARTITION BY user_id, dimension ORDER BY time, segment NULLS FIRST
    ) = 1
),
kept AS (SELECT user_id, dimension FROM entries JOIN largest USING (dimension, segment)),
segment_rows AS (
    SELECT * FROM (SELECT user_id, cohort, lifetime, {_GEO_SEGMENTS} FROM member_rows)
    JOIN kept USING (user_id, dimension)
),
{_SEGMENT_RETENTION_CTES}
SELECT dimension, segment, {_COHORT_TYPE}, lifetime, segment_users, count(*) AS cohorts_count,
    median(retention) AS median_retention
FROM retentions JOIN largest USING (dimension, segment)
GROUP BY ALL
"""
