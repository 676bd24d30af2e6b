"""DuckDB reference queries for the experiment participant jobs."""

from pulsemill.plans.shared_sql import (
    AGE_GROUP,
    ALL_LOGS,
    GENDER,
    LATEST_FIRST,
    LIKES,
    PROFILE_COLUMNS,
    VIEWS,
    explode_segments_sql,
)


def md5_bucket_sql(salt: str, num_buckets: int) -> str:
    """Return SQL for the MD5 of '<user_id>-<salt>' modulo `num_buckets`, reduced one hex digit at a time."""
    hex_digits = f"[('0x' || digit)::INT FOR digit IN string_split(md5(user_id || '-{salt}'), '')]"
    return f"list_reduce({hex_digits}, lambda rest, digit: (rest * 16 + digit) % {num_buckets})"


def integral_sql(integrand: str) -> str:
    """Return SQL that integrates an expression in `u` over (0, 1) by composite two-point Gauss quadrature."""
    nodes = "[(i // 2 + 0.5 + (i % 2 - 0.5) / sqrt(3)) / 500 FOR i IN range(1000)]"
    return f"list_avg([{integrand} FOR u IN {nodes}])"


def normal_p_value_sql(z_score: str) -> str:
    """Return SQL for the two-sided p-value of `z_score`, computed by integrating the normal density."""
    return f"12 * sqrt(2 / pi()) * {integral_sql(f'exp(-pow(abs({z_score}) + 12 * u, 2) / 2)')}"


def experiment_ctes(condition: str) -> str:
    """Build the `listed`, `arm_rows`, `units` and `profiles` CTEs for experiments matching `condition`."""
    return f"""
    {ALL_LOGS},
    listed AS (SELECT * FROM experiments WHERE {condition}),
    arms AS (
        SELECT experiment, start_date, end_date,
            unnest(['control', 'test']) AS arm, unnest([control_group, test_group]) AS exp_group
        FROM listed
    ),
    arm_rows AS (
        SELECT * FROM feed JOIN arms USING (exp_group) WHERE date BETWEEN start_date AND end_date
    ),
    counts AS (
        SELECT experiment, arm, user_id, {VIEWS} AS views, {LIKES} AS likes
        FROM arm_rows GROUP BY ALL
    ),
    units AS (
        SELECT *, coalesce(likes / nullif(views, 0), 0) AS ctr,
            (likes + 5 * sum(likes) OVER own_arm / nullif(sum(views) OVER own_arm, 0)) / (views + 5)
                AS smoothed_ctr,
            likes - views * (
                sum(likes) FILTER (arm = 'control') OVER both_arms
                    / nullif(sum(views) FILTER (arm = 'control') OVER both_arms, 0)
            ) AS linearized_likes
        FROM counts
        WINDOW own_arm AS (PARTITION BY experiment, arm), both_arms AS (PARTITION BY experiment)
    ),
    profiles AS (
        SELECT experiment, arm, user_id, {PROFILE_COLUMNS},
            if(first_date < start_date, 'existing', 'new') AS user_status
        FROM arm_rows
        JOIN (SELECT user_id, min(date) AS first_date FROM feed GROUP BY ALL) USING (user_id)
        QUALIFY row_number() OVER (
            PARTITION BY experiment, arm, user_id ORDER BY {LATEST_FIRST}
        ) = 1
    )"""


_DIMENSIONS = ("gender", "age_group", "source", "os", "country", "city")

ALL_EXPERIMENTS_CTES = experiment_ctes("true")
AB_EXPERIMENTS_CTES = experiment_ctes("phase = 'ab'")

ASSIGN_GROUPS = f"""
SELECT user_id, {md5_bucket_sql("exp_mess_1", 4)} AS assigned_group, {md5_bucket_sql("exp_1", 50)} AS bucket
FROM (SELECT DISTINCT user_id FROM feed_actions)
"""

EXPERIMENT_UNITS = f"WITH {ALL_EXPERIMENTS_CTES} SELECT * FROM units"

EXPERIMENT_PROFILES = f"""
WITH {AB_EXPERIMENTS_CTES},
variety AS (
    SELECT experiment, arm, user_id,
        count(DISTINCT post_id) AS posts, count(DISTINCT date) AS active_days
    FROM arm_rows GROUP BY ALL
)
SELECT experiment, arm, user_id, {GENDER} AS gender, {AGE_GROUP} AS age_group,
    source, os, country, city, posts, views, likes, ctr, active_days, user_status
FROM units
JOIN variety USING (experiment, arm, user_id)
JOIN profiles USING (experiment, arm, user_id)
"""

EXPERIMENT_USER_DAYS = f"""
WITH {ALL_EXPERIMENTS_CTES},
activity AS (
    SELECT experiment, arm, user_id, date, count(DISTINCT post_id) AS posts,
        {VIEWS} AS views, {LIKES} AS likes, coalesce(likes / nullif(views, 0), 0) AS ctr
    FROM arm_rows GROUP BY experiment, arm, user_id, date
)
SELECT activity.*, {GENDER} AS gender, {AGE_GROUP} AS age_group, source, os, city, country
FROM activity JOIN arm_rows USING (experiment, arm, user_id, date)
QUALIFY row_number() OVER (PARTITION BY experiment, arm, user_id, date ORDER BY {LATEST_FIRST}) = 1
"""

ARM_DAILY_METRICS = f"""
WITH {ALL_EXPERIMENTS_CTES}
SELECT experiment, arm, date, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
    likes / nullif(views, 0) AS ctr,
    views / users AS views_per_user, likes / users AS likes_per_user
FROM arm_rows
GROUP BY experiment, arm, date
"""

SPLIT_CHECK = f"""
WITH {ALL_EXPERIMENTS_CTES},
sizes AS (
    SELECT experiment,
        count(*) FILTER (arm = 'control') AS control_users,
        count(*) FILTER (arm = 'test') AS test_users,
        count(user_id) - count(DISTINCT user_id) AS users_in_both,
        pow(control_users - test_users, 2) / nullif(count(user_id), 0) AS chi_square
    FROM listed LEFT JOIN units USING (experiment)
    GROUP BY experiment
),
tested AS (
    SELECT *, {normal_p_value_sql("sqrt(chi_square)")} AS p_value,
        100 * abs(control_users - test_users) / nullif(control_users + test_users, 0) AS gap_pct
    FROM sizes
)
SELECT *, coalesce(users_in_both = 0 AND p_value >= 0.05 AND gap_pct <= 5, false) AS passed
FROM tested
"""

COVARIATE_BALANCE = f"""
WITH {AB_EXPERIMENTS_CTES},
labelled AS (
    SELECT experiment, arm,
        {explode_segments_sql("user_status", *_DIMENSIONS)}
    FROM profiles
),
kept AS (
    SELECT experiment, dimension, segment FROM labelled GROUP BY experiment, dimension, segment
    QUALIFY dimension <> 'city' OR row_number() OVER (
        PARTITION BY experiment, dimension ORDER BY count(*) DESC, segment
    ) <= 10
)
SELECT experiment, arm, dimension, segment, count(*) AS users,
    users / sum(users) OVER (PARTITION BY experiment, arm, dimension) AS share
FROM labelled JOIN kept USING (experiment, dimension, segment)
GROUP BY experiment, arm, dimension, segment
"""

METRIC_HISTOGRAM = f"""
WITH {AB_EXPERIMENTS_CTES},
measured AS (
    SELECT experiment, facet, arm,
        unnest(['posts', 'views', 'likes', 'ctr']) AS metric,
        unnest([
            count(DISTINCT post_id), {VIEWS}, {LIKES}, coalesce({LIKES} / nullif({VIEWS}, 0), 0)
        ]) AS value
    FROM (SELECT *, unnest(['all', date::VARCHAR]) AS facet FROM arm_rows)
    GROUP BY experiment, facet, arm, user_id
),
binned AS (
    SELECT *, min(value) OVER chart AS lo, max(value) OVER chart AS hi,
        if(hi = lo, 0, least(floor(50 * (value - lo) / (hi - lo) + 1e-9), 49))::INT AS bin
    FROM measured
    WINDOW chart AS (PARTITION BY experiment, facet, metric)
)
SELECT experiment, facet, metric, arm, bin,
    lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
    count(*) AS users
FROM binned
GROUP BY ALL
"""


def _tertile_sql(metric: str) -> str:
    return f"""CASE
        WHEN {metric} <= sorted_{metric}[(n - 1) // 3 + 1] THEN 'low'
        WHEN {metric} <= sorted_{metric}[2 * (n - 1) // 3 + 1] THEN 'medium'
        ELSE 'high'
    END AS {metric}_segment"""


QUANTILE_SEGMENTS = f"""
WITH {AB_EXPERIMENTS_CTES},
ordered AS (
    SELECT experiment, arm, count(*) AS n,
        list(views ORDER BY views) AS sorted_views, list(likes ORDER BY likes) AS sorted_likes
    FROM units GROUP BY ALL
)
SELECT experiment, arm, user_id, views, likes, {_tertile_sql("views")}, {_tertile_sql("likes")},
    views_segment || '-' || likes_segment AS combined_segment
FROM units JOIN ordered USING (experiment, arm)
"""

_PEER_GROUP_KEY = (
    f"to_json([{GENDER}, {AGE_GROUP}, source, os, country, city])::VARCHAR AS peers"
)
_CTR = f"coalesce({LIKES} / nullif({VIEWS}, 0), 0)"

PRE_PERIOD_COVARIATE = f"""
WITH {AB_EXPERIMENTS_CTES},
history AS (
    SELECT *, {_PEER_GROUP_KEY} FROM feed JOIN listed ON date BETWEEN start_date - 7 AND start_date - 1
),
own AS (SELECT experiment, user_id, {_CTR} AS user_ctr FROM history GROUP BY ALL),
alike AS (SELECT experiment, peers, {_CTR} AS segment_ctr FROM history GROUP BY ALL),
overall AS (SELECT experiment, avg(segment_ctr) AS overall_ctr FROM alike GROUP BY ALL)
SELECT experiment, arm, user_id, coalesce(user_ctr, segment_ctr, overall_ctr) AS hist_ctr,
    if(user_ctr IS NOT NULL, 'user', if(segment_ctr IS NOT NULL, 'segment', 'overall')) AS basis
FROM (SELECT *, {_PEER_GROUP_KEY} FROM profiles)
LEFT JOIN own USING (experiment, user_id)
LEFT JOIN alike USING (experiment, peers)
LEFT JOIN overall USING (experiment)
"""

CTR_HISTOGRAM_BY_SEGMENT = f"""
WITH {AB_EXPERIMENTS_CTES},
labelled AS (
    SELECT experiment, arm, ctr, {explode_segments_sql("user_status", *_DIMENSIONS, "views_likes")}
    FROM profiles
    JOIN units USING (experiment, arm, user_id)
    JOIN (
        SELECT experiment, arm, user_id, combined_segment AS views_likes FROM ({QUANTILE_SEGMENTS})
    ) USING (experiment, arm, user_id)
),
kept AS (
    SELECT experiment, dimension, segment FROM labelled GROUP BY experiment, dimension, segment
    QUALIFY dimension <> 'city' OR row_number() OVER (
        PARTITION BY experiment, dimension ORDER BY count(*) DESC, segment
    ) <= 10
),
binned AS (
    SELECT *, min(ctr) OVER chart AS lo, max(ctr) OVER chart AS hi,
        if(hi = lo, 0, least(floor(50 * (ctr - lo) / (hi - lo) + 1e-9), 49))::INT AS bin
    FROM labelled JOIN kept USING (experiment, dimension, segment)
    WINDOW chart AS (PARTITION BY experiment, dimension)
)
SELECT experiment, dimension, segment, arm, bin,
    lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
    count(*) AS users
FROM binned
GROUP BY ALL
"""
