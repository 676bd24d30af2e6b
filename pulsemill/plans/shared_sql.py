"""DuckDB SQL fragments shared by the queries of several jobs."""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"

GENDER = "CASE gender WHEN 1 THEN 'female' WHEN 0 THEN 'male' ELSE 'unknown' END"
AGE_GROUP = """CASE
    WHEN age IS NULL THEN 'unknown'
    WHEN age < 25 THEN '<25'
    WHEN age < 41 THEN '25-40'
    WHEN age < 56 THEN '41-55'
    ELSE '56+'
END"""

PROFILE_COLUMNS = "gender, age, source, os, city, country"

ATTRIBUTE_TIEBREAK_ORDER = """
    gender DESC NULLS LAST, age DESC NULLS LAST, source DESC NULLS LAST, os DESC NULLS LAST,
    city DESC NULLS LAST, country DESC NULLS LAST, exp_group DESC NULLS LAST"""
LATEST_FIRST = f"time DESC, {ATTRIBUTE_TIEBREAK_ORDER}"
EARLIEST_FIRST = """time,
    gender NULLS FIRST, age NULLS FIRST, source NULLS FIRST, os NULLS FIRST,
    city NULLS FIRST, country NULLS FIRST"""


def logs(condition: str = "true") -> str:
    """Build the CTEs `feed`, `messages` and their union `log`, filtered by a date `condition`."""
    return f"""
    feed AS (SELECT *, time::DATE AS date FROM feed_actions WHERE {condition}),
    messages AS (SELECT *, time::DATE AS date FROM message_actions WHERE {condition}),
    log AS (
        SELECT *, 'feed' AS service FROM feed
        UNION ALL BY NAME
        SELECT *, 'messenger' AS service FROM messages
    )"""


def date_range_sql(start_date: str, end_date: str) -> str:
    """Build a subquery with one row per `date` in the inclusive range."""
    series_sql = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY) AS days(day)"
    return f"(SELECT day::DATE AS date FROM {series_sql})"


def explode_segments_sql(*dimensions: str) -> str:
    """Build select expressions that explode a row into one (`dimension`, `segment`) row each."""
    label_exprs = {"gender": GENDER, "age_group": AGE_GROUP}
    segment_exprs = ", ".join(
        label_exprs.get(name, f"coalesce({name}, 'unknown')") for name in dimensions
    )
    return (
        f"unnest({list(dimensions)}) AS dimension, unnest([{segment_exprs}]) AS segment"
    )


ALL_LOGS = logs()
COMPLETE_LOGS = logs("date <= DATE '2025-09-08'")

# The latest `log` row for each `user_id`.
USERS_CTE = f"""
    users AS (
        SELECT user_id, {PROFILE_COLUMNS}, exp_group, time FROM log
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {LATEST_FIRST}) = 1
    )"""
