"""Expected results of the ingest, copy, export and profile jobs, as DuckDB SQL queries."""

INGEST_LOGS_BY_DATE = """
SELECT service, time::DATE AS date, count(*) AS row_count, count(*) FILTER (is_late) AS late_rows,
    count(DISTINCT user_id) AS users, min(time) AS first_time, max(time) AS last_time
FROM (
    SELECT 'feed' AS service, false AS is_late, user_id, time FROM feed_actions
    UNION ALL
    SELECT 'feed', true, user_id, time FROM late_feed_actions
    UNION ALL
    SELECT 'messenger', false, user_id, time FROM message_actions
)
GROUP BY ALL
"""

COPY_TABLE_CHECKED = """
SELECT date_trunc('month', time)::DATE AS month_start, count(*) AS source_rows,
    count(*) FILTER (fits) AS copied_rows, count(*) FILTER (NOT fits) AS rejected_rows
FROM (
    SELECT time,
        coalesce(gender, 0) BETWEEN 0 AND 255
            AND coalesce(age, 0) BETWEEN 0 AND 255
            AND coalesce(exp_group, 0) BETWEEN 0 AND 255 AS fits
    FROM feed_actions
)
GROUP BY ALL
"""

EXPORT_CSV = """
SELECT user_id, receiver_id, time, gender, age, nullif(os, '') AS os, nullif(source, '') AS source,
    nullif(country, '') AS country, nullif(city, '') AS city, exp_group
FROM message_actions
WHERE time >= TIMESTAMP '2025-08-01' AND time < TIMESTAMP '2025-09-01'
"""


def _column_profile(name: str, kind: str) -> str:
    numeric_expr = f"{name}::DOUBLE" if kind == "number" else "NULL::DOUBLE"
    text_expr = name if kind == "text" else "NULL::VARCHAR"
    top_value_sql = f"""FROM (SELECT {text_expr} AS value, count(*) AS n FROM feed_actions GROUP BY 1)
        WHERE value IS NOT NULL ORDER BY n DESC, value LIMIT 1"""
    return f"""
    SELECT '{name}' AS column_name,
        count({name}) AS filled_count,
        count(*) - count({name}) AS missing_count,
        count(DISTINCT {name}) AS distinct_count,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {name} FROM feed_actions))
            AS duplicate_count,
        count(*) - (SELECT n FROM distinct_rows) AS duplicate_rows,
        if({kind == "number"}, count(*) FILTER ({numeric_expr} = 0), NULL) AS zero_count,
        if({kind == "number"}, count(*) FILTER ({numeric_expr} < 0), NULL) AS negative_count,
        avg({numeric_expr}) AS mean_value,
        stddev_samp({numeric_expr}) AS std_value,
        min({numeric_expr}) AS min_value,
        quantile_cont({numeric_expr}, 0.25) AS q25,
        quantile_cont({numeric_expr}, 0.5) AS q50,
        quantile_cont({numeric_expr}, 0.75) AS q75,
        max({numeric_expr}) AS max_value,
        (SELECT value {top_value_sql}) AS top_value,
        (SELECT n {top_value_sql}) AS top_count
    FROM feed_actions"""


_FEED_COLUMNS = {
    "number": ("user_id", "post_id", "gender", "age", "exp_group"),
    "text": ("action", "os", "source", "country", "city"),
    "time": ("time",),
}
_COLUMN_PROFILES = " UNION ALL ".join(
    _column_profile(name, kind)
    for kind, names in _FEED_COLUMNS.items()
    for name in names
)

PROFILE_TABLE = f"""
WITH distinct_rows AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM feed_actions))
{_COLUMN_PROFILES}
"""
