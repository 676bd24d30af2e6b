"""Expected results of the monitoring jobs, as DuckDB SQL queries."""

from pulsemill.plans.shared_sql import ALL_LOGS, LIKES, VIEWS, date_range_sql, logs

_THRESHOLD = "if(metric LIKE 'users%', 4.5, 4)"

_ALL_SLOT_STARTS = """
    SELECT unnest(generate_series(min(slot_start), max(slot_start), INTERVAL 15 MINUTE))
    FROM slotted"""
_SAME_SLOT_STARTS = (
    "SELECT TIMESTAMP '2025-09-09 19:00:00' - to_days(range::INT) FROM range(60)"
)


def _slot_ctes(slot_starts_sql: str) -> str:
    """Build CTEs with the given slots' metrics in wide (`slots`) and long (`series`) format."""
    return f"""
    {ALL_LOGS},
    slotted AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, time) AS slot_start FROM log),
    spine(slot_start) AS ({slot_starts_sql}),
    slots AS (
        SELECT slot_start,
            count(DISTINCT user_id) FILTER (service = 'feed') AS users_feed,
            count(DISTINCT user_id) FILTER (service = 'messenger') AS users_messenger,
            {VIEWS} AS views, {LIKES} AS likes, likes / nullif(views, 0) AS ctr,
            count(receiver_id) AS messages
        FROM spine LEFT JOIN slotted USING (slot_start)
        GROUP BY slot_start
    ),
    series AS (
        SELECT slot_start,
            unnest(['users_feed', 'users_messenger', 'views', 'likes', 'ctr', 'messages'])
                AS metric,
            unnest([users_feed, users_messenger, views, likes, ctr, slots.messages]) AS value
        FROM slots
    )"""


def _anomaly_status_ctes(partition_by: str, order_by: str, threshold: str) -> str:
    """Build CTEs that add bounds and an anomaly status to each `series` row, as `verdicts`."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    return f"""
    raw_bounds AS (
        SELECT *,
            if(count(value) OVER earlier = 30, median(value) OVER earlier, NULL) AS median_value,
            list(value) OVER earlier AS earlier_values
        FROM series
        WINDOW earlier AS ({window_spec} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    ),
    spreads AS (
        SELECT *, list_median([abs(v - median_value) FOR v IN earlier_values]) AS mad,
            median_value - {threshold} * 1.4826 * mad AS raw_lower,
            median_value + {threshold} * 1.4826 * mad AS raw_upper
        FROM raw_bounds
    ),
    bounds AS (
        SELECT *, avg(raw_lower) OVER recent AS lower_bound,
            avg(raw_upper) OVER recent AS upper_bound, lag(value) OVER recent AS value_before
        FROM spreads
        WINDOW recent AS ({window_spec} ROWS 2 PRECEDING)
    ),
    verdicts AS (
        SELECT *, CASE
            WHEN value IS NULL OR lower_bound IS NULL THEN 'insufficient_data'
            WHEN value < lower_bound - 1e-9 THEN 'below'
            WHEN value > upper_bound + 1e-9 THEN 'above'
            ELSE 'ok'
        END AS status
        FROM bounds
    )"""


def _slot_anomaly_ctes(slot_starts_sql: str, threshold: str) -> str:
    return f"{_slot_ctes(slot_starts_sql)}, {_anomaly_status_ctes('metric, slot_start::TIME', 'slot_start', threshold)}"


SLOT_METRICS = f"WITH {_slot_ctes(_ALL_SLOT_STARTS)} SELECT * FROM slots"

SAME_SLOT_BOUNDS = f"""
WITH {_slot_anomaly_ctes(_SAME_SLOT_STARTS, "3")}
SELECT metric, slot_start, value, median_value, mad, raw_lower, raw_upper, lower_bound, upper_bound
FROM verdicts WHERE slot_start::DATE > DATE '2025-09-09' - 30
"""

DETECT_ANOMALIES = f"""
WITH {_slot_anomaly_ctes(_ALL_SLOT_STARTS, _THRESHOLD)}
SELECT slot_start, metric, value, lower_bound, upper_bound, status FROM verdicts
"""

ALERT_RUN = f"""
WITH {_slot_anomaly_ctes(_SAME_SLOT_STARTS, _THRESHOLD)}
SELECT metric, slot_start, value, lower_bound, upper_bound, status,
    CASE status
        WHEN 'below' THEN if(lower_bound > 0, 100 * (1 - value / lower_bound), 100)
        WHEN 'above' THEN if(upper_bound > 0, 100 * (value / upper_bound - 1), 100)
    END AS deviation_pct,
    if(value_before > 0, 100 * (value / value_before - 1), NULL) AS change_pct
FROM verdicts WHERE slot_start::DATE = DATE '2025-09-09'
"""

CITY_ANOMALIES = f"""
WITH {logs("date BETWEEN DATE '2025-07-01' AND DATE '2025-09-08'")},
spine AS (
    SELECT * FROM (SELECT DISTINCT city, service FROM log WHERE city IS NOT NULL),
        {date_range_sql("2025-07-01", "2025-09-08")}
),
series AS (
    SELECT city, service, date, count(DISTINCT user_id) AS value
    FROM spine LEFT JOIN log USING (city, service, date)
    GROUP BY ALL
),
{_anomaly_status_ctes("city, service", "date", "4.5")}
SELECT city, service, date, value AS users, lower_bound, upper_bound, status AS direction
FROM verdicts WHERE status IN ('below', 'above')
"""
