"""Expected results of the streaming jobs after processing all logs, as DuckDB SQL queries."""

from pulsemill.plans.monitoring_sql import DETECT_ANOMALIES, SLOT_METRICS
from pulsemill.plans.shared_sql import ALL_LOGS, PROFILE_COLUMNS, USERS_CTE
from pulsemill.plans.warehouse_sql import FACT_ROWS

STREAM_SLOT_METRICS = (
    f"SELECT * FROM ({SLOT_METRICS}) WHERE users_feed + users_messenger > 0"
)

STREAM_ALERTS = f"""
SELECT slot_start, metric, value, lower_bound, upper_bound, status AS direction
FROM ({DETECT_ANOMALIES})
QUALIFY slot_start < max(slot_start) OVER () AND status IN ('below', 'above')
"""

STREAM_WAREHOUSE = f"""
WITH {ALL_LOGS}, {FACT_ROWS}
SELECT table_name, date, count(*) AS row_count, sum(events)::BIGINT AS event_count
FROM fact_rows GROUP BY ALL
"""

STREAM_DIM_USERS = f"""
WITH {ALL_LOGS}, {USERS_CTE}
SELECT user_id, {PROFILE_COLUMNS}, exp_group, time AS last_seen, time::DATE + 1 AS version FROM users
"""
