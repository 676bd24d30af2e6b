"""DuckDB SQL reference queries for the forecasting jobs that do not fit a model."""

from pulsemill.plans.shared_sql import date_range_sql, logs


def _event_flag_sql(kind: str) -> str:
    condition = f"kind = '{kind}' AND date BETWEEN start_date AND end_date"
    return f"EXISTS (FROM special_days WHERE {condition}) AS is_{kind}"


def _series_ctes(dimension: str) -> str:
    """Build the CTEs for daily metrics per segment: `load` (wide) and `series` (long format)."""
    return f"""
    {logs("date BETWEEN DATE '2025-07-01' AND DATE '2025-09-08'")},
    placed AS (SELECT *, unnest(['all', '{dimension}=' || {dimension}]) AS segment FROM log),
    spine AS (
        SELECT * FROM (SELECT segment FROM placed WHERE segment IS NOT NULL UNION SELECT 'all'),
            {date_range_sql("2025-07-01", "2025-09-08")}
    ),
    counts AS (
        SELECT segment, date, count(user_id) AS actions,
            count(DISTINCT user_id) FILTER (service = 'feed')
                + count(DISTINCT user_id) FILTER (service = 'messenger') AS users
        FROM spine LEFT JOIN placed USING (segment, date)
        GROUP BY segment, date
    ),
    load AS (
        SELECT *, isodow(date)::INT AS day_of_week, day_of_week > 5 AS is_weekend,
            day_of_week = 5 AS is_friday, {_event_flag_sql("flashmob")}, {_event_flag_sql("ads")}, {_event_flag_sql("outage")}
        FROM counts
    ),
    series AS (
        SELECT *, unnest(['actions', 'users']) AS metric, unnest([actions, users]) AS value
        FROM load
    )"""


_COUNTRY_SERIES_CTES = _series_ctes("country")

LOAD_SERIES = f"WITH {_series_ctes('city')} SELECT * FROM load"

# Input series for the model-fitting jobs.
CITY_SERIES = f"WITH {_series_ctes('city')} SELECT * FROM series"
COUNTRY_SERIES = f"WITH {_COUNTRY_SERIES_CTES} SELECT * FROM series"

WEEKDAY_PROFILE = f"""
WITH {_COUNTRY_SERIES_CTES}
SELECT metric, segment, scope, day_of_week,
    count(*) AS day_count, avg(value) AS mean_value, median(value) AS median_value
FROM (SELECT *, unnest(['all_days', 'without_flashmob']) AS scope FROM series)
WHERE scope = 'all_days' OR NOT is_flashmob
GROUP BY ALL
"""

_WEEKDAY_PIVOT_COLUMNS = ", ".join(
    f"max(value) FILTER (dayname(date) = '{day}') AS {day.lower()}"
    for day in (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    )
)

SEASONAL_MATRIX = f"""
WITH {_COUNTRY_SERIES_CTES}
SELECT metric, segment, min(date) AS block_start, {_WEEKDAY_PIVOT_COLUMNS}
FROM series
GROUP BY metric, segment, (date - DATE '2025-07-01') // 7
"""

SERIES_CORRELATIONS = f"""
WITH {_COUNTRY_SERIES_CTES},
variables AS (
    SELECT segment, date, unnest(range(5)) AS place,
        unnest(['actions', 'users', 'is_weekend', 'is_friday', 'is_flashmob']) AS variable,
        unnest([actions, users, is_weekend::INT, is_friday::INT, is_flashmob::INT]) AS value
    FROM load
),
ranked AS (
    SELECT *, avg(position) OVER (PARTITION BY segment, variable, value) AS mid_rank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY segment, variable ORDER BY value) AS position
        FROM variables
    )
),
paired AS (
    SELECT segment, date, a.variable AS variable_a, b.variable AS variable_b,
        a.value AS x, b.value AS y, a.mid_rank AS x_rank, b.mid_rank AS y_rank
    FROM ranked AS a JOIN ranked AS b USING (segment, date)
    WHERE a.place < b.place
),
taus AS (
    SELECT segment, variable_a, variable_b,
        sum(sign(p.x - q.x) * sign(p.y - q.y))
            / nullif(sqrt(count(*) FILTER (p.x <> q.x) * count(*) FILTER (p.y <> q.y)), 0)
            AS kendall
    FROM paired AS p JOIN paired AS q USING (segment, variable_a, variable_b)
    WHERE p.date < q.date
    GROUP BY ALL
)
SELECT segment, variable_a, variable_b,
    if(kendall IS NULL, NULL, corr(x, y)) AS pearson,
    if(kendall IS NULL, NULL, corr(x_rank, y_rank)) AS spearman,
    kendall
FROM paired JOIN taus USING (segment, variable_a, variable_b)
GROUP BY segment, variable_a, variable_b, kendall
"""

FORECAST_ERRORS = f"""
WITH {_COUNTRY_SERIES_CTES},
folds AS (
    SELECT fold::INT AS fold, DATE '2025-07-22' + 7 * fold::INT AS first_day,
        unnest(['expanding', 'rolling']) AS window_type
    FROM range(1, 7) AS numbers(fold)
),
training_days AS (
    SELECT *,
        value - lag(value) OVER (PARTITION BY metric, segment, window_type, fold ORDER BY date)
            AS change
    FROM series JOIN folds
        ON date < first_day AND (window_type = 'expanding' OR date >= first_day - 28)
),
training AS (
    SELECT metric, segment, window_type, fold, first_day,
        arg_max(value, date) AS p, avg(change * change) AS naive
    FROM training_days GROUP BY ALL
),
scored AS (
    SELECT *, abs(value - p) AS e, coalesce(2 * e / nullif(value + p, 0), 0) AS s
    FROM training JOIN series USING (metric, segment)
    WHERE date BETWEEN first_day AND first_day + 6
)
SELECT metric, segment, window_type, fold, avg(e * e) AS mse, avg(e) AS mae,
    avg(e / value) FILTER (value > 0) AS mape, avg(s) AS smape,
    sum(e) / nullif(sum(value), 0) AS wmape, sum(s * value) / nullif(sum(value), 0) AS wsmape,
    sqrt(mse / nullif(naive, 0)) AS rmsse
FROM scored
GROUP BY metric, segment, window_type, fold, naive
"""
