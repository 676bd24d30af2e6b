"""Build daily load and audience time series from the event logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, broadcast, count, expr, grouping

from pulsemill.functions.dates import Period, iso_weekday, utc_date
from pulsemill.operators.events import union_logs
from pulsemill.operators.timeline import fill_date_gaps, to_long, with_sentinel_row
from pulsemill.sources.schemas import USER_ATTRIBUTES

SERIES_KEYS = ("metric", "segment")
OVERALL_SEGMENT = "all"

# Event kinds that get a dedicated flag column. Models learn an effect for every kind regardless.
FLAGGED_EVENT_KINDS = ("flashmob", "ads", "outage")


def daily_load(
    feed: DataFrame, messages: DataFrame, period: Period, dimension: str
) -> DataFrame:
    """Count `actions` and `users` for every day of `period`, overall and per `dimension` value.

    Segments are labelled 'all' or, for example, 'city=Name'. Users are counted per service and
    then summed, because a user of both services generates load on both.
    """
    if dimension not in USER_ATTRIBUTES:
        raise ValueError(
            f"cannot segment by {dimension}; choose from {', '.join(USER_ATTRIBUTES)}"
        )
    events = (
        union_logs(feed, messages).filter(period.has_time()).select("*", utc_date())
    )
    visit_keys = ["date", "is_feed", "user_id"]
    visits = events.groupingSets(
        [[*visit_keys, dimension], visit_keys], *visit_keys, dimension
    ).agg(count("*").alias("actions"), grouping(dimension).alias("is_overall"))
    daily_df = (
        visits.filter(f"is_overall = 1 OR {dimension} IS NOT NULL")
        .groupBy(dimension, "date")
        .agg(F.sum("actions").alias("actions"), count("*").alias("users"))
    )
    filled_df = fill_date_gaps(with_sentinel_row(daily_df), period, [dimension])
    segment_expr = (
        f"coalesce(concat('{dimension}=', {dimension}), '{OVERALL_SEGMENT}') AS segment"
    )
    return filled_df.selectExpr(segment_expr, "date", "actions", "users")


def with_events(
    load_df: DataFrame, special_days: DataFrame, period: Period
) -> DataFrame:
    """Add `events`, a sorted array of the event kinds in `special_days` active on each date."""
    start_expr = f"greatest(start_date, DATE '{period.first}')"
    end_expr = f"least(end_date, DATE '{period.last}')"
    events_by_date = (
        special_days.filter(f"{start_expr} <= {end_expr}")
        .selectExpr("kind", f"explode(sequence({start_expr}, {end_expr})) AS date")
        .groupBy("date")
        .agg(expr("sort_array(collect_set(kind)) AS events"))
    )
    # Safe to broadcast: at most one row per day of the period.
    joined_df = load_df.join(broadcast(events_by_date), "date", "left")
    return joined_df.selectExpr(*load_df.columns, "coalesce(events, array()) AS events")


def with_flags(load_df: DataFrame) -> DataFrame:
    """Add the weekday, calendar flags and `FLAGGED_EVENT_KINDS` flags to `with_events` output."""
    flags = {
        "day_of_week": iso_weekday(),
        "is_weekend": iso_weekday() >= 6,
        "is_friday": iso_weekday() == 5,
        **{
            f"is_{kind}": array_contains("events", kind) for kind in FLAGGED_EVENT_KINDS
        },
    }
    return load_df.withColumns(flags)


def unpivot_to_series(load_df: DataFrame) -> DataFrame:
    """Unpivot `daily_load` output into one series per metric and segment, with regressor columns.

    The regressors are `events` (empty if the input has no such column) and, for the actions
    metric, the daily user count as `audience`.
    """
    if "events" not in load_df.columns:
        load_df = load_df.selectExpr("*", "CAST(array() AS array<string>) AS events")
    long_df = to_long(
        load_df, ["segment", "date", "events", "users"], ["actions", "users"], "bigint"
    )
    return long_df.selectExpr(
        *SERIES_KEYS,
        "date",
        "value",
        "events",
        "if(metric = 'actions', users, NULL) AS audience",
    )
