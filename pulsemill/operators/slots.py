"""Aggregate the six monitoring metrics per time slot."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from pulsemill.functions.dates import (
    DAY,
    SECONDS_PER_DAY,
    Period,
    as_utc,
    floor_time,
    start_of_day_utc,
    second_of_day,
)
from pulsemill.functions.measures import named, sums, view_and_like_counts
from pulsemill.operators.events import union_logs

SLOT_DURATION = timedelta(minutes=15)

_METRICS = {
    "users_feed": "count_if(feed_actions > 0)",
    "users_messenger": "count_if(messages > 0)",
    "views": "sum(views)",
    "likes": "sum(likes)",
    "ctr": "try_divide(sum(likes), sum(views))",
    "messages": "sum(messages)",
}
_COUNT_METRICS = [name for name in _METRICS if name != "ctr"]


def slot_visits(events_df: DataFrame, duration: timedelta = SLOT_DURATION) -> DataFrame:
    """Aggregate `union_logs` output to one row per slot and user."""
    return events_df.groupBy(floor_time(duration).alias("slot_start"), "user_id").agg(
        expr("count_if(is_feed) AS feed_actions"),
        *view_and_like_counts(),
        expr("count_if(NOT is_feed) AS messages"),
    )


def merge_slot_visits(partial_visits_df: DataFrame) -> DataFrame:
    """Merge partial `slot_visits` aggregates from multiple batches, one row per slot and user."""
    sum_exprs = sums("feed_actions", "views", "likes", "messages")
    return partial_visits_df.groupBy("slot_start", "user_id").agg(*sum_exprs)


def aggregate_slot_metrics(visits_df: DataFrame) -> DataFrame:
    """Aggregate `slot_visits` output into per-slot metrics. User counts are exact."""
    return visits_df.groupBy("slot_start").agg(*named(_METRICS))


def slot_metrics(
    feed_df: DataFrame, messages_df: DataFrame, duration: timedelta = SLOT_DURATION
) -> DataFrame:
    """Compute the metrics for every slot with at least one event in either log."""
    return aggregate_slot_metrics(
        slot_visits(union_logs(feed_df, messages_df), duration)
    )


def fill_missing_slots(
    slots_df: DataFrame, duration: timedelta = SLOT_DURATION
) -> DataFrame:
    """Fill the gaps between the first and last slot, so that an outage shows up as zero counts.

    `slots_df` is read twice and should be stored or materialized.
    """
    step = int(duration.total_seconds())
    bounds_df = slots_df.selectExpr(
        "unix_seconds(min(slot_start)) AS first",
        "unix_seconds(max(slot_start)) AS last",
    )
    # Explode into days and then into slots, so that no single array holds every slot in history.
    days_df = bounds_df.selectExpr(
        "last", f"explode(sequence(first, last, {SECONDS_PER_DAY}L)) AS day"
    )
    epoch_seconds_df = days_df.selectExpr(
        f"explode(sequence(day, least(day + {SECONDS_PER_DAY - step}, last), {step}L)) AS id"
    )
    return _reindex_slots(epoch_seconds_df, slots_df)


def get_closed_slots(
    slots_df: DataFrame, duration: timedelta = SLOT_DURATION
) -> DataFrame:
    """Apply `fill_missing_slots` and drop the latest slot, which may be incomplete."""
    latest_slot_start = slots_df.select(F.max("slot_start")).scalar()
    return fill_missing_slots(slots_df, duration).filter(
        col("slot_start") < latest_slot_start
    )


def get_last_complete_slot(
    now: datetime, duration: timedelta = SLOT_DURATION
) -> datetime:
    """Return the start time of the latest slot that has ended by `now`."""
    now = as_utc(now)
    return now - (now - start_of_day_utc(now.date())) % duration - duration


def get_history_period(slot: datetime, days: int) -> Period:
    """Return the lookback period of `days` days, up to and including the UTC date of `slot`."""
    return Period.before(as_utc(slot).date() + DAY, days)


def get_same_slot_history(
    feed_df: DataFrame,
    messages_df: DataFrame,
    slot: datetime,
    days: int = 60,
    duration: timedelta = SLOT_DURATION,
) -> DataFrame:
    """Return metrics for `slot` and the same time of day on prior days, always `days` rows."""
    slot_epoch = int(as_utc(slot).timestamp())
    step = int(duration.total_seconds())
    slot_starts = range(
        slot_epoch - (days - 1) * SECONDS_PER_DAY, slot_epoch + 1, SECONDS_PER_DAY
    )
    # The time-of-day filter is cheap, but only plain range predicates push down to skip row groups.
    in_slot = second_of_day().between(
        slot_epoch % SECONDS_PER_DAY, slot_epoch % SECONDS_PER_DAY + step - 1
    )
    range_predicate = " OR ".join(
        f"time >= timestamp_seconds({start}) AND time < timestamp_seconds({start + step})"
        for start in slot_starts
    )
    events_df = union_logs(feed_df, messages_df).filter(in_slot & expr(range_predicate))
    epoch_seconds_df = feed_df.sparkSession.range(
        slot_starts.start, slot_starts.stop, slot_starts.step, numPartitions=1
    )
    return _reindex_slots(
        epoch_seconds_df, aggregate_slot_metrics(slot_visits(events_df, duration))
    )


def _reindex_slots(epoch_seconds_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    spine_df = epoch_seconds_df.selectExpr("timestamp_seconds(id) AS slot_start")
    return spine_df.join(slots_df, "slot_start", "left").fillna(0, _COUNT_METRICS)
