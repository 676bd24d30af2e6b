"""Shared transformations on the raw event logs."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from pulsemill.functions.dates import utc_date
from pulsemill.functions.measures import named, sums


def union_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs and flag the source with `is_feed`. Missing columns are filled with null."""
    return feed.selectExpr("*", "true AS is_feed").unionByName(
        messages.selectExpr("*", "false AS is_feed"), allowMissingColumns=True
    )


def service_name() -> Column:
    """Return a `service` column that labels `union_logs` rows as 'feed' or 'messenger'."""
    return expr("if(is_feed, 'feed', 'messenger') AS service")


def services_used() -> list[Column]:
    """Return the `in_feed` and `in_messenger` aggregate expressions for `union_logs` rows."""
    return [
        expr("bool_or(is_feed) AS in_feed"),
        expr("bool_or(NOT is_feed) AS in_messenger"),
    ]


def active_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per date and active user, with the services used.

    Receiving a message does not count as activity.
    """
    return (
        union_logs(feed, messages).groupBy(utc_date(), "user_id").agg(*services_used())
    )


def latest_row_per_key(
    events: DataFrame, keys: Sequence[str], columns: Sequence[str], **totals: str
) -> DataFrame:
    """Return the `time` and `columns` of the latest row for each key.

    Ties are broken by `columns` in descending order, nulls last, so the result is independent of
    row order. `totals` maps names to additive SQL aggregates, which are computed over all rows of
    each key in the same pass.
    """
    return _extreme_row_per_key(F.max, events, keys, ["time", *columns], totals)


def earliest_row_per_key(
    events: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Return the earliest row for each key, reversing the sort order of `latest_row_per_key`.

    Rows with lower values in the `prefer` columns take precedence regardless of time.
    """
    return _extreme_row_per_key(F.min, events, keys, [*prefer, "time", *columns], {})


def _extreme_row_per_key(
    agg_func: Callable[..., Column],
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    # Min/max over a struct requires a sort. Attributes rarely change, so run a hash aggregate
    # first to reduce the sort input to one row per key and attribute combination.
    attributes = [column for column in order_by if column != "time"]
    preaggregated = events.groupBy(*keys, *attributes).agg(
        agg_func("time").alias("time"), *named(totals)
    )
    deduplicated = preaggregated.groupBy(*keys).agg(
        agg_func(struct(*order_by)).alias("winner"), *sums(*totals)
    )
    return deduplicated.select(*keys, "winner.*", *totals)
