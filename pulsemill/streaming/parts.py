"""Streaming state: per-batch partial aggregates, laid out to minimize later reads.

Rows are partitioned by week and batch and sorted by `cell`, a clustering key that combines a date
with an index such as a time slot or hash bucket. Equal keys share a cell, so later batches can use
Parquet page statistics to skip unaffected cells.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    unix_date,
)

from pulsemill.functions.dates import DAY, DaySet, week_start
from pulsemill.runtime import estimate_task_count
from pulsemill.sources.store import TableStore

CELLS_PER_DAY = 1_024

# Dates with more affected cells than this are read in full instead of filtered with an IN list.
_MAX_IN_LIST_CELLS = 96
_FILE_OPTIONS = {"parquet.page.row.count.limit": "500", "compression": "zstd"}


class AffectedRows(NamedTuple):
    """A batch's `dates` and `fresh` rows, plus `earlier` state covering at least the same cells."""

    dates: list[date]
    fresh: DataFrame
    earlier: DataFrame


def cell_id(day: Column, index: Column) -> Column:
    """Return the cell ID for a date and an index, taken modulo `CELLS_PER_DAY`."""
    return unix_date(day).cast("long") * CELLS_PER_DAY + pmod(index, CELLS_PER_DAY)


def write_batch_part(
    store: TableStore,
    name: str,
    df: DataFrame,
    sort_cols: Mapping[str, Column],
    range_keys: Iterable[str],
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
    read_full_days: bool = False,
) -> AffectedRows:
    """Aggregate a cached batch and write it as state, overwriting any previous attempt.

    `sort_cols` maps names to expressions for the columns to add and sort by, starting with `cell`.
    Rows are range-partitioned once by those columns and `range_keys`, so `aggregate` needs no extra
    shuffle if it groups by all of them. Its output must include the added columns and `date`.
    """
    table = f"parts/{name}"
    partition_cols = ["week_start", "batch"]
    cell_date = date_from_unix_date(
        floor(sort_cols["cell"] / CELLS_PER_DAY).cast("int")
    )
    # Safe to collect: at most one row per date.
    date_counts = dict(df.groupBy(cell_date).count().collect())
    num_tasks = estimate_task_count(store.spark, sum(date_counts.values()))
    ranged_df = df.repartitionByRange(num_tasks, *sort_cols.values(), *range_keys)
    part_df = aggregate(ranged_df.withColumns(dict(sort_cols))).withColumn(
        "batch", lit(batch_id)
    )
    sorted_df = part_df.select("*", week_start("date")).sortWithinPartitions(
        *partition_cols, *sort_cols
    )
    store.replace_partitions(table, sorted_df, partition_cols, _FILE_OPTIONS)

    weeks = set(map(_week_partition_value, date_counts))
    batch_partitions = [f"{week}/batch={batch_id}" for week in weeks]
    batch_df = store.read_partitions(
        table, part_df.schema, "week_start", batch_partitions
    )
    if not batch_id:
        return AffectedRows(list(date_counts), batch_df, batch_df.limit(0))
    state_df = store.read_partitions(table, part_df.schema, "week_start", weeks)
    predicate = DaySet.of(date_counts).has_date() & (col("batch") < batch_id)
    if not read_full_days:
        predicate &= _cell_filter(batch_df)
    return AffectedRows(list(date_counts), batch_df, state_df.filter(predicate))


def _week_partition_value(day: date | None) -> str:
    return str(day - day.weekday() * DAY) if day else "__HIVE_DEFAULT_PARTITION__"


def _cell_filter(df: DataFrame) -> Column:
    capped_cells = F.slice(collect_list("cell"), 1, _MAX_IN_LIST_CELLS + 1)
    # Safe to collect: at most one row per date.
    rows = (
        df.select("date", "cell").distinct().groupBy("date").agg(capped_cells).collect()
    )
    full_days = {day for day, cells in rows if len(cells) > _MAX_IN_LIST_CELLS}
    in_list = ", ".join(
        f"{cell}L" for day, cells in rows if day not in full_days for cell in cells
    )
    return DaySet.of(full_days).has_date() | expr(
        f"cell IN ({in_list})" if in_list else "false"
    )
