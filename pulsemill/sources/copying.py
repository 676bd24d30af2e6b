"""Copy a table for a target with narrower types, rejecting out-of-range rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from pulsemill.runtime import run_concurrently
from pulsemill.sources.store import TableStore

# Inclusive (min, max) bounds for each validated column.
ColumnRanges = Mapping[str, tuple[int, int]]


def copy_table(
    store: TableStore,
    name: str,
    df: DataFrame,
    ranges: ColumnRanges,
    partition_by: Sequence[str] = (),
) -> list[DataFrame]:
    """Write in-range rows to `<name>_copy` and the rest to `<name>_rejects`, and return both.

    Values are copied unchanged, and nulls count as in range. Rejected rows list their out-of-range
    columns in `offending_columns`.
    """
    offending_columns = _out_of_range_columns(ranges)
    rejected_df = df.filter(offending_columns != "").withColumn(
        "offending_columns", offending_columns
    )
    return run_concurrently(
        store.spark,
        lambda: store.replace(
            f"{name}_copy", df.filter(offending_columns == ""), partition_by
        ),
        lambda: store.replace(f"{name}_rejects", rejected_df, partition_by),
    )


def _out_of_range_columns(ranges: ColumnRanges) -> Column:
    violations = (
        when(~col(name).between(*bounds), name) for name, bounds in ranges.items()
    )
    return concat_ws(",", *violations)
