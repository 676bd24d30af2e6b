"""Join and sampling helpers that avoid shuffling document text whenever it is safe to."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pulsemill.operators.combine import measure
from pulsemill.runtime import materialize


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating it once."""
    temp_column = _temp_column_name()
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Keep rows whose `key` is ('left_semi') or is not ('left_anti') in the single-column `keys`.

    A small key table is broadcast, so `df` is not shuffled. A large one uses a shuffle hash join,
    so `df` is shuffled once and not sorted.
    """
    temp_column = _temp_column_name()
    keys, is_small = measure(keys.toDF(temp_column))
    strategy = "broadcast" if is_small else "shuffle_hash"
    return df.join(keys.hint(strategy), key == col(temp_column), how)


def hashed_sample(df: DataFrame, size: int, projection: Column) -> DataFrame:
    """Return a small `projection` of at most `size` distinct rows, independent of partitioning."""
    n_buckets = 1 << 52
    bucket = pmod(xxhash64(*df.columns), lit(n_buckets))
    fraction = min(1.0, size / max(df.count(), 1))
    sampled = df.filter(bucket < int(fraction * n_buckets)).select(
        bucket.alias("_draw"), projection
    )
    return materialize(sampled.distinct()).orderBy("_draw").limit(size).drop("_draw")


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
