"""Union and join helpers, including size-aware broadcast joins and salted joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, struct, to_json

from pulsemill.functions.measures import named
from pulsemill.runtime import materialize

# Session config key for the broadcast size limit, and its default value.
BROADCAST_CONFIG_KEY = "spark.pulsemill.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 << 20

# Per-row hash table overhead, in addition to the row's values.
_ROW_OVERHEAD_BYTES = 48
_SALT_BUCKETS = 1_024


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of `df` that are not in `excluded`, preserving their order."""
    return [column for column in df.columns if column not in excluded]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames as in `union_all`, with each one's name in a leading `label_col` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def full_join_all(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Full outer join DataFrames on `by` in a single shuffle. Null keys match.

    Each input must have one row per key, or a single row if `by` is empty.
    """
    unioned = union_all(dfs)
    agg_exprs = {name: f"max({name})" for name in columns_except(unioned, *by)}
    return unioned.groupBy(*by).agg(*named(agg_exprs))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a DataFrame that may be broadcast."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(MAX_BROADCAST_BYTES)))


def measure(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `df` and check in the same pass whether it fits within `get_broadcast_limit`."""
    row_bytes = octet_length(to_json(struct(*df.columns))) + _ROW_OVERHEAD_BYTES
    observation = Observation()
    materialized = materialize(df.observe(observation, F.sum(row_bytes).alias("bytes")))
    return materialized, (observation.get["bytes"] or 0) <= get_broadcast_limit(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it fits within the broadcast limit."""
    materialized, is_small = measure(df)
    return broadcast(materialized) if is_small else materialized


def with_group_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join group statistics, such as an experiment arm's mean, onto each row. Null keys match.

    A window function would send an entire arm to one task. Instead, `stats` is materialized and
    sized first. If it is small, it is broadcast and `df` is not shuffled. Otherwise both sides are
    shuffled, and adaptive query execution splits the skewed partitions.
    """
    join_key_expr = f"struct({', '.join(by)}) AS _group"
    stats = broadcast_if_small(
        stats.selectExpr(join_key_expr, *columns_except(stats, *by))
    )
    return (
        df.selectExpr("*", join_key_expr).join(stats, "_group", "left").drop("_group")
    )


def look_up(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join to a `lookup` with one row per key: a broadcast join if small, otherwise salted."""
    lookup, is_small = measure(lookup)
    if is_small:
        return df.join(broadcast(lookup), list(keys), "left")
    return salted_join(df, lookup, keys, spread_by, "left")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    """Join `df`, which may have skewed keys, to a `lookup` with one row per key.

    Rows are salted with the hash of `spread_by` to distribute hot keys across tasks. Each lookup
    row is replicated only for the salts that occur with its key, so non-skewed keys add little
    overhead. `how` must be 'inner', 'left' or 'left_semi'.
    """
    salted = df.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {_SALT_BUCKETS}) AS _salt"
    )
    salted_keys = [*keys, "_salt"]
    salted_lookup = salted.select(*salted_keys).distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, salted_keys, how).drop("_salt")
