"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are reduced to 64-bit fingerprints before any shuffle. Fingerprints are deduplicated before
the similarity search, so a group of exact duplicates costs the same as a single document.
"""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    min_by,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from pulsemill.llm import batches
from pulsemill.llm.columns import row_key, sanitize_text
from pulsemill.llm.components import connected_components
from pulsemill.llm.hamming_trie import MAX_SUBTREE_SIZE, link_fingerprints
from pulsemill.llm.tables import filter_by_keys
from pulsemill.operators.combine import look_up
from pulsemill.runtime import materialize


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprint and matching settings. `max_subtree` caps task size without affecting results."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_subtree: int = MAX_SUBTREE_SIZE


def fingerprint(text_column: str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Repeated shingles count each
    time. A text with fewer than `shingle_words` words forms a single shingle. Null text and text
    without words have fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shingle_size = min(config.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, n, None) for n in range(shingle_size)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(config.seed)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, batches.to_python_list(texts))), np.int64
            )
        )

    return batches.apply_arrow_udf(
        hash_batch, sanitize_text(text_column).cast("binary"), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the minimum id in its component).

    Texts without words are matched like any others. Duplicate rows each produce an output row.
    `component_id` is null only if every id in the connected component is null.
    """
    grouped = _with_group_representatives(docs, config, id_column, text_column)
    return grouped.select(
        col("key.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep each group's minimum-id row, unchanged and exactly once even if that row is duplicated."""
    key = row_key(id_column, text_column)
    grouped = _with_group_representatives(docs, config, id_column, text_column).filter(
        "has_company"
    )
    key_counts = materialize(
        grouped.groupBy("key", expr("key = leader AS leads")).count()
    )
    duplicate_keys = key_counts.filter("NOT leads OR count > 1").select("key")
    unique_docs = filter_by_keys(docs, key, duplicate_keys, "left_anti")
    repeated_representatives = key_counts.filter("leads AND count > 1").select("key")
    if repeated_representatives.isEmpty():
        return unique_docs
    repeated_docs = filter_by_keys(docs, key, repeated_representatives, "left_semi")
    keyed_rows = repeated_docs.select(key.alias("key"), struct("*").alias("row"))
    deduplicated = keyed_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _with_group_representatives(
    docs: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, `leader` and `has_company`.

    `leader` is the key of the group's representative. `has_company` is true for multi-row groups.
    """
    key = row_key(id_column, text_column).alias("key")
    rows = materialize(
        docs.select(key, fingerprint(text_column, config).alias("fingerprint"))
    )
    distinct_fingerprints = materialize(rows.select("fingerprint").distinct())
    edges = link_fingerprints(
        distinct_fingerprints, config.max_distance, config.max_subtree
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    rows = look_up(rows, components, ["fingerprint"], "key")
    rows = rows.withColumn("root", coalesce("root", "fingerprint"))

    min_key = F.min(struct(isnull("key.id"), "key"))["key"]
    groups = rows.groupBy("root").agg(
        min_key.alias("first"), count("*").alias("members")
    )
    joined = look_up(
        rows, groups.filter("members > 1").drop("members"), ["root"], "key"
    )
    return joined.selectExpr(
        "key",
        "fingerprint",
        "coalesce(first, key) AS leader",
        "first IS NOT NULL AS has_company",
    )
