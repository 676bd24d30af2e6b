"""Token counting with a persistent cache, so each text is encoded only once per tokenizer.

The cache is an append-only Parquet table of (tokenizer version, content digest, count). Digests
are joined against it, and only distinct cache misses are tokenized.

Only digests are shuffled. Each cache miss is assigned to a partition that contains its text. When
the texts are scanned again, each task loads its assigned digests from a shared directory.
"""

import hashlib
import json
from collections.abc import Callable, Iterator
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    unhex,
)
from pyspark.sql.types import BinaryType, LongType, StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsemill.llm import batches
from pulsemill.llm.columns import sanitize_text
from pulsemill.llm.tables import filter_by_keys
from pulsemill.operators.combine import salted_join
from pulsemill.runtime import materialize, new_run_dir
from pulsemill.sources.files import resolve_filesystem
from pulsemill.sources.store import TableStore

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = StructType().add("digest", BinaryType()).add("n_tokens", LongType())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str | None = None,
    normalise: Callable[[Column], Column] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_bytes` and `n_tokens`, excluding BOS, EOS and padding tokens.

    The tokenizer is a `.json` file from the tokenizers library or a SentencePiece `.model`.
    `cache_dir` persists counts between runs; if omitted, a new directory is used. Text is hashed,
    measured and encoded as UTF-8, with null treated as empty and `normalise` applied first if given.
    Rows with null or duplicate ids each get their own count. An interrupted append or concurrent
    runs can at worst write duplicate cache entries.
    """
    counter = _TokenCounter(Path(tokenizer_path))
    store = TableStore(docs.sparkSession, cache_dir)
    table = f"token_counts/tokenizer={counter.version}"
    content = sanitize_text(text_column)
    if normalise:
        content = coalesce(normalise(content), lit(""))
    texts = docs.select(
        col(id_column).alias("id"), content.alias("content")
    ).withColumns(
        {"digest": unhex(sha2("content", 256)), "partition": spark_partition_id()}
    )

    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    rows = materialize(texts.select("id", "digest", "partition", n_bytes))
    cached_counts = store.read(table, _CACHE_SCHEMA).dropDuplicates(["digest"])
    digests = rows.groupBy("digest").agg(F.min("partition").alias("partition"))
    digests = materialize(digests.join(cached_counts, "digest", "left"))

    counts = digests.filter("n_tokens IS NOT NULL").drop("partition")
    missed = digests.filter("n_tokens IS NULL").drop("n_tokens")
    if n_missed := missed.count():
        new_counts = materialize(_count_in_place(texts, missed, counter))
        if new_counts.count() < n_missed:
            # Partitioning changed between scans, so fall back to a join for the remaining digests.
            remaining = missed.join(new_counts, "digest", "left_anti").select("digest")
            representatives = (
                rows.groupBy("digest")
                .agg(F.min("id").alias("id"))
                .join(remaining, "digest")
            )
            new_counts = materialize(
                new_counts.union(_count_by_join(texts, representatives, counter))
            )
        new_counts.write.parquet(store.path(table), mode="append")
        counts = counts.unionByName(new_counts)
    rows_with_counts = salted_join(
        rows.drop("partition"), counts, ["digest"], "id", "inner"
    )
    return rows_with_counts.select(col("id").alias(id_column), "n_bytes", "n_tokens")


def _count_in_place(
    texts: DataFrame, missed: DataFrame, counter: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Compute `n_tokens` for each uncached `digest` that is found in its assigned `partition`."""
    assignments_dir = new_run_dir(texts.sparkSession)
    missed.hint("rebalance", "partition").write.partitionBy("partition").parquet(
        assignments_dir
    )

    def load_assigned_digests(partition: int) -> set[bytes]:
        filesystem, path = resolve_filesystem(
            f"{assignments_dir}/partition={partition}"
        )
        if filesystem.get_file_info(path).type == FileType.NotFound:
            return set()
        assignments = pq.read_table(path, filesystem=filesystem, use_threads=False)
        return set(batches.to_python_list(assignments["digest"].combine_chunks()))

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in record_batches:
            if pending is None:
                pending = load_assigned_digests(batch["partition"][0].as_py())
            digests = enumerate(batches.to_python_list(batch["digest"]))
            if index_by_digest := {
                digest: index for index, digest in digests if digest in pending
            }:
                pending.difference_update(index_by_digest)
                matched = batch.take(list(index_by_digest.values()))
                columns = {
                    "digest": matched["digest"],
                    "n_tokens": counter(matched["content"]),
                }
                yield pa.record_batch(columns)

    batches.limit_arrow_batch_size(texts.sparkSession)
    return texts.drop("id").mapInArrow(count_partition, _CACHE_SCHEMA)


def _count_by_join(
    texts: DataFrame,
    representatives: DataFrame,
    counter: Callable[[pa.Array], pa.Array],
) -> DataFrame:
    """Compute `n_tokens` for each `digest` from the row with its representative `id`.

    Including the id in the join key avoids skew when a text has many duplicates.
    """
    key = struct("digest", "id")
    matched = filter_by_keys(
        texts, key, representatives.select(key), "left_semi"
    ).dropDuplicates(["digest"])
    n_tokens = batches.apply_arrow_udf(counter, col("content"), "long")
    return matched.select("digest", n_tokens.alias("n_tokens"))


class _TokenCounter:
    """Ships a tokenizer file to the executors and loads it lazily to count tokens per batch."""

    def __init__(self, path: Path) -> None:
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path.name} is neither a .json nor a .model tokenizer")
        self._library = _LIBRARIES[path.suffix]
        self._file = path.read_bytes()
        self._count: Callable[[pa.Array], list[int] | np.ndarray] | None = None
        library_version = f"{self._library} {metadata.version(self._library)}\n"
        self.version = hashlib.sha256(library_version.encode() + self._file).hexdigest()

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._count = self._count or self._load()
        return pa.array(self._count(texts), pa.int64())

    def _load(self) -> Callable[[pa.Array], list[int] | np.ndarray]:
        if self._library == "sentencepiece":
            model = SentencePieceProcessor(model_proto=self._file)
            return lambda texts: [
                len(model.encode(text)) for text in batches.to_python_list(texts)
            ]

        tokenizer = Tokenizer.from_buffer(self._file)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count_per_text(texts: list[str]) -> list[int]:
            return [
                len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
            ]

        if not _is_count_additive(json.loads(self._file)):
            return lambda texts: count_per_text(batches.to_python_list(texts))
        word_cache = batches.WordCache(count_per_text)

        def count_with_word_cache(texts: pa.Array) -> np.ndarray:
            words = batches.split_with_leading_whitespace(texts)
            counts = np.array(word_cache(words.distinct), np.int64)[words.sequence]
            return np.diff(batches.lengths_to_offsets(counts)[words.text_offsets])

        return count_with_word_cache


def _is_count_additive(tokenizer_config: dict) -> bool:
    """Check that a text's token count always equals the sum over its whitespace-prefixed words."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or any(map(str.isspace, token["content"]))
            for token in tokenizer_config.get("added_tokens", [])
        )
    )
