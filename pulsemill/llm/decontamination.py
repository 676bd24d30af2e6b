"""Detect benchmark passages in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of positional shingles. If a document span contains r of
a window's n shingles, it must contain at least one of any n - r + 1 of them. Only the n - r + 1
rarest in the corpus are therefore joined to the document shingles; full containment needs just
one. Each match determines a candidate window position. Length and position filters prune the
candidates, and the rest are verified word by word, so hash collisions do not affect the result.

The benchmark's size is estimated and it is broadcast in bounded blocks, one at a time. Document
texts and shingles are never shuffled, regardless of how many documents share a passage.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    broadcast,
    ceil,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pulsemill.llm import batches
from pulsemill.llm.columns import row_key, sanitize_text
from pulsemill.llm.tables import filter_by_keys
from pulsemill.operators.combine import union_all
from pulsemill.runtime import materialize

# Maps A-Z to a-z, and every non-alphanumeric ASCII character to a space.
_NORMALISATION_TABLE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower()
)

# Spark's memory overhead per broadcast row and per word, excluding the text itself.
_ROW_BYTES, _WORD_BYTES = 120, 16

# The position before a document's first word. No window can match there, so these sentinel rows
# are used to count documents.
_SENTINEL_POSITION = -1


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria and the size of each broadcast block of the benchmark.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of equal length that has at least the fraction `containment` of its
    shingles at the same offsets. A containment of 1 requires an exact word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    block_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "lengths must be positive, and containment above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report each document's overlap with the benchmark (`item_id`, `text`).

    Returns the id, `n_words`, `n_hit` (words covered by a match), `item_ids` (as sorted strings)
    and `spans` (the zero-based, end-exclusive word range of each match).
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

    A null text has no words, and an item without words matches nothing. An item with a null id
    counts towards `n_hit` and `spans` but is omitted from `item_ids`. Duplicate input rows each
    produce an output row.
    """
    matches = _match_documents(docs, benchmark, config, id_column, text_column)
    matches = matches.withColumn("copy", explode(sequence(lit(1), "copies")))
    return matches.select(
        col("key.id").alias(id_column), "n_words", "n_hit", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that match any benchmark window and return the rest unchanged."""
    matches = _match_documents(docs, benchmark, config, id_column, text_column)
    contaminated_keys = matches.filter("n_hit > 0").select("key")
    return filter_by_keys(
        docs, row_key(id_column, text_column), contaminated_keys, "left_anti"
    )


def _match_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    key = row_key(id_column, text_column).alias("key")
    tokenized_docs = docs.select(key, _tokenize_words(text_column).alias("words"))
    windows = materialize(_build_benchmark_windows(benchmark, config))
    total_bytes, widths = windows.agg(F.sum("bytes"), collect_set("width")).first()
    widths = sorted(widths) or [config.shingle_words]
    shingles = _build_document_shingles(tokenized_docs, widths)

    n_blocks = math.ceil((total_bytes or 1) / config.block_bytes)
    block_id = pmod(xxhash64("item_id", "window"), lit(n_blocks))

    def match_block(block_index: int) -> DataFrame:
        prefixes = _select_prefix_shingles(
            windows.filter(block_id == block_index), shingles
        )
        matches = _find_occurrences(shingles, prefixes, config)
        # Materialize each block separately; a single plan would broadcast all blocks at once.
        return materialize(matches) if n_blocks > 1 else matches

    occurrences = union_all(map(match_block, range(n_blocks)))
    doc_matches = occurrences.groupBy("key", "n_words").agg(
        expr(f"count_if(span IS NULL) div {n_blocks * len(widths)} AS copies"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        sort_array(collect_set("span")).alias("spans"),
    )
    return doc_matches.withColumn("n_hit", _count_covered_words(col("spans")))


def _tokenize_words(text_column: str) -> Column:
    def tokenize_batch(texts: pa.Array) -> pa.Array:
        data, offsets = batches.to_byte_buffer(texts)
        normalised = batches.from_byte_buffer(
            data.tobytes().translate(_NORMALISATION_TABLE), offsets
        )
        return batches.split_on_whitespace(normalised.cast(pa.string()))

    return batches.apply_arrow_udf(
        tokenize_batch, sanitize_text(text_column), "array<string>"
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct windows with their total and required shingle counts."""
    window_length = config.window_words
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize_words("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_length + 1, lit(1)))
    windows = (
        items.select("*", explode(starts).alias("start"))
        .select("item_id", F.slice("words", "start", window_length).alias("window"))
        .filter(size("window") > 0)
        .distinct()
    )
    width = least(size("window"), lit(config.shingle_words))
    n_shingles = size("window") - width + 1
    n_required = greatest(ceil(n_shingles * config.containment - 1e-9), lit(1))
    prefix_length = n_shingles - n_required + 1
    text_bytes = octet_length(concat_ws("", "window"))
    return windows.withColumns(
        {
            "width": width,
            "n_shingles": n_shingles,
            "required": n_required,
            "prefix_length": prefix_length,
            "bytes": prefix_length
            * (_ROW_BYTES + _WORD_BYTES * size("window") + text_bytes),
        }
    )


def _build_document_shingles(
    tokenized_docs: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Emit one row per word position, plus a sentinel row, for each document and shingle width."""
    positions = tokenized_docs.withColumn(
        "place", explode(sequence(lit(_SENTINEL_POSITION), size("words") - 1))
    )
    # Spark gives the same hash for words passed as separate arguments or as one array.
    shingle_words = [get("words", col("place") + n) for n in range(max(widths))]
    hashes = [xxhash64(*shingle_words[:width]) for width in widths]
    shingle = explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    return positions.withColumn("shingle", shingle)


def _select_prefix_shingles(
    windows: DataFrame, document_shingles: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles in the corpus to use as its join keys."""
    offsets = explode(sequence(lit(0), col("n_shingles") - 1)).alias("offset")
    window_shingles = windows.select("*", offsets).withColumn(
        "shingle", xxhash64(F.slice("window", col("offset") + 1, "width"))
    )
    shingle_keys = broadcast(window_shingles.select("shingle").distinct())
    frequencies = (
        document_shingles.join(shingle_keys, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("item_id", "window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    prefixes = ranked.filter("rank <= prefix_length AND count > 0")
    # Materialize before broadcasting; a full corpus scan would exceed the broadcast timeout.
    return materialize(prefixes.drop("bytes", "prefix_length", "count", "rank"))


def _find_occurrences(
    document_shingles: DataFrame, prefixes: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the verified matches, plus each document's sentinel rows with a null `span`."""
    start = col("place") - col("offset")
    end = start + size("window")
    is_long_enough = size("words") >= size("window")
    is_in_bounds = (start >= 0) & (end <= size("words"))
    is_contained = _count_aligned_shingles(start, config) >= col("required")
    broadcast_prefixes = broadcast(prefixes.withColumnRenamed("shingle", "prefix"))
    join_condition = (
        (col("shingle") == col("prefix")) & is_long_enough & is_in_bounds & is_contained
    )
    is_matched = col("window").isNotNull()
    return (
        document_shingles.join(broadcast_prefixes, join_condition, "left")
        .filter(is_matched | (col("place") == _SENTINEL_POSITION))
        .select(
            "key",
            size("words").cast("long").alias("n_words"),
            "item_id",
            when(is_matched, struct(start.alias("start"), end.alias("end"))).alias(
                "span"
            ),
        )
    )


def _count_aligned_shingles(start: Column, config: MatchConfig) -> Column:
    """Count the window's shingles that exactly match the document when aligned at `start`.

    The sum is unrolled because a lambda would disable code generation for the join, and the
    document's words would then be copied into every shingle row.
    """

    def slices_match(offset: int, length: Column) -> Column:
        return F.slice("words", start + offset + 1, length) == F.slice(
            "window", offset + 1, length
        )

    if config.containment == 1:
        return when((start >= 0) & slices_match(0, size("window")), col("n_shingles"))
    return sum(
        (
            (start >= 0)
            & (col("n_shingles") > offset)
            & slices_match(offset, col("width"))
        ).cast("int")
        for offset in range(max(config.window_words - config.shingle_words + 1, 1))
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one of the sorted spans."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_new_words = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["words"] + n_new_words).alias("words"), max_end.alias("reach")
        )

    initial = struct(lit(0).cast("long").alias("words"), lit(0).alias("reach"))
    return aggregate(spans, initial, add_span)["words"]
