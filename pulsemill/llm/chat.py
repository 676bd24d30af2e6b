"""Format conversations as training text with a loss mask, using only Spark expressions.

Each conversation's turns are collected and sorted, and consecutive turns with the same role are
merged into a block:

    <|im_start|>role\\ntext<|im_sep|>text<|im_end|>\\n

Input text cannot inject a marker: escaping inserts a backslash into every "<|", and an extra one
into every "<\\|". The turns can therefore be parsed back losslessly.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from pulsemill.llm import batches
from pulsemill.llm.columns import array_total, let, sanitize_text
from pulsemill.llm.tables import filter_by_keys
from pulsemill.operators.combine import union_all
from pulsemill.operators.ranking import tally, with_running_count
from pulsemill.runtime import materialize

MAX_TURNS = 10_000
TRAINED_ROLES = ("assistant",)

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

# Placeholder for a line feed in a role name, where a literal one would terminate the name.
_LINE_FEED_TOKEN = "<|lf|>"
_CHUNK_SIZE = 128


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = TRAINED_ROLES,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Format (`conv_id`, `turn`, `role`, `text`) as (`conv_id`, `part`, `formatted`, `loss_mask`).

    The mask lists the `start` and `length`, in UTF-8 bytes, of each text from `trained_roles`.
    Each conversation produces one row (part 0) unless it exceeds `max_turns` turns. Longer ones
    are split into consecutive parts of that size, which bounds how many turns a task collects.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken
    by role and text, and duplicate rows are kept. Rows with a null `conv_id` form one conversation.
    """
    return _format_parts(union_all(_split_into_parts(turns, max_turns)), trained_roles)


def round_trip(turns: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Format conversations, parse them back, and return counts and digests for each one."""
    whole_df, *split_dfs = (
        _parse_formatted_parts(_format_parts(df, TRAINED_ROLES))
        for df in _split_into_parts(turns, max_turns)
    )
    return union_all(
        [
            _digest_whole_conversations(whole_df),
            *map(_digest_split_conversations, split_dfs),
        ]
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into (`role`, `text`) structs, splitting merged turns."""

    def parse_block(block: Column) -> Column:
        def build_turns(role: Column) -> Column:
            texts = transform(split(block[1], _quote_regex(SEPARATOR)), unescape)
            return transform(
                texts, lambda text: struct(role.alias("role"), text.alias("text"))
            )

        return let(
            unescape(replace(block[0], lit(_LINE_FEED_TOKEN), lit("\n"))), build_turns
        )

    raw_blocks = split(formatted, f"{_quote_regex(START)}|{_quote_regex(END)}")
    blocks = transform(
        array_remove(raw_blocks, ""), lambda block: split(block, "\n", 2)
    )
    return flatten(transform(blocks, parse_block))


def extract_trained_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped texts selected by a loss mask."""

    def slice_spans(data: Column) -> Column:
        return transform(
            loss_mask, lambda span: data.substr(span["start"] + 1, span["length"])
        )

    return transform(
        let(formatted.cast("binary"), slice_spans).cast("array<string>"), unescape
    )


def escape(text: Column) -> Column:
    """Escape text so that it cannot contain the start of a marker."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _split_into_parts(turns: DataFrame, max_turns: int) -> list[DataFrame]:
    """Return one DataFrame of whole conversations, plus one of split conversations if any exist.

    Both have the columns `conv_id`, `part` and a sortable `turn` struct.
    """
    is_unnumbered = isnull("turn")
    role = sanitize_text("role")
    text = sanitize_text("text")
    turn = struct(
        is_unnumbered.alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    rows = turns.select(
        "conv_id", lit(0).cast("long").alias("part"), turn.alias("turn")
    )
    key = struct("conv_id")
    oversized_keys = materialize(
        turns.groupBy("conv_id").count().filter(f"count > {max_turns:d}").select(key)
    )
    if oversized_keys.isEmpty():
        return [rows]
    turn_counts = tally(
        filter_by_keys(rows, key, oversized_keys, "left_semi"), ["conv_id", "turn"]
    )
    numbered = with_running_count(turn_counts, ["conv_id"], "turn").selectExpr(
        "*", "explode(sequence(below, below + frequency - 1)) AS number"
    )
    split_df = numbered.selectExpr(
        "conv_id", f"number div {max_turns:d} AS part", "turn"
    )
    return [filter_by_keys(rows, key, oversized_keys, "left_anti"), split_df]


def _format_parts(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    collected = turns.groupBy("conv_id", "part").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    merged = collected.select(
        "conv_id", "part", _merge_turns_by_role(col("turns")).alias("blocks")
    )
    segments = flatten(
        transform("blocks", lambda block: _block_to_segments(block, trained_roles))
    )
    return merged.select("conv_id", "part", segments.alias("pieces")).select(
        "conv_id",
        "part",
        array_join("pieces.text", "").alias("formatted"),
        let(col("pieces"), _build_loss_mask).alias("loss_mask"),
    )


def _parse_formatted_parts(parts: DataFrame) -> DataFrame:
    """Recover each part's role and text lines and its trained text from the formatted output."""

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    formatted = col("formatted")
    trained_text = array_join(extract_trained_texts(formatted, col("loss_mask")), "")
    return parts.withColumns(
        {"turns": parse_turns(formatted), "trained": trained_text}
    ).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(transform("turns", serialize_turn), "").alias("lines"),
        "trained",
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _digest_split_conversations(parts: DataFrame) -> DataFrame:
    """Compute the `round_trip` rows for split conversations, hashing their parts incrementally."""

    def digest_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            total_turns = loss_chars = total_chars = 0
            for _, _, n_turns, lines, trained_text, formatted_chars in conv_parts:
                turns_hash.update(lines.encode())
                loss_hash.update(trained_text.encode())
                total_turns += n_turns
                loss_chars += len(trained_text)
                total_chars += formatted_chars
            yield conv_id, total_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return batches.map_partitions(
        sorted_parts,
        digest_partition,
        _digest_whole_conversations(parts).schema.toDDL(),
    )


def _digest_whole_conversations(conversations: DataFrame) -> DataFrame:
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(lines, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def _merge_turns_by_role(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into (`role`, `texts`) blocks."""

    def make_block(role: Column, texts: Column) -> Column:
        return array(struct(role.alias("role"), texts.alias("texts")))

    def merge(left: Column, right: Column) -> Column:
        last = try_element_at(left, lit(-1))
        first = right[0]
        boundary_block = make_block(
            first["role"], concat(last["texts"], first["texts"])
        )
        merged = concat(
            F.slice(left, 1, size(left) - 1),
            boundary_block,
            F.slice(right, 2, size(right)),
        )
        return when(last["role"] == first["role"], merged).otherwise(
            concat(left, right)
        )

    def merge_all(block_arrays: Column) -> Column:
        initial = array().cast("array<struct<role string, texts array<string>>>")
        return aggregate(block_arrays, initial, merge)

    single_turn_blocks = transform(
        turns, lambda turn: make_block(turn["role"], array(turn["text"]))
    )
    return merge_all(transform(let(single_turn_blocks, _chunk_array), merge_all))


def _block_to_segments(block: Column, trained_roles: Sequence[str]) -> Column:
    """Convert a block to consecutive `text` segments, each with a `trained` flag."""

    def make_segment(text: Column, is_trained: Column = lit(False)) -> Column:
        return struct(text.alias("text"), is_trained.alias("trained"))

    def format_turn(text: Column, index: Column) -> Column:
        role = replace(escape(block["role"]), lit("\n"), lit(_LINE_FEED_TOKEN))
        prefix = when(index == 0, concat(lit(START), role, lit("\n"))).otherwise(
            SEPARATOR
        )
        return array(
            make_segment(prefix),
            make_segment(escape(text), block["role"].isin(*trained_roles)),
        )

    return array_append(
        flatten(transform(block["texts"], format_turn)), make_segment(lit(END))
    )


def _build_loss_mask(pieces: Column) -> Column:
    def to_span(segment: Column, start: Column) -> Column:
        length = octet_length(segment["text"])
        fields = start.cast("int").alias("start"), length.alias("length")
        return when(segment["trained"], struct(*fields))

    starts = let(
        transform(pieces["text"], lambda text: octet_length(text)),
        _exclusive_prefix_sums,
    )
    return array_compact(zip_with(pieces, starts, to_span))


def _exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of all preceding elements for each element of an array."""

    def scan(values: Column, initial: Column) -> Column:
        def append_total(totals: Column, value: Column) -> Column:
            return array_append(totals, element_at(totals, -1) + value)

        return F.slice(aggregate(values, array(initial), append_total), 1, size(values))

    def scan_chunks(chunks: Column) -> Column:
        chunk_offsets = scan(transform(chunks, array_total), lit(0).cast("long"))
        return flatten(zip_with(chunks, chunk_offsets, scan))

    return let(_chunk_array(numbers), scan_chunks)


def _chunk_array(values: Column) -> Column:
    """Split an array into small chunks, since `aggregate` copies its accumulator at every step."""
    starts = sequence(lit(1), size(values), lit(_CHUNK_SIZE))
    return transform(starts, lambda start: F.slice(values, start, _CHUNK_SIZE))


def _quote_regex(marker: str) -> str:
    return rf"\Q{marker}\E"
