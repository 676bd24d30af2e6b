"""Byte-level BPE encoding and decoding using a rank file.

Pre-tokens are encoded in two tiers. Those already in the vocabulary are looked up with a minimal
perfect hash. The rest are merged from their bytes using a linked list and a heap of candidate
merges, which takes O(n log n) time for a pre-token of n bytes. No shuffle is required.
"""

import base64
from array import array
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulsemill.llm import batches
from pulsemill.llm.columns import sanitize_text
from pulsemill.llm.perfect_hash import PerfectHash
from pulsemill.llm.tables import with_struct_fields

# Pre-tokenization pattern: contractions and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def encode(docs: DataFrame, ranks_path: str, text_column: str = "text") -> DataFrame:
    """Add a `token_ids` column, empty for null or empty text. No special tokens are used."""
    encoder = _Encoder(Vocabulary(read_ranks(ranks_path)))
    ids = batches.apply_arrow_udf(encoder, sanitize_text(text_column), "array<int>")
    return docs.withColumn("token_ids", ids)


def decode(
    docs: DataFrame, ranks_path: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column, which is binary because a slice of ids may not be valid UTF-8.

    A null list decodes to empty bytes. Null and out-of-vocabulary ids decode to U+FFFD.
    """
    decoder = _Decoder(read_ranks(ranks_path))
    return docs.withColumn(
        "decoded", batches.apply_arrow_udf(decoder, col(ids_column), "binary")
    )


def round_trip(
    docs: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF, so each task needs one Python worker instead of two."""
    ranks = read_ranks(ranks_path)
    encoder = _Encoder(Vocabulary(ranks))
    decoder = _Decoder(ranks)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["token_ids", "decoded"])

    schema = "token_ids array<int>, decoded binary"
    return with_struct_fields(
        docs,
        batches.apply_arrow_udf(encode_and_decode, sanitize_text(text_column), schema),
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line has a Base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no rank"
        )
    return ranks


class Vocabulary:
    """A BPE vocabulary with a perfect hash for whole tokens and a merge table for id pairs."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._whole = PerfectHash(list(ranks))
        self._ids = list(ranks.values())
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._merges: list[dict[int, int]] = [{} for _ in range(max(self._ids) + 1)]
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._merges[ranks[token[:split]]][ranks[token[split:]]] = rank

    def ids_of(self, pre_token: bytes) -> list[int]:
        """Return the token ids for a single pre-token."""
        position = self._whole.find(pre_token)
        return self._merge(pre_token) if position is None else [self._ids[position]]

    def _merge(self, pre_token: bytes) -> list[int]:
        """Merge adjacent pairs in ascending rank order, breaking ties by leftmost position."""
        merges = self._merges
        ids: list[int | None] = [self._byte_ids[byte] for byte in pre_token]
        heap = [
            (merges[left][right], node)
            for node, (left, right) in enumerate(pairwise(ids))
            if right in merges[left]
        ]
        heapify(heap)
        next_links = list(range(1, len(ids) + 1))
        prev_links = list(range(-1, len(ids)))
        # None is the end-of-list sentinel and also marks nodes removed by a merge.
        ids.append(None)
        while heap:
            merged_id, node = heappop(heap)
            right_node = next_links[node]
            if ids[node] is None or merges[ids[node]].get(ids[right_node]) != merged_id:
                continue
            prev_node = prev_links[node]
            next_node = next_links[right_node]
            ids[node], ids[right_node] = merged_id, None
            next_links[node], prev_links[next_node] = next_node, node
            if (rank := merges[merged_id].get(ids[next_node])) is not None:
                heappush(heap, (rank, node))
            if (
                prev_node >= 0
                and (rank := merges[ids[prev_node]].get(merged_id)) is not None
            ):
                heappush(heap, (rank, prev_node))
        return [token for token in ids if token is not None]


class _Encoder:
    """Encodes a task's batches of text, caching each pre-token's ids as packed bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        def encode_pre_tokens(pre_tokens: list[str]) -> list[bytes]:
            return [
                array("i", vocabulary.ids_of(token.encode())).tobytes()
                for token in pre_tokens
            ]

        self._pattern = regex.compile(SPLIT_PATTERN)
        self._packed_ids = batches.WordCache(encode_pre_tokens)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = batches.split_with_leading_whitespace(texts)
        pre_tokens = list(map(self._pattern.findall, words.distinct))
        packed_ids = pa.array(
            self._packed_ids(list(chain.from_iterable(pre_tokens))), pa.binary()
        )
        encoded_words = _concat_by_offsets(
            packed_ids, batches.lengths_to_offsets(list(map(len, pre_tokens)))
        )
        data, word_offsets = batches.to_byte_buffer(encoded_words.take(words.sequence))
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays(
            word_offsets[words.text_offsets] // ids.itemsize, ids
        )


class _Decoder:
    """Decodes batches of token id lists to bytes."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        by_id = {rank: token for token, rank in ranks.items()}
        self._unknown = max(by_id) + 1
        self._tokens = pa.array(
            [by_id.get(rank, _REPLACEMENT_BYTES) for rank in range(self._unknown + 1)]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        lengths = pc.list_value_length(id_lists).fill_null(0)
        return _concat_by_offsets(tokens, batches.lengths_to_offsets(lengths)).cast(
            pa.binary()
        )


def _concat_by_offsets(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the values between each pair of consecutive offsets, without copying the data."""
    data, value_offsets = batches.to_byte_buffer(values)
    return batches.from_byte_buffer(data, value_offsets[offsets])
