"""Helpers for processing Arrow batches of text in bounded memory and splitting them into words."""

from collections.abc import Callable, Iterable, Iterator
from sys import getsizeof
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 << 20
_MAX_CACHE_BYTES = 40 << 20
_CACHE_ENTRY_BYTES = 180

# Characters with the Unicode White_Space property.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_MAX_BATCH_BYTES))


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func` to a column as an Arrow UDF. Each task gets its own copy of `func`."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        # Release memory because the Python worker is reused by other tasks.
        pa.default_memory_pool().release_unused()

    return process_batches(column)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator function, for stateful file processing."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        buffer, buffer_bytes = [], 0
        for row in func(input_rows):
            buffer.append(row)
            buffer_bytes += sum(map(getsizeof, row))
            if buffer_bytes >= _MAX_BATCH_BYTES:
                yield to_record_batch(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return df.mapInArrow(process_batches, schema)


def to_python_list(array: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return array.to_numpy(zero_copy_only=False).tolist()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer, along with their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: each element's start, followed by the total length."""
    return np.concatenate(([0], np.cumsum(np.asarray(lengths), dtype=np.int64)))


def split_on_whitespace(texts: pa.Array) -> pa.Array:
    """Split each text on ASCII whitespace into a list of non-empty words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values)


class WordSequences(NamedTuple):
    """Texts as dictionary-encoded word sequences; each word includes its leading whitespace."""

    distinct: list[str]
    sequence: np.ndarray
    text_offsets: np.ndarray


def _whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for char_bytes in map(str.encode, _WHITESPACE):
        is_suffix[
            char_bytes[-2] if len(char_bytes) > 1 else slice(None), char_bytes[-1]
        ] = True
    return is_suffix


def split_with_leading_whitespace(texts: pa.Array) -> WordSequences:
    """Split texts before each space or line feed that follows a non-whitespace character.

    Byte-level BPE pre-tokens never cross these boundaries, so each distinct word can be encoded
    once, independently of its context.
    """
    data, offsets = to_byte_buffer(texts)
    candidates = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = ~_whitespace_suffix_table()[
        data[candidates - 2], data[candidates - 1]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = from_byte_buffer(data, boundaries).dictionary_encode()
    distinct = to_python_list(words.dictionary.cast(pa.large_string()))
    return WordSequences(
        distinct, words.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


class WordCache:
    """Memoizes a batch function per word, clearing the cache when it exceeds its size limit."""

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]]) -> None:
        self._compute = compute
        self._known: dict[str, Any] = {}
        self._bytes = 0

    def __call__(self, words: list[str]) -> list[Any]:
        if self._bytes > _MAX_CACHE_BYTES:
            self._known, self._bytes = {}, 0
        cache = self._known
        misses = list({word: None for word in words if word not in cache})
        cache.update(zip(misses, self._compute(misses), strict=True))
        self._bytes += sum(map(len, misses)) + _CACHE_ENTRY_BYTES * len(misses)
        return [cache[word] for word in words]
