"""A two-level index from URLs to the archive records that captured them.

The lower level stores all captures as text lines in compressed blocks, sorted by a reversed-host
URL key. The upper level is a sparse block index with the first and last key of each block. A lookup
binary-searches the block index and then range-reads the matching blocks.

Captures are range-partitioned into shards: each is one file of blocks, with its block index as a
footer. Only the shard list, one row per task that wrote a shard, is collected to the driver.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    trim,
)

from pulsemill.llm import batches
from pulsemill.llm.shared_files import GzipMemberWriter, open_file, read_member

BLOCK_LINES = 3_000
SHARD_SCHEMA = (
    "first_key string, last_key string, shard string, offset long, length long"
)

# Skips the optional scheme and user info, then captures host, port, path and query.
_URL = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
_MAX_CODE_POINT = "\U0010ffff"
_FIRST, _LAST = itemgetter(0), itemgetter(1)


def url_key(url: Column) -> Column:
    """'https://www.Example.org/a/?y=1&x=2#top' as 'org,example)/a?x=2&y=1'; null is empty.

    So a site's pages and subdomains sort together, and spellings of one address agree.
    """
    normalized = regexp_replace(
        lower(trim(coalesce(url, lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized, _URL, group) for group in range(1, 5)
    )
    host_labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    return concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        regexp_replace(sorted_query, "^(?=.)", "?"),
    )


def write_shards(
    captures: DataFrame, index_dir: str, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Write index shards for a materialized table with a `url` column.

    Returns `SHARD_SCHEMA` rows, which the caller must write to storage. Rows are range-partitioned
    by both key and entry to avoid skew, so the captures of a single URL can span many tasks.
    """

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        writer, block_index = None, []
        while block := list(islice(rows, block_lines)):
            writer = writer or GzipMemberWriter(index_dir)
            byte_range = writer.add(
                "".join(f"{key} {entry}\n" for key, entry in block).encode()
            )
            block_index.append((block[0][0], block[-1][0], *byte_range))
        if writer:
            byte_range = writer.add(json.dumps(block_index).encode())
            yield block_index[0][0], block_index[-1][1], writer.finish(
                ".cdxj.gz"
            ), *byte_range

    entries_df = captures.select(url_key(col("url")), to_json(struct("*"))).toDF(
        "key", "entry"
    )
    sorted_df = entries_df.repartitionByRange("key", "entry").sortWithinPartitions(
        "key", "entry"
    )
    return batches.map_partitions(sorted_df, write_shard, SHARD_SCHEMA)


def search(
    shards: DataFrame, index_dir: str, urls: DataFrame, prefix: bool = False
) -> DataFrame:
    """Return the JSON `entry` of each capture whose key matches the key of a `url` in `urls`.

    Keys are matched exactly, or by prefix if `prefix` is set. Each matching capture is returned
    once, and each required block is read once.
    """
    sorted_shards = sorted(map(tuple, shards.collect()))

    def find_shards(ranges: pa.Array) -> pa.Array:
        bounds = zip(
            *(batches.to_python_list(ranges.field(name)) for name in ("low", "high"))
        )
        shard_ids = [
            list(_find_overlapping_range(sorted_shards, low, high))
            for low, high in bounds
        ]
        return pa.array(shard_ids, pa.list_(pa.int32()))

    def find_blocks(ranges: Iterator[tuple]) -> Iterator[tuple]:
        for shard_id, shard_ranges in groupby(ranges, _FIRST):
            _, _, shard, *byte_range = sorted_shards[shard_id]
            with open_file(f"{index_dir}/{shard}") as file:
                block_index = json.loads(read_member(file, *byte_range))
            for _, low, high in shard_ranges:
                for block_id in _find_overlapping_range(block_index, low, high):
                    yield shard, *block_index[block_id][2:], low, high

    def read_entries(ranges: Iterator[tuple]) -> Iterator[tuple]:
        for (shard, *byte_range), block_ranges in groupby(ranges, itemgetter(0, 1, 2)):
            with open_file(f"{index_dir}/{shard}") as file:
                text = read_member(file, *byte_range).decode()
            lines, end = [line.split(" ", 1) for line in text.split("\n")[:-1]], 0
            for *_, low, high in block_ranges:
                start = bisect_left(lines, low, end, key=_FIRST)
                end = bisect_right(lines, high, start, key=_FIRST)
                yield from ((entry,) for _, entry in lines[start:end])

    keys_df = urls.select(url_key(col("url")).alias("low")).distinct()
    ranges_df = keys_df.withColumn(
        "high", concat("low", lit(_MAX_CODE_POINT if prefix else ""))
    )
    shard_ids = batches.apply_arrow_udf(
        find_shards, struct("low", "high"), "array<int>"
    )
    by_shard_df = ranges_df.select(explode(shard_ids).alias("number"), "low", "high")
    by_shard_df = by_shard_df.hint("rebalance", "number").sortWithinPartitions("number")
    schema = "shard string, offset long, length long, low string, high string"
    by_block_df = batches.map_partitions(by_shard_df, find_blocks, schema).repartition(
        "shard", "offset"
    )
    sorted_df = by_block_df.sortWithinPartitions("shard", "offset", "low")
    return batches.map_partitions(sorted_df, read_entries, "entry string")


def _find_overlapping_range(
    key_ranges: Sequence[Sequence], low: str, high: str
) -> range:
    """Return the indices of the sorted (first key, last key, ...) entries that overlap [low, high]."""
    return range(
        bisect_left(key_ranges, low, key=_LAST),
        bisect_right(key_ranges, high, key=_FIRST),
    )
