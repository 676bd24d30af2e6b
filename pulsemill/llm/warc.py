"""Distributed WARC 1.1 archive writer and reader, with indexed byte-range reads.

Each record is a separate gzip member. Payloads shared by several pages are stored once, and the
duplicates are written as revisit records. Manifest tables are published only after the files they
list are complete, so output from failed or retried tasks is never read.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    from_json,
    inline,
    isnull,
    regexp_replace,
    sha2,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StructType

from pulsemill.llm import batches, capture_index
from pulsemill.llm.columns import sanitize_text
from pulsemill.llm.shared_files import GzipMemberWriter, open_file, read_member
from pulsemill.operators.combine import look_up, salted_join
from pulsemill.runtime import materialize
from pulsemill.sources.store import TableStore

# For payloads smaller than this, a revisit record saves no space.
MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 256 << 20

CAPTURE_SCHEMA = (
    "page_id long, url string, record_id string, file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, payload binary, "
    "payload_bytes long, payload_digest string, refers_to long, refers_to_record string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_FILE_RECORDS = 200_000
_COALESCED_READ_BYTES = 1 << 20
_HEADER_TERMINATOR = b"\r\n\r\n"


class WarcArchive:
    """A directory of WARC files and their capture index. Defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self._store = TableStore(spark, root)
        self.root = self._store.root

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = MAX_FILE_BYTES,
        block_lines: int = capture_index.BLOCK_LINES,
    ) -> None:
        """Overwrite the archive with one record per row of `pages` (`page_id`, `url`, `html`).

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id`
        (nulls last) gets the response record, as does each exact duplicate of that row. Null HTML
        is written as an empty payload, and a null or empty URL as 'about:blank'. Spaces and control
        characters in a URL are replaced with '%20'.
        """
        warc_dir = self._store.path("warc")
        capture_time = (
            captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
        )
        warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            while (row := next(rows, None)) is not None:
                writer, captures = GzipMemberWriter(warc_dir), []
                while row is not None:
                    record_id, record = _build_record(warc_date, *row)
                    captures.append((*row[:2], record_id, *writer.add(record)))
                    has_capacity = (
                        writer.size < file_bytes and len(captures) < _MAX_FILE_RECORDS
                    )
                    row = next(rows, None) if has_capacity else None
                file_name = writer.finish(".warc.gz")
                yield from (
                    (*capture[:3], file_name, *capture[3:]) for capture in captures
                )

        record_inputs = _with_revisit_targets(pages, min_revisit_bytes)
        new_captures = batches.map_partitions(
            record_inputs, write_partition, CAPTURE_SCHEMA
        )
        captures = self._store.publish("captures", new_captures)
        shards = capture_index.write_shards(
            captures, self._store.path("index"), block_lines
        )
        self._store.publish("shards", shards)

    def captures(self) -> DataFrame:
        """Return the file, offset and length of every record, as `CAPTURE_SCHEMA`."""
        return self._store.latest("captures", StructType.fromDDL(CAPTURE_SCHEMA))

    def look_up(self, urls: DataFrame, prefix: bool = False) -> DataFrame:
        """Return the captures that match the `url` column, exactly or by prefix."""
        shards = self._store.latest(
            "shards", StructType.fromDDL(capture_index.SHARD_SCHEMA)
        )
        target_uris = urls.select(_target_uri())
        matches = capture_index.search(
            shards, self._store.path("index"), target_uris, prefix
        )
        return matches.select(inline(array(from_json("entry", CAPTURE_SCHEMA))))

    def read(self, captures: DataFrame, payloads: bool = True) -> DataFrame:
        """Read the records for `captures` as `RECORD_SCHEMA`. A corrupt record raises an error.

        Payloads are always verified against their digest, but returned only if `payloads` is true.
        Revisit records have the size and digest of the full payload; use `resolve_revisits` to
        load the payload itself.
        """
        warc_dir = self._store.path("warc")

        def read_partition(locations: Iterator[tuple]) -> Iterator[tuple]:
            for file_name, file_locations in groupby(locations, itemgetter(0)):
                with open_file(f"{warc_dir}/{file_name}") as file:
                    for _, offset, length in file_locations:
                        yield _parse_record(read_member(file, offset, length), payloads)

        # Set the partition count explicitly; otherwise Spark sizes tasks by these narrow rows.
        num_partitions = int(
            captures.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        offset_bucket = floor(col("offset") / _COALESCED_READ_BYTES)
        locations = captures.select("file", "offset", "length").repartition(
            num_partitions, "file", offset_bucket
        )
        sorted_locations = locations.sortWithinPartitions("file", "offset")
        return batches.map_partitions(sorted_locations, read_partition, RECORD_SCHEMA)

    def resolve_revisits(self, records: DataFrame) -> DataFrame:
        """Fill in each revisit record from `read` with the payload of the response it refers to."""
        records = materialize(records)
        revisits = records.filter("record_type = 'revisit'")
        referenced_ids = revisits.select(
            col("refers_to_record").alias("record_id")
        ).distinct()
        locations = (
            self.captures()
            .join(referenced_ids, "record_id")
            .dropDuplicates(["record_id"])
        )
        originals = self.read(locations).selectExpr(
            "record_id AS refers_to_record", "payload"
        )
        resolved = salted_join(
            revisits.drop("payload"),
            originals,
            ["refers_to_record"],
            "record_id",
            "left",
        )
        return records.filter("record_type = 'response'").unionByName(resolved)


def _target_uri() -> Column:
    url = regexp_replace(trim(sanitize_text("url")), r"[\x00-\x20\x7F]", "%20")
    return when(url == "", "about:blank").otherwise(url).alias("url")


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's `_build_record` arguments. The lookup holds only duplicated digests."""
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        _target_uri(),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    page_key = struct(isnull("page_id").alias("unnumbered"), "page_id", "url")
    duplicate_digests = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_key).alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = look_up(
        hashed_pages, duplicate_digests.drop("copies"), ["digest"], "page_id"
    )
    original = when(col("original") != page_key, col("original"))
    return joined.select(
        *hashed_pages.columns,
        original["page_id"].alias("first_id"),
        original["url"].alias("first_url"),
    )


def _build_record(
    warc_date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original_id: int | None,
    original_url: str | None,
) -> tuple[str, bytes]:
    """Return the ID and bytes of a response record, or of a revisit if `original_url` is set."""

    def build_record_id(target_id: int | None, target_url: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{target_url} {target_id} {warc_date} {digest}').urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original_url else payload
    )
    fields = {
        "WARC-Type": "revisit" if original_url else "response",
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    if original_url:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original_id, original_url),
            "WARC-Refers-To-Target-URI": original_url,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return (
        fields["WARC-Record-ID"],
        _build_header("WARC/1.1", fields) + block + _HEADER_TERMINATOR,
    )


def _build_header(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields and its body, up to Content-Length."""
    header, _, body = message.partition(_HEADER_TERMINATOR)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, body[: int(fields["Content-Length"])]


def _parse_record(record: bytes, include_payload: bool) -> tuple:
    """Parse a WARC record into a `RECORD_SCHEMA` row."""
    fields, block = _parse_message(record)
    http_headers, payload = _parse_message(block)
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not have its digest"
        )
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return (
        page_id and int(page_id),
        fields["WARC-Target-URI"],
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        payload if is_response and include_payload else None,
        len(payload) if is_response else int(http_headers["Content-Length"]),
        digest,
        refers_to and int(refers_to),
        fields.get("WARC-Refers-To"),
    )
