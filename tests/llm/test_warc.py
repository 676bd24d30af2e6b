"""Tests for the WARC round trip, file format and capture index, using synthetic pages."""

import gzip
import hashlib
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from pulsemill.defaults import NOW
from pulsemill.llm import jobs
from pulsemill.llm.capture_index import url_key
from pulsemill.llm.warc import WarcArchive
from tests.comparing import index_by_key, to_records
from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows

SHARED, SMALL = "é" * 50, "x" * 99
PAGES = [
    (5, "http://a.example/5", SHARED),
    (3, "http://a.example/3", SHARED),
    (3, "http://a.example/3", SHARED),
    (None, "http://a.example/0", SHARED),
    (6, None, SMALL),
    (7, "http://b.example/a b\r\nWARC-Type: x", SMALL),
    (8, "http://blog.b.example/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    *(
        (100 + n, "https://hot.example/", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *((200 + n, f"http://site{n % 7}.example/{n}", f"page {n}") for n in range(80)),
]


def write_test_archive(spark, rows, root=None):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages = pages.withColumns(
        {name: lit("x") for name in ("payload", "digest", "original")}
    )
    archive = WarcArchive(spark, root)
    archive.write(pages, NOW, file_bytes=2_000, block_lines=4)
    return archive


def make_url_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_test_archive(spark, PAGES, str(tmp_path_factory.mktemp("archive")))


def test_all_payloads_round_trip_through_index(spark, either_join):
    archive = write_test_archive(spark, PAGES)
    captures = archive.look_up(make_url_df(spark, (url for _, url, _ in PAGES)))
    rows = to_records(archive.resolve_revisits(archive.read(captures)))
    expected = Counter((page_id, (html or "").encode()) for page_id, _, html in PAGES)
    assert Counter((row["page_id"], row["payload"]) for row in rows) == expected
    for row in rows:
        assert row["payload_bytes"] == len(row["payload"])
        assert row["payload_digest"] == hashlib.sha256(row["payload"]).hexdigest()
        expected_type_and_ref = (
            ("revisit", 3) if row["page_id"] in (5, None) else ("response", None)
        )
        assert (row["record_type"], row["refers_to"]) == expected_type_and_ref


def test_files_follow_warc_format(archive):
    type_counts = Counter()
    for path in Path(archive.root, "warc").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            type_counts[re.match(rb"WARC/1.1\r\nWARC-Type: (\w+)\r\n", header)[1]] += 1
            remaining = remaining[length + 4 :]
    assert type_counts == {b"response": len(PAGES) - 2, b"revisit": 2}


def test_lookup_by_url_and_prefix(spark, archive):
    def find_page_ids(urls, prefix=False):
        return sorted(
            r.page_id
            for r in archive.look_up(make_url_df(spark, urls), prefix).collect()
        )

    assert find_page_ids(["HTTPS://www.a.example:443/5/#top", "a.example/5"]) == [5]
    assert find_page_ids(["a.aaa", "c.example", "z.zzz"]) == []
    assert find_page_ids(["hot.example"]) == list(
        range(100, 100 + len(EDGE_CASE_TEXTS))
    )
    assert find_page_ids(["site3.example", "site3.example/1"], prefix=True) == list(
        range(203, 280, 7)
    )


def test_lookup_reads_only_matching_block_and_detects_corruption(spark, target):
    archive = write_test_archive(spark, PAGES[-80:], target)
    for shard in Path(target, "index").iterdir():
        shard.write_bytes(b"spoilt" + shard.read_bytes()[6:])
    assert (
        archive.look_up(make_url_df(spark, ["site6.example/76"])).first().page_id == 276
    )
    with pytest.raises(PythonException):
        archive.look_up(make_url_df(spark, ["site0.example/0"])).collect()


def test_url_key_reverses_host(spark):
    expected_keys = {
        "https://www.Example.org/a/?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "http://user@m.example.org:8080": "org,example,m:8080)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    assert (
        dict(
            make_url_df(spark, expected_keys)
            .select("url", url_key(col("url")))
            .collect()
        )
        == expected_keys
    )


def test_write_handles_empty_input_and_is_idempotent(spark, target):
    for rows in ([], PAGES[:2], PAGES[:2]):
        archive = write_test_archive(spark, rows, f"file://{target}")
        captures = archive.look_up(make_url_df(spark, ["a.example"]), prefix=True)
        assert archive.read(captures).count() == len(rows)


def test_round_trip_job_preserves_payload_digests(spark, sample):
    rows = index_by_key(jobs.warc_round_trip(spark, sample), "page_id")
    pages = read_table_rows(sample, "pages")
    digests = {
        page["page_id"]: hashlib.sha256(page["html"].encode()).hexdigest()
        for page in pages
    }
    assert {page_id: row["payload_digest"] for page_id, row in rows.items()} == digests
