"""Tests for the prefix-filtered decontamination join against a brute-force n-gram search."""

import hashlib
import re

import pytest
from pyspark.sql.functions import lit

from pulsemill.llm import jobs
from pulsemill.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_strings,
    generate_prose,
    read_table_rows,
)
from tests.plan_checks import get_physical_plan


def split_words(text):
    lowercased = (text or "").encode().lower().decode()
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def word_ngrams(words, length):
    return [words[start : start + length] for start in range(len(words) - length + 1)]


def build_ngram_index(items):
    ngram_index = {}
    for item_id, text in items:
        for ngram in filter(
            None, word_ngrams(split_words(text), min(10, len(split_words(text))))
        ):
            ngram_index.setdefault(ngram, set()).add(item_id)
    return ngram_index


def reference_search(text, ngram_index, containment=1.0):
    def meets_containment(doc_ngram, item_ngram):
        shingle_size = min(3, len(item_ngram))
        is_equal = [
            a == b
            for a, b in zip(
                word_ngrams(doc_ngram, shingle_size),
                word_ngrams(item_ngram, shingle_size),
            )
        ]
        return len(doc_ngram) == len(item_ngram) and sum(is_equal) >= containment * len(
            is_equal
        )

    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for length in set(map(len, ngram_index)):
        for start, doc_ngram in enumerate(word_ngrams(words, length)):
            matches = {doc_ngram} & ngram_index.keys()
            if containment < 1:
                matches = [
                    item_ngram
                    for item_ngram in ngram_index
                    if meets_containment(doc_ngram, item_ngram)
                ]
            for item_ngram in matches:
                hit_positions.update(range(start, start + length))
                item_ids |= ngram_index[item_ngram] - {None}
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(map(str, item_ids)),
    }


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_bytes=15_000)])
def test_edge_case_items_and_texts_match_reference(spark, matching):
    tokens = ["a ", "B, ", "b\n", "é ", "É-", "c_"]
    items = [
        *enumerate(random_strings(30, tokens, 16)),
        *[
            (40, None),
            (41, "..."),
            (None, "two words"),
            (7, "ONE"),
            (7, "ONE"),
            (42, "ab " * 12),
        ],
    ]
    texts = (
        EDGE_CASE_TEXTS
        + random_strings(200, tokens, 60)
        + [f"x {text} y" for _, text in items]
    )
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), matching
    )
    rows = index_by_key(result, "doc_id")
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        assert (
            reference_search(text, build_ngram_index(items)).items()
            <= rows[doc_id].items()
        )


def test_partial_containment_finds_edited_passages(spark):
    items = list(enumerate(random_strings(12, ["a ", "b ", "c "], 14)))
    texts = random_strings(150, ["a ", "b ", "c "], 40)
    config = MatchConfig(containment=0.6)
    result = find_contamination(
        documents(spark, texts), benchmark(spark, items), config
    )
    for doc_id, row in index_by_key(result, "doc_id").items():
        assert (
            reference_search(texts[doc_id], build_ngram_index(items), 0.6).items()
            <= row.items()
        )


def test_job_matches_reference_and_uses_broadcast_join(spark, sample):
    ngram_index = build_ngram_index(
        tuple(row.values()) for row in read_table_rows(sample, "benchmark")
    )
    result = jobs.benchmark_overlap(spark, sample)
    rows = index_by_key(result, "doc_id")
    for doc in read_table_rows(sample, "documents"):
        n_words, n_hit, ids = reference_search(doc["text"], ngram_index).values()
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        expected = [doc["doc_id"], n_words, n_hit, len(ids), digest, n_hit > 0]
        assert list(rows[doc["doc_id"]].values()) == expected
    assert any(row["contaminated"] for row in rows.values())
    assert re.search(r"\*\(\d+\) BroadcastHashJoin", get_physical_plan(result))
    assert re.search(r"\*\(\d+\) Generate", get_physical_plan(result))


def test_drops_by_text_when_ids_are_null_or_duplicated(spark, either_join):
    leaked_text = generate_prose(1, 12)
    texts = [
        leaked_text,
        "clean",
        leaked_text.upper(),
        "clean",
        "clean",
        None,
        leaked_text.rsplit(None, 3)[0],
    ]
    docs = documents(spark, texts, ids=[None, None, 1, 1, 1, 2, 3])
    docs = docs.withColumns({name: lit("x") for name in ("key", "words", "item_id")})
    clean_df = drop_contaminated(docs, benchmark(spark, [(0, leaked_text)]))
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in clean_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(block_bytes=700)])
def test_preserves_duplicate_rows(spark, matching):
    leaked_text = generate_prose(1, 12)
    docs = documents(
        spark, [leaked_text] * 3 + [None] * 2 + ["a b"], ids=[1, 1, 1, None, None, 2]
    )
    result = find_contamination(
        docs, benchmark(spark, [(0, leaked_text), (1, "b")]), matching
    )
    rows = result.orderBy("doc_id").select("doc_id", "n_hit").collect()
    assert list(map(tuple, rows)) == [(None, 0)] * 2 + [(1, 12)] * 3 + [(2, 1)]


def test_large_benchmark_blocks_are_not_broadcast_together(spark):
    benchmark_df = benchmark(spark, [(0, generate_prose(1, 12))])
    result = find_contamination(
        documents(spark, [generate_prose(1, 12)]),
        benchmark_df,
        MatchConfig(block_bytes=600),
    )
    assert "Broadcast" not in get_physical_plan(result)
    assert result.first().n_hit == 12


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, ["a b"]), benchmark(spark, [])
    ).collect()
    assert tuple(row) == (0, 2, 0, [], [])
