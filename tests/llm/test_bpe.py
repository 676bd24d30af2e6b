"""Tests for byte-level BPE, with tiktoken as the reference, and for its perfect hash table."""

import hashlib

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from pulsemill.llm import bpe, jobs
from pulsemill.llm.inputs import RANKS_FILENAME, resolve_tokenizer_path
from pulsemill.llm.perfect_hash import PerfectHash
from tests.comparing import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_strings, read_table_rows
from tests.plan_checks import get_physical_plan


def load_reference_encoding(path):
    ranks = bpe.read_ranks(path)
    return tiktoken.Encoding(
        "plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.sets(st.binary(max_size=4), min_size=1), st.binary(max_size=4))
def test_perfect_hash_finds_only_inserted_keys(keys, probe):
    table = PerfectHash(sorted(keys))
    assert [table.find(key) for key in sorted(keys)] == list(range(len(keys)))
    assert (table.find(probe) is not None) == (probe in keys)


@pytest.mark.parametrize("name", [RANKS_FILENAME, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    path = resolve_tokenizer_path(name)
    texts = EDGE_CASE_TEXTS + random_strings(
        3_000, "  \n\n\t'stlea1é漢!\xa0\x1c\N{EM SPACE}"
    )
    rows = index_by_key(
        bpe.decode(bpe.encode(documents(spark, texts), path), path), "doc_id"
    )
    reference = load_reference_encoding(path)
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["token_ids"] == reference.encode_ordinary(text or "")
        assert rows[doc_id]["decoded"] == (text or "").encode()


def test_job_hashes_token_ids_and_decoded_bytes_in_one_pass(spark, sample):
    result = jobs.bpe_round_trip(spark, sample)
    assert "Exchange" not in get_physical_plan(result)
    assert get_physical_plan(result).count("converted(") == 1
    rows = index_by_key(result, "doc_id")
    reference = load_reference_encoding(resolve_tokenizer_path(RANKS_FILENAME))
    for doc in read_table_rows(sample, "documents"):
        ids = reference.encode_ordinary(doc["text"])
        row = rows[doc["doc_id"]]
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()


def test_unknown_and_null_ids_decode_to_replacement_character(spark):
    input_rows = [(0, None), (1, [64, None, -1, 99_999, 65]), (2, [])]
    df = spark.createDataFrame(input_rows, "n int, token_ids array<int>")
    rows = index_by_key(bpe.decode(df, resolve_tokenizer_path(RANKS_FILENAME)), "n")
    expected_text = "a" + "\N{REPLACEMENT CHARACTER}" * 3 + "b"
    assert [rows[n]["decoded"] for n in range(3)] == [b"", expected_text.encode(), b""]


@pytest.mark.parametrize("texts", [[], [None], ["a"]])
def test_encode_overwrites_existing_column_on_minimal_input(spark, texts):
    docs = documents(spark, texts).withColumn("token_ids", lit("stale"))
    encoded_df = bpe.encode(docs, resolve_tokenizer_path(RANKS_FILENAME))
    assert encoded_df.columns == docs.columns
    assert [row.token_ids for row in encoded_df.collect()] == [
        [64] if t else [] for t in texts
    ]


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_ranks(str(tmp_path / "ranks"))
