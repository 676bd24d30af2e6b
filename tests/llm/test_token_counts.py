"""Tests for cached token counts, checked against the reference tokenizer libraries."""

import pytest
from pyspark.sql.functions import expr, lit, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulsemill.llm import jobs, token_counts
from pulsemill.llm.inputs import TOKENIZER_FILENAME, resolve_tokenizer_path
from pulsemill.llm.token_counts import count_tokens
from tests.comparing import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_strings, read_table_rows


def load_reference_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILENAME, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    texts = EDGE_CASE_TEXTS + random_strings(
        3_000, [*"  \n\n\t'stla1é!\xa0\x1c\N{EM SPACE}", "<|endoftext|>"]
    )
    rows = index_by_key(
        count_tokens(documents(spark, texts), resolve_tokenizer_path(name)), "doc_id"
    )
    encode = load_reference_encoder(resolve_tokenizer_path(name))
    for doc_id, text in enumerate(text or "" for text in texts):
        assert rows[doc_id]["n_tokens"] == len(encode(text))
        assert rows[doc_id]["n_bytes"] == len(text.encode())


def test_appends_only_distinct_cache_misses(spark, target):
    def run_and_get_cache_size(texts, name=TOKENIZER_FILENAME):
        assert (
            count_tokens(
                documents(spark, texts), resolve_tokenizer_path(name), target
            ).count()
            == 4
        )
        return spark.read.parquet(f"{target}/token_counts").count()

    assert run_and_get_cache_size(["a b", "a b", None, ""]) == 2
    assert run_and_get_cache_size(["a b", "", "new", "new"]) == 3
    assert run_and_get_cache_size(["a b", "", "new", "new"]) == 3
    assert (
        run_and_get_cache_size(["a b", "a b", "a b", "new"], "piece_bpe_32k.model") == 5
    )


def test_uses_cached_count_and_deduplicates_cache_entries(spark, target):
    docs = documents(spark, ["a b"])
    count_tokens(docs, resolve_tokenizer_path(TOKENIZER_FILENAME), f"{target}/true")
    fake_cache = spark.read.parquet(f"{target}/true/token_counts").withColumn(
        "n_tokens", expr("77L")
    )
    fake_cache.union(fake_cache).write.partitionBy("tokenizer").parquet(
        f"{target}/false/token_counts"
    )
    counts_df = count_tokens(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), f"{target}/false"
    )
    assert [row.n_tokens for row in counts_df.collect()] == [77]


def test_handles_null_and_duplicate_ids_column_collisions_and_normalization(spark):
    docs = documents(spark, ["a ", "a b", "a b", " a b c"], ids=[None, 1, 1, 1])
    docs = docs.withColumns({name: lit("x") for name in ("key", "digest", "n_tokens")})
    counts_df = count_tokens(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), normalise=trim
    ).orderBy("n_bytes")
    assert list(map(tuple, counts_df.collect())) == [
        (None, 1, 1),
        (1, 3, 2),
        (1, 3, 2),
        (1, 5, 3),
    ]


def test_counts_texts_that_change_partition_between_passes(
    spark, monkeypatch, either_join
):
    def count_with_changed_partitions(
        texts, cache_misses, counter, original_count=token_counts._count_in_place
    ):
        return original_count(
            texts.withColumn("partition", expr("partition * 2")), cache_misses, counter
        )

    monkeypatch.setattr(token_counts, "_count_in_place", count_with_changed_partitions)
    docs = documents(spark, [" a" * (n // 2) for n in range(30)])
    counts_df = count_tokens(docs, resolve_tokenizer_path(TOKENIZER_FILENAME)).select(
        "doc_id", "n_tokens"
    )
    assert sorted(counts_df.collect()) == [(n, n // 2) for n in range(30)]

    null_id_docs = docs.withColumn("doc_id", lit(None).cast("long"))
    counts_df = count_tokens(null_id_docs, resolve_tokenizer_path(TOKENIZER_FILENAME))
    assert sorted(row.n_tokens for row in counts_df.collect()) == [
        n // 2 for n in range(30)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILENAME)
        ).collect()
        == []
    )


def test_job_flags_long_documents_without_joining_text(spark, sample, monkeypatch):
    monkeypatch.delattr(token_counts, "filter_by_keys")
    rows = index_by_key(jobs.token_counts(spark, sample), "doc_id")
    encode = load_reference_encoder(resolve_tokenizer_path(TOKENIZER_FILENAME))
    for doc in read_table_rows(sample, "documents"):
        row = rows[doc["doc_id"]]
        n_tokens = len(encode(doc["text"]))
        assert (row["n_tokens"], row["over_limit"]) == (n_tokens, n_tokens > 1024)
