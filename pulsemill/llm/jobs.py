"""Corpus jobs that apply an operator to a whole source table and return compact result rows.

When an operator's output is large (token ids, archives, formatted chats), its job reports sizes
and digests instead, which can be used to compare two runs or two implementations.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lower, lpad, sha2, size

from pulsemill.defaults import NOW
from pulsemill.llm import bpe, chat, quality_classifier, quality_rules
from pulsemill.llm.decontamination import find_contamination
from pulsemill.llm.html_extraction import extract_text
from pulsemill.llm.inputs import (
    QUALITY_THRESHOLD,
    RANKS_FILENAME,
    TOKENIZER_FILENAME,
    is_held_out,
    train_quality_model,
    read_table,
    resolve_tokenizer_path,
)
from pulsemill.llm.licences import scan_licences
from pulsemill.llm.simhash import near_duplicate_groups
from pulsemill.llm.token_counts import count_tokens
from pulsemill.llm.warc import WarcArchive


def bpe_round_trip(
    spark: SparkSession, source: str, ranks: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    docs = read_table(spark, source, "documents")
    return bpe.round_trip(docs, ranks or resolve_tokenizer_path(RANKS_FILENAME)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(" ", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, source: str, target: str | None = None, now: datetime = NOW
) -> DataFrame:
    """Archive all pages, then look up each URL in the index and read its records back."""
    pages = read_table(spark, source, "pages")
    archive = WarcArchive(spark, target)
    archive.write(pages, captured_at=now)
    records = archive.read(archive.look_up(pages), payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's length, symbol and repetition metrics, and quality rule results."""
    metric_columns = [metric.__name__ for metric in quality_rules.REPORTED_MEASURES]
    assessed_df = quality_rules.assess_quality(read_table(spark, source, "documents"))
    return assessed_df.select("doc_id", *metric_columns, "base_failed", "kept")


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 10-grams, and matched items."""
    overlap_df = find_contamination(
        *(read_table(spark, source, t) for t in ("documents", "benchmark"))
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def licence_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's licences, their most restrictive terms and matched sentence ids."""
    return scan_licences(read_table(spark, source, "documents")).select(
        "doc_id",
        size("licences").cast("long").alias("n_licences"),
        array_join("licences", ",").alias("licences"),
        "terms",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate connected component."""
    groups = near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score all documents with a model trained without the held-out split."""
    docs = read_table(spark, source, "documents")
    return quality_classifier.score(docs, train_quality_model(spark, source)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def chat_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and trained text."""
    return chat.round_trip(read_table(spark, source, "conversations"))


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str | None = None,
    cache: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the model's context limit."""
    docs = read_table(spark, source, "documents")
    counts_df = count_tokens(
        docs, tokenizer or resolve_tokenizer_path(TOKENIZER_FILENAME), cache
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and other boilerplate."""
    extracted_df = extract_text(read_table(spark, source, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _sha256(value: Column) -> Column:
    return sha2(value, 256)
