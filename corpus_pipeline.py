"""Pipeline from raw documents to training token ids: filter, deduplicate, decontaminate and encode.

Cheap filters run first to reduce the input to later stages. Each stage's output is written to
Parquet and read back by the next stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from pulsemill.llm import (
    bpe,
    decontamination,
    inputs,
    quality_classifier,
    quality_rules,
    simhash,
)
from pulsemill.sources.store import TableStore


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or symbol-heavy."""
    return quality_rules.filter_by_quality_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-scoring documents using a classifier trained on the raw source documents."""
    model = inputs.train_quality_model(spark, sf_dir)
    return quality_classifier.filter_by_quality_score(
        docs, model, inputs.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the source's benchmark table."""
    return decontamination.drop_contaminated(
        docs, inputs.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original."""
    decoded_df = bpe.round_trip(
        docs, inputs.resolve_tokenizer_path(inputs.RANKS_FILENAME)
    )
    original_bytes = coalesce("text", lit("")).cast("binary")
    return decoded_df.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "round_trips": col("decoded") == original_bytes,
        }
    ).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the source documents, writing each stage's output under `target`."""
    store = TableStore(spark, target)
    docs = inputs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.publish(name, stage(spark, docs, sf_dir))
    return docs
