"""Shared inputs for the corpus jobs: source tables, tokenizer files and the quality model."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from pulsemill.llm import quality_classifier
from pulsemill.llm.tables import filter_by_keys
from pulsemill.sources.logs import table_path

RANKS_FILENAME = "byte_bpe_50k.tiktoken"
TOKENIZER_FILENAME = "byte_bpe_50k.json"

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(table_path(source, name))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the deterministic 25% of documents held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_quality_model(
    spark: SparkSession, source: str
) -> quality_classifier.QualityModel:
    """Train on the documents that are not held out, using those with `quality` 1 as positives.

    The unlabelled set consists of all training documents, regardless of their label.
    """
    train_df = read_table(spark, source, "documents").filter(~is_held_out())
    positive_labels_df = read_table(spark, source, "labels").filter(
        ~is_held_out() & (col("quality") == 1)
    )
    positive_df = filter_by_keys(
        train_df, col("doc_id"), positive_labels_df.select("doc_id"), "left_semi"
    )
    return quality_classifier.train(positive_df, train_df)
