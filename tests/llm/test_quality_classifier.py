"""Tests for the positive-unlabelled (PU) quality classifier on held-out texts."""

import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from pulsemill.llm import jobs
from pulsemill.llm import quality_classifier as classifier
from pulsemill.llm.text_features import STYLE_FEATURES, features
from tests.comparing import assert_same_rows, index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, read_table_rows


def make_high_quality_texts(start_seed, count):
    return [
        generate_prose(seed, 40 + seed % 200)
        for seed in range(start_seed, start_seed + count)
    ]


def make_low_quality_texts(start_seed, count):
    """Generate prose corrupted by uppercasing, inserted symbols or repetition."""
    corruptions = (
        str.upper,
        lambda t: t.replace(" ", "$$ "),
        lambda t: " ".join(t.split()[:4] * 20),
    )
    return [
        corruptions[n % 3](text)
        for n, text in enumerate(make_high_quality_texts(start_seed, count))
    ]


def extract_features(texts):
    return features(pa.array(texts, pa.string()))


def test_style_features_match_hand_computed_values():
    empty_row, row = extract_features(["", "go go go go GO!! 42."])
    style = dict(zip(STYLE_FEATURES, (row * 6).round(4)))
    assert not empty_row.any()
    assert (style["plain"], style["shouted"], style["with_digit"]) == (4, 1, 1)
    assert (style["equals_previous"], style["repeated_words"]) == (3, 3)
    assert style["repeated_triples"] == 1


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_recovers_prior_and_classes_without_negative_labels(spark, prior):
    n_positive = round(1_000 * prior)
    unlabelled_texts = make_high_quality_texts(
        1_000, n_positive
    ) + make_low_quality_texts(3_000, 1_000 - n_positive)
    model = classifier.train(
        documents(spark, make_high_quality_texts(0, 400)),
        documents(spark, unlabelled_texts),
    )
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert (
        np.mean(
            model.scores(extract_features(make_high_quality_texts(5_000, 300))) >= 0.7
        )
        > 0.97
    )
    assert (
        np.mean(
            model.scores(extract_features(make_low_quality_texts(6_000, 300))) < 0.7
        )
        > 0.97
    )


def test_prior_reflects_deduplicated_corpus_not_biased_sample(spark):
    corpus_df = documents(
        spark,
        make_high_quality_texts(1_000, 800)
        + make_low_quality_texts(3_000, 200)
        + make_low_quality_texts(3_000, 1) * 1_000,
    )
    biased_features = extract_features(
        make_high_quality_texts(1_000, 150) + make_low_quality_texts(3_000, 150)
    )
    prior = classifier.estimate_prior(
        corpus_df, extract_features(make_high_quality_texts(0, 400)), biased_features
    )
    assert prior == pytest.approx(0.8, abs=0.02)


def test_prior_is_one_with_single_positive_example(spark):
    model = classifier.train(
        documents(spark, make_high_quality_texts(0, 1)),
        documents(spark, make_high_quality_texts(0, 30)),
    )
    assert model.prior == 1 and np.isfinite(model.weights).all()


def test_clean_corpus_scores_above_threshold(spark):
    model = classifier.train(
        documents(spark, make_high_quality_texts(0, 300)),
        documents(spark, make_high_quality_texts(1_000, 700)),
    )
    assert (
        np.mean(
            model.scores(extract_features(make_high_quality_texts(5_000, 300))) >= 0.7
        )
        > 0.99
    )


def test_held_out_accuracy_on_sample(spark, sample):
    rows = index_by_key(jobs.quality_scores(spark, sample), "doc_id")
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.7)
    labels = [
        row
        for row in read_table_rows(sample, "labels")
        if rows[row["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predicted = [
            rows[r["doc_id"]]["predicted"] for r in labels if r["quality"] == quality
        ]
        assert predicted.count(quality) >= 0.9 * len(predicted) > 0


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, sample, tmp_path
):
    labels = read_table_rows(sample, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels[::-1]), tmp_path / "labels.parquet")
    shutil.copy(Path(sample, "documents.parquet"), tmp_path)
    assert_same_rows(
        jobs.quality_scores(spark, str(tmp_path)), jobs.quality_scores(spark, sample)
    )


def test_handles_edge_case_texts_column_collisions_and_sample_limits(spark):
    unlabelled_df = documents(
        spark,
        make_high_quality_texts(500, 200)
        + make_low_quality_texts(900, 100)
        + EDGE_CASE_TEXTS,
    )
    model = classifier.train(
        documents(spark, make_high_quality_texts(0, 200)), unlabelled_df, 100, 200
    )
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("score", lit("x"))
    scored_df = classifier.score(docs, model)
    rows = index_by_key(scored_df, "doc_id")
    assert all(0 <= row["score"] <= 1 for row in rows.values())
    assert rows[0]["score"] == rows[1]["score"]
    filtered_df = classifier.filter_by_quality_score(docs, model, 0.5).drop("score")
    assert_same_rows(filtered_df, scored_df.filter("score >= 0.5").drop("score"))


def test_scores_default_to_one_half_without_positive_examples(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["a", None])
    model = classifier.train(empty_df, docs)
    assert [row.score for row in classifier.score(docs, model).collect()] == [0.5, 0.5]
    assert classifier.score(empty_df, model).collect() == []
