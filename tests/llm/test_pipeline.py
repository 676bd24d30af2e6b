"""End-to-end tests for the corpus pipeline on sample data with injected synthetic documents."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from pulsemill.llm.inputs import read_table
from pulsemill.runtime import materialize
from pulsemill.sources.store import TableStore
from tests.comparing import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_table_rows


def make_source_with_docs(sample, output_dir, docs):
    schema = pq.read_schema(Path(sample, "documents.parquet"))
    pq.write_table(pa.Table.from_pylist(docs, schema), output_dir / "documents.parquet")
    for table in ("labels", "benchmark"):
        shutil.copy(Path(sample, f"{table}.parquet"), output_dir)
    return str(output_dir)


def test_each_stage_drops_expected_injected_documents(spark, sample, tmp_path, target):
    docs = read_table_rows(sample, "documents")
    long_texts = [
        row["text"]
        for row in read_table_rows(sample, "conversations")
        if len(row["text"]) > 900
    ]
    injected_texts = {
        -1: None,
        -2: "too short",
        -3: long_texts[0].replace(" ", "~~ "),
        -5: long_texts[1],
        -4: long_texts[1].replace(" ", "  "),
        -6: f"{long_texts[2]} {read_table_rows(sample, 'benchmark')[0]['text']}",
    }
    docs += [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()
    ]
    source = make_source_with_docs(sample, tmp_path, docs)
    encoded = index_by_key(corpus_pipeline.run(spark, source, target), "doc_id")

    schema = read_table(spark, source, "documents").schema
    input_ids = {doc["doc_id"] for doc in docs}
    for (name, _), expected_dropped in zip(
        corpus_pipeline.STAGES, [{-1, -2}, {-3}, {-4}, {-6}]
    ):
        output_ids = set(
            index_by_key(TableStore(spark, target).latest(name, schema), "doc_id")
        )
        assert (input_ids - output_ids) & injected_texts.keys() == expected_dropped
        assert output_ids <= input_ids and len(output_ids) > 0.75 * len(input_ids)
        input_ids = output_ids
    assert encoded.keys() == input_ids
    assert all(
        r["round_trips"] and r["n_tokens"] == len(r["token_ids"])
        for r in encoded.values()
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark, sample):
    clean_text = next(
        r["text"]
        for r in read_table_rows(sample, "conversations")
        if len(r["text"]) > 900
    )
    docs = documents(
        spark,
        [clean_text, clean_text, *EDGE_CASE_TEXTS],
        ids=[1, 1, *[None] * len(EDGE_CASE_TEXTS)],
    )
    docs = docs.withColumns(
        {name: lit("x") for name in ("kept", "score", "key", "token_ids")}
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        columns = docs.columns
        docs = materialize(stage(spark, docs, sample))
        assert docs.columns == columns
    (row,) = encode(spark, docs, sample).filter("doc_id = 1").collect()
    assert (
        row.round_trips and row.n_tokens == len(row.token_ids) > 1 and row.score == "x"
    )


def test_handles_empty_corpus(spark, sample, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, make_source_with_docs(sample, tmp_path, [])
        ).collect()
        == []
    )
