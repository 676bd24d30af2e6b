"""Run each corpus job on synthetic edge-case and empty tables, against its reference SQL if any."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulsemill import cli
from pulsemill.llm import jobs, jobs_sql
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, read_table_rows
from tests.plan_checks import get_physical_plan, find_scalability_issues

JOBS = cli.discover_jobs([jobs])
TABLES = ("documents", "pages", "benchmark", "labels", "conversations")


def make_sampled_source(sample, output_dir, select_rows):
    for table in TABLES:
        schema = pq.read_schema(Path(sample, f"{table}.parquet"))
        rows = select_rows(read_table_rows(sample, table))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def made_awkward(rows):
    """Return a subset of rows with edge-case texts, duplicates and a null per non-key column."""
    rows, (key, *columns) = rows[:150], rows[0]
    for column in {"text", "html"} & set(columns):
        for row, text in zip(rows, [*EDGE_CASE_TEXTS[:-1], *[rows[-1][column]] * 3]):
            row[column] = text
    for row, column in zip(rows[20:], columns):
        row[column] = None
    return sorted(rows, key=lambda row: -row[key])


@pytest.fixture(
    scope="module", params=[made_awkward, lambda rows: []], ids=["awkward", "empty"]
)
def corpus(request, sample, tmp_path_factory):
    return make_sampled_source(sample, tmp_path_factory.mktemp("corpus"), request.param)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_and_matches_reference_sql(spark, corpus, name):
    result = JOBS[name](spark, corpus)
    assert not find_scalability_issues(get_physical_plan(result))
    rows = result.toArrow()
    key = rows.column_names[0]
    table = {"doc_id": "documents", "page_id": "pages", "conv_id": "conversations"}[key]
    assert sorted(rows[key].to_pylist()) == sorted(
        {row[key] for row in read_table_rows(corpus, table)}
    )
    if query := getattr(jobs_sql, name.upper(), None):
        with duckdb.connect() as connection:
            for view_name in TABLES:
                connection.execute(
                    f"CREATE VIEW {view_name} AS FROM '{corpus}/{view_name}.parquet'"
                )
            assert_same_rows(rows, connection.sql(query).to_arrow_table())


def test_cli_parses_corpus_job_arguments():
    options = cli.build_parser([jobs]).parse_args(
        ["token_counts", "in", "--limit", "9"]
    )
    assert (options.limit, options.cache) == (9, None)
