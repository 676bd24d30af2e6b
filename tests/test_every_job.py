"""Run every job on sample, edge-case and empty logs, comparing with its reference SQL if it has any."""

import importlib
import math
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest

from pulsemill.cli import discover_jobs
from tests.comparing import assert_same_rows, to_records, run_sql
from tests.plan_checks import get_physical_plan, find_scalability_issues

JOBS = discover_jobs()
CASE = "pulsemill.test.case"


class JobResult(NamedTuple):
    rows: pa.Table
    expected: pa.Table | None
    plans: list[str]


def get_reference_sql(job_name: str) -> str | None:
    sql_module = importlib.import_module(f"{JOBS[job_name].__module__}_sql")
    return getattr(sql_module, job_name.upper(), None)


@pytest.fixture(scope="module")
def plans(spark) -> Iterator[dict[str, list[str]]]:
    """Record the physical plan of every checkpointed or written DataFrame, keyed by test case."""
    plans_by_case = defaultdict(list)

    def with_plan_recording(method):
        def record_and_call(df):
            plans_by_case[spark.sparkContext.getLocalProperty(CASE)].append(
                get_physical_plan(df)
            )
            return method(df)

        return record_and_call

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", with_plan_recording(df_class.checkpoint))
        patch.setattr(
            df_class, "write", property(with_plan_recording(df_class.write.fget))
        )
        yield plans_by_case


@pytest.fixture(scope="module")
def outcomes(request, spark, plans) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases in a thread pool, since a single small job leaves most cores idle."""

    def run_job(name: str, source: str) -> JobResult:
        spark.sparkContext.setLocalProperty(CASE, name + source)
        result = JOBS[name](spark, source)
        reference_sql = get_reference_sql(name)
        job_plans = [*plans[name + source], get_physical_plan(result)]
        return JobResult(
            result.toArrow(),
            reference_sql and run_sql(source, reference_sql),
            job_plans,
        )

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (
        (item.callspec.params["name"], item.callspec.params["source"])
        for item in selected_items
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (name, source): pool.submit(run_job, name, request.getfixturevalue(source))
        for name, source in dict.fromkeys(cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["sample", "awkward", "silent"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, name, source):
    rows, expected, _ = outcomes[name, source].result()
    float_values = [
        value
        for row in to_records(rows)
        for value in row.values()
        if isinstance(value, float)
    ]
    assert all(map(math.isfinite, float_values))
    # The edge-case logs include a day with no events, so none of their series is strictly positive.
    may_be_empty = source == "silent" or (name, source) == ("forecast_lgt", "awkward")
    assert rows.num_rows > 0 or may_be_empty
    if expected is not None:
        assert_same_rows(rows, expected)


@pytest.mark.parametrize("source", ["sample"])
@pytest.mark.parametrize("name", JOBS)
def test_job_plans_have_no_scalability_issues(outcomes, name, source):
    for plan in outcomes[name, source].result().plans:
        assert not find_scalability_issues(plan), plan
