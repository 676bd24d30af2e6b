"""Tests for the command-line interface and the serialization of executor code."""

import inspect
import subprocess
import sys
from datetime import UTC, date, datetime

import pytest
from pyspark import cloudpickle

from pulsemill import cli
from pulsemill.operators.anomalies import AlertRule
from pulsemill.operators.experiments import replicates
from pulsemill.operators.forecasting import models
from pulsemill.plans import report
from pulsemill.streaming.runner import Pace
from tests.comparing import assert_same_rows


def parse(*args):
    return cli.build_parser().parse_args(args)


def test_every_job_has_docstring_and_requires_only_spark_and_source():
    for name, job in cli.discover_jobs().items():
        assert inspect.getdoc(job), name
        inspect.signature(job).bind("spark", "source")


def test_option_types_are_inferred_from_job_signature():
    assert parse("daily_report", "in", "--run-date", "2025-09-01").run_date == date(
        2025, 9, 1
    )
    assert parse("kpi_breakdown", "in", "--filters", '{"os": ["iOS"]}').filters == {
        "os": ["iOS"]
    }
    assert parse(
        "stream_alerts", "in", "--pace", '{"files_per_batch": 2}'
    ).pace == Pace(None, 2)
    assert parse("forecast_with_regressors", "in", "--use-audience").use_audience
    rules = parse("alert_run", "in", "--rules", '{"users_feed": {"window": 14}}').rules
    assert rules == {"users_feed": AlertRule(threshold=4.5, window=14)}


def test_time_options_default_to_current_time():
    start_time = datetime.now(UTC)
    assert start_time <= parse("alert_run", "in").now <= datetime.now(UTC)
    assert (
        start_time.date()
        <= parse("daily_report", "in").run_date
        <= datetime.now(UTC).date()
    )


@pytest.mark.parametrize(
    "rules", ['{"clicks": {}}', '{"views": {"window": 0}}', "views"]
)
def test_rejects_invalid_rules(rules):
    with pytest.raises(SystemExit):
        parse("alert_run", "in", "--rules", rules)


def test_main_prints_and_writes_job_result(spark, awkward, target, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    cli.main(
        ["--output", target, "dau_by_service", awkward, "--run-date", "2025-08-20"]
    )
    assert "2025-08-19" in capsys.readouterr().out
    expected = report.dau_by_service(spark, awkward, date(2025, 8, 20))
    assert_same_rows(spark.read.parquet(target), expected)


def test_executor_code_unpickles_without_package_installed():
    pickled = cloudpickle.dumps([models._fit_batch, replicates._resample_blocks])
    script = "import pickle, sys; sys.modules['pulsemill'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled, check=True, timeout=120
    )
