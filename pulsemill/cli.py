"""Command-line interface: `python -m pulsemill JOB SOURCE [options]`.

Each job's options are generated from its keyword arguments, and its help text from its docstring.
This is the only module that reads the system clock: `--run-date` and `--now` default to the
current UTC date and time.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from types import ModuleType
from typing import Any, get_args

from pyspark.sql import DataFrame

from pulsemill.operators.anomalies import DEFAULT_RULES, AlertRules
from pulsemill.operators.segments import Filters
from pulsemill.plans import (
    audience,
    campaign,
    dashboard,
    experiments,
    forecasts,
    inference,
    monitoring,
    report,
    streams,
    tables,
    warehouse,
)
from pulsemill.session import build_session, local_settings
from pulsemill.streaming.runner import Pace

_JOB_MODULES = (
    warehouse,
    tables,
    dashboard,
    campaign,
    audience,
    report,
    experiments,
    inference,
    forecasts,
    monitoring,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions defined in `modules`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _rules(text: str) -> AlertRules:
    overrides = json.loads(text)
    if unknown_metrics := overrides.keys() - DEFAULT_RULES.keys():
        raise argparse.ArgumentTypeError(
            f"there is no metric {', '.join(sorted(unknown_metrics))}"
        )
    return {
        metric: replace(DEFAULT_RULES[metric], **fields)
        for metric, fields in overrides.items()
    }


def _pace(text: str) -> Pace:
    return Pace(**json.loads(text))


_PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
    Filters: json.loads,
    AlertRules: _rules,
    Pace: _pace,
}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    now = datetime.now(UTC)
    default = {"now": now, "run_date": now.date()}.get(
        parameter.name, parameter.default
    )
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if annotation is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    else:
        value_type = annotation if annotation in _PARSERS else get_args(annotation)[0]
        subparser.add_argument(flag, type=_PARSERS[value_type], **common_kwargs)


def build_parser(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="pulsemill", description="Run a product analytics job."
    )
    parser.add_argument(
        "--local", action="store_true", help="run on this machine's cores"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="a new folder for the result, as Parquet"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("source", help="the folder with the source tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the selected job and print the first rows of its result."""
    options = vars(build_parser(modules).parse_args(argv))
    name, local, num_rows, output = (
        options.pop(key) for key in ("job", "local", "show", "output")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(
        f"pulsemill {name}", local_settings(os.cpu_count()) if local else None
    )
    result_df = discover_jobs(modules)[name](spark, **options)
    if output:
        result_df.write.parquet(output, mode="errorifexists")
        result_df = spark.read.parquet(output)
    result_df.show(num_rows, truncate=False)
