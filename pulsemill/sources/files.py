"""Access a table's files from executors, on any filesystem that PyArrow supports."""

from collections.abc import Iterator
from datetime import date, datetime
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsemill.functions.dates import ALL_TIME, DaySet, Period
from pulsemill.runtime import register_pickle_by_value
from pulsemill.sources.validation import ValidationError

register_pickle_by_value(__name__)

# An identifier for a row's source file. Filtering on it prunes whole files.
FILE_ID = "md5(_metadata.file_path)"

# Maps Arrow type names to Spark type names where they differ.
_TYPE_NAMES = {
    "int32": "int",
    "int64": "bigint",
    "large_string": "string",
    "date32": "date",
}


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return LocalFileSystem(), (
            "/" + uri.removeprefix("file:").lstrip("/") if scheme else uri
        )
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class LogInspection(NamedTuple):
    """The result of inspecting a log's Parquet footers for a period.

    `problems` has an error message for each column that is missing or has the wrong type in a file
    overlapping the period. `idle_files` has the `FILE_ID` of each file with no rows in the period.
    """

    problems: dict[str, str]
    idle_files: list[str]


def list_files(
    spark: SparkSession, path: str, period: Period | DaySet = ALL_TIME
) -> DataFrame:
    """List the `path` of each file in a log, pruning date partitions outside `period`."""
    files_df = spark.read.load(path, format="binaryFile").drop("content")
    return (
        files_df.filter(period.has_date()) if "date" in files_df.columns else files_df
    )


def inspect_log(
    spark: SparkSession,
    path: str,
    schema: StructType,
    period: Period | DaySet = ALL_TIME,
) -> LogInspection:
    """Read a log's Parquet footers on the executors to find schema errors and skippable files.

    A regular scan would silently fill a missing column with nulls, and would not use the
    statistics of a timezone-naive timestamp to skip files.
    """
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    date_ranges = [
        (span.first or date.min, span.last or date.max) for span in period.spans
    ]

    def inspect_file(uri: str, file_id: str) -> Iterator[tuple[str, str | None]]:
        filesystem, file_path = resolve_filesystem(uri)
        footer = pq.read_metadata(file_path, filesystem=filesystem)
        if not any(
            _may_overlap_period(footer, *date_range) for date_range in date_ranges
        ):
            yield file_id, None
            return
        actual_types = {
            field.name: _type_name(field.type)
            for field in footer.schema.to_arrow_schema()
        }
        for name, expected_type in expected_types.items():
            if actual_types.get(name) != expected_type:
                mismatch = (
                    f"{actual_types[name]}, not {expected_type},"
                    if name in actual_types
                    else "missing"
                )
                yield name, f"column {name} is {mismatch} in {uri}"

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for file in zip(*batch.to_pydict().values())
                for row in inspect_file(*file)
            ]
            columns = [pa.array([row[i] for row in rows], pa.string()) for i in (0, 1)]
            yield pa.record_batch(columns, ["subject", "problem"])

    files_df = list_files(spark, path, period).selectExpr("path", f"{FILE_ID} AS id")
    results_df = files_df.mapInArrow(inspect_batches, "subject string, problem string")
    # At most one row per column and file, comparable to the file index Spark keeps for any scan.
    results = dict(sorted(results_df.collect(), reverse=True))
    problems = {name: results.pop(name) for name in expected_types if name in results}
    return LogInspection(problems, list(results))


def require_columns(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise `ValidationError` if a column is missing or has the wrong type in any file of a log."""
    if problems := inspect_log(spark, path, schema).problems:
        raise ValidationError("; ".join(problems.values()))


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_dictionary(arrow_type):
        arrow_type = arrow_type.value_type
    name = str(arrow_type).partition("[")[0]
    return _TYPE_NAMES.get(name, name)


def _may_overlap_period(footer: pq.FileMetaData, start: date, end: date) -> bool:
    """Return False only if row group statistics rule out any `time` in the inclusive date range."""
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        columns = map(row_group.column, range(row_group.num_columns))
        stats = next(
            (
                column.statistics
                for column in columns
                if column.path_in_schema == "time"
            ),
            None,
        )
        has_stats = (
            stats is not None and stats.has_min_max and isinstance(stats.min, datetime)
        )
        if row_group.num_rows and not (
            has_stats and (stats.max.date() < start or end < stats.min.date())
        ):
            return True
    return False
