"""A date-partitioned event log with exactly-once ingestion of deliveries.

Rows have no primary key, so deduplication is per file: by signature (path, size and modification
time) if it has been seen before, and otherwise by an order-independent checksum of the rows. New
files are written to a staging directory, partitioned by date. They are then committed by writing a
receipt and moved into the log. Stored files are immutable, so the log can be a streaming source.
"""

import uuid
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    isnull,
    substring_index,
    unix_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from pulsemill.functions.dates import ALL_TIME, DaySet, Period, utc_date
from pulsemill.sources import logs
from pulsemill.sources.files import list_files, require_columns
from pulsemill.sources.store import TableStore

ON_TIME, LATE = "log", "late"


@dataclass(frozen=True)
class Delivery:
    """The data that an input file or directory would add to a log.

    `checksum` covers all rows, regardless of how they are split into files. `checksums` maps the
    signature of each newly scanned file to its checksum, and `new_files` maps the path of each
    file to ingest to its checksum.
    """

    kind: str
    checksum: int
    checksums: dict[str, int]
    new_files: dict[str, int]


class DatedLog:
    """An event log stored as `<name>.parquet`, so its store can be read as a source directory."""

    def __init__(self, store: TableStore, name: str, schema: StructType) -> None:
        self._store, self._schema = store, schema
        self._table = f"{name}.parquet"
        self._receipts = f"deliveries/{name}"

    def read(self, period: Period | DaySet = ALL_TIME) -> DataFrame:
        """Read the rows in `period`, pruning all other date partitions."""
        if not self._store.exists(self._table):
            return self._store.read(self._table, self._schema)
        path = self._store.path(self._table)
        return logs.read_events(self._store.spark, path, self._schema, period)

    def read_with_kind(self) -> DataFrame:
        """Read all rows with their `date` partition and the `kind` of their delivery."""
        schema_with_date = StructType(list(self._schema)).add("date", "date")
        df = self._store.spark.read.schema(schema_with_date).parquet(
            self._store.path(self._table)
        )
        return df.withColumn("kind", substring_index("_metadata.file_name", "-", 1))

    def examine(self, path: str, kind: str) -> Delivery:
        """Validate the schema of every file at `path` and identify the new files, without writing.

        Identical files within a delivery all count; a file redelivered under a new name is skipped.
        """
        spark = self._store.spark
        require_columns(spark, path, self._schema)
        receipts = [
            receipt for receipt in self._read_receipts() if receipt["kind"] == kind
        ]
        known_checksums = {
            sig: value
            for receipt in receipts
            for sig, value in receipt["checksums"].items()
        }
        # Collects one row per file, comparable to the file index Spark keeps for any scan.
        signatures = dict(
            list_files(spark, path).select("path", _file_signature()).collect()
        )
        scanned_checksums = self._checksums(
            [file for file, sig in signatures.items() if sig not in known_checksums]
        )
        checksums = known_checksums | scanned_checksums
        total_checksum = sum(checksums.get(sig, 0) for sig in signatures.values())

        new_files = {}
        if all(receipt["checksum"] != total_checksum for receipt in receipts):
            unmatched_counts = Counter(
                value for receipt in receipts for value in receipt["added"]
            )
            unmatched_counts.subtract(
                known_checksums[sig]
                for sig in signatures.values()
                if sig in known_checksums
            )
            for file in sorted(
                file for file, sig in signatures.items() if sig in scanned_checksums
            ):
                checksum = scanned_checksums[signatures[file]]
                unmatched_counts[checksum] -= 1
                if unmatched_counts[checksum] < 0:
                    new_files[file] = checksum
        return Delivery(kind, total_checksum, scanned_checksums, new_files)

    def add(self, delivery: Delivery) -> None:
        """Append a delivery's new rows and complete any committed delivery that was interrupted."""
        store = self._store
        staging_dir = f"staging/{uuid.uuid4().hex}"
        if delivery.new_files:
            new_df = self._rows(list(delivery.new_files)).select(
                *self._schema.names, utc_date()
            )
            # Rows arrive roughly in time order, so each task has few dates and needs no shuffle.
            sorted_df = new_df.sortWithinPartitions("date", "time")
            sorted_df.write.partitionBy("date").parquet(store.path(staging_dir))
        if delivery.checksums:
            receipt = {
                "kind": delivery.kind,
                "checksum": delivery.checksum,
                "checksums": delivery.checksums,
                "added": list(delivery.new_files.values()),
                "staging": staging_dir,
            }
            receipt_id = max(store.numbered(self._receipts, "receipt"), default=0) + 1
            store.write_note(f"{self._receipts}/receipt={receipt_id}", receipt)
        store.create(self._table)
        for receipt in self._read_receipts():
            store.move_partitions(
                receipt["staging"], self._table, prefix=f"{receipt['kind']}-"
            )

    def _read_receipts(self) -> list[dict]:
        receipt_ids = self._store.numbered(self._receipts, "receipt")
        return [
            self._store.read_note(f"{self._receipts}/receipt={receipt_id}")
            for receipt_id in receipt_ids
        ]

    def _rows(self, files: list[str]) -> DataFrame:
        return self._store.spark.read.schema(self._schema).parquet(*files)

    def _checksums(self, files: list[str]) -> dict[str, int]:
        """Return checksums of non-empty files, keyed by signature. They are additive over files."""
        if not files:
            return {}
        columns = self._schema.names
        row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(38, 0)")
        checksums_df = self._rows(files).groupBy(_file_signature()).agg(F.sum(row_hash))
        return {sig: int(checksum) for sig, checksum in checksums_df.collect()}


def _file_signature() -> Column:
    """Return the path, size and modification time of a row's source file as one string."""
    modified_ms = unix_millis("_metadata.file_modification_time")
    return concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_ms)
