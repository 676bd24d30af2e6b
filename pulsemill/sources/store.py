"""A directory of Parquet tables with retry-safe write operations."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import closing
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pulsemill.runtime import map_concurrently, new_run_dir

_COMPLETE = "_COMPLETE"


class TableStore:
    """Reads and writes a job's tables, each in its own subdirectory of the target path.

    The root defaults to a new directory under the session's `spark.checkpoint.dir`. Concurrent
    writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_run_dir(spark)).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table's directory."""
        return f"{self.root}/{name}"

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist."""
        if not self.exists(name):
            return self._empty(schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schema.names)
        )

    def read_partitions(
        self,
        name: str,
        schema: StructType,
        column: str,
        values: Iterable[date | int | str],
    ) -> DataFrame:
        """Read the given partitions without listing the whole table, skipping missing ones."""
        partitions = (
            [f"{name}/{column}={value}" for value in values]
            if self.exists(name)
            else []
        )
        paths = [
            self.path(partition) for partition in partitions if self.exists(partition)
        ]
        if not paths:
            return self._empty(schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*paths).selectExpr(*schema.names)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table with `df` and read it back."""
        writer = df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(self.path(name), mode="overwrite")
        return self.read(name, df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several independent tables concurrently using `replace`."""
        return map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        options: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        writer = df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.options(**options or {}).parquet(self.path(name), mode="overwrite")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the table's next snapshot and read it back.

        A snapshot becomes visible only once it is marked complete, so `df` may read the previous
        snapshot, which stays current if the write fails partway. Older snapshots are retained.
        """
        version = max(self.numbered(name, "snapshot"), default=0) + 1
        snapshot = f"{name}/snapshot={version}"
        df.write.parquet(self.path(snapshot), mode="errorifexists")
        self.mark_complete(snapshot)
        return self.read(snapshot, df.schema)

    def latest(self, name: str, schema: StructType) -> DataFrame:
        """Read the latest complete snapshot, returning an empty DataFrame if there is none."""
        for version in self.numbered(name, "snapshot"):
            if self.is_complete(f"{name}/snapshot={version}"):
                return self.read(f"{name}/snapshot={version}", schema)
        return self._empty(schema)

    def once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, first writing the result of `compute` unless it is already complete."""
        if not self.is_complete(name):
            self.replace(name, compute())
            self.mark_complete(name)
        return self.spark.read.parquet(self.path(name))

    def write_note(self, name: str, value: Any) -> None:
        """Atomically write a small value to a new JSON metadata file."""
        file_system, path = self._locate(name)
        _, temp_path = self._locate(f"staging/{uuid.uuid4().hex}")
        stream = file_system.create(temp_path)
        stream.write(json.dumps(value).encode())
        stream.close()
        self._move(file_system, temp_path, path)

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file, returning None if it does not exist."""
        file_system, path = self._locate(name)
        if not file_system.exists(path):
            return None
        with closing(file_system.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def move_partitions(self, staging_table: str, name: str, prefix: str) -> None:
        """Move staged files into the matching partitions of a table, prefixing the file names."""
        file_system, pattern = self._locate(f"{staging_table}/*=*/*.parquet")
        for status in file_system.globStatus(pattern) or []:
            src = status.getPath()
            _, dst = self._locate(
                f"{name}/{src.getParent().getName()}/{prefix}{src.getName()}"
            )
            self._move(file_system, src, dst)

    def create(self, name: str) -> None:
        """Create a directory if it does not exist."""
        file_system, path = self._locate(name)
        file_system.mkdirs(path)

    def mark_complete(self, name: str) -> None:
        """Create the marker file that flags a directory as fully written."""
        file_system, marker = self._locate(f"{name}/{_COMPLETE}")
        file_system.createNewFile(marker)

    def is_complete(self, name: str) -> bool:
        """Return whether a directory has the marker written by `mark_complete`."""
        return self.exists(f"{name}/{_COMPLETE}")

    def numbered(self, name: str, column: str) -> list[int]:
        """List the integer values of a table's `<column>=<value>` subdirectories, descending."""
        file_system, path = self._locate(name)
        statuses = file_system.listStatus(path) if file_system.exists(path) else []
        name_parts = (status.getPath().getName().partition("=") for status in statuses)
        return sorted(
            (int(value) for key, _, value in name_parts if key == column), reverse=True
        )

    def exists(self, name: str) -> bool:
        """Return whether a directory or file with this name exists."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def is_same_folder(self, other: "TableStore") -> bool:
        """Return whether both stores have the same fully qualified root path."""
        (fs, root), (other_fs, other_root) = self._locate(""), other._locate("")
        return fs.makeQualified(root).equals(other_fs.makeQualified(other_root))

    @staticmethod
    def _move(file_system: Any, src: Any, dst: Any) -> None:
        file_system.mkdirs(dst.getParent())
        if not file_system.rename(src, dst):
            raise OSError(f"could not move {src} to {dst}")

    def _locate(self, name: str) -> tuple:
        """Resolve a name to a Hadoop file system and path, for any URI scheme Spark supports."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _empty(self, schema: StructType) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()})" for field in schema
        )
        # limit(0) lets the optimizer prune the empty relation from downstream plans.
        return self.spark.range(0).selectExpr(*null_exprs).toDF(*schema.names).limit(0)
