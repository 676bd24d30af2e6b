"""Cluster utilities for shared storage, checkpointing, partitioning and concurrent actions."""

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 750_000


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    Uses `spark.checkpoint.dir`, or else the context's checkpoint directory. Only a local session
    may leave both unset, in which case a temporary directory is created. The result also becomes
    the context's checkpoint directory if it has none yet.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pulsemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory, for jobs run without a target."""
    return f"{get_shared_dir(spark).rstrip('/')}/pulsemill/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so downstream consumers do not recompute it."""
    get_shared_dir(df.sparkSession)
    # Aliasing assigns new expression IDs, which avoids ambiguous columns in a later self-join.
    return df.toDF(*df.columns).checkpoint()


def has_at_most_rows(stored_df: DataFrame, max_rows: int) -> bool:
    """Return whether a stored table has at most `max_rows` rows, stopping early if it has more."""
    return stored_df.offset(max_rows).isEmpty()


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame to one partition per core.

    By default Spark sizes partitions by bytes and would process it in very few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a task count for narrow rows that keeps cores busy and lets tasks sort in memory."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS
    )
    return max(1, parallelism, math.ceil(row_count / _MAX_TASK_ROWS))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This overlaps one action's straggler tasks with the work of the others. All actions run to
    completion before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
