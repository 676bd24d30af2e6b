"""Helpers for measuring input and shuffle row counts from Spark task metrics."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total input records read by the tasks that `action` triggers."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, action)
    )


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total shuffle records written by the tasks that `action` triggers."""
    tasks = _collect_task_metrics(spark, action)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def _collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` with a temporary event log and return the metrics of each task."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        context.listenerBus().waitUntilEmpty(60_000)
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]
