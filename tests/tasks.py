"""Collect per-task input, shuffle, memory and spill metrics from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import mkdtemp
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    rows_read: int
    rows_received: int
    rows_shuffled: int
    peak_bytes: int
    spilled_bytes: int


@contextmanager
def record_tasks(spark: SparkSession, scratch: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for the tasks run inside the block."""
    log_dir = Path(mkdtemp(dir=scratch))
    jvm_context = spark.sparkContext._jsc.sc()
    tasks = []
    conf = jvm_context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm_context.applicationAttemptId(),
        spark._jvm.java.net.URI(log_dir.as_uri()),
        conf,
    )
    jvm_context.listenerBus().waitUntilEmpty()
    listener.start()
    jvm_context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        jvm_context.listenerBus().waitUntilEmpty()
        jvm_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    tasks.extend(
        _parse_task_metrics(event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    )


def _parse_task_metrics(metrics: dict) -> Task:
    return Task(
        rows_read=metrics["Input Metrics"]["Records Read"],
        rows_received=metrics["Shuffle Read Metrics"]["Total Records Read"],
        rows_shuffled=metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
        peak_bytes=metrics["Peak Execution Memory"],
        spilled_bytes=metrics["Disk Bytes Spilled"],
    )
