"""Collect per-task shuffle and memory metrics from Spark's event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from random import Random
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

PADDING_BYTES = 4000


@dataclass
class TaskMetrics:
    """Shuffle and memory metrics, with one entry per finished task in each list."""

    bytes_sent: list[int] = field(default_factory=list)
    rows_sent: list[int] = field(default_factory=list)
    rows_received: list[int] = field(default_factory=list)
    peak_memory: list[int] = field(default_factory=list)


def generate_padding(seed: int) -> str:
    """Generate text that resists shuffle compression, so shuffle bytes show how often a row was shuffled."""
    return Random(seed).randbytes(PADDING_BYTES // 2).hex()


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield metrics for the tasks that run inside the block. They are populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    task_metrics = TaskMetrics()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            yield task_metrics
            sc.listenerBus().waitUntilEmpty(60_000)
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]

    for metrics in (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ):
        task_metrics.bytes_sent.append(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        )
        task_metrics.rows_sent.append(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        )
        task_metrics.rows_received.append(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
        task_metrics.peak_memory.append(metrics["Peak Execution Memory"])
