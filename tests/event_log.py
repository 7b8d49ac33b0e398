"""Collect task input and shuffle metrics from an event log scoped to selected Spark jobs."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession


@dataclass
class Stage:
    """Input and shuffle write row counts for a single stage."""

    rows_read: int = 0
    rows_shuffled: int = 0


@dataclass
class StageMetrics:
    """Metrics for the executed stages, keyed by stage id, and their total shuffle write bytes.

    Attributes:
        most_shuffled: Maximum rows that a single task read from files and wrote to a shuffle.
        most_written: Maximum rows that a single task read from files and wrote to output files.
    """

    stages: dict[int, Stage] = field(default_factory=dict)
    bytes_shuffled: int = 0
    most_shuffled: int = 0
    most_written: int = 0

    def scans(self, row_count: int) -> list[Stage]:
        """Return the stages that read exactly ``row_count`` input rows."""
        return [stage for stage in self.stages.values() if stage.rows_read == row_count]

    def add(self, event: dict) -> None:
        """Accumulate the metrics from a ``SparkListenerTaskEnd`` event."""
        input_metrics, shuffle_metrics = (
            event["Task Metrics"][f"{group} Metrics"]
            for group in ("Input", "Shuffle Write")
        )
        stage = self.stages.setdefault(event["Stage ID"], Stage())
        stage.rows_read += input_metrics["Records Read"]
        stage.rows_shuffled += shuffle_metrics["Shuffle Records Written"]
        self.bytes_shuffled += shuffle_metrics["Shuffle Bytes Written"]
        rows_shuffled = min(
            input_metrics["Records Read"], shuffle_metrics["Shuffle Records Written"]
        )
        rows_written = event["Task Metrics"]["Output Metrics"]["Records Written"]
        self.most_shuffled = max(self.most_shuffled, rows_shuffled)
        self.most_written = max(
            self.most_written, min(input_metrics["Records Read"], rows_written)
        )


@contextmanager
def _capture_event_log(spark: SparkSession, file: Path) -> Iterator[None]:
    """Attach Spark's event logger temporarily, since config can only enable it session-wide."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        file.name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(file.parent.as_uri()),
        conf,
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


@contextmanager
def recorded(spark: SparkSession) -> Iterator[StageMetrics]:
    """Record metrics for the jobs run in the block. The yielded object is populated on exit."""
    metrics = StageMetrics()
    with TemporaryDirectory() as log_dir:
        with _capture_event_log(spark, Path(log_dir, "events")):
            yield metrics
        for line in Path(log_dir, "events").read_bytes().splitlines():
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                metrics.add(json.loads(line))
