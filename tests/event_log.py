"""Capture Spark task metrics for a block of code using a temporary event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Set this local property to distinguish the tasks of concurrent queries.
LABEL_PROPERTY = "test.label"


class Task(NamedTuple):
    label: str | None
    shuffle_rows_read: int
    shuffle_bytes_written: int
    rows_read: int
    rows_written: int


def execute_query(df: DataFrame) -> None:
    """Run a query to completion and discard the result."""
    df.write.format("noop").mode("overwrite").save()


@contextmanager
def recorded_tasks(spark: SparkSession) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with every task that finished inside the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield tasks
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as log_file:
            tasks.extend(_parse_tasks(map(json.loads, log_file)))


def _parse_tasks(events: Iterator[dict]) -> Iterator[Task]:
    stage_labels = {}
    for event in events:
        if event["Event"] == "SparkListenerStageSubmitted":
            stage_labels[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                LABEL_PROPERTY
            )
        elif metrics := event.get("Task Metrics"):
            yield Task(
                stage_labels.get(event["Stage ID"]),
                metrics["Shuffle Read Metrics"]["Total Records Read"],
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
                metrics["Input Metrics"]["Records Read"],
                metrics["Output Metrics"]["Records Written"],
            )
