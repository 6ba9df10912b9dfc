"""Collect task metrics from Spark's event log for part of a test."""

import json
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def _collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[tuple[int, dict]]:
    """Run ``action`` and return the stage ID and metrics of every task."""
    log_dir.mkdir()
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        action()
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [
        (event["Stage ID"], event["Task Metrics"])
        for event in events
        if event.get("Task Metrics")
    ]


def measure_max_stage_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the maximum number of rows any stage shuffled or wrote during ``action``. ``log_dir`` must not exist yet."""
    rows_by_stage = Counter()
    for stage_id, metrics in _collect_task_metrics(spark, log_dir, action):
        rows_by_stage[stage_id] += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        rows_by_stage[stage_id] += metrics["Output Metrics"]["Records Written"]
    return max(rows_by_stage.values())


def measure_shuffle_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Return the total shuffle bytes written during ``action``. ``log_dir`` must not exist yet."""
    tasks = _collect_task_metrics(spark, log_dir, action)
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for _, metrics in tasks
    )
