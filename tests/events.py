"""Collect task metrics for all Spark jobs of an action from the session's event log."""

import json
import time
import uuid
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class JobMetrics(NamedTuple):
    """Total rows read and shuffled, max shuffle rows read and written per task, and output bytes."""

    rows_read: int
    rows_shuffled: int
    largest_task: int
    largest_sender: int
    bytes_written: int


def get_event_log_config(log_dir: Path) -> dict[str, str]:
    """Return the config for a single uncompressed event log that excludes large query plans."""
    plan_events = ("SQLExecutionStart", "SQLAdaptiveExecutionUpdate")
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(
            f"org.apache.spark.sql.execution.ui.SparkListener{name}"
            for name in plan_events
        ),
    }


def measure(spark: SparkSession, build_df: Callable[[], DataFrame]) -> JobMetrics:
    """Build and execute a DataFrame and return its metrics, including jobs run while building it."""
    sc, run_id = spark.sparkContext, uuid.uuid4().hex
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    with log_path.open("rb") as log_file:
        log_file.seek(0, 2)
        try:
            sc.setLocalProperty("measured", run_id)
            build_df().write.format("noop").mode("overwrite").save()
            # Events are logged in order, so the log is complete once this sentinel job appears.
            sc.setLocalProperty("measured", f"after-{run_id}")
            spark.range(1).collect()
        finally:
            sc.setLocalProperty("measured", None)
        buffer, deadline = b"", time.monotonic() + 60
        while f"after-{run_id}".encode() not in (buffer := buffer + log_file.read()):
            assert time.monotonic() < deadline, "The event log is incomplete."
            time.sleep(0.05)

    lines = buffer[buffer.rfind(b"\n", 0, buffer.find(run_id.encode())) + 1 :].split(
        b"\n"
    )[:-1]
    events = list(map(json.loads, lines))
    jobs = (
        event
        for event in events
        if event.get("Properties", {}).get("measured") == run_id
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.get("Stage IDs", ())}
    task_metrics = [
        e["Task Metrics"]
        for e in events
        if "Task Metrics" in e and e["Stage ID"] in stage_ids
    ]
    return JobMetrics(
        sum(task["Input Metrics"]["Records Read"] for task in task_metrics),
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
        ),
        max(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(task["Output Metrics"]["Bytes Written"] for task in task_metrics),
    )
