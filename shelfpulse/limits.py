"""Size thresholds for choosing execution strategies. They affect speed and memory, not results."""

import math

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.shelfpulse.maxGroupRows"
MAX_BROADCAST_ROWS = "spark.shelfpulse.maxBroadcastRows"
MAX_TASK_ROWS = "spark.shelfpulse.maxTaskRows"
MAX_SCAN_BYTES = "spark.shelfpulse.maxScanBytes"

MIN_SCAN_TASKS = "spark.sql.files.minPartitionNum"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row limit for a group in one task; larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a narrow table; larger tables are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the number of tasks needed for ``n_rows``, or None if Spark's default is enough.

    Spark sizes tasks by compressed bytes, but sales data is at least ten times larger in memory.
    """
    required_tasks = math.ceil(n_rows / int(spark.conf.get(MAX_TASK_ROWS, "500000")))
    default_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return required_tasks if required_tasks > default_tasks else None


def estimate_scan_task_count(spark: SparkSession, n_bytes: int) -> int | None:
    """Return the number of tasks needed to scan ``n_bytes``, or None if Spark's default is enough.

    A task that feeds a wide shuffle buffers all its rows in memory, at over ten times their size
    on disk.
    """
    required_tasks = math.ceil(
        n_bytes / int(spark.conf.get(MAX_SCAN_BYTES, "16000000"))
    )
    default_tasks = int(
        spark.conf.get(MIN_SCAN_TASKS, None) or spark.sparkContext.defaultParallelism
    )
    return required_tasks if required_tasks > default_tasks else None
