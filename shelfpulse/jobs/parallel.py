"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 4


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so small final stages do not idle the cluster.

    Exceptions are raised only after all calls have finished, so that their work is not lost.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        # Each call mutates Spark's thread-local properties, so it needs its own copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
