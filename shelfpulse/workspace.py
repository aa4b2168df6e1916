"""Checkpointing and staging of intermediate results so that they survive executor loss.

Results are stored in the shared directory configured by ``spark.checkpoint.dir``.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfpulse.limits import get_max_broadcast_rows
from shelfpulse.sources.filesystem import delete_folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_active_runs: list[ExitStack] = []


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    return _get_local_dir()


@cache
def _get_local_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shelfpulse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a small result and truncate its lineage, so every reader sees the same rows."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def stage(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but writes large tables to Parquet for compression and pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.partitionBy(*partition_by).parquet(path)
    if _active_runs:
        _active_runs[-1].callback(delete_folder, df.sparkSession, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_staged_tables() -> Iterator[None]:
    """On exit, delete the tables that this process staged within the context."""
    with ExitStack() as stack:
        _active_runs.append(stack)
        stack.callback(_active_runs.remove, stack)
        yield


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Materialize results before exiting."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def apply_with_cache(
    df: DataFrame, transform: Callable[..., DataFrame], *args: object
) -> DataFrame:
    """Apply a multi-pass transformation, caching its input so that it is computed only once."""
    with cached(df) as cached_df:
        return materialize(transform(cached_df, *args))


def broadcast_within_limit(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows``, an upper bound on the row count, is within the limit."""
    return broadcast(df) if n_rows <= get_max_broadcast_rows(df.sparkSession) else df


def hint_hash_join(df: DataFrame, n_rows: int) -> DataFrame:
    """Like :func:`broadcast_within_limit`, but falls back to a shuffle hash join to avoid a sort.

    Intended for a table with one row per join key that is much smaller than the other side.
    """
    is_small = n_rows <= get_max_broadcast_rows(df.sparkSession)
    return df.hint("broadcast" if is_small else "shuffle_hash")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize and count one side of a join, and broadcast it if it is within the limit.

    AQE would make the same choice, but only after shuffling the large side.
    """
    materialized_df = materialize(df)
    return broadcast_within_limit(materialized_df, materialized_df.count())
