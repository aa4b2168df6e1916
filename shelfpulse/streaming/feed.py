"""Streaming source for the report feed and the base class for all streaming jobs."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from shelfpulse.functions.aggregates import has_variation
from shelfpulse.operators.corrections import parse_report_dates
from shelfpulse.operators.rows import filter_by_keys
from shelfpulse.session import set_defaults
from shelfpulse.sources.parquet import write_parquet
from shelfpulse.sources.schemas import SALES_REPORTS_SCHEMA
from shelfpulse.sources.tables import check_inputs, table_path
from shelfpulse.streaming.archive import ArchiveInbox
from shelfpulse.workspace import broadcast_if_small, new_scratch_path

FILES_PER_BATCH = 1000
MIN_REPLAY_BATCHES = 3

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Corrections can arrive weeks late and must still be applied, so no watermark expires state.
# RocksDB keeps the state on disk, and changelog checkpointing saves only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = Lock()


def read_feed(spark: SparkSession, input_dir: str, files_per_batch: int) -> DataFrame:
    """Stream reports from Parquet files anywhere under ``input_dir`` and parse their dates."""
    reader = spark.readStream.schema(SALES_REPORTS_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files with a timestamp over a week older than the newest file's.
    reader = reader.option("maxFileAge", "36500d")
    return parse_report_dates(reader.parquet(input_dir, recursiveFileLookup=True))


def count_deliveries(df: DataFrame) -> DataFrame:
    """Return each distinct row of a batch with a running ``n_deliveries`` and an ``is_new`` flag.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its deliveries have the same batch timestamp.
    """
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg(
            count("*").alias("n_deliveries"),
            (~has_variation("batch_time")).alias("is_new"),
        )
    )


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives."""
    return count_deliveries(df).filter(col("is_new")).select(*df.columns)


def filter_to_batch_keys(
    df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in a batch, to avoid shuffling all of it every batch."""
    return filter_by_keys(
        df, broadcast_if_small(batch_df.select(*keys).distinct()), keys
    )


@contextmanager
def _use_state_store_settings(
    spark: SparkSession, n_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply the state store settings so that a query can copy them at startup."""
    with _START_LOCK:
        original_partitions = spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        added_keys = set_defaults(spark, STATE_STORE_SETTINGS)
        spark.conf.set(SHUFFLE_PARTITIONS_KEY, n_partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)
            for key in added_keys:
                spark.conf.unset(key)


class FeedJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under ``output_dir``.

    On restart, Spark reruns the uncommitted batch with the same batch ID. The batch ID is used as
    the table version and version writes are idempotent, so each batch is applied exactly once.
    """

    # Input tables that the job reads from the data directory in addition to the reports.
    further_inputs: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark, type(self).__name__)

    @abstractmethod
    def transform(self, reports_df: DataFrame) -> DataFrame:
        """Apply the stateful transformation. Each output batch contains only the updated rows."""

    @abstractmethod
    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result as of the last committed batch."""

    def _hand_over(self, batch_df: DataFrame, batch_id: int) -> None:
        """Pass a batch to :meth:`save` via a staging table that the next batch overwrites.

        Staging updates the state exactly once, however often the batch is read. It also moves the
        batch to the job's own session, as the stream's session has no AQE to handle skewed joins.
        """
        staging_path = f"{self.output_dir}/last_batch"
        write_parquet(batch_df, staging_path)
        self.save(
            self.spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
        )

    def start(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        trigger_interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, polling at ``trigger_interval`` (e.g. ``1 minute``).

        Without an interval, the query stops after processing all available files. The first run
        fixes ``state_partitions``, which defaults to the number of shuffle partitions.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(read_feed(self.spark, input_dir, files_per_batch))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._hand_over)
        )
        with _use_state_store_settings(self.spark, state_partitions):
            return writer.start()

    def catch_up(
        self,
        input_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Process all new files in ``input_dir`` and return the stored result."""
        self.start(
            input_dir, files_per_batch, None, state_partitions
        ).awaitTermination()
        return self.read()

    def replay(
        self,
        data_dir: str,
        min_batches: int = MIN_REPLAY_BATCHES,
        files_per_batch: int = FILES_PER_BATCH,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Process the archived reports in ``data_dir`` that earlier calls have not processed.

        Runs about ``min_batches`` batches, or more if needed to stay within ``files_per_batch``.
        """
        check_inputs(self.spark, data_dir, ["sales_reports", *self.further_inputs])
        inbox = ArchiveInbox(self.spark, self.output_dir)
        n_files = inbox.deliver(table_path(data_dir, "sales_reports"), min_batches)
        files_per_batch = min(files_per_batch, math.ceil(n_files / min_batches))
        return self.catch_up(inbox.deliveries.path, files_per_batch, state_partitions)
