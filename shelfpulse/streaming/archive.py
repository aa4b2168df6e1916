"""Incrementally copy archived reports into a stream's input directory as size-limited files."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.sources.filesystem import list_files
from shelfpulse.sources.parquet import write_parquet
from shelfpulse.sources.schemas import SALES_REPORTS_SCHEMA
from shelfpulse.sources.versioned import VersionedTable

MAX_REPORTS_PER_FILE = 1_000_000


class ArchiveInbox:
    """A stream input directory that receives each row of a growing archive exactly once.

    Each delivery is a version of ``inbox``. The same version of ``inbox_sources`` is a manifest of
    the archive's files at that time; it is written first, but valid only once the delivery commits.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.deliveries = VersionedTable(spark, f"{output_dir}/inbox")
        self.sources = VersionedTable(spark, f"{output_dir}/inbox_sources")

    def deliver(self, archive_path: str, min_files: int) -> int:
        """Copy new reports to the inbox and return the number of files in the latest delivery."""
        version = self.deliveries.next_version()
        manifest_df = write_parquet(
            list_files(self.spark, [archive_path]), self.sources.folder(version)
        )
        new_reports_df = self._undelivered(manifest_df, version)
        if new_reports_df is not None:
            records_per_file = min(
                math.ceil(new_reports_df.count() / min_files), MAX_REPORTS_PER_FILE
            )
            write_parquet(
                new_reports_df,
                self.deliveries.folder(version),
                maxRecordsPerFile=records_per_file,
            )
        return len(self.deliveries.read_latest().inputFiles())

    def _undelivered(self, manifest_df: DataFrame, version: int) -> DataFrame | None:
        if version == 0:
            return self._read(manifest_df)
        previous_manifest_df = self.sources.read_versions([version - 1]).select(
            *manifest_df.columns
        )
        if not previous_manifest_df.subtract(manifest_df).isEmpty():
            # Files were rewritten or compacted, so fall back to a row-level diff.
            return self._read(manifest_df).exceptAll(self.deliveries.read_all())
        new_files_df = manifest_df.subtract(previous_manifest_df)
        return None if new_files_df.isEmpty() else self._read(new_files_df)

    def _read(self, files_df: DataFrame) -> DataFrame:
        # Spark treats paths as glob patterns, so escape glob characters in file names.
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", row.path) for row in files_df.collect()
        ]
        return self.spark.read.schema(SALES_REPORTS_SCHEMA).parquet(*paths)
