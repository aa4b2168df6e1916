"""Versioned Parquet tables, stored as numbered ``version=<n>`` directories.

Each write adds a new directory, which readers ignore until the write is committed.
An interrupted write therefore leaves the table unchanged, and live data is never overwritten.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    format_string,
    lit,
    max_by,
    pmod,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfpulse.sources.filesystem import list_child_names
from shelfpulse.sources.parquet import is_write_complete, write_parquet

VERSION_COLUMN = "version"

# Directory names in a keyed table: one partition per bucket and version, plus layout metadata.
PARTITION_COLUMN = "part"
BUCKET_LAYOUT_PREFIX = "buckets-"
N_BUCKETS = 16


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered versions, whose union forms an append-only table."""

    spark: SparkSession
    path: str

    def folder(self, version: int) -> str:
        """Return the directory path of a version."""
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def _started(self) -> Iterator[int]:
        name_parts = (
            name.partition("=") for name in list_child_names(self.spark, self.path)
        )
        return (
            int(value) for column, _, value in name_parts if column == VERSION_COLUMN
        )

    def _newest_first(self) -> Iterator[int]:
        return filter(self.has, sorted(self._started(), reverse=True))

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted(self._newest_first())

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return is_write_complete(self.spark, self.folder(version))

    def next_version(self) -> int:
        """Return the version number for the next write."""
        return next(self._newest_first(), -1) + 1

    def write(self, df: DataFrame, version: int, *partition_by: str) -> None:
        """Write a version idempotently: skip it if committed, and overwrite a partial write."""
        if not self.has(version):
            write_parquet(df, self.folder(version), *partition_by)

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self.folder, versions)
        )

    def read_all(self) -> DataFrame:
        """Read all committed versions."""
        return self.read_versions(self.versions()).drop(VERSION_COLUMN)

    def read_latest(self) -> DataFrame:
        """Read the latest version, for tables where each version is a full snapshot."""
        return self.read_versions(self.versions()[-1:]).drop(VERSION_COLUMN)


@dataclass(frozen=True)
class PartitionedTable(VersionedTable):
    """A versioned table where each version stores only the partitions it overwrites."""

    schema: StructType
    partition_column: str

    def replace_partitions(self, df: DataFrame, version: int) -> None:
        """Overwrite the partitions present in ``df``, splitting large ones across files."""
        self.write(
            df.hint("rebalance", self.partition_column), version, self.partition_column
        )

    def read_current(self, only: Collection[str] | None = None) -> DataFrame:
        """Read current rows without the partition column. ``only`` limits the partitions read."""
        partition_paths = {}
        for version in self.versions():
            for name in list_child_names(self.spark, self.folder(version)):
                column, _, value = name.partition("=")
                if column == self.partition_column and (only is None or value in only):
                    partition_paths[value] = f"{self.folder(version)}/{name}"
        return self.spark.read.schema(self.schema).parquet(*partition_paths.values())


@dataclass(frozen=True)
class KeyedTable(VersionedTable):
    """A merge-on-read table that stores only changed rows, so write cost scales with the change.

    For each key, the row with the highest ``precedence`` is current. Rows are hash-bucketed by
    the key columns in ``bucket_by``, and the first write fixes ``n_buckets``. A bucket with
    ``snapshot_every`` live partitions is compacted into a snapshot, which later reads start from.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = (VERSION_COLUMN,)
    snapshot_every: int = 16
    bucket_by: Sequence[str] = ()
    n_buckets: int = N_BUCKETS
    _listings: dict[int, list[str]] = field(
        default_factory=dict, init=False, compare=False
    )

    def live_parts(self) -> dict[int, list[str]]:
        """Return the partition paths that readers need, by bucket. All others may be archived."""
        paths_by_bucket = {}
        for version in sorted(self._started()):
            # Committed versions are immutable, so their directory listings can be cached.
            if version not in self._listings and self.has(version):
                self._listings[version] = list_child_names(
                    self.spark, self.folder(version)
                )
            for name in self._listings.get(version, ()):
                if match := re.fullmatch(
                    rf"{PARTITION_COLUMN}=(\d+)-(whole|changes)", name
                ):
                    previous_paths = (
                        paths_by_bucket.get(int(match[1]), [])
                        if match[2] == "changes"
                        else []
                    )
                    paths_by_bucket[int(match[1])] = [
                        *previous_paths,
                        f"{self.folder(version)}/{name}",
                    ]
        return paths_by_bucket

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Insert or update rows. ``updates_df`` must have at most one row per key."""
        if self.has(version):
            return
        if not self._layout_names():
            write_parquet(
                updates_df.limit(0),
                f"{self.path}/{BUCKET_LAYOUT_PREFIX}{self.n_buckets}",
            )
        buckets_to_compact = {
            b: paths
            for b, paths in self.live_parts().items()
            if len(paths) >= self.snapshot_every
        }
        if buckets_to_compact:
            changelog_df = self._read(chain.from_iterable(buckets_to_compact.values()))
            versioned_updates_df = updates_df.withColumn(VERSION_COLUMN, lit(version))
            updates_df = self._current_rows(
                changelog_df.unionByName(versioned_updates_df)
            )
        partition_type = when(
            self._bucket().isin(list(buckets_to_compact)), "whole"
        ).otherwise("changes")
        output_df = updates_df.withColumn(
            PARTITION_COLUMN, format_string("%d-%s", self._bucket(), partition_type)
        )
        self.write(
            (
                output_df.hint("rebalance", PARTITION_COLUMN)
                if self.bucket_by
                else output_df
            ),
            version,
            PARTITION_COLUMN,
        )

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        return self._read(map(self.folder, versions))

    def read_current(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``keys_df`` on its key columns.

        ``keys_df`` must include the ``bucket_by`` columns. Only the matching buckets are read.
        """
        paths_by_bucket = self.live_parts()
        if keys_df is None:
            return self._current_rows(
                self._read(chain.from_iterable(paths_by_bucket.values()))
            )
        buckets = keys_df.agg(collect_set(self._bucket())).first()[0]
        changelog_df = self._read(
            path for bucket in buckets for path in paths_by_bucket.get(bucket, ())
        )
        matched_df = changelog_df.join(keys_df, keys_df.columns, "left_semi")
        return self._current_rows(matched_df.select(*changelog_df.columns))

    def _layout_names(self) -> list[str]:
        names = (
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith(BUCKET_LAYOUT_PREFIX)
        )
        return [
            name
            for name in names
            if is_write_complete(self.spark, f"{self.path}/{name}")
        ]

    @cached_property
    def _layout(self) -> tuple[StructType, int]:
        """The schema and bucket count, read from the empty ``buckets-<n>`` metadata table."""
        for name in self._layout_names():
            schema = self.spark.read.parquet(f"{self.path}/{name}").schema
            return schema.add(VERSION_COLUMN, "integer"), int(
                name.removeprefix(BUCKET_LAYOUT_PREFIX)
            )
        raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")

    def _bucket(self) -> Column:
        return pmod(F.hash(lit(0), *self.bucket_by), lit(self._layout[1]))

    def _read(self, paths: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(self._layout[0]).option("basePath", self.path)
        return reader.parquet(*paths).drop(PARTITION_COLUMN)

    def _current_rows(self, changelog_df: DataFrame) -> DataFrame:
        value_columns = [
            name
            for name in changelog_df.columns
            if name not in (*self.keys, VERSION_COLUMN)
        ]
        current_values = max_by(struct(*value_columns), struct(*self.precedence)).alias(
            "current"
        )
        return (
            changelog_df.groupBy(*self.keys)
            .agg(current_values)
            .select(*self.keys, "current.*")
        )
