"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64, zeroifnull


def _resolve_path(spark: SparkSession, path: str):
    # PySpark has no public file system API, so use Hadoop's FileSystem through the JVM gateway.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under a path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    matches = fs.globStatus(hadoop_path) or ()
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended for directories created by the current run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of all data files under the paths."""
    listing = spark.read.format("binaryFile").load(
        list(paths), recursiveFileLookup=True
    )
    return listing.select("path", "length", "modificationTime")


def compute_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the names, sizes and modification times of all data files under the paths."""
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return list_files(spark, paths).agg(F.hex(zeroifnull(digest))).first()[0]
