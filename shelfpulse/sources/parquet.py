"""Full-overwrite writes of Parquet tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.sources.filesystem import list_child_names, exists

# Spark creates this marker file once every task of a write has committed.
SUCCESS_MARKER = "_SUCCESS"

# Override cluster defaults: restarts rely on the marker and on overwrites replacing all partitions.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, **options: object
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back.

    Raises ``FileExistsError`` without writing if the path contains files unrelated to the table.
    """
    allowed_prefixes = ("part-", "_", *(f"{column}=" for column in partition_by))
    unexpected_files = [
        n
        for n in list_child_names(df.sparkSession, path)
        if not n.startswith(allowed_prefixes)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} holds files that are no part of the table: {unexpected_files[:5]}"
        )
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS, **options)
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_if_absent(
    spark: SparkSession, build: Callable[[], DataFrame], path: str, **options: object
) -> DataFrame:
    """Return the table at ``path``, building and writing it only if no completed write exists."""
    if is_write_complete(spark, path):
        return spark.read.parquet(path)
    return write_parquet(build(), path, **options)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has a success marker, which an interrupted write would lack."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")
