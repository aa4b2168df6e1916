"""Readers for directories of CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    replace,
    url_decode,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shelfpulse.sources.schemas import SchemaError, find_missing_columns
from shelfpulse.workspace import broadcast_if_small, stage


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read well-formed CSV files with a common header, failing on the first malformed record.

    Schema fields are matched by header name, not by position; without a schema, types are inferred.
    Empty fields, ``NA`` and ``NaN`` are read as null. ``multi_line`` allows line breaks in quoted
    fields, but each file is then read by a single task. For untrusted files, use :func:`read_lines`.
    """
    reader = spark.read.options(
        header=True,
        nullValue="NA",
        escape='"',
        multiLine=multi_line,
        mode="FAILFAST",
        enforceSchema=False,
    )
    if schema is None:
        df = reader.csv(path, inferSchema=True)
    else:
        untyped_df = reader.csv(path)
        if missing := find_missing_columns(untyped_df, schema.names):
            raise SchemaError(f"{path}: the header lacks {', '.join(missing)}")
        ordered_fields = [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in untyped_df.columns
        ]
        df = reader.schema(StructType(ordered_fields)).csv(path).select(*schema.names)

    null_sentinels = {StringType(): "", DoubleType(): float("nan")}
    return df.withColumns(
        {
            field.name: nullif(
                col(f"`{field.name}`"), lit(null_sentinels[field.dataType])
            )
            for field in df.schema
            if field.dataType in null_sentinels
        }
    )


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read all files in a directory as ``(file_path, line_no, line)`` rows.

    Large files are read in splits, and lines within a split get consecutive IDs. Per-split line
    counts convert the IDs to line numbers without shuffling the lines. Split boundaries depend on
    the number of active executors, so the lines are staged to keep their IDs stable.
    """
    split_key = ["file_uri", "split_start"]
    raw_lines = spark.read.text(directory, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("id"),
        col("value").alias("line"),
    )
    lines = stage(raw_lines, "csv-lines")
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_uri").orderBy("split_start")
    )
    # Escape literal plus signs in the path, which url_decode would otherwise convert to spaces.
    decoded_path = url_decode(replace("file_uri", lit("+"), lit("%2B")))
    offsets = (
        lines.groupBy(*split_key)
        .agg(count("*").alias("n_lines"), F.max("id").alias("last_id"))
        .select(
            *split_key,
            decoded_path.alias("file_path"),
            (cumulative_lines - col("last_id")).alias("offset"),
        )
    )
    return lines.join(broadcast_if_small(offsets), split_key).select(
        "file_path", (col("id") + col("offset")).alias("line_no"), "line"
    )
