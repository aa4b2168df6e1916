"""Typed readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

import datetime
from collections.abc import Iterable
from contextlib import suppress
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, date_add, date_format, lit

from shelfpulse.columns import (
    SALES_COL,
    CONDITION_COLS,
    HOLIDAY_COL,
    MARKDOWN_COLS,
    SERIES_KEY,
    WEEK_COL,
)
from shelfpulse.functions.parsing import parse_date, parse_decimal
from shelfpulse.limits import MIN_SCAN_TASKS, estimate_scan_task_count
from shelfpulse.sources.filesystem import get_size_bytes
from shelfpulse.sources.schemas import (
    INPUT_SCHEMAS,
    RETAIL_SCHEMA,
    check_schema,
    find_missing_columns,
)

# The columns that each input table contributes to the merged table.
RETAIL_COLUMNS_BY_INPUT = {
    "dept_sales": (*SERIES_KEY, "date_text", SALES_COL),
    "store_features": (*CONDITION_COLS, *MARKDOWN_COLS, HOLIDAY_COL),
    "stores": ("store_type", "store_size"),
}
MERGE_INPUTS = tuple(RETAIL_COLUMNS_BY_INPUT)

# Range of the dd/MM/yyyy date lookup table used to avoid parsing: a fixed 14,610 rows.
DATE_LOOKUP_START = datetime.date(2005, 1, 1)
DATE_LOOKUP_END = datetime.date(2045, 1, 1)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data directory, either a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def check_inputs(
    spark: SparkSession, data_dir: str, names: Iterable[str] = MERGE_INPUTS
) -> None:
    """Validate stored schemas against the declared ones, which read missing columns as null."""
    for name in names:
        check_schema(
            spark.read.parquet(table_path(data_dir, name)), INPUT_SCHEMAS[name], name
        )


def find_missing_retail_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the merged table's required columns that are missing from the stored inputs."""
    missing = set()
    for name in MERGE_INPUTS:
        stored_df = spark.read.parquet(table_path(data_dir, name))
        missing.update(find_missing_columns(stored_df, RETAIL_COLUMNS_BY_INPUT[name]))
    return [
        name
        for name in RETAIL_SCHEMA.names
        if ("date_text" if name == WEEK_COL else name) in missing
    ]


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema and no transformations."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_in_splits(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like :func:`read_raw`, keeping the input size per task bounded as it grows.

    Spark splits files using the config of the session that opened them. Large tables are therefore
    read in a copy of the session, leaving the caller's config and other scans unaffected.
    """
    df = read_raw(spark, data_dir, name)
    n_tasks = estimate_scan_task_count(
        spark, get_size_bytes(spark, table_path(data_dir, name))
    )
    if n_tasks is None:
        return df
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        # The session config may include application-level settings, which cannot be set at runtime.
        with suppress(AnalysisException):
            scan_session.conf.set(key, value)
    scan_session.conf.set(MIN_SCAN_TASKS, n_tasks)
    # A union uses its left side's session, so start with an empty DataFrame from the caller's.
    return df.filter(lit(False)).union(read_raw(scan_session, data_dir, name))


def with_week_date(raw_df: DataFrame) -> DataFrame:
    """Replace ``date_text`` with ``week_date``, which is null for unparseable dates.

    Parsing a date costs several times more than scanning its row, and there are only a few hundred
    distinct date strings. They are resolved through a small broadcast lookup table, with parsing as
    the fallback. Spark eliminates the lookup join from queries that do not use the date.
    """
    week_date = coalesce("known_date", parse_date("date_text")).alias(WEEK_COL)
    joined = raw_df.join(
        broadcast(_build_date_lookup(raw_df.sparkSession)), "date_text", "left"
    )
    return joined.select(
        *(week_date if name == "date_text" else name for name in raw_df.columns)
    )


def _build_date_lookup(spark: SparkSession) -> DataFrame:
    days = spark.range((DATE_LOOKUP_END - DATE_LOOKUP_START).days, numPartitions=1)
    day = date_add(lit(DATE_LOOKUP_START), col("id").cast("int"))
    # Grouping tells the optimizer that the join key is unique, which enables join elimination.
    return days.groupBy(date_format(day, "dd/MM/yyyy").alias("date_text")).agg(
        F.min(day).alias("known_date")
    )


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sales by store, department and week."""
    return with_week_date(read_in_splits(spark, data_dir, "dept_sales"))


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read external conditions and promotions by store and week; non-numeric markdowns are null."""
    features = with_week_date(read_raw(spark, data_dir, "store_features"))
    return features.withColumns({name: parse_decimal(name) for name in MARKDOWN_COLS})


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store dimension table."""
    return read_raw(spark, data_dir, "stores")


class MergeInputs(NamedTuple):
    """The three typed input tables that are joined to build the merged table."""

    sales: DataFrame
    features: DataFrame
    stores: DataFrame


def read_merge_inputs(spark: SparkSession, data_dir: str) -> MergeInputs:
    """Read the sales, features and stores tables."""
    return MergeInputs(
        read_sales(spark, data_dir),
        read_features(spark, data_dir),
        read_stores(spark, data_dir),
    )
