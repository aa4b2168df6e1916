"""Intermediate steps from the three input tables to the merged table, each exposed as a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    MARKDOWN_COLS,
    STORE_WEEK_KEY,
    WEEK_COL,
    WEIGHT_COL,
)
from shelfpulse.functions.dates import calendar_parts
from shelfpulse.functions.parsing import parse_date
from shelfpulse.operators import merge
from shelfpulse.operators.ranking import sort_by_series, asc_order, top_k
from shelfpulse.operators.rows import deduplicate_with_counts
from shelfpulse.sources.tables import (
    read_features,
    read_merge_inputs,
    read_raw,
    read_sales,
    read_stores,
)

PREVIEW_ROWS = 5


def date_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw date string in sales with its parsed date and row count."""
    date_counts = deduplicate_with_counts(
        read_raw(spark, data_dir, "dept_sales"), "date_text"
    )
    return date_counts.select(
        "date_text",
        parse_date("date_text").alias(WEEK_COL),
        col(WEIGHT_COL).alias("n_rows"),
    )


def numeric_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five markdowns per store and week as numbers; unparseable values are null."""
    return read_features(spark, data_dir).select(*STORE_WEEK_KEY, *MARKDOWN_COLS)


def sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store, department and week of every sales row."""
    return read_sales(spark, data_dir).select(*SERIES_WEEK_KEY)


def sales_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add year, month and ISO week columns to sales."""
    return read_sales(spark, data_dir).withColumns(calendar_parts(WEEK_COL))


def sales_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to features on store and week, keeping both holiday flags."""
    return merge.join_features(
        read_sales(spark, data_dir), read_features(spark, data_dir)
    )


def sales_with_one_holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to features, keeping only the holiday flag from features."""
    joined = sales_with_features(spark, data_dir)
    return merge.resolve_duplicate_columns(
        joined, merge.FEATURES_HOLIDAY, merge.SALES_HOLIDAY, HOLIDAY_COL
    )


def sales_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to stores to add store type and size."""
    return merge.join_stores(read_sales(spark, data_dir), read_stores(spark, data_dir))


def retail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged table for downstream Spark processing, without sorting or writing it."""
    return merge.build_retail(*read_merge_inputs(spark, data_dir))


def sales_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales rows sorted by store, department and week."""
    sales = read_sales(spark, data_dir)
    return sort_by_series(sales, sales.count())


def sorted_sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sales rows sorted by series and week, to spot-check keys and dates."""
    sales = read_sales(spark, data_dir).select(*SERIES_WEEK_KEY, SALES_COL)
    return top_k(sales, asc_order(*sales.columns), PREVIEW_ROWS)


def features_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first features rows sorted by store and week."""
    features = read_features(spark, data_dir)
    return top_k(features, asc_order(*features.columns), PREVIEW_ROWS)
