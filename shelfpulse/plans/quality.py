"""Data quality reports: table shapes, null rates, duplicates, and negative or zero sales."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, signum

from shelfpulse.columns import (
    SALES_COL,
    HOLIDAY_COL,
    MARKDOWN_COLS,
    STORE_WEEK_KEY,
    WEEK_COL,
    WEIGHT_COL,
)
from shelfpulse.operators import merge, profiling, validation
from shelfpulse.operators.ranking import union_with_labels
from shelfpulse.operators.rows import deduplicate_with_counts
from shelfpulse.sources.csv_lines import check_headers
from shelfpulse.sources.schemas import RETAIL_SCHEMA
from shelfpulse.sources.tables import (
    MERGE_INPUTS,
    find_missing_retail_columns,
    read_features,
    read_merge_inputs,
    read_raw,
    read_sales,
    read_stores,
)

logger = logging.getLogger(__name__)

HOLIDAY_FLAGS = (merge.SALES_HOLIDAY, merge.FEATURES_HOLIDAY)


def _read_raw_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in MERGE_INPUTS}


def _load_retail_null_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.build_merged_null_mask(*read_merge_inputs(spark, data_dir))


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each incoming CSV file's header for the required columns before loading."""
    return check_headers(read_raw(spark, data_dir, "csv_lines"))


def input_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each input table."""
    shapes = {
        name: profiling.get_table_shape(df)
        for name, df in _read_raw_inputs(spark, data_dir).items()
    }
    return union_with_labels(shapes, "table_name")


def input_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each input table."""
    inputs = _read_raw_inputs(spark, data_dir)
    counts = {name: profiling.duplicate_rows(df) for name, df in inputs.items()}
    return union_with_labels(counts, "table_name")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type and non-null count of each column in the input and merged tables."""
    inputs = _read_raw_inputs(spark, data_dir)
    profiles = {name: profiling.profile_columns(df) for name, df in inputs.items()}
    profiles["retail"] = profiling.profile_columns(
        _load_retail_null_mask(spark, data_dir), RETAIL_SCHEMA, WEIGHT_COL
    )
    return union_with_labels(profiles, "table_name")


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each required column is in the inputs and has non-null values after the merge."""
    is_missing = col("column_name").isin(find_missing_retail_columns(spark, data_dir))
    profile = profiling.profile_columns(
        _load_retail_null_mask(spark, data_dir), RETAIL_SCHEMA, WEIGHT_COL
    )
    return profile.select(
        "column_name",
        (~is_missing).alias("is_present"),
        (col("n_non_null") > 0).alias("has_values"),
    )


def retail_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each column in the merged table."""
    return profiling.compute_null_rates(
        _load_retail_null_mask(spark, data_dir), RETAIL_SCHEMA.names, WEIGHT_COL
    )


def markdown_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each markdown's null rate after the merge, a measure of promotion sparsity."""
    null_mask = validation.build_merged_null_mask(
        read_sales(spark, data_dir).select(*STORE_WEEK_KEY),
        read_features(spark, data_dir).select(*STORE_WEEK_KEY, *MARKDOWN_COLS),
    )
    return profiling.compute_null_rates(null_mask, MARKDOWN_COLS, WEIGHT_COL)


def merge_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each join in the merge for fan-out and unmatched rows."""
    return validation.compute_merge_shape(*read_merge_inputs(spark, data_dir))


def holiday_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holiday flags in sales and features to check that one can safely be dropped."""
    merged = validation.merge_holiday_flags(
        read_sales(spark, data_dir), read_features(spark, data_dir)
    )
    return profiling.compare_columns(merged, *HOLIDAY_FLAGS, weight=WEIGHT_COL)


def holiday_flag_agreement_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two holiday flags by week to locate mismatches."""
    merged = validation.merge_holiday_flags(
        read_sales(spark, data_dir), read_features(spark, data_dir)
    )
    return profiling.compare_columns(
        merged, *HOLIDAY_FLAGS, keys=[WEEK_COL], weight=WEIGHT_COL
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the merged table, distinguishing exact duplicates from conflicts."""
    return validation.duplicate_keys(
        read_sales(spark, data_dir), read_features(spark, data_dir)
    )


def retail_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight pre-analysis checks on the merged table. Failed checks are non-blocking."""
    if missing := find_missing_retail_columns(spark, data_dir):
        logger.warning(
            "The merged table lacks required columns: %s", ", ".join(missing)
        )
    return validation.build_validation_report(
        read_sales(spark, data_dir), read_features(spark, data_dir)
    )


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, store and department counts and the date range of the sales table."""
    return profiling.summarize_coverage(read_sales(spark, data_dir))


def sales_with_sign_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales rows with ``is_negative`` and ``is_zero`` flags added."""
    flags = {f"is_{sign}": flag for sign, flag in profiling.sign_flags().items()}
    return read_sales(spark, data_dir).withColumns(flags)


def sign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often weekly sales are negative (net returns) or zero."""
    return profiling.sign_profile(read_sales(spark, data_dir))


def sign_rates_by_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of negative and zero sales for holiday and non-holiday weeks."""
    sign_counts = deduplicate_with_counts(
        read_sales(spark, data_dir), *STORE_WEEK_KEY, signum(SALES_COL).alias(SALES_COL)
    )
    joined = merge.with_weighted_features(
        sign_counts, read_features(spark, data_dir), HOLIDAY_COL
    )
    rates = profiling.compute_sign_rates(joined, [HOLIDAY_COL], weight=WEIGHT_COL)
    return rates.select(HOLIDAY_COL, "n_rows", "negative_rate", "zero_rate")


def sign_rates_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of negative and zero sales by store type."""
    sign_counts = deduplicate_with_counts(
        read_sales(spark, data_dir), "store", signum(SALES_COL).alias(SALES_COL)
    )
    joined = merge.join_stores(sign_counts, read_stores(spark, data_dir))
    rates = profiling.compute_sign_rates(joined, ["store_type"], weight=WEIGHT_COL)
    return rates.select("store_type", "n_rows", "negative_rate", "zero_rate")


def negative_sales_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of negative and zero sales by store, by department and by week."""
    return profiling.compute_sign_rates_by_dimension(read_sales(spark, data_dir))
