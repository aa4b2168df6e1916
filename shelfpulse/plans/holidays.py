"""Holiday effect reports. Uses the features table's holiday flag and drops rows where it is null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    SERIES_KEY,
    STORE_WEEK_KEY,
    WEIGHT_COL,
)
from shelfpulse.operators import merge, uplift
from shelfpulse.operators.binning import N_BINS
from shelfpulse.operators.quantiles import QUARTILES
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.operators.skew import size_aware_join
from shelfpulse.sources.tables import read_features, read_sales
from shelfpulse.workspace import cached, apply_with_cache


def _load_holiday_amounts(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    joined = merge.with_weighted_features(
        read_sales(spark, data_dir), read_features(spark, data_dir), HOLIDAY_COL
    )
    return drop_nulls(joined, HOLIDAY_COL, *keys).select(
        *keys, HOLIDAY_COL, SALES_COL, WEIGHT_COL
    )


def holiday_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sales distribution in holiday and non-holiday weeks."""
    return apply_with_cache(
        _load_holiday_amounts(spark, data_dir),
        uplift.event_summary,
        HOLIDAY_COL,
        QUARTILES,
    )


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in holiday and non-holiday weeks, including mean and median uplift."""
    return apply_with_cache(
        _load_holiday_amounts(spark, data_dir), uplift.holiday_uplift
    )


def holiday_uplift_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holiday uplift per series, since the overall uplift masks large differences."""
    return apply_with_cache(
        _load_holiday_amounts(spark, data_dir, *SERIES_KEY),
        uplift.holiday_uplift_by_pair,
    )


def holiday_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged rows that fall in holiday weeks."""
    sales = read_sales(spark, data_dir).drop(HOLIDAY_COL)
    holidays = (
        read_features(spark, data_dir).filter(col(HOLIDAY_COL)).select(*STORE_WEEK_KEY)
    )
    return size_aware_join(sales, holidays, STORE_WEEK_KEY, "inner").select(
        *SERIES_WEEK_KEY, SALES_COL
    )


def holiday_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holiday sales row with its difference from the non-holiday median."""
    with cached(_load_holiday_amounts(spark, data_dir)) as weighted_sales:
        baseline = uplift.compute_non_holiday_median(weighted_sales)
    return holiday_week_sales(spark, data_dir).withColumns(
        {"baseline": baseline, "delta": col(SALES_COL) - baseline}
    )


def holiday_delta_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute a histogram of differences between holiday sales and the non-holiday median."""
    return apply_with_cache(
        _load_holiday_amounts(spark, data_dir), uplift.holiday_delta_histogram, n_bins
    )
