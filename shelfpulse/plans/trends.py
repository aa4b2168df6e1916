"""Demand trend and seasonality reports, both chain-wide and per series."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.columns import SALES_COL, SERIES_KEY
from shelfpulse.operators import series
from shelfpulse.operators.correlation import peer_correlation
from shelfpulse.operators.segmentation import MIN_WEEKS
from shelfpulse.sources.tables import read_sales
from shelfpulse.workspace import apply_with_cache


def weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide total sales for each date."""
    return series.weekly_totals(read_sales(spark, data_dir), name="total_sales")


def weekly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chain-wide weekly sales with 4-week and 8-week rolling means."""
    return series.compute_sales_trend(read_sales(spark, data_dir))


def seasonality_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weekly sales by ISO week across all years."""
    return series.compute_seasonality(read_sales(spark, data_dir), "week_of_year")


def seasonality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weekly sales by calendar month across all years."""
    return series.compute_seasonality(read_sales(spark, data_dir), "month_of_year")


def pair_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each series by its mean so that patterns are comparable across sales volumes."""
    totals = series.build_pair_series(
        read_sales(spark, data_dir), keep_empty_weeks=True
    )
    return series.sales_index(totals, SERIES_KEY, SALES_COL, keep_if_mean_zero=True)


def pair_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 4-week and 8-week rolling means for each series."""
    return series.with_rolling_means(
        series.build_pair_series(read_sales(spark, data_dir)), SERIES_KEY, SALES_COL
    )


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' weekly sales with the same week of the previous year."""
    return series.with_yoy_growth(series.build_pair_series(read_sales(spark, data_dir)))


def pair_outlier_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the outlier weeks within each series, for exception-based monitoring."""
    return series.find_outlier_weeks(
        series.build_pair_series(read_sales(spark, data_dir)), MIN_WEEKS
    )


def pair_vs_dept_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series with the same department's sales in the other stores."""
    return apply_with_cache(
        series.build_pair_series(read_sales(spark, data_dir)),
        peer_correlation,
        MIN_WEEKS,
    )
