"""Reports on markdowns and other external factors, and their effect on sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from shelfpulse.columns import (
    SALES_COL,
    CONDITION_COLS,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    MARKDOWN_TOTAL_COL,
    MARKDOWN_COLS,
    PROMO_COL,
    STORE_WEEK_KEY,
    WEEK_COL,
    WEIGHT_COL,
)
from shelfpulse.functions import markdowns
from shelfpulse.operators import merge, uplift
from shelfpulse.operators.correlation import compute_correlations
from shelfpulse.operators.excerpts import sample_markdown_rows
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.operators.sampling import SAMPLE_SEED, SAMPLE_SIZE
from shelfpulse.sources.tables import read_features, read_sales, read_stores
from shelfpulse.workspace import apply_with_cache


def filled_markdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return markdowns per store and week with nulls filled with 0, for use as model features."""
    filled_cols = (markdowns.fill_missing(name).alias(name) for name in MARKDOWN_COLS)
    return read_features(spark, data_dir).select(*STORE_WEEK_KEY, *filled_cols)


def promotion_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total markdown for each store and week."""
    features = read_features(spark, data_dir)
    return features.select(
        *STORE_WEEK_KEY, markdowns.markdown_total().alias(MARKDOWN_TOTAL_COL)
    )


def promotion_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count store-weeks by number of active markdown types, from zero to five."""
    active_count = markdowns.markdown_active_count().alias("markdown_active_count")
    return (
        read_features(spark, data_dir)
        .groupBy(active_count)
        .agg(count("*").alias("n_rows"))
    )


def promotion_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the features rows in each week, in total and with an active promotion."""
    return (
        drop_nulls(read_features(spark, data_dir), WEEK_COL)
        .groupBy(WEEK_COL)
        .agg(
            count("*").alias("n_rows"),
            count_if(markdowns.markdown_active_flag()).alias("n_promoted"),
        )
    )


def markdown_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged row's markdown total, active markdown count and promotion flag."""
    joined = merge.with_features(
        read_sales(spark, data_dir),
        read_features(spark, data_dir),
        *merge.NO_PROMOTION_DEFAULTS
    )
    return joined.select(*SERIES_WEEK_KEY, SALES_COL, *merge.NO_PROMOTION_DEFAULTS)


def _load_weighted_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return merge.with_weighted_features(
        read_sales(spark, data_dir), read_features(spark, data_dir), *columns
    )


def promo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the sales distribution in weeks with and without markdowns."""
    weighted_sales = _load_weighted_rows(spark, data_dir, PROMO_COL).select(
        PROMO_COL, SALES_COL, WEIGHT_COL
    )
    return apply_with_cache(weighted_sales, uplift.event_summary, PROMO_COL)


def promo_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales in weeks with and without markdowns, including mean and median uplift."""
    weighted_sales = _load_weighted_rows(spark, data_dir, PROMO_COL).select(
        PROMO_COL, SALES_COL, WEIGHT_COL
    )
    return apply_with_cache(weighted_sales, uplift.promo_uplift)


def promo_uplift_by_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion uplift by department, month, store type and holiday flag."""
    joined = merge.join_stores(
        _load_weighted_rows(spark, data_dir, HOLIDAY_COL, PROMO_COL),
        read_stores(spark, data_dir),
    )
    weighted_sales = joined.select(
        "dept", WEEK_COL, "store_type", HOLIDAY_COL, PROMO_COL, SALES_COL, WEIGHT_COL
    )
    return apply_with_cache(weighted_sales, uplift.promo_uplift_by_context)


def markdown_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each department's sales by markdown band: 0 is no markdown, 1-5 are quintiles."""
    joined = _load_weighted_rows(spark, data_dir, MARKDOWN_TOTAL_COL)
    weighted_sales = joined.select("dept", MARKDOWN_TOTAL_COL, SALES_COL, WEIGHT_COL)
    return apply_with_cache(weighted_sales, uplift.markdown_response_curve)


def markdown_sales_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a deterministic sample of merged rows for plotting sales against total markdown."""
    return sample_markdown_rows(
        read_sales(spark, data_dir), read_features(spark, data_dir), size, seed
    )


def driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each department's sales with temperature, prices, unemployment and markdowns."""
    driver_cols = (*CONDITION_COLS, MARKDOWN_TOTAL_COL)
    joined = _load_weighted_rows(spark, data_dir, *driver_cols)
    return compute_correlations(joined, ["dept"], driver_cols, "driver")
