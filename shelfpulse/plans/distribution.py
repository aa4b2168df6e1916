"""Weekly sales distribution reports: quantiles, tails, histograms and extremes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, try_divide

from shelfpulse.columns import (
    SALES_COL,
    CONDITION_COLS,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    PROMO_COL,
    WEIGHT_COL,
)
from shelfpulse.functions.arithmetic import signed_log
from shelfpulse.operators import boxplot, merge
from shelfpulse.operators.binning import N_BINS, compute_histogram
from shelfpulse.operators.excerpts import get_top_k_merged_rows
from shelfpulse.operators.ranking import union_with_labels
from shelfpulse.operators.rows import attach_scalars, unpivot_stats, drop_nulls
from shelfpulse.operators.sampling import (
    SAMPLE_SEED,
    SAMPLE_SIZE,
    sample_rows,
    with_max_copies,
)
from shelfpulse.operators.summaries import (
    describe_measure,
    profile_distribution,
    compute_group_moments,
)
from shelfpulse.operators.uplift import event_box_stats
from shelfpulse.sources.tables import read_features, read_sales
from shelfpulse.workspace import apply_with_cache

N_EXTREMES = 10


def sales_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the scale, exact percentiles and tail shape of weekly sales, one statistic per row."""
    return profile_distribution(read_sales(spark, data_dir))


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sales count, total, mean and standard deviation in one pass, one per row."""
    summary = compute_group_moments(read_sales(spark, data_dir), []).withColumnRenamed(
        "n", "count"
    )
    return unpivot_stats(summary, "statistic", "value", "double")


def standardized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales row with a ``z_score`` based on the overall mean and standard deviation."""
    sales = read_sales(spark, data_dir)
    z_score = try_divide(col(SALES_COL) - col("mean"), col("std")).alias("z_score")
    return attach_scalars(sales, compute_group_moments(sales, [])).select(
        *SERIES_WEEK_KEY, SALES_COL, z_score
    )


def condition_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for temperature, fuel price, price index and unemployment."""
    unpivoted = read_features(spark, data_dir).unpivot(
        [], list(CONDITION_COLS), "measure", "value"
    )
    return describe_measure(unpivoted, ["measure"], "value")


def sales_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute a histogram of weekly sales with equal-width bins."""
    return compute_histogram(read_sales(spark, data_dir), SALES_COL, n_bins)


def signed_log_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a signed log transform to sales, preserving negative values (returns) and zeros."""
    sales = drop_nulls(read_sales(spark, data_dir), SALES_COL)
    return sales.select(
        *SERIES_WEEK_KEY, SALES_COL, signed_log(SALES_COL).alias("signed_log")
    )


def signed_log_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute a weekly sales histogram on a signed log scale, which compresses the long tail."""
    return compute_histogram(read_sales(spark, data_dir), signed_log(SALES_COL), n_bins)


def sales_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for weekly sales: overall, by holiday and by promotion."""
    joined = merge.with_weighted_features(
        read_sales(spark, data_dir),
        read_features(spark, data_dir),
        HOLIDAY_COL,
        PROMO_COL,
    )
    return apply_with_cache(
        joined.select(HOLIDAY_COL, PROMO_COL, SALES_COL, WEIGHT_COL), event_box_stats
    )


def sales_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rows outside the whiskers of the overall box plot."""
    return boxplot.find_box_outliers(
        read_sales(spark, data_dir).select(*SERIES_WEEK_KEY, SALES_COL)
    )


def top_sales(spark: SparkSession, data_dir: str, k: int = N_EXTREMES) -> DataFrame:
    """Return the ``k`` highest weekly sales with their keys and holiday flag."""
    sales = read_sales(spark, data_dir)
    features = read_features(spark, data_dir)
    return get_top_k_merged_rows(sales, features, desc(SALES_COL), k)


def bottom_sales(spark: SparkSession, data_dir: str, k: int = N_EXTREMES) -> DataFrame:
    """Return the ``k`` lowest weekly sales with their keys and holiday flag."""
    sales = read_sales(spark, data_dir)
    features = read_features(spark, data_dir)
    return get_top_k_merged_rows(sales, features, asc(SALES_COL), k)


def extreme_sales(spark: SparkSession, data_dir: str, k: int = N_EXTREMES) -> DataFrame:
    """Return the ``k`` highest and ``k`` lowest weekly sales to sanity-check extreme values."""
    extremes = {
        "highest": top_sales(spark, data_dir, k),
        "lowest": bottom_sales(spark, data_dir, k),
    }
    return union_with_labels(extremes, "side")


def sales_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a deterministic sample of sales rows, small enough to explore on one machine."""
    return sample_rows(with_max_copies(read_sales(spark, data_dir)), size, seed)
