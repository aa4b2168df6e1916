"""Volume and volatility quadrants of store-department series, with a representative for each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from shelfpulse.columns import SERIES_KEY
from shelfpulse.functions.labels import series_label
from shelfpulse.operators import segmentation
from shelfpulse.operators.binning import N_BINS, compute_histogram
from shelfpulse.operators.profiling import value_counts
from shelfpulse.operators.rows import reindex_by_categories, filter_by_keys
from shelfpulse.operators.summaries import to_sales_stats, describe_small_groups
from shelfpulse.sources.tables import read_sales

QUADRANT_COLUMNS = ("quadrant", "volume_bucket", "stability_bucket")


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.build_pair_profile(read_sales(spark, data_dir))


def pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales volume and volatility for every series, regardless of its length."""
    summary = describe_small_groups(read_sales(spark, data_dir), SERIES_KEY)
    return to_sales_stats(summary, "n_weeks").select(
        *SERIES_KEY,
        "n_weeks",
        "mean_sales",
        "median_sales",
        "std_sales",
        "total_sales",
        "cv_sales"
    )


def pair_volume_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = N_BINS
) -> DataFrame:
    """Compute a histogram of average weekly sales per series."""
    return compute_histogram(_profile(spark, data_dir), "mean_sales", n_bins)


def sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank series by total sales, with cumulative shares to show revenue concentration."""
    return segmentation.sales_concentration(read_sales(spark, data_dir))


def demand_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series to one of four quadrants by volume and volatility."""
    quadrants = segmentation.demand_quadrants(_profile(spark, data_dir))
    return quadrants.drop("std_sales", "total_sales")


def demand_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lookup table of each series' volume and stability buckets."""
    return demand_quadrants(spark, data_dir).select(
        *SERIES_KEY, "volume_bucket", "stability_bucket"
    )


def quadrant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series in each quadrant."""
    return value_counts(
        demand_quadrants(spark, data_dir), QUADRANT_COLUMNS, "pair_count"
    )


def quadrant_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quadrant counts in a fixed order for charts; empty quadrants have a null count."""
    counts = quadrant_counts(spark, data_dir).select("quadrant", "pair_count")
    return reindex_by_categories(
        counts, "quadrant", segmentation.QUADRANTS, "quadrant_no"
    )


def pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a legend label for each series from its store, department and quadrant."""
    label = series_label(*SERIES_KEY, "quadrant").alias("label")
    return demand_quadrants(spark, data_dir).select(*SERIES_KEY, label)


def quadrant_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' distance from the centre of its quadrant."""
    distances = segmentation.with_quadrant_distance(demand_quadrants(spark, data_dir))
    return distances.select(*SERIES_KEY, "quadrant", "distance")


def representative_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most representative series in each quadrant."""
    quadrants = segmentation.demand_quadrants(_profile(spark, data_dir))
    return segmentation.select_representative_pairs(quadrants).select(
        "quadrant", *SERIES_KEY, "n_weeks", "mean_sales", "std_sales", "cv_sales"
    )


def representative_pair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unaggregated sales rows of the representative series (at most four)."""
    representatives = broadcast(representative_pairs(spark, data_dir))
    return filter_by_keys(read_sales(spark, data_dir), representatives, SERIES_KEY)


def representative_pair_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and mean-normalised weekly sales for each quadrant's representative series."""
    sales = read_sales(spark, data_dir)
    return segmentation.get_representative_series(
        sales, demand_quadrants(spark, data_dir)
    )


def representative_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled weekly totals for the representative series (at most four)."""
    return representative_pair_series(spark, data_dir).drop("sales_index")
