"""Store comparison reports by type, size and demand volatility."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.operators import stores
from shelfpulse.operators.binning import compute_histogram
from shelfpulse.operators.stores import N_RANKED, N_SIZE_BINS
from shelfpulse.sources.tables import read_sales, read_stores
from shelfpulse.workspace import materialize


def store_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize weekly sales by store type, ranked by mean sales."""
    return stores.store_type_summary(
        read_sales(spark, data_dir), read_stores(spark, data_dir)
    )


def selling_store_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the store size for each store in the stores table that has sales."""
    stores_with_sales = stores.filter_stores_with_sales(
        read_sales(spark, data_dir), read_stores(spark, data_dir)
    )
    return stores_with_sales.select("store", "store_size")


def store_size_bins(
    spark: SparkSession, data_dir: str, n_bins: int = N_SIZE_BINS
) -> DataFrame:
    """Assign each store with sales to a size bin (quintiles by default)."""
    sales_df = read_sales(spark, data_dir)
    stores_df = read_stores(spark, data_dir)
    binned, bins = stores.assign_size_bins(sales_df, stores_df, n_bins)
    return binned.join(bins, "size_bin", "left").select(
        "store", "store_size", *bins.columns
    )


def size_bin_summary(
    spark: SparkSession, data_dir: str, n_bins: int = N_SIZE_BINS
) -> DataFrame:
    """Summarize weekly sales by store size bin (quintiles by default)."""
    sales_df = read_sales(spark, data_dir)
    stores_df = read_stores(spark, data_dir)
    return stores.size_bin_summary(sales_df, stores_df, n_bins)


def store_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and coefficient of variation (CV) of sales for each store."""
    return stores.store_volatility(read_sales(spark, data_dir))


def store_volatility_ranking(
    spark: SparkSession, data_dir: str, k: int = N_RANKED
) -> DataFrame:
    """Return the stores with the highest and lowest demand volatility."""
    return stores.store_volatility_ranking(read_sales(spark, data_dir), k)


def store_cv_histogram(
    spark: SparkSession, data_dir: str, n_bins: int = 30
) -> DataFrame:
    """Compute a histogram of sales CV across stores with positive mean sales."""
    positive_mean_stores = store_volatility(spark, data_dir).filter(
        col("mean_sales") > 0
    )
    return compute_histogram(
        materialize(positive_mean_stores.select("cv_sales")), "cv_sales", n_bins
    )
