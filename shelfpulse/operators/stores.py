"""Compare stores by type, size and demand volatility."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfpulse.columns import SALES_COL
from shelfpulse.operators.binning import assign_quantile_bins
from shelfpulse.operators.merge import join_stores
from shelfpulse.operators.profiling import value_counts
from shelfpulse.operators.ranking import (
    desc_order,
    union_with_labels,
    asc_order,
    top_k,
    with_rank,
)
from shelfpulse.operators.rows import filter_by_keys, drop_nulls
from shelfpulse.operators.summaries import (
    to_sales_stats,
    describe_large_groups,
    compute_group_moments,
)
from shelfpulse.workspace import materialize, apply_with_cache

N_SIZE_BINS = 5
N_RANKED = 10

SALES_STAT_COLUMNS = ("n_sales", "mean_sales", "median_sales", "std_sales")


def summarize_sales_by_attribute(
    sales: DataFrame, stores: DataFrame, attribute: str
) -> DataFrame:
    """Compute sales statistics grouped by the ``attribute`` column of ``stores``."""
    joined = drop_nulls(join_stores(sales, stores), attribute).select(
        attribute, SALES_COL
    )
    summary = apply_with_cache(joined, describe_large_groups, [attribute])
    return to_sales_stats(summary).select(attribute, *SALES_STAT_COLUMNS)


def store_type_summary(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Summarize sales by store type, ranked by mean sales."""
    summary = summarize_sales_by_attribute(sales, stores, "store_type")
    ranked = with_rank(summary, desc_order("mean_sales", "store_type"))
    return ranked.select("store_type", "rank", *SALES_STAT_COLUMNS)


def filter_stores_with_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Filter ``stores`` to those with at least one sales row."""
    return filter_by_keys(stores, sales.select("store").distinct(), ["store"])


def assign_size_bins(
    sales: DataFrame, stores: DataFrame, n_bins: int = N_SIZE_BINS
) -> tuple[DataFrame, DataFrame]:
    """Return stores that have sales with their ``size_bin``, and the bins. Each store counts once."""
    store_sizes = drop_nulls(
        filter_stores_with_sales(sales, stores), "store_size"
    ).select("store", "store_size")
    binned, bins = assign_quantile_bins(
        materialize(store_sizes), "store_size", n_bins, "size_bin"
    )
    return binned, bins.withColumnsRenamed(
        {"lower": "lower_size", "upper": "upper_size"}
    )


def size_bin_summary(
    sales: DataFrame, stores: DataFrame, n_bins: int = N_SIZE_BINS
) -> DataFrame:
    """Summarize store counts and sales per equal-frequency store size bin, including empty bins."""
    binned, bins = assign_size_bins(sales, stores, n_bins)
    return (
        bins.join(value_counts(binned, ["size_bin"], "n_stores"), "size_bin", "left")
        .join(
            summarize_sales_by_attribute(sales, binned, "size_bin"), "size_bin", "left"
        )
        .fillna({"n_stores": 0, "n_sales": 0})
    )


def store_volatility(sales: DataFrame) -> DataFrame:
    """Compute mean, std and CV of each store's sales rows, including between-department variation."""
    stats = to_sales_stats(compute_group_moments(sales, ["store"]))
    return stats.select("store", "n_sales", "mean_sales", "std_sales", "cv_sales")


def store_volatility_ranking(sales: DataFrame, k: int = N_RANKED) -> DataFrame:
    """Return the top ``k`` stores by CV, and the most and least volatile with positive mean sales."""
    stats = materialize(store_volatility(sales))
    positive_mean_stats = stats.filter(col("mean_sales") > 0)
    rankings = {
        "highest_cv": top_k(stats, desc_order("cv_sales", "store"), k),
        "most_volatile": top_k(positive_mean_stats, desc_order("cv_sales", "store"), k),
        "most_stable": top_k(positive_mean_stats, asc_order("cv_sales", "store"), k),
    }
    return union_with_labels(rankings, "ranking")
