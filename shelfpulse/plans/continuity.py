"""Time series continuity reports: weekly coverage and date gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, to_json

from shelfpulse.columns import SERIES_KEY
from shelfpulse.operators import cadence
from shelfpulse.operators.ranking import desc_order, union_with_labels, asc_order, top_k
from shelfpulse.sources.tables import read_sales
from shelfpulse.workspace import materialize


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between each sales row and the previous row in its series."""
    return cadence.date_gaps(read_sales(spark, data_dir))


def abnormal_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rows whose gap from the previous row in their series is not seven days."""
    return cadence.filter_abnormal_gaps(date_gaps(spark, data_dir))


def gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each gap length, flagging the 20 shortest and 20 longest."""
    return cadence.gap_distribution(read_sales(spark, data_dir))


def gap_extremes(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Return the ``k`` shortest and ``k`` longest gap lengths with their counts."""
    counts = materialize(cadence.gap_counts(read_sales(spark, data_dir)))
    sort_orders = {"shortest": asc_order("gap_days"), "longest": desc_order("gap_days")}
    return union_with_labels(
        {label: top_k(counts, order, k) for label, order in sort_orders.items()}, "side"
    )


def abnormal_gap_counts(
    spark: SparkSession, data_dir: str, n_ranked: int = 10
) -> DataFrame:
    """Count gaps other than seven days by series and length, ranking the most frequent."""
    gap_keys = [*SERIES_KEY, "gap_days"]
    all_counts = cadence.gap_counts(read_sales(spark, data_dir), by=SERIES_KEY)
    abnormal_counts = materialize(cadence.filter_abnormal_gaps(all_counts))
    top_gaps = top_k(
        abnormal_counts, desc_order("n_gaps", *gap_keys), n_ranked, "top_rank"
    ).drop("n_gaps")
    return abnormal_counts.join(broadcast(top_gaps), gap_keys, "left")


def abnormal_gap_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a JSON map of abnormal gap length to count for each series that has such gaps."""
    counts = cadence.filter_abnormal_gaps(
        cadence.gap_counts(read_sales(spark, data_dir), by=SERIES_KEY)
    )
    return cadence.build_gap_maps(counts).select(
        *SERIES_KEY,
        col("n_gaps").alias("n_abnormal"),
        to_json("gaps").alias("gap_counts")
    )


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series has enough date coverage for planning."""
    return cadence.compute_series_coverage(read_sales(spark, data_dir))


def store_closure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temporary store-wide closures, as opposed to gaps in individual departments."""
    return cadence.find_closure_periods(read_sales(spark, data_dir))
