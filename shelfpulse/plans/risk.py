"""Demand risk reports: stability tiers, their sales shares, and high-risk series to monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.columns import SERIES_KEY
from shelfpulse.functions.labels import TIERS
from shelfpulse.operators import merge, segmentation
from shelfpulse.operators.profiling import value_counts
from shelfpulse.operators.ranking import desc_order, union_with_labels
from shelfpulse.operators.rows import reindex_by_categories
from shelfpulse.sources.tables import read_sales, read_stores


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return segmentation.build_pair_profile(
        read_sales(spark, data_dir), segmentation.MIN_WEEKS
    )


def established_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for series with enough weeks of history for a meaningful CV."""
    return segmentation.compute_pair_stats(
        read_sales(spark, data_dir), segmentation.MIN_WEEKS
    )


def stability_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the risk table by assigning a stability tier to each series with enough history."""
    return segmentation.assign_stability_tiers(_profile(spark, data_dir))


def stability_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales share of stable, semi-volatile and highly volatile series."""
    summary = segmentation.summarize_tiers(stability_tiers(spark, data_dir))
    return summary.orderBy(*desc_order("sales_share", "stability_tier"))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the series in each tier."""
    return value_counts(
        stability_tiers(spark, data_dir), ["stability_tier"], "pair_count"
    )


def tier_chart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return series counts and sales per tier in fixed chart order, with nulls for empty tiers."""
    summary = segmentation.summarize_tiers(stability_tiers(spark, data_dir))
    tier_metrics = summary.select("stability_tier", "pair_count", "total_sales")
    return reindex_by_categories(tier_metrics, "stability_tier", TIERS, "tier_no")


def stability_tier_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' tier with two variants that avoid classifying net returns as stable."""
    cv_modes = {
        "signed_tier": "signed",
        "abs_tier": "abs",
        "positive_tier": "positive_only",
    }
    tiered = segmentation.with_tiers(_profile(spark, data_dir), **cv_modes)
    return tiered.select(*SERIES_KEY, "mean_sales", *cv_modes)


def high_impact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all series that are both high-volume and highly volatile."""
    flagged = segmentation.with_high_impact(stability_tiers(spark, data_dir))
    return flagged.filter(col("is_high_impact")).drop("is_high_impact")


def high_impact_risk(
    spark: SparkSession, data_dir: str, k: int = segmentation.N_HIGH_IMPACT
) -> DataFrame:
    """Return the ``k`` largest high-impact series, where forecast errors cost the most."""
    return segmentation.high_impact_risk(stability_tiers(spark, data_dir), k)


def watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-impact series and series with negative mean sales, labeled by reason."""
    flagged = segmentation.with_high_impact(stability_tiers(spark, data_dir))
    series_by_reason = {
        "high impact": flagged.filter(col("is_high_impact")),
        "net returns": flagged.filter(col("mean_sales") < 0),
    }
    return union_with_labels(series_by_reason, "reason").select(
        "reason", *SERIES_KEY, "mean_sales", "cv_sales"
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year tier transitions to show whether volatility is structural."""
    return segmentation.count_tier_transitions(read_sales(spark, data_dir))


def store_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per store with its type and its share of highly volatile sales."""
    scorecard = segmentation.build_store_scorecard(stability_tiers(spark, data_dir))
    stores = read_stores(spark, data_dir)
    return merge.join_stores(scorecard, stores).select(
        *stores.columns, *scorecard.columns[1:]
    )
