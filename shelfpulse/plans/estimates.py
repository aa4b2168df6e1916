"""Single-pass approximations of reports whose exact versions require multiple passes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from shelfpulse.columns import HOLIDAY_COL, SERIES_KEY, PROMO_COL
from shelfpulse.operators import approximate, merge, segmentation
from shelfpulse.operators.quantiles import PERCENTILES, PERCENTILE_LEVELS, QUARTILES
from shelfpulse.sources.tables import read_features, read_sales


def approx_dept_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's sales percentiles with a rank error of at most 0.1 percent."""
    quantiles = approximate.approx_quantiles(
        read_sales(spark, data_dir), ["dept"], PERCENTILES
    )
    percentile_levels = lit(list(PERCENTILE_LEVELS)).cast("array<bigint>")
    estimates = explode(map_from_arrays(percentile_levels, array(*PERCENTILES)))
    return quantiles.select("dept", "n", estimates.alias("percent", "estimate")).select(
        "dept", "percent", col("n").alias("n_sales"), "estimate"
    )


def approx_event_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales quartiles for each combination of holiday and promotion flags."""
    joined = merge.with_features(
        read_sales(spark, data_dir),
        read_features(spark, data_dir),
        HOLIDAY_COL,
        PROMO_COL,
    )
    quartiles = approximate.approx_quantiles(
        joined, [HOLIDAY_COL, PROMO_COL], QUARTILES
    )
    column_mapping = {"n": "n_sales", "mean": "mean_sales", "median": "median_sales"}
    return quartiles.withColumnsRenamed(column_mapping)


def approx_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct store and series counts by month, by year and overall."""
    return approximate.approx_period_coverage(read_sales(spark, data_dir))


def approx_stability_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stability tiers using thresholds with a rank error of at most 0.5 percent."""
    profile = segmentation.build_pair_profile(
        read_sales(spark, data_dir), segmentation.MIN_WEEKS
    )
    return approximate.assign_approx_tiers(profile.select(*SERIES_KEY, "cv_sales"))
