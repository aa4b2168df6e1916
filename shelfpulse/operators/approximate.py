"""Single-pass approximations using bounded-size sketches, for when exact results are too costly.

Each task builds one sketch per group. Sketches over sales rows are merged in two stages, so
that no single task has to merge a group's sketches from every upstream task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

from shelfpulse.columns import SALES_COL, SERIES_WEEK_KEY, SERIES_KEY, WEEK_COL
from shelfpulse.functions.aggregates import money_sum
from shelfpulse.functions.labels import tier_label
from shelfpulse.operators.quantiles import Quantiles
from shelfpulse.operators.rows import attach_scalars, drop_nulls
from shelfpulse.operators.segmentation import TIER_CUTS

# A KLL sketch of this size has a rank error below 0.04 percent with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 8000

# The rank error of the tier cut points is at most 1 / accuracy, or 0.25 percent.
TIER_PERCENTILE_ACCURACY = 400

# 2**14 registers give distinct counts a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

TASKS_PER_MERGE = 1000


def _merge_group_id() -> Column:
    return floor(spark_partition_id() / TASKS_PER_MERGE)


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Quantiles, value: str = SALES_COL
) -> DataFrame:
    """Return each group's exact count and mean, and quantiles within 0.1 percent rank error."""
    partial_sketches = (
        drop_nulls(df, *keys, value)
        .withColumn("merge_group", _merge_group_id())
        .groupBy(*keys, "merge_group")
        .agg(
            count("*").alias("n"),
            money_sum(value).alias("total"),
            kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(quantiles.values()))
    )
    n = F.sum("n")
    return (
        partial_sketches.groupBy(*keys)
        .agg(
            n.alias("n"),
            (money_sum("total") / n).alias("mean"),
            estimates.alias("estimates"),
        )
        .withColumns({name: col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )


def assign_approx_tiers(profile: DataFrame) -> DataFrame:
    """Add approximate cut points and the ``stability_tier`` derived from them."""
    cut_points = percentile_approx(
        "cv_sales", list(TIER_CUTS), TIER_PERCENTILE_ACCURACY
    )
    cut_points_df = profile.agg(
        cut_points[0].alias("low_cut"), cut_points[1].alias("high_cut")
    )
    return attach_scalars(profile, cut_points_df).withColumn(
        "stability_tier", tier_label("cv_sales", "low_cut", "high_cut")
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    # Union the sketch with itself: the estimate of an unmerged sketch depends on row order.
    merged_sketch = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))


def approx_period_coverage(sales: DataFrame) -> DataFrame:
    """Return row counts and approximate store and series counts by month, by year and overall.

    Sketches are built per month only, then unioned for the yearly and overall estimates.
    """
    monthly_sketches = (
        drop_nulls(sales, *SERIES_WEEK_KEY)
        .withColumns(
            {"month": trunc(WEEK_COL, "month"), "merge_group": _merge_group_id()}
        )
        .groupBy("month", "merge_group")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("store", HLL_LG_CONFIG_K).alias("stores"),
            hll_sketch_agg(xxhash64(*SERIES_KEY), HLL_LG_CONFIG_K).alias("pairs"),
        )
    )
    month, year = (date_format("month", pattern) for pattern in ("yyyy-MM", "yyyy"))
    periods = array(month, year, lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_distinct_count("stores").alias("approx_stores"),
            _estimate_distinct_count("pairs").alias("approx_pairs"),
        )
    )
