"""Segment series by sales volume and volatility.

Segmentation builds on :func:`build_pair_profile`, which aggregates sales rows per series.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from shelfpulse.columns import SALES_COL, SERIES_WEEK_KEY, SERIES_KEY, WEEK_COL
from shelfpulse.functions.aggregates import money_sum
from shelfpulse.functions.arithmetic import cents, l1_distance
from shelfpulse.functions.labels import (
    HIGHLY_VOLATILE,
    QUADRANT_SEPARATOR,
    STABILITY_LABELS,
    VOLUME_LABELS,
    conditional_label,
    series_label,
    tier_label,
)
from shelfpulse.operators.quantiles import compute_cut_points, exact_quantiles
from shelfpulse.operators.ranking import desc_order, top_k, with_running_totals
from shelfpulse.operators.rows import attach_scalars
from shelfpulse.operators.series import sales_index, weekly_totals
from shelfpulse.operators.summaries import to_sales_stats, compute_group_moments
from shelfpulse.workspace import materialize

# With fewer observations, the coefficient of variation (CV) is too noisy to assign a tier.
MIN_WEEKS = 12

# CV quantiles that separate the three stability tiers.
TIER_CUTS = (0.33, 0.66)

# Quantile threshold for high volume (mean sales) and, in quadrants, for volatility (CV).
HIGH_QUANTILE = 0.75

N_HIGH_IMPACT = 15

# Distances to a quadrant's centre are treated as tied within this tolerance.
DISTANCE_TOLERANCE = 1e-6

QUADRANTS = tuple(
    f"{volume}{QUADRANT_SEPARATOR}{stability}"
    for volume in VOLUME_LABELS
    for stability in STABILITY_LABELS
)

PROFILE_COLUMNS = ("n_weeks", "mean_sales", "std_sales", "total_sales", "cv_sales")

CvMode = Literal["signed", "abs", "positive_only"]


def compute_pair_stats(
    sales: DataFrame, min_weeks: int = 0, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute count, mean, std, total and signed CV per series with at least ``min_weeks`` values."""
    stats = to_sales_stats(compute_group_moments(sales, keys), "n_weeks")
    return stats.filter(col("n_weeks") >= min_weeks).select(*keys, *PROFILE_COLUMNS)


def build_pair_profile(
    sales: DataFrame, min_weeks: int = 0, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Materialize :func:`compute_pair_stats` so thresholds and comparisons use identical values."""
    return materialize(compute_pair_stats(sales, min_weeks, keys))


def demand_quadrants(profile: DataFrame, quantile: float = HIGH_QUANTILE) -> DataFrame:
    """Add each series' volume bucket, stability bucket and resulting quadrant."""
    [volume_threshold], [cv_threshold] = compute_cut_points(
        profile, ["mean_sales", "cv_sales"], [quantile]
    )
    volume = conditional_label(col("mean_sales") >= volume_threshold, *VOLUME_LABELS)
    stability = conditional_label(col("cv_sales") >= cv_threshold, *STABILITY_LABELS)
    buckets = {"volume_bucket": volume, "stability_bucket": stability}
    return profile.withColumns(buckets).withColumn(
        "quadrant", concat_ws(QUADRANT_SEPARATOR, *buckets)
    )


def with_quadrant_distance(quadrants: DataFrame) -> DataFrame:
    """Add each series' L1 ``distance`` to its quadrant's centre (median of mean sales and of CV)."""
    metric_cols = ("mean_sales", "cv_sales")
    quadrant_filters = [col("quadrant") == name for name in QUADRANTS]
    values = [
        when(in_quadrant, col(name))
        for name in metric_cols
        for in_quadrant in quadrant_filters
    ]
    medians = (median for [median] in compute_cut_points(quadrants, values, [0.5]))
    centre = [
        coalesce(
            *(when(in_quadrant, next(medians)) for in_quadrant in quadrant_filters)
        )
        for _ in metric_cols
    ]
    return quadrants.withColumn("distance", l1_distance(metric_cols, centre))


def select_representative_pairs(quadrants: DataFrame) -> DataFrame:
    """Return the series nearest to the centre of each quadrant (at most four rows).

    Ties are broken by lowest store, then department. A series with a null distance is selected
    only if all distances in its quadrant are null.
    """
    distances = with_quadrant_distance(quadrants)
    min_distances = distances.groupBy("quadrant").agg(F.min("distance").alias("least"))
    is_nearest = isnull("least") | (
        col("distance") <= col("least") + DISTANCE_TOLERANCE
    )
    value_cols = [
        name for name in quadrants.columns if name not in (*SERIES_KEY, "quadrant")
    ]
    return (
        distances.join(broadcast(min_distances), "quadrant")
        .filter(is_nearest)
        .groupBy("quadrant")
        .agg(F.min(struct(*SERIES_KEY, *value_cols)).alias("winner"))
        .select("quadrant", "winner.*")
    )


def get_representative_series(sales: DataFrame, quadrants: DataFrame) -> DataFrame:
    """Return labelled weekly totals and the sales index for :func:`select_representative_pairs`."""
    label = series_label(*SERIES_KEY, "quadrant").alias("label")
    selected_pairs = broadcast(
        select_representative_pairs(quadrants).select(*SERIES_KEY, label)
    )
    totals = weekly_totals(
        sales.join(selected_pairs, list(SERIES_KEY)), [*SERIES_KEY, "label"]
    )
    return sales_index(
        totals.select(*SERIES_WEEK_KEY, "label", SALES_COL),
        SERIES_KEY,
        SALES_COL,
        keep_if_mean_zero=True,
    )


def _cv(mode: CvMode) -> Column:
    cv = col("cv_sales")
    return {
        "signed": cv,
        "abs": F.abs(cv),
        "positive_only": when(_has_positive_mean(), cv),
    }[mode]


def _has_positive_mean() -> Column:
    return col("mean_sales") > 0


def with_tiers(
    profile: DataFrame, cuts: tuple[float, float] = TIER_CUTS, **modes: CvMode
) -> DataFrame:
    """Add one tier column per keyword argument, with thresholds computed under its CV mode.

    With ``signed``, a series with negative mean sales (net returns) is classified as stable.
    ``abs`` uses its absolute CV instead, and ``positive_only`` excludes it from the thresholds
    and leaves its tier null.
    """
    thresholds = compute_cut_points(
        profile, [_cv(mode) for mode in modes.values()], cuts
    )
    tier_cols = {}
    for (name, mode), (low, high) in zip(modes.items(), thresholds, strict=True):
        label = tier_label(_cv(mode), lit(low), lit(high))
        tier_cols[name] = (
            when(_has_positive_mean(), label) if mode == "positive_only" else label
        )
    return profile.withColumns(tier_cols)


def assign_stability_tiers(
    profile: DataFrame,
    min_weeks: int = MIN_WEEKS,
    cuts: tuple[float, float] = TIER_CUTS,
    cv_mode: CvMode = "signed",
) -> DataFrame:
    """Build the risk table: series with at least ``min_weeks`` values and their ``stability_tier``."""
    return with_tiers(
        profile.filter(col("n_weeks") >= min_weeks), cuts, stability_tier=cv_mode
    )


def summarize_tiers(tiers: DataFrame) -> DataFrame:
    """Compute series count, average CV and mean sales, total sales and sales share per tier."""
    summary = tiers.groupBy("stability_tier").agg(
        count("*").alias("pair_count"),
        avg("cv_sales").alias("avg_cv"),
        avg("mean_sales").alias("avg_mean_sales"),
        money_sum("total_sales").alias("total_sales"),
    )
    # The unpartitioned window is safe because it covers at most four rows.
    grand_total = F.sum(cents("total_sales")).over(Window.partitionBy()) / 100
    return summary.withColumn(
        "sales_share", try_divide(col("total_sales"), grand_total)
    )


def with_high_impact(tiers: DataFrame, quantile: float = HIGH_QUANTILE) -> DataFrame:
    """Add ``is_high_impact``, flagging highly volatile series with high volume among tiered series."""
    is_volatile = col("stability_tier") == HIGHLY_VOLATILE
    [[volume_threshold]] = compute_cut_points(tiers, ["mean_sales"], [quantile])
    return tiers.withColumn(
        "is_high_impact", is_volatile & (col("mean_sales") >= volume_threshold)
    )


def high_impact_risk(tiers: DataFrame, k: int = N_HIGH_IMPACT) -> DataFrame:
    """Return the top ``k`` high-impact series, ranked by mean sales and then by CV."""
    value_cols = (
        "n_weeks",
        "mean_sales",
        "std_sales",
        "cv_sales",
        "total_sales",
        "stability_tier",
    )
    high_impact = (
        with_high_impact(tiers)
        .filter(col("is_high_impact"))
        .select(*SERIES_KEY, *value_cols)
    )
    return top_k(
        high_impact, [desc("mean_sales"), *desc_order("cv_sales", *SERIES_KEY)], k
    )


def build_store_scorecard(tiers: DataFrame) -> DataFrame:
    """Summarize each store's number of highly volatile series and their share of its sales."""
    is_volatile = col("stability_tier") == HIGHLY_VOLATILE
    volatile_sales = money_sum(when(is_volatile, col("total_sales")))
    return (
        with_high_impact(tiers)
        .groupBy("store")
        .agg(
            count("*").alias("pair_count"),
            count_if(is_volatile).alias("n_highly_volatile"),
            count_if("is_high_impact").alias("n_high_impact"),
            money_sum("total_sales").alias("total_sales"),
            try_divide(volatile_sales, money_sum("total_sales")).alias(
                "volatile_share"
            ),
        )
    )


def count_tier_transitions(
    sales: DataFrame, min_weeks: int = MIN_WEEKS, cuts: tuple[float, float] = TIER_CUTS
) -> DataFrame:
    """Assign tiers per calendar year and count the transitions between consecutive years."""
    sales_with_year = sales.withColumn("from_year", year(WEEK_COL).cast("bigint"))
    profile = build_pair_profile(sales_with_year, min_weeks, [*SERIES_KEY, "from_year"])
    named_cuts = dict(zip(("low_cut", "high_cut"), cuts, strict=True))
    # Small enough to broadcast: one row per calendar year.
    yearly_thresholds = broadcast(
        exact_quantiles(profile, ["from_year"], "cv_sales", named_cuts)
    )
    next_year_window = (
        Window.partitionBy(*SERIES_KEY).orderBy("from_year").rangeBetween(1, 1)
    )
    transitions = (
        profile.join(yearly_thresholds, "from_year")
        .withColumn("from_tier", tier_label("cv_sales", "low_cut", "high_cut"))
        .withColumn("to_tier", F.max("from_tier").over(next_year_window))
        .filter(col("to_tier").isNotNull())
        .groupBy("from_year", "from_tier", "to_tier")
        .agg(count("*").alias("pair_count"))
    )
    from_tier_total = F.sum("pair_count").over(
        Window.partitionBy("from_year", "from_tier")
    )
    return transitions.withColumn("share", col("pair_count") / from_tier_total)


def sales_concentration(
    sales: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Rank all series by total sales and add their individual and cumulative sales shares."""
    totals = materialize(
        compute_group_moments(sales, keys).select(
            *keys, F.round("total", 2).alias("total_sales")
        )
    )
    ranked = with_running_totals(
        totals,
        desc_order("total_sales", *keys),
        rank=lit(1),
        so_far=cents("total_sales"),
    )
    grand_total = totals.agg(money_sum("total_sales").alias("all_sales"))
    return attach_scalars(ranked, grand_total).select(
        *keys,
        "rank",
        "total_sales",
        try_divide("total_sales", "all_sales").alias("sales_share"),
        try_divide(col("so_far") / 100, col("all_sales")).alias("cumulative_share"),
    )
