"""Summary statistics by group.

These three operators return the keys with ``n``, ``total``, ``mean`` and ``std``. Choose by cost:

- :func:`compute_group_moments` runs in a single pass and computes no quantiles.
- :func:`describe_large_groups` adds exact quantiles for a few large groups.
- :func:`describe_small_groups` adds exact quantiles for high-cardinality keys, which may be skewed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    kurtosis,
    lit,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from shelfpulse.columns import SALES_COL, ColumnLike, as_column
from shelfpulse.functions.aggregates import (
    money_mean,
    money_sum,
    sample_kurtosis,
    sample_skewness,
    sample_std,
    has_variation,
)
from shelfpulse.functions.arithmetic import cents, coefficient_of_variation
from shelfpulse.operators.quantiles import (
    MEDIAN,
    PERCENTILES,
    PERCENTILE_LEVELS,
    Quantiles,
    array_quantile,
    count_buckets,
    select_quantiles,
    bucket_weighted_values,
)
from shelfpulse.operators.rows import unpivot_stats, drop_nulls
from shelfpulse.operators.skew import split_hot_groups

SHAPE_COLUMNS = ("min", "max", "skewness", "kurtosis")


def _moment_aggregates(value: ColumnLike) -> list[Column]:
    return [
        count(value).alias("n"),
        money_sum(value).alias("total"),
        money_mean(value).alias("mean"),
        sample_std(value).alias("std"),
    ]


def compute_group_moments(
    df: DataFrame, keys: Sequence[str], value: ColumnLike = SALES_COL
) -> DataFrame:
    """Compute the count, total, mean and sample standard deviation of each group."""
    return drop_nulls(df, *keys).groupBy(*keys).agg(*_moment_aggregates(value))


def compute_shape_moments(
    df: DataFrame, keys: Sequence[str], value: ColumnLike = SALES_COL
) -> DataFrame:
    """Compute the count and the bias-corrected skewness and excess kurtosis of each group."""
    n = count(value)
    return (
        drop_nulls(df, *keys)
        .groupBy(*keys)
        .agg(
            n.alias("n"),
            sample_skewness(n, F.skewness(value), has_variation(value)).alias(
                "skewness"
            ),
            sample_kurtosis(n, kurtosis(value), has_variation(value)).alias("kurtosis"),
        )
    )


def describe_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnLike = SALES_COL,
    quantiles: Quantiles = MEDIAN,
    *,
    weight: str | None = None,
    with_shape: bool = False,
) -> DataFrame:
    """Compute moments and exact quantiles, and optionally min, max, skewness and kurtosis.

    The input rows are scanned twice and never shuffled; the moments are computed during the first
    quantile pass. Cache ``df`` if it is the result of a join.
    """
    max_order = 4 if with_shape else 2
    values = bucket_weighted_values(df, keys, value, weight)
    buckets = _with_group_moments(
        count_buckets(values, keys, *_bucket_power_sums(max_order)), keys, max_order
    )
    passthrough_cols = ["total", "mean", "std", *(SHAPE_COLUMNS if with_shape else ())]
    summary = select_quantiles(values, buckets, keys, quantiles, passthrough_cols)
    return summary.withColumn("total", coalesce("total", lit(0.0)))


def _bucket_power_sums(max_order: int) -> list[Column]:
    """Build power sums about the bucket centre, which stay small to avoid catastrophic cancellation."""
    return [
        F.sum(col("_weight") * cents("_value")).alias("_cents"),
        expr("min(if(_weight > 0, _value, NULL)) AS _min"),
        expr("max(if(_weight > 0, _value, NULL)) AS _max"),
        *(
            expr(f"sum(_weight{' * (_value - _cell)' * k}) AS _sum{k}")
            for k in range(max_order + 1)
        ),
    ]


def _with_group_moments(
    buckets: DataFrame, keys: Sequence[str], max_order: int
) -> DataFrame:
    """Combine per-bucket power sums into group moments using the binomial theorem."""
    group_window = Window.partitionBy(*keys)
    n = col("n")
    total_cents = F.sum("_cents").over(group_window)
    with_group_stats = buckets.withColumns(
        {
            "total": total_cents / 100,
            "mean": try_divide(total_cents, n) / 100,
            "min": F.min("_min").over(group_window),
            "max": F.max("_max").over(group_window),
        }
    )

    def central_moment(k: int) -> Column:
        terms = (
            f"{math.comb(k, j)} * _sum{j} * pow(_cell - mean, {k - j})"
            for j in range(k + 1)
        )
        return try_divide(F.sum(expr(" + ".join(terms))).over(group_window), n)

    is_varying = col("min") < col("max")
    variance = greatest(central_moment(2), lit(0.0))
    moments = {"std": when(is_varying, sqrt(variance * n / (n - 1))).when(n > 1, 0.0)}
    if max_order == 4:
        skewness = try_divide(central_moment(3), variance**1.5)
        excess_kurtosis = try_divide(central_moment(4), variance**2) - 3
        moments["skewness"] = sample_skewness(n, skewness, is_varying)
        moments["kurtosis"] = sample_kurtosis(n, excess_kurtosis, is_varying)
    return with_group_stats.withColumns(moments)


def describe_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnLike = SALES_COL,
    quantiles: Quantiles = MEDIAN,
    *,
    weight: str | None = None,
) -> DataFrame:
    """Compute moments and exact quantiles for groups that are expected to be small.

    Group sizes are counted first. Each group within the limit is sorted in one task after a
    single compact shuffle, and hot groups fall back to :func:`describe_large_groups`.
    """
    non_skewed_df, skewed_df = split_hot_groups(df, keys, weight)
    value = as_column(value).cast("double")
    expanded_value = value
    if weight is not None:
        expanded_value = explode(array_repeat(value, col(weight).cast("int")))
    summary = (
        non_skewed_df.select(*keys, expanded_value.alias("_value"))
        .groupBy(*keys)
        .agg(
            *_moment_aggregates("_value"),
            sort_array(collect_list("_value")).alias("_sorted"),
        )
        .withColumns(
            {name: array_quantile("_sorted", p) for name, p in quantiles.items()}
        )
        .drop("_sorted")
    )
    if skewed_df is None:
        return summary
    return summary.unionByName(
        describe_large_groups(skewed_df, keys, value, quantiles, weight=weight)
    )


def describe_measure(
    df: DataFrame, keys: Sequence[str], value: ColumnLike = SALES_COL
) -> DataFrame:
    """Compute count, mean, std, range, exact ``PERCENTILES``, skewness and kurtosis per large group."""
    summary = describe_large_groups(df, keys, value, PERCENTILES, with_shape=True)
    stat_cols = ("n", "mean", "std", "min", *PERCENTILES, "max", "skewness", "kurtosis")
    return summary.select(*keys, *stat_cols)


def profile_distribution(df: DataFrame, value: ColumnLike = SALES_COL) -> DataFrame:
    """Run :func:`describe_measure` on the whole table and unpivot to ``statistic`` and ``value``."""
    labels = {
        "n": "count",
        **{f"p{percent}": f"{percent}%" for percent in PERCENTILE_LEVELS},
    }
    summary = describe_measure(df, [], value).withColumnsRenamed(labels)
    return unpivot_stats(summary, "statistic", "value", "double")


def to_sales_stats(summary: DataFrame, count_name: str = "n_sales") -> DataFrame:
    """Rename a sales summary's columns to the names used in reports, and add ``cv_sales``."""
    column_mapping = {
        name: f"{name}_sales" for name in ("total", "mean", "std", "median")
    }
    with_cv = summary.withColumn("cv_sales", coefficient_of_variation("std", "mean"))
    return with_cv.withColumnsRenamed({"n": count_name, **column_mapping})


def with_share_of_total(summary: DataFrame, value: str, output_col: str) -> DataFrame:
    """Add each row's share of the grand total, or null if that total is 0."""
    grand_total = summary.agg(money_sum(value)).scalar()
    return summary.withColumn(output_col, try_divide(col(value), grand_total))
