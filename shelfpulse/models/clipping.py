"""Baseline demand estimated by sigma clipping outliers such as one-off spikes and returns."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    pandas_udf,
    sqrt,
    when,
)

from shelfpulse.columns import SALES_COL, SERIES_KEY, WEIGHT_COL
from shelfpulse.functions.aggregates import has_variation
from shelfpulse.functions.kernels import CLIP_TOLERANCE, sigma_clip
from shelfpulse.operators.rows import deduplicate_with_counts, drop_nulls
from shelfpulse.operators.segmentation import MIN_WEEKS
from shelfpulse.operators.skew import split_hot_groups
from shelfpulse.operators.summaries import describe_large_groups
from shelfpulse.workspace import broadcast_within_limit, materialize

N_DEVIATIONS = 3.0

RESULT_TYPES = {
    "n_kept": "bigint",
    "n_rounds": "bigint",
    "baseline_mean": "double",
    "baseline_std": "double",
}


def clipped_baseline(
    sales: DataFrame, n_deviations: float = N_DEVIATIONS, min_weeks: int = MIN_WEEKS
) -> DataFrame:
    """Sigma-clip each series at ``n_deviations`` standard deviations until convergence.

    A regular-sized series is collected into an array and clipped within a task, so any number of
    iterations costs one shuffle. A hot (skewed) series is reduced to counts of its distinct
    amounts, which Spark re-aggregates on each iteration.
    """
    if n_deviations < 1:
        raise ValueError(
            "Clipping within less than one deviation could drop every value."
        )
    amounts = drop_nulls(sales, SALES_COL).select(*SERIES_KEY, SALES_COL)
    regular_df, hot_df = split_hot_groups(amounts, SERIES_KEY)
    baselines = _clip_in_tasks(regular_df, n_deviations)
    if hot_df is not None:
        baselines = baselines.unionByName(_clip_by_aggregation(hot_df, n_deviations))
    return baselines.where(col("n_weeks") >= min_weeks)


def _clip_in_tasks(amounts: DataFrame, n_deviations: float) -> DataFrame:
    @pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in RESULT_TYPES.items())
    )
    def clip(series: pd.Series) -> pd.DataFrame:
        results = [sigma_clip(values, n_deviations) for values in series]
        return pd.DataFrame(results, columns=list(RESULT_TYPES))

    return (
        amounts.groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_weeks"), collect_list(SALES_COL).alias("values"))
        .withColumn("clipped", clip("values"))
        .select(*SERIES_KEY, "n_weeks", "clipped.*")
    )


def _clip_by_aggregation(amounts: DataFrame, n_deviations: float) -> DataFrame:
    """Clip by repeated aggregation. Retained values form a range, so the state is its bounds."""
    value_counts = materialize(deduplicate_with_counts(amounts))
    state = materialize(
        describe_large_groups(value_counts, SERIES_KEY, weight=WEIGHT_COL)
    ).selectExpr(
        "*",
        "n AS n_weeks",
        "0L AS n_rounds",
        "double('-inf') AS low",
        "double('inf') AS high",
    )
    n_series = state.count()

    threshold = col("std") * (n_deviations * (1 + CLIP_TOLERANCE))
    state_updates = {
        "low": greatest("low", when(threshold > 0, col("mean") - threshold)),
        "high": least("high", when(threshold > 0, col("mean") + threshold)),
        "n_before": col("n"),
    }
    state_cols = [*SERIES_KEY, "n_weeks", "n_rounds", "median", *state_updates]
    has_dropped_values = col("n") < col("n_before")
    while True:
        bounds = broadcast_within_limit(
            state.withColumns(state_updates).select(*state_cols), n_series
        )
        state = materialize(
            value_counts.join(bounds, list(SERIES_KEY))
            .where(col(SALES_COL).between(col("low"), col("high")))
            .groupBy(*state_cols)
            .agg(*_weighted_moments())
            .withColumn("n_rounds", col("n_rounds") + has_dropped_values.cast("bigint"))
        )
        if state.where(has_dropped_values).isEmpty():
            renames = {"n": "n_kept", "mean": "baseline_mean", "std": "baseline_std"}
            return state.withColumnsRenamed(renames).select(
                *SERIES_KEY, "n_weeks", *RESULT_TYPES
            )


def _weighted_moments() -> list[Column]:
    """Return aggregates for the weighted count, mean and standard deviation.

    Sums are centered on the median, which stays within the retained range, to avoid catastrophic
    cancellation.
    """
    offset = col(SALES_COL) - col("median")
    weight = col(WEIGHT_COL)
    n = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    square_sum = F.sum(weight * offset * offset)
    std = sqrt((square_sum - offset_sum * offset_sum / n) / (n - 1))
    return [
        n.alias("n"),
        (col("median") + offset_sum / n).alias("mean"),
        when(has_variation(SALES_COL), std).otherwise(0.0).alias("std"),
    ]
