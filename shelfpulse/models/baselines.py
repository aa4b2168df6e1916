"""Naive baseline forecasts for benchmarking models, and forecast error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from shelfpulse.columns import SALES_COL, SERIES_KEY
from shelfpulse.functions.dates import DAYS_PER_RETAIL_YEAR, DAYS_PER_WEEK
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.operators.series import ROLLING_SIZES, trailing_mean, lag_by_days


def baseline_forecasts(series: DataFrame) -> DataFrame:
    """Return one row per observation and ``method`` that has the history to forecast it."""
    methods = {
        "last_week": lag_by_days(SALES_COL, SERIES_KEY, DAYS_PER_WEEK),
        "last_year": lag_by_days(SALES_COL, SERIES_KEY, DAYS_PER_RETAIL_YEAR),
        **{
            f"roll_{size}w": trailing_mean(SALES_COL, SERIES_KEY, size, skip=1)
            for size in ROLLING_SIZES
        },
    }
    method_structs = (
        struct(lit(name).alias("method"), col(name).alias("forecast"))
        for name in methods
    )
    forecasts = series.withColumns(methods).select(
        *series.columns, inline(array(*method_structs))
    )
    return drop_nulls(forecasts, "forecast").withColumnRenamed(
        SALES_COL, "actual_sales"
    )


def error_sums(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``actual_sales`` and ``forecast`` into the sums used by :func:`error_metrics`."""
    error = col("forecast") - col("actual_sales")
    return forecasts.groupBy(*keys).agg(
        count("*").alias("n_forecasts"),
        F.sum(F.abs(error)).alias("absolute_error"),
        F.sum(error * error).alias("squared_error"),
        F.sum(F.abs("actual_sales")).alias("absolute_sales"),
    )


def error_metrics(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the MAE, RMSE and weighted absolute percentage error (WAPE) of each group."""
    n_forecasts = F.sum("n_forecasts")
    absolute_error = F.sum("absolute_error")
    return sums.groupBy(*keys).agg(
        n_forecasts.alias("n_forecasts"),
        try_divide(absolute_error, n_forecasts).alias("mae"),
        sqrt(try_divide(F.sum("squared_error"), n_forecasts)).alias("rmse"),
        try_divide(absolute_error, F.sum("absolute_sales")).alias("wape"),
    )


def overall_error_metrics(forecasts: DataFrame) -> DataFrame:
    """Return one row of :func:`error_metrics` over all forecasts, or no rows for empty input."""
    return error_metrics(error_sums(forecasts, []), []).filter(col("n_forecasts") > 0)


def backtest_by_tier(series: DataFrame, tiers: DataFrame) -> DataFrame:
    """Backtest the baselines over the full history, aggregating errors before joining tiers."""
    pair_errors = error_sums(baseline_forecasts(series), [*SERIES_KEY, "method"])
    with_tiers = pair_errors.join(
        tiers.select(*SERIES_KEY, "stability_tier"), list(SERIES_KEY)
    )
    return error_metrics(with_tiers, ["stability_tier", "method"])
