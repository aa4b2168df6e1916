"""Feature table for training forecast models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, bool_or, col, lag, unix_date

from shelfpulse.columns import (
    SALES_COL,
    CONDITION_COLS,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    MARKDOWN_TOTAL_COL,
    MARKDOWN_COLS,
    SERIES_KEY,
    STORE_WEEK_KEY,
    WEEK_COL,
)
from shelfpulse.functions.arithmetic import sum_columns
from shelfpulse.functions.dates import DAYS_PER_WEEK, calendar_parts, days_between
from shelfpulse.functions.markdowns import fill_missing
from shelfpulse.operators.merge import join_stores
from shelfpulse.operators.rows import union_all, drop_nulls
from shelfpulse.operators.series import (
    ROLLING_SIZES,
    build_pair_series,
    trailing_mean,
    lag_by_days,
)
from shelfpulse.operators.skew import SkewSubset, split_tables_by_skew

LAG_WEEKS = (1, 52)


def with_lag_features(series: DataFrame) -> DataFrame:
    """Add date-based lags, trailing means of prior values and days since the previous observation."""
    lags = {
        f"lag_{n}w": lag_by_days(SALES_COL, SERIES_KEY, n * DAYS_PER_WEEK)
        for n in LAG_WEEKS
    }
    means = {
        f"prior_mean_{n}w": trailing_mean(SALES_COL, SERIES_KEY, n, skip=1)
        for n in ROLLING_SIZES
    }
    previous_week = lag(WEEK_COL).over(
        Window.partitionBy(*SERIES_KEY).orderBy(unix_date(WEEK_COL))
    )
    return series.withColumns(
        {**lags, **means, "gap_days": days_between(previous_week, WEEK_COL)}
    )


def aggregate_weekly_features(features: DataFrame) -> DataFrame:
    """Aggregate to one row per store and week, averaging numeric columns and OR-ing holiday flags."""
    grouped = drop_nulls(features, *STORE_WEEK_KEY).groupBy(*STORE_WEEK_KEY)
    return grouped.agg(
        *(avg(name).alias(name) for name in CONDITION_COLS),
        bool_or(HOLIDAY_COL).alias(HOLIDAY_COL),
        *(avg(fill_missing(name)).alias(name) for name in MARKDOWN_COLS),
    ).withColumn(MARKDOWN_TOTAL_COL, sum_columns(map(col, MARKDOWN_COLS)))


def feature_rows(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per series and week with lag, calendar, external and store features.

    There is no target leakage: only the target depends on that week's sales, and no column
    depends on later sales.
    """

    def build_subset_features(subset: SkewSubset) -> DataFrame:
        series = build_pair_series(subset.rows_of(sales), in_place=not subset.is_hot)
        series_features = with_lag_features(series).withColumns(
            calendar_parts(WEEK_COL)
        )
        return subset.join(
            series_features,
            aggregate_weekly_features(subset.rows_of(features)),
            STORE_WEEK_KEY,
        )

    # The windows and the join share one shuffle by store, so the wide rows are never shuffled.
    subsets = split_tables_by_skew(
        ["store"], *(drop_nulls(df, "store") for df in (sales, features))
    )
    joined = union_all(map(build_subset_features, subsets))
    result = join_stores(
        joined.fillna(0.0, [*MARKDOWN_COLS, MARKDOWN_TOTAL_COL]), stores
    )
    result = result.withColumnRenamed("year", "calendar_year")
    return result.select(*SERIES_WEEK_KEY, *result.drop(*SERIES_WEEK_KEY).columns)
