"""Box plot statistics and outlier detection using Tukey's fences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, rint, when

from shelfpulse.columns import SALES_COL
from shelfpulse.functions.aggregates import row_count
from shelfpulse.operators.quantiles import QUARTILES, exact_quantiles
from shelfpulse.operators.rows import attach_scalars, drop_nulls
from shelfpulse.workspace import broadcast_if_small, materialize

# The fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def _iqr_bounds() -> tuple[Column, Column]:
    margin = (col("q75") - col("q25")) * IQR_MULTIPLIER
    return col("q25") - margin, col("q75") + margin


def _outlier_conditions(value: str) -> tuple[Column, Column]:
    """Return low and high outlier conditions, rounded to six decimals so fence values are inliers."""
    low, high, x = (rint(column * 1e6) for column in (*_iqr_bounds(), col(value)))
    return x < low, x > high


def filter_iqr_outliers(df: DataFrame, value: str = SALES_COL) -> DataFrame:
    """Keep outliers and add their ``side`` and ``fence``. Requires ``q25`` and ``q75`` columns."""
    (low, high), (is_low, is_high) = _iqr_bounds(), _outlier_conditions(value)
    return (
        df.filter(is_low | is_high)
        .withColumn("side", when(is_low, "low").otherwise("high"))
        .withColumn("fence", when(is_low, low).otherwise(high))
        .drop("q25", "q75")
    )


def _with_quartiles(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None
) -> DataFrame:
    non_null_df = drop_nulls(df, value)
    quartiles = exact_quantiles(non_null_df, keys, value, QUARTILES, weight).drop("n")
    if not keys:
        return attach_scalars(non_null_df, materialize(quartiles))
    return non_null_df.join(broadcast_if_small(quartiles), list(keys))


def find_box_outliers(
    df: DataFrame, keys: Sequence[str] = (), value: str = SALES_COL
) -> DataFrame:
    """Return the rows outside their group's fences. Supports groups of any size."""
    outliers = filter_iqr_outliers(_with_quartiles(df, keys, value, None), value)
    return outliers.select(*df.columns, "side", "fence")


def compute_box_stats(
    df: DataFrame,
    keys: Sequence[str] = (),
    value: str = SALES_COL,
    weight: str | None = None,
) -> DataFrame:
    """Return the count, quartiles, whiskers and outlier count of each group with non-null values.

    A whisker ends at the most extreme value within its fence, but never inside the box.
    """
    is_low, is_high = _outlier_conditions(value)
    return (
        _with_quartiles(df, keys, value, weight)
        .groupBy(*keys, *QUARTILES)
        .agg(
            row_count(weight).alias("n"),
            least(F.min(when(~is_low, col(value))), "q25").alias("whisker_low"),
            greatest(F.max(when(~is_high, col(value))), "q75").alias("whisker_high"),
            row_count(weight, is_low | is_high).alias("n_outliers"),
        )
        .select(*keys, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers")
    )
