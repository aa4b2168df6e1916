"""Aggregates whose edge cases do not depend on how the rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    covar_pop,
    lit,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from shelfpulse.columns import ColumnLike, as_column
from shelfpulse.functions.arithmetic import cents, clamp


def row_count(weight: ColumnLike | None = None, where: Column | None = None) -> Column:
    """Count rows, optionally weighted by ``weight`` and filtered by ``where``."""
    row_weight = lit(1) if weight is None else as_column(weight)
    return coalesce(
        F.sum(row_weight if where is None else when(where, row_weight)), lit(0)
    )


def money_sum(amount: ColumnLike) -> Column:
    """Return the sum of monetary amounts, exact to the cent; 0 if all are null."""
    return coalesce(F.sum(cents(amount)), lit(0.0)) / 100


def money_mean(amount: ColumnLike) -> Column:
    """Return the mean of monetary amounts; exactly 0 if they net to zero."""
    return avg(cents(amount)) / 100


def has_variation(value: ColumnLike) -> Column:
    """Return whether the values are non-constant.

    Compares min and max because a floating-point variance is rarely exactly 0.
    """
    return F.min(value) < F.max(value)


def sample_std(value: ColumnLike) -> Column:
    """Return the sample standard deviation: null for n < 2, exactly 0 if constant."""
    return when(has_variation(value), stddev_samp(value)).when(count(value) > 1, 0.0)


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Return the Pearson correlation over pairwise-complete rows; null if either is constant."""
    x, y = as_column(x), as_column(y)
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    corr = try_divide(covar_pop(x, y), stddev_pop(paired_x) * stddev_pop(paired_y))
    return when(
        has_variation(paired_x) & has_variation(paired_y), clamp(corr, -1.0, 1.0)
    )


def sample_skewness(
    n: Column, population_skewness: Column, is_varying: Column
) -> Column:
    """Bias-correct a population skewness: null for n < 3, 0 if constant."""
    n = n.cast("double")
    corrected = population_skewness * sqrt(n * (n - 1)) / (n - 2)
    return when(n >= 3, when(is_varying, corrected).otherwise(0.0))


def sample_kurtosis(n: Column, excess_kurtosis: Column, is_varying: Column) -> Column:
    """Bias-correct a population excess kurtosis: null for n < 4, 0 if constant."""
    n = n.cast("double")
    corrected = ((n + 1) * excess_kurtosis + 6) * (n - 1) / ((n - 2) * (n - 3))
    return when(n >= 4, when(is_varying, corrected).otherwise(0.0))
