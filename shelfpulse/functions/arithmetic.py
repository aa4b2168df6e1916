"""Row-wise arithmetic. Division by zero returns null, never infinity or an error."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, rint, signum, try_divide, when

from shelfpulse.columns import ColumnLike, as_column

DOUBLE_BITS = 53

# About 11 decimal digits: coarse enough to absorb rounding error caused by summation order.
SIGNIFICANT_BITS = 36


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more expressions."""
    return reduce(operator.add, columns)


def cents(amount: ColumnLike) -> Column:
    """Convert an amount to cents, as a double that is integral if it has at most two decimals.

    Integral doubles sum exactly in any order, so offsetting sales and returns net to exactly 0.
    Unlike longs they cannot overflow, and they sum several times faster than decimals.
    """
    amount = as_column(amount)
    scaled = amount * 100
    rounded = rint(scaled)
    return when(rounded / 100 == amount, rounded).otherwise(scaled)


def round_to_bits(value: ColumnLike, bits: int) -> Column:
    """Round to the nearest double with ``bits`` significant bits, using Veltkamp splitting.

    Ordering is preserved. Values too large to split are returned unchanged.
    """
    value = as_column(value)
    scaled = value * float(2 ** (DOUBLE_BITS - bits) + 1)
    return when(F.abs(value) < 2.0**960, scaled - (scaled - value)).otherwise(value)


def round_float_noise(value: ColumnLike) -> Column:
    """Round off floating-point error so that mathematically equal ratios compare as equal."""
    return round_to_bits(value, SIGNIFICANT_BITS)


def coefficient_of_variation(std: ColumnLike, mean: ColumnLike) -> Column:
    """Return the standard deviation divided by the mean, keeping the sign of the mean."""
    return round_float_noise(try_divide(std, mean))


def uplift(value: ColumnLike, baseline: ColumnLike) -> Column:
    """Return the relative change from a baseline, where 0.05 is a 5% increase."""
    return try_divide(value, baseline) - 1


def signed_log(value: ColumnLike) -> Column:
    """Return sign(x) * ln(1 + |x|), a log transform that handles zero and negative sales."""
    return signum(value) * log1p(F.abs(value))


def clamp(value: ColumnLike, low: float, high: float) -> Column:
    """Clamp a value to the range [low, high], preserving nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def l1_distance(point: Sequence[ColumnLike], target: Sequence[ColumnLike]) -> Column:
    """Return the unscaled sum of absolute differences; null if any coordinate is null."""
    return sum_columns(
        F.abs(as_column(a) - as_column(b)) for a, b in zip(point, target, strict=True)
    )
