"""Text labels for segments and chart series."""

from pyspark.sql import Column
from pyspark.sql.functions import format_string, when

from shelfpulse.columns import ColumnLike, as_column

# Stability tiers from least to most volatile, and the fallback tier for a series with a null CV.
STABLE, SEMI_VOLATILE, HIGHLY_VOLATILE = TIERS = (
    "Stable",
    "Semi-Volatile",
    "Highly Volatile",
)
UNKNOWN_TIER = "Unknown"

# The two parts of a quadrant label, each ordered as (at or above the threshold, below it).
VOLUME_LABELS = ("High volume", "Low/Medium volume")
STABILITY_LABELS = ("Volatile", "Stable/Moderate")
QUADRANT_SEPARATOR = " × "


def conditional_label(condition: Column, true_label: str, false_label: str) -> Column:
    """Return ``true_label`` if the condition is true, or ``false_label`` if it is false or null."""
    return when(condition, true_label).otherwise(false_label)


def tier_label(
    cv: ColumnLike, low_threshold: ColumnLike, high_threshold: ColumnLike
) -> Column:
    """Map a CV to its stability tier. A CV equal to a threshold gets the less volatile tier."""
    cv = as_column(cv)
    return (
        when(cv > as_column(high_threshold), HIGHLY_VOLATILE)
        .when(cv > as_column(low_threshold), SEMI_VOLATILE)
        .when(cv.isNotNull(), STABLE)
        .otherwise(UNKNOWN_TIER)
    )


def series_label(store: ColumnLike, dept: ColumnLike, segment: ColumnLike) -> Column:
    """Format a legend entry such as ``S4-D17 (High volume × Volatile)``."""
    return format_string("S%d-D%d (%s)", store, dept, segment)
