"""Joins of sales with the weekly store features and the stores table.

All joins are left joins: every sales row is kept, null keys never match, and duplicate keys on
the right side fan out the row. Both features and stores grow with the size of the chain. The
stores table is counted and broadcast if small; otherwise Spark picks the join strategy. Hot keys
are split in either case.

Reports that only aggregate use the *weighted* joins. These deduplicate the right side first and
record the match count in ``weight``, so duplicate keys never multiply the work.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from shelfpulse.columns import (
    HOLIDAY_COL,
    MARKDOWN_TOTAL_COL,
    PROMO_COL,
    STORE_WEEK_KEY,
    WEIGHT_COL,
)
from shelfpulse.functions.markdowns import markdown_active_count, markdown_total
from shelfpulse.operators.rows import (
    deduplicate_with_counts,
    filter_by_keys,
    drop_nulls,
)
from shelfpulse.operators.skew import skew_join, get_max_group_size, size_aware_join
from shelfpulse.sources.schemas import RETAIL_SCHEMA, check_schema
from shelfpulse.workspace import broadcast_if_small, broadcast_within_limit

SALES_HOLIDAY = "is_holiday_sales"
FEATURES_HOLIDAY = "is_holiday_features"

# Default values of the derived promotion columns for weeks with no matching features.
NO_PROMOTION_DEFAULTS = {
    MARKDOWN_TOTAL_COL: 0.0,
    "markdown_active_count": 0,
    PROMO_COL: False,
}


def join_features(
    sales: DataFrame, features: DataFrame, max_matches: int | None = None
) -> DataFrame:
    """Left join features on store and week, keeping the holiday flags from both sides."""
    return size_aware_join(
        sales.withColumnRenamed(HOLIDAY_COL, SALES_HOLIDAY),
        features.withColumnRenamed(HOLIDAY_COL, FEATURES_HOLIDAY),
        STORE_WEEK_KEY,
        "left",
        max_matches,
        # This leaves each week's rows adjacent, so the repeated feature values compress well.
        keep_groups=False,
    )


def join_stores(
    df: DataFrame, stores: DataFrame, max_matches: int | None = 1
) -> DataFrame:
    """Left join the stores table, which is expected to have one row per store."""
    stores = broadcast_within_limit(stores, stores.count())
    return skew_join(df, stores, ["store"], "left", max_matches)


def validate_stores(stores: DataFrame) -> DataFrame:
    """Return the distinct store rows, with a ``reason`` for those that are unsafe to join."""
    distinct_stores = stores.distinct()
    reason = when(isnull("store"), "missing store").when(
        col(WEIGHT_COL) > 1, "conflicting rows"
    )
    with_counts = distinct_stores.join(
        deduplicate_with_counts(distinct_stores, "store"), "store", "left"
    )
    return with_counts.select(*stores.columns, reason.alias("reason"))


def resolve_duplicate_columns(
    df: DataFrame, keep_col: str, drop_col: str, output_col: str
) -> DataFrame:
    """Drop one of two equivalent columns and rename the other to ``output_col``."""
    return df.drop(drop_col).withColumnRenamed(keep_col, output_col)


def build_retail(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    *,
    most_feature_matches: int | None = None,
    most_store_matches: int | None = 1,
    leading: Sequence[str] = (),
) -> DataFrame:
    """Build the merged table: any ``leading`` sales columns, then the 16 schema-validated columns.

    The holiday flag comes from features. Nulls, returns and outliers are all kept. The maximum
    match counts only affect the strategy of each :func:`skew_join`.
    """
    merged = join_features(sales, features, most_feature_matches)
    merged = resolve_duplicate_columns(
        merged, FEATURES_HOLIDAY, SALES_HOLIDAY, HOLIDAY_COL
    )
    merged = join_stores(merged, stores, most_store_matches)
    check_schema(merged, RETAIL_SCHEMA, "retail")
    return merged.select(*leading, *RETAIL_SCHEMA.names)


def select_features(features: DataFrame, *columns: str) -> DataFrame:
    """Select the join key and ``columns``, deriving any listed in ``NO_PROMOTION_DEFAULTS``."""
    if "markdown_active_count" in columns:
        features = features.withColumn("markdown_active_count", markdown_active_count())
    if MARKDOWN_TOTAL_COL in columns or PROMO_COL in columns:
        features = features.withColumn(MARKDOWN_TOTAL_COL, markdown_total())
        features = features.withColumn(PROMO_COL, col(MARKDOWN_TOTAL_COL) > 0)
    return drop_nulls(features, *STORE_WEEK_KEY).select(*STORE_WEEK_KEY, *columns)


def find_duplicate_key_features(features: DataFrame) -> DataFrame:
    """Return the feature rows with a duplicate join key, without parsing the other rows."""
    duplicate_keys = deduplicate_with_counts(features, *STORE_WEEK_KEY).filter(
        col(WEIGHT_COL) > 1
    )
    return filter_by_keys(features, broadcast_if_small(duplicate_keys), STORE_WEEK_KEY)


def _fill_unmatched(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    derived_cols = (name for name in columns if name in NO_PROMOTION_DEFAULTS)
    return joined.withColumns(
        {c: coalesce(c, lit(NO_PROMOTION_DEFAULTS[c])) for c in derived_cols}
    )


def with_features(sales: DataFrame, features: DataFrame, *columns: str) -> DataFrame:
    """Join the given feature columns, one row per match, replacing columns of the same name."""
    selected = select_features(features, *columns)
    joined = size_aware_join(sales.drop(*columns), selected, STORE_WEEK_KEY, "left")
    return _fill_unmatched(joined, columns)


def weighted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join, with ``weight`` holding the number of plain-join rows each row represents.

    If ``left`` already has a weight, it is multiplied by the match count.
    """

    def count_matches(df: DataFrame) -> DataFrame:
        return deduplicate_with_counts(df).withColumnRenamed(WEIGHT_COL, "_matches")

    value_types = [data_type for name, data_type in right.dtypes if name not in keys]
    # Nullable booleans have only three values each, so the fan-out per key need not be measured.
    max_matches = (
        1 if set(value_types) == {"boolean"} else get_max_group_size(right, keys)
    )
    if WEIGHT_COL in left.columns:
        # A pre-aggregated left side is small, and measuring it would run its aggregation twice.
        joined = skew_join(left, count_matches(right), keys, "left", max_matches)
    else:
        joined = size_aware_join(
            left, right, keys, "left", max_matches, condense=count_matches
        )
    left_weight = col(WEIGHT_COL) if WEIGHT_COL in left.columns else lit(1)
    return joined.withColumn(
        WEIGHT_COL, left_weight * coalesce("_matches", lit(1))
    ).drop("_matches")


def with_weighted_features(
    sales: DataFrame, features: DataFrame, *columns: str
) -> DataFrame:
    """Like :func:`with_features`, but collapse identical matches into one row weighted by count."""
    joined = weighted_join(
        sales.drop(*columns), select_features(features, *columns), STORE_WEEK_KEY
    )
    return _fill_unmatched(joined, columns)
