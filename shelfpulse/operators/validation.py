"""Data quality checks for the merged table, computed without materializing it.

A sales row appears in the merged table once per matching features row, so every count here is
a sum of products of per-key counts. This allows the inputs to be aggregated before the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    SERIES_KEY,
    STORE_WEEK_KEY,
    WEEK_COL,
    WEIGHT_COL,
    ColumnLike,
)
from shelfpulse.functions.dates import DAYS_PER_WEEK, days_between
from shelfpulse.operators.merge import (
    FEATURES_HOLIDAY,
    SALES_HOLIDAY,
    find_duplicate_key_features,
    weighted_join,
)
from shelfpulse.operators.rows import deduplicate_with_counts, unpivot_stats, union_all
from shelfpulse.operators.skew import (
    SkewSubset,
    split_tables_by_skew,
    transform_within_groups,
)
from shelfpulse.workspace import hint_hash_join, materialize

# SQL expressions evaluated on counts aggregated by store and week.
MATCH_COUNT_SQL = "coalesce(feature_rows, 1)"
HOLIDAY_MISMATCHES_SQL = (
    f"sales_rows * {MATCH_COUNT_SQL}"
    " - coalesce(sales_holiday * feature_holiday + sales_ordinary * feature_ordinary, 0)"
)


def build_merged_null_mask(
    sales: DataFrame, features: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Return weighted merged rows with every non-null value outside the join keys set to True."""

    def to_null_mask(df: DataFrame) -> DataFrame:
        value_cols = (name for name in df.columns if name not in STORE_WEEK_KEY)
        return df.withColumns(
            {name: when(col(name).isNotNull(), True) for name in value_cols}
        )

    merged = weighted_join(
        deduplicate_with_counts(to_null_mask(sales.drop(HOLIDAY_COL))),
        to_null_mask(features),
        STORE_WEEK_KEY,
    )
    return (
        merged
        if stores is None
        else weighted_join(merged, to_null_mask(stores), ["store"])
    )


def merge_holiday_flags(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Return weighted merged rows with the holiday flags from both sales and features."""
    left = deduplicate_with_counts(
        sales, *STORE_WEEK_KEY, col(HOLIDAY_COL).alias(SALES_HOLIDAY)
    )
    right = features.select(*STORE_WEEK_KEY, col(HOLIDAY_COL).alias(FEATURES_HOLIDAY))
    return weighted_join(left, right, STORE_WEEK_KEY)


def _flag_counts(prefix: str) -> dict[str, Column]:
    return {
        f"{prefix}_rows": count("*"),
        f"{prefix}_holiday": count_if(col(HOLIDAY_COL)),
        f"{prefix}_ordinary": count_if(~col(HOLIDAY_COL)),
    }


def _aggregate(
    df: DataFrame, keys: Sequence[ColumnLike], **agg_exprs: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )


def _roll_up_counts(df: DataFrame, keys: Sequence[str], drop_key: str) -> DataFrame:
    """Sum the count columns by ``keys``, dropping the finer-grained key ``drop_key``."""
    count_cols = (name for name in df.columns if name not in (*keys, drop_key))
    return _aggregate(df, keys, **{name: F.sum(name) for name in count_cols})


def compute_merge_counts(
    sales: DataFrame, features: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return a single row of metrics on how each join in the merge affects the row count."""
    # Count distinct departments per store-week with a bitmap to avoid shuffling every key.
    dept_bit = F.expr("shiftleft(1L, int(coalesce(dept, 0) & 63))")
    dept_bucket_counts = _aggregate(
        sales,
        [*STORE_WEEK_KEY, shiftright("dept", 6).alias("dept_range")],
        **_flag_counts("sales"),
        sales_keys=bit_count(bit_or(dept_bit)),
    )
    # Full outer joins keep unmatched right-side keys, so they are profiled in the same pass.
    weekly_counts = _roll_up_counts(
        dept_bucket_counts, STORE_WEEK_KEY, "dept_range"
    ).join(
        _aggregate(features, STORE_WEEK_KEY, **_flag_counts("feature")),
        list(STORE_WEEK_KEY),
        "full",
    )
    metric_exprs = {
        "sales_rows": "sales_rows",
        "sales_without_date": f"if({WEEK_COL} IS NULL, sales_rows, 0)",
        "features_without_date": f"if({WEEK_COL} IS NULL, feature_rows, 0)",
        "repeated_sales_keys": "sales_rows - sales_keys",
        "repeated_feature_keys": "feature_rows - 1",
        "rows_with_features": f"sales_rows * {MATCH_COUNT_SQL}",
        "unmatched_by_features": "if(feature_rows IS NULL, sales_rows, 0)",
        "holiday_mismatches": HOLIDAY_MISMATCHES_SQL,
    }
    store_counts = weekly_counts.groupBy("store").agg(
        *_sum_aggregates(**metric_exprs),
        _max_matchable_count("feature_rows", STORE_WEEK_KEY).alias(
            "most_feature_matches"
        ),
    )
    return store_counts.join(
        deduplicate_with_counts(stores, "store"), "store", "full"
    ).agg(
        *_sum_aggregates(
            **{name: name for name in metric_exprs},
            repeated_store_keys=f"{WEIGHT_COL} - 1",
            rows_with_stores=f"rows_with_features * coalesce({WEIGHT_COL}, 1)",
            unmatched_by_stores=f"if({WEIGHT_COL} IS NULL, rows_with_features, 0)",
        ),
        _max_matchable_count("most_feature_matches", ["store"]).alias(
            "most_feature_matches"
        ),
        _max_matchable_count(WEIGHT_COL, ["store"]).alias("most_store_matches"),
    )


def _max_matchable_count(count_col: str, keys: Sequence[str]) -> Column:
    """Return the maximum of ``count_col``, ignoring null join keys because they never match."""
    return zeroifnull(F.max(when(_all_not_null(keys), col(count_col))))


def _sum_aggregates(**sql_exprs: str) -> list[Column]:
    return [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in sql_exprs.items()
    ]


def compute_merge_shape(
    sales: DataFrame, features: DataFrame, stores: DataFrame
) -> DataFrame:
    """Count rows, columns, added rows and unmatched rows before the merge and after each join."""

    def build_stage(
        name: str,
        rows_col: str,
        prev_rows_col: str,
        n_columns: int,
        n_unmatched: Column,
    ) -> Column:
        return struct(
            lit(name).alias("stage"),
            col(rows_col).alias("n_rows"),
            lit(n_columns).cast("bigint").alias("n_columns"),
            (col(rows_col) - col(prev_rows_col)).alias("n_added"),
            n_unmatched.cast("bigint").alias("n_unmatched"),
        )

    n_sales_cols = len(sales.columns)
    n_cols_with_features = n_sales_cols + len(features.columns) - len(STORE_WEEK_KEY)
    n_cols_with_stores = n_cols_with_features + len(stores.columns) - 1
    unmatched_by_features = col("unmatched_by_features")
    unmatched_by_stores = col("unmatched_by_stores")
    stages = array(
        build_stage("sales", "sales_rows", "sales_rows", n_sales_cols, lit(0)),
        build_stage(
            "with_features",
            "rows_with_features",
            "sales_rows",
            n_cols_with_features,
            unmatched_by_features,
        ),
        build_stage(
            "with_stores",
            "rows_with_stores",
            "rows_with_features",
            n_cols_with_stores,
            unmatched_by_stores,
        ),
    )
    return compute_merge_counts(sales, features, stores).select(inline(stages))


def _with_feature_match_counts(df: DataFrame, features: DataFrame) -> DataFrame:
    """Add each sales row's join fan-out, as total and distinct counts of merged rows."""
    duplicate_key_counts = materialize(
        deduplicate_with_counts(find_duplicate_key_features(features))
        .groupBy(*STORE_WEEK_KEY)
        .agg(F.sum(WEIGHT_COL).alias("n_matches"), count("*").alias("n_variants"))
    )
    joined = df.join(
        hint_hash_join(duplicate_key_counts, duplicate_key_counts.count()),
        list(STORE_WEEK_KEY),
        "left",
    )
    return joined.fillna({"n_matches": 1, "n_variants": 1})


def duplicate_keys(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Return the merged table's duplicate keys, with ``n_copies`` counting exact duplicate rows.

    Nulls are treated as equal.
    """

    def count_rows_per_key(df: DataFrame) -> DataFrame:
        return _aggregate(
            deduplicate_with_counts(df),
            SERIES_WEEK_KEY,
            n_sales=F.sum(WEIGHT_COL),
            n_amounts=count("*"),
        )

    key_counts = transform_within_groups(
        sales.select(*SERIES_WEEK_KEY, SALES_COL), SERIES_KEY, count_rows_per_key
    )
    n_rows = col("n_sales") * col("n_matches")
    return (
        _with_feature_match_counts(key_counts, features)
        .filter(n_rows > 1)
        .select(
            *SERIES_WEEK_KEY,
            n_rows.alias("n_rows"),
            (n_rows - 1).alias("n_extra"),
            (n_rows - col("n_amounts") * col("n_variants")).alias("n_copies"),
        )
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def merge_report(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Report merge row counts, duplicate keys and mismatches as ``check_name`` and ``n_rows``."""
    return unpivot_stats(
        compute_merge_counts(sales, features, stores), "check_name", "n_rows", "bigint"
    )


def _aggregate_sales_checks(sales: DataFrame) -> DataFrame:
    """Aggregate sales into the per-store, per-week counts used by the validation checks."""
    amount_counts = _aggregate(
        sales,
        [*SERIES_WEEK_KEY, SALES_COL],
        **_flag_counts("sales"),
        negative=count_if(col(SALES_COL) < 0),
        zero=count_if(col(SALES_COL) == 0),
        distinct_rows=lit(1),
    )
    gap_days = days_between(
        lag(WEEK_COL).over(Window.partitionBy(*SERIES_KEY).orderBy(WEEK_COL)), WEEK_COL
    )
    # Duplicates of a non-null key are 0-day gaps, so at most one row per key is regular.
    is_regular = _all_not_null(SERIES_WEEK_KEY) & coalesce(
        gap_days == DAYS_PER_WEEK, lit(True)
    )
    key_counts = _roll_up_counts(amount_counts, SERIES_WEEK_KEY, SALES_COL).withColumns(
        {
            "distinct_keys": lit(1),
            "keyed_rows": when(
                _all_not_null(SERIES_WEEK_KEY), col("sales_rows")
            ).otherwise(0),
            "regular_rows": is_regular.cast("int"),
        }
    )
    return _roll_up_counts(key_counts, STORE_WEEK_KEY, "dept")


def build_validation_report(sales: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per validation check on the merged table, with its matching row count."""
    feature_values = struct(*features.drop(*STORE_WEEK_KEY).columns).alias("variant")
    feature_aggs = {**_flag_counts("feature"), "variants": lit(1)}

    def compute_weekly_counts(subset: SkewSubset) -> DataFrame:
        feature_counts = _aggregate(
            subset.rows_of(features), [*STORE_WEEK_KEY, feature_values], **feature_aggs
        )
        sales_counts = _aggregate_sales_checks(subset.rows_of(sales))
        return subset.join(
            sales_counts,
            _roll_up_counts(feature_counts, STORE_WEEK_KEY, "variant"),
            STORE_WEEK_KEY,
        )

    weekly_counts = union_all(
        map(compute_weekly_counts, split_tables_by_skew(["store"], sales, features))
    )
    checks = _sum_aggregates(
        merged_rows=f"sales_rows * {MATCH_COUNT_SQL}",
        unreadable_dates=f"if({WEEK_COL} IS NULL, sales_rows, 0)",
        holiday_mismatches=HOLIDAY_MISMATCHES_SQL,
        duplicate_rows=f"sales_rows * {MATCH_COUNT_SQL} - distinct_rows * coalesce(variants, 1)",
        duplicate_keys=f"sales_rows * {MATCH_COUNT_SQL} - distinct_keys",
        negative_sales=f"negative * {MATCH_COUNT_SQL}",
        zero_sales=f"zero * {MATCH_COUNT_SQL}",
        abnormal_gaps=f"keyed_rows * {MATCH_COUNT_SQL} - regular_rows",
    )
    return unpivot_stats(weekly_counts.agg(*checks), "check_name", "n_rows", "bigint")
