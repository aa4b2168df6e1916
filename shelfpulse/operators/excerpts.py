"""Top-k rows and samples of the merged table, computed without running the full join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnull, least, lit, sequence

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    MARKDOWN_TOTAL_COL,
    STORE_WEEK_KEY,
    WEIGHT_COL,
)
from shelfpulse.operators import merge
from shelfpulse.operators.ranking import asc_order, top_k
from shelfpulse.operators.rows import (
    deduplicate_with_counts,
    filter_by_keys,
    drop_nulls,
)
from shelfpulse.operators.sampling import (
    MAX_COPIES_COLUMN,
    sample_weighted,
    with_max_copies,
)
from shelfpulse.operators.skew import skew_join
from shelfpulse.workspace import broadcast_if_small, broadcast_within_limit, materialize


def get_top_k_merged_rows(
    sales: DataFrame, features: DataFrame, amount_order: Column, k: int
) -> DataFrame:
    """Return the top ``k`` merged rows by amount. Only the top ``k`` sales rows need joining."""
    order = [amount_order, *asc_order(*SERIES_WEEK_KEY)]
    amounts = drop_nulls(sales, SALES_COL).select(*SERIES_WEEK_KEY, SALES_COL)
    top_sales = materialize(amounts.orderBy(*order).limit(k))
    matched_features = filter_by_keys(
        features, broadcast_within_limit(top_sales, k), STORE_WEEK_KEY
    )
    copy_index = explode(sequence(lit(1), least(col(WEIGHT_COL), lit(k))))
    merged = merge.with_weighted_features(
        top_sales, matched_features, HOLIDAY_COL
    ).withColumn("copy", copy_index)
    return top_k(
        merged.select(*SERIES_WEEK_KEY, SALES_COL, HOLIDAY_COL),
        [*order, *asc_order(HOLIDAY_COL)],
        k,
    )


def sample_markdown_rows(
    sales: DataFrame, features: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Sample merged rows with their total markdown; see :func:`sample_weighted`.

    Only the few duplicate feature keys affect a sales row's selection probability, so only they
    are joined before sampling. The remaining rows are joined to their markdown afterwards.
    """
    duplicate_features = merge.select_features(
        merge.find_duplicate_key_features(features), MARKDOWN_TOTAL_COL
    )
    feature_counts = broadcast_if_small(deduplicate_with_counts(duplicate_features))
    bounded_sales = with_max_copies(sales.select(*SERIES_WEEK_KEY, SALES_COL))
    joined = skew_join(bounded_sales, feature_counts, STORE_WEEK_KEY, "left").fillna(
        {WEIGHT_COL: 1}
    )
    weighted = joined.select(*bounded_sales.columns, MARKDOWN_TOTAL_COL, WEIGHT_COL)
    sampled = materialize(
        sample_weighted(weighted, sample_size, seed, col(MAX_COPIES_COLUMN))
    )

    unmatched = sampled.filter(isnull(MARKDOWN_TOTAL_COL)).drop(MARKDOWN_TOTAL_COL)
    matched_features = filter_by_keys(
        features, broadcast_within_limit(unmatched, sample_size), STORE_WEEK_KEY
    )
    markdown_totals = merge.select_features(matched_features, MARKDOWN_TOTAL_COL)
    enriched = unmatched.join(markdown_totals, list(STORE_WEEK_KEY), "left").fillna(
        {MARKDOWN_TOTAL_COL: 0.0}
    )
    return drop_nulls(sampled, MARKDOWN_TOTAL_COL).unionByName(enriched)
