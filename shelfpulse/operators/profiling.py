"""Data profiling: table shape, nulls, duplicates, and negative or zero amounts.

Each profile takes a single pass. Functions with a ``weight`` argument also accept
pre-aggregated rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from shelfpulse.columns import SALES_COL, WEEK_COL, WEIGHT_COL
from shelfpulse.functions.aggregates import money_sum, row_count
from shelfpulse.operators.ranking import desc_order
from shelfpulse.operators.rows import (
    explode_dimensions,
    deduplicate_with_counts,
    drop_nulls,
)


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    n_columns = lit(len(df.columns)).cast("bigint")
    return df.agg(count("*").alias("n_rows"), n_columns.alias("n_columns"))


def profile_columns(
    df: DataFrame, schema: StructType | None = None, weight: str | None = None
) -> DataFrame:
    """Return the position, type and non-null count of each column in ``schema`` (default: all)."""
    fields = (schema or df.schema).fields
    entries = (
        struct(
            lit(position).cast("bigint").alias("column_no"),
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            row_count(weight).alias("n_rows"),
            row_count(weight, col(field.name).isNotNull()).alias("n_non_null"),
        )
        for position, field in enumerate(fields)
    )
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return the row count, non-null count and sum of absolute values per bigint or double column."""
    entries = (
        expr(
            f"struct('{name}' AS column_name, count(*) AS n_rows, count(`{name}`) AS n_values,"
            f" coalesce(sum(abs(double(`{name}`))), 0) AS abs_total)"
        )
        for name, data_type in df.dtypes
        if data_type in ("bigint", "double")
    )
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def compute_null_rates(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the null count and null percentage of each column."""
    profile = profile_columns(df, df.select(*columns).schema, weight)
    n_missing = col("n_rows") - col("n_non_null")
    return profile.select(
        "column_name",
        "n_rows",
        n_missing.alias("n_missing"),
        try_divide(n_missing * 100.0, col("n_rows")).alias("missing_pct"),
    )


def compare_columns(
    df: DataFrame,
    left_col: str,
    right_col: str,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the rows where two columns are equal, differ, or cannot be compared due to a null."""
    is_equal = col(left_col) == col(right_col)
    counts = (
        drop_nulls(df, *keys)
        .groupBy(*keys)
        .agg(
            row_count(weight).alias("n_rows"),
            row_count(weight, is_equal).alias("n_equal"),
            row_count(weight, ~is_equal).alias("n_different"),
            row_count(weight, is_equal.isNull()).alias("n_undecided"),
        )
    )
    return counts.withColumn("is_identical", col("n_equal") == col("n_rows"))


def duplicate_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Count all rows and the duplicates on ``columns`` (default: all), excluding first occurrences."""
    return deduplicate_with_counts(df, *columns).agg(
        row_count(WEIGHT_COL).alias("n_rows"),
        row_count(col(WEIGHT_COL) - 1).alias("n_duplicates"),
    )


def value_counts(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    """Count each combination of non-null values, most frequent first."""
    counts = drop_nulls(df, *columns).groupBy(*columns).agg(count("*").alias(count_col))
    return counts.orderBy(*desc_order(count_col, *columns))


def summarize_coverage(sales: DataFrame) -> DataFrame:
    """Return a single row with exact row, store and department counts and the date range."""
    # Two distinct counts would expand every sales row threefold, so pre-aggregate to pairs first.
    store_depts = sales.groupBy("store", "dept").agg(
        count("*").alias(WEIGHT_COL),
        F.min(WEEK_COL).alias("first_week"),
        F.max(WEEK_COL).alias("last_week"),
    )
    return store_depts.agg(
        row_count(WEIGHT_COL).alias("n_rows"),
        count_distinct("store").alias("n_stores"),
        count_distinct("dept").alias("n_depts"),
        F.min("first_week").alias("first_week"),
        F.max("last_week").alias("last_week"),
    )


def sign_flags(value_col: str = SALES_COL) -> dict[str, Column]:
    """Return predicates for negative and zero amounts. Both are false for a null amount."""
    is_not_null = col(value_col).isNotNull()
    return {
        "negative": is_not_null & (col(value_col) < 0),
        "zero": is_not_null & (col(value_col) == 0),
    }


def compute_sign_rates(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str = SALES_COL,
    weight: str | None = None,
) -> DataFrame:
    """Return per-group counts and rates of negative and zero amounts, and total negative sales."""
    flags = sign_flags(value_col)
    amount = col(value_col) if weight is None else col(value_col) * col(weight)
    counts = (
        drop_nulls(df, *keys)
        .groupBy(*keys)
        .agg(
            row_count(weight).alias("n_rows"),
            *(
                row_count(weight, flag).alias(f"n_{sign}")
                for sign, flag in flags.items()
            ),
            money_sum(when(flags["negative"], amount)).alias("negative_sales"),
        )
    )
    rates = (try_divide(f"n_{sign}", "n_rows").alias(f"{sign}_rate") for sign in flags)
    return counts.select(
        *keys, "n_rows", "n_negative", "n_zero", *rates, "negative_sales"
    )


def compute_sign_rates_by_dimension(sales: DataFrame) -> DataFrame:
    """Apply :func:`compute_sign_rates` by store, by department and by week in a single pass."""
    # Group on numeric segments and cast only the aggregated rows to strings.
    dimensions = {
        "store": col("store"),
        "dept": col("dept"),
        "week": unix_date(WEEK_COL),
    }
    exploded = explode_dimensions(sales, dimensions, SALES_COL, segment_type="bigint")
    date_label = date_from_unix_date(col("segment").cast("int")).cast("string")
    segment_label = when(col("dimension") == "week", date_label).otherwise(
        col("segment").cast("string")
    )
    return compute_sign_rates(exploded, ["dimension", "segment"]).withColumn(
        "segment", segment_label
    )


def sign_profile(df: DataFrame, value_col: str = SALES_COL) -> DataFrame:
    """Return the count and percentage of negative and of zero amounts, one row each."""
    entries = (
        struct(
            lit(sign).alias("sign"),
            col(f"n_{sign}").alias("n_rows"),
            (col(f"{sign}_rate") * 100).alias("pct"),
        )
        for sign in sign_flags(value_col)
    )
    return compute_sign_rates(df, [], value_col).select(inline(array(*entries)))
