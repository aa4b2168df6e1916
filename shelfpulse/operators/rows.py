"""Generic row operations shared by the other operators."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from shelfpulse.columns import WEIGHT_COL, ColumnLike, as_column
from shelfpulse.limits import get_shuffle_partitions

MIN_REPEAT_CHUNK = 10_000


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows filter pushdown."""
    if not columns:
        return df
    return df.filter(reduce(operator.and_, (col(name).isNotNull() for name in columns)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def deduplicate_with_counts(df: DataFrame, *columns: ColumnLike) -> DataFrame:
    """Return each distinct combination of ``columns`` (default: all) with its count as ``weight``.

    Nulls are treated as equal.
    """
    return df.groupBy(*(columns or df.columns)).agg(count("*").alias(WEIGHT_COL))


def repeat_rows(
    df: DataFrame, times: ColumnLike, index_col: str | None = None
) -> DataFrame:
    """Repeat each row ``times`` times, optionally numbering the copies from 1 in ``index_col``.

    Repeat counts are split into chunks and repartitioned first, so the copies of a hot row are
    spread across many tasks.
    """
    with_counts = df.withColumn("_times", as_column(times).cast("bigint")).filter(
        "_times > 0"
    )
    chunk_size = greatest(ceil(sqrt("_times")), lit(MIN_REPEAT_CHUNK))
    chunk_starts = sequence(lit(1).cast("bigint"), col("_times"), chunk_size)
    chunks = with_counts.withColumn("_start", explode(chunk_starts))
    # An explicit partition count stops AQE from coalescing the small partitions of chunk rows.
    n_partitions = get_shuffle_partitions(df.sparkSession)
    copy_indices = sequence(
        "_start", least(col("_start") + chunk_size - 1, col("_times"))
    )
    return (
        chunks.repartition(n_partitions, *df.columns, "_start")
        .withColumn(index_col or "_copy", explode(copy_indices))
        .drop("_times", "_start", "_copy")
    )


def attach_scalars(df: DataFrame, scalars_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, using a scalar subquery."""
    scalars = scalars_df.select(struct(*scalars_df.columns)).scalar()
    return df.withColumn("_scalars", scalars).select(*df.columns, "_scalars.*")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``keys_df`` (left semi join). Broadcasting is up to the caller."""
    return df.join(keys_df.select(*keys), list(keys), "left_semi")


def unpivot_stats(
    stats_df: DataFrame, label_col: str, value_col: str, data_type: str
) -> DataFrame:
    """Unpivot a single-row DataFrame into one (name, value) row per column."""
    entries = (
        struct(
            lit(name).alias(label_col),
            col(f"`{name}`").cast(data_type).alias(value_col),
        )
        for name in stats_df.columns
    )
    return stats_df.select(inline(array(*entries)))


def explode_dimensions(
    df: DataFrame,
    dimensions: Mapping[str, Column],
    *passthrough_cols: str,
    segment_type: str = "string",
) -> DataFrame:
    """Explode each row into one ``(dimension, segment)`` row per dimension with a non-null segment.

    A single aggregation over the result then computes every breakdown.
    """
    segments = (
        struct(
            lit(name).alias("dimension"), segment.cast(segment_type).alias("segment")
        )
        for name, segment in dimensions.items()
    )
    return drop_nulls(df.select(inline(array(*segments)), *passthrough_cols), "segment")


def reindex_by_categories(
    summary: DataFrame, category_col: str, categories: Sequence[str], position_col: str
) -> DataFrame:
    """Return one row per category, numbered from 1. Missing ones get nulls; unlisted ones are dropped."""
    positions = summary.sparkSession.range(1, len(categories) + 1, numPartitions=1)
    category = element_at(lit(list(categories)), col("id").cast("int"))
    category_index = positions.select(
        col("id").alias(position_col), category.alias(category_col)
    )
    other_cols = [name for name in summary.columns if name != category_col]
    return category_index.join(summary, category_col, "left").select(
        position_col, category_col, *other_cols
    )
