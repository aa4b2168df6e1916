"""Top-k selection, global ranks and global running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    lit,
    spark_partition_id,
    zeroifnull,
)

from shelfpulse.columns import SERIES_WEEK_KEY
from shelfpulse.limits import get_max_group_rows, estimate_task_count
from shelfpulse.operators.rows import union_all
from shelfpulse.workspace import materialize


def desc_order(value_col: str, *tie_breakers: str) -> list[Column]:
    """Return a total order: ``value_col`` descending, then tie-breakers ascending, nulls last."""
    return [desc_nulls_last(value_col), *asc_order(*tie_breakers)]


def asc_order(*columns: str) -> list[Column]:
    """Return a total order: every column ascending, nulls last."""
    return [asc_nulls_last(name) for name in columns]


def sort_rows(df: DataFrame, order: Sequence[Column], n_rows: int = 0) -> DataFrame:
    """Sort globally, breaking ties by source partition ID so that hot keys are split across tasks.

    ``n_rows`` is the approximate row count, used to bound the number of rows per task.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    sort_keys = [*order, "_origin"]
    if n_tasks := estimate_task_count(df.sparkSession, n_rows):
        return (
            tagged.repartitionByRange(n_tasks, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .drop("_origin")
        )
    return tagged.orderBy(*sort_keys).drop("_origin")


def sort_by_series(df: DataFrame, n_rows: int = 0) -> DataFrame:
    """Sort by store, department and week."""
    return sort_rows(df, asc_order(*SERIES_WEEK_KEY), n_rows)


def top_k(
    df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``k`` rows with their rank. Each task keeps ``k`` rows, avoiding a full sort."""
    # The unpartitioned window runs after the limit, so it covers only ``k`` rows.
    row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.orderBy(*order).limit(k).select(row_number.alias(rank_col), *df.columns)


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union the DataFrames, adding each one's label as the first column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def with_running_totals(
    df: DataFrame, order: Sequence[Column], **exprs: Column
) -> DataFrame:
    """Add a global running sum of each expression. ``order`` must be a total order.

    An unpartitioned window would run in a single task. Instead, the rows are range-partitioned,
    summed within each partition and offset by the totals of the preceding partitions. Range
    boundaries come from sampling, so the partitions are materialized to keep both reads consistent.
    """
    partitioned = materialize(
        df.withColumns(exprs)
        .repartitionByRange(*order)
        .withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in exprs)
    )
    offsets = offsets.select(
        "_range",
        *(F.sum(name).over(offset_window).alias(f"_before_{name}") for name in exprs),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {name: F.sum(name).over(running_window) for name in exprs}
        )
        # Safe to broadcast: there is one offset per shuffle partition, regardless of table size.
        .join(broadcast(offsets), "_range").select(
            *df.columns,
            *(
                (col(name) + zeroifnull(f"_before_{name}")).alias(name)
                for name in exprs
            ),
        )
    )


def with_rank(summary: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``rank`` to a materialized table, using a single task if the table is small."""
    if summary.count() <= get_max_group_rows(summary.sparkSession):
        row_number = F.row_number().over(Window.orderBy(*order))
        return summary.withColumn("rank", row_number.cast("bigint"))
    return with_running_totals(summary, order, rank=lit(1))
