"""Correlations of sales with external factors, and of series with their peers and each other."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from shelfpulse.columns import SALES_COL, SERIES_KEY, WEEK_COL, WEIGHT_COL
from shelfpulse.functions.aggregates import correlation
from shelfpulse.functions.arithmetic import cents, clamp
from shelfpulse.functions.kernels import correlate_with_rows
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.workspace import broadcast_if_small, materialize

SERIES_PER_BLOCK = 256


def compute_correlations(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    value_col: str = SALES_COL,
) -> DataFrame:
    """Correlate each column with ``value_col`` per group, using rows where both are non-null.

    Each row counts ``weight`` times. Spark's numerically stable moment aggregates do not support
    weights, so moments are computed per distinct weight and then pooled.
    """

    def build_moments(name: str) -> Column:
        x = col(name)
        y = when(col(name).isNotNull(), col(value_col))
        stats = {
            label_col: lit(name),
            "n": count(x) * col(WEIGHT_COL),
            "xy": covar_pop(x, y),
        }
        for axis, column in (("x", x), ("y", y)):
            stats |= {axis: avg(column), axis * 2: var_pop(column)}
            stats |= {f"min_{axis}": F.min(column), f"max_{axis}": F.max(column)}
        return struct(*(stat.alias(alias) for alias, stat in stats.items()))

    def center_mean(axis: str) -> Column:
        group_window = Window.partitionBy(*keys, label_col)
        total = F.sum(col("n") * col(axis)).over(group_window)
        return col(axis) - try_divide(total, F.sum("n").over(group_window))

    def pool_moments(a: str, b: str) -> Column:
        return F.sum(col("n") * (col(a + b) + col(a) * col(b)))

    pearson_r = try_divide(
        pool_moments("x", "y"),
        sqrt(pool_moments("x", "x")) * sqrt(pool_moments("y", "y")),
    )
    both_vary = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    return (
        drop_nulls(df, *keys, value_col)
        .groupBy(*keys, WEIGHT_COL)
        .agg(array(*map(build_moments, columns)).alias("entries"))
        .select(*keys, inline("entries"))
        .withColumns({axis: center_mean(axis) for axis in "xy"})
        .groupBy(*keys, label_col)
        .agg(
            F.sum("n").alias("n_rows"),
            when(both_vary, clamp(pearson_r, -1.0, 1.0)).alias("correlation"),
        )
    )


def peer_correlation(series: DataFrame, min_weeks: int) -> DataFrame:
    """Correlate each store-department series with the department's mean in all *other* stores.

    The leave-one-out mean is derived from the department total minus the series' own value,
    which avoids a self-join across stores. ``series`` is read twice, so it should be cached.
    """
    dept_weeks = series.groupBy("dept", WEEK_COL).agg(
        F.sum(cents(SALES_COL)).alias("dept_cents"), (count("*") - 1).alias("n_peers")
    )
    peer_mean = (col("dept_cents") - cents(SALES_COL)) / col("n_peers")
    return (
        series.join(
            broadcast_if_small(dept_weeks.where("n_peers > 0")), ["dept", WEEK_COL]
        )
        .withColumn("peer_mean", peer_mean)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_weeks"),
            correlation(SALES_COL, "peer_mean").alias("correlation"),
        )
        .where(col("n_weeks") >= min_weeks)
    )


def compute_correlation_matrix(
    series: DataFrame, key: str, min_weeks: int, block_size: int = SERIES_PER_BLOCK
) -> DataFrame:
    """Correlate every pair of series with at least ``min_weeks`` dates in common.

    A self-join on date would produce a row per pair of series per week. Instead, the matrix is
    tiled as in block matrix multiplication: series are hashed into blocks, and one task
    multiplies two blocks. This balances the work and emits only the result rows.
    """
    series_arrays = materialize(
        series.groupBy(key).agg(collect_list(struct(WEEK_COL, SALES_COL)).alias("s"))
    )
    n_blocks = series_arrays.count() // block_size + 1
    tiles = (
        series_arrays.withColumn("block", pmod(xxhash64(key), lit(n_blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(n_blocks - 1))))
        .select(
            least("block", "partner").alias("row_block"),
            greatest("block", "partner").alias("column_block"),
            "block",
            key,
            inline("s"),
        )
    )
    output_cols = [f"{key}_a", f"{key}_b", "n_weeks", "correlation"]

    def correlate_tile(
        tile_key: tuple[int, int], tile_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        wide_pdf = tile_pdf.pivot(
            index=["block", key], columns=WEEK_COL, values=SALES_COL
        )
        blocks, ids = (
            wide_pdf.index.get_level_values(level).to_numpy() for level in (0, 1)
        )
        matrix, results = wide_pdf.to_numpy(), []
        for row in np.flatnonzero(blocks == tile_key[0]):
            other_rows = np.flatnonzero(
                (blocks == tile_key[1]) & (np.arange(len(ids)) > row)
            )
            pair_ids = np.minimum(ids[row], ids[other_rows]), np.maximum(
                ids[row], ids[other_rows]
            )
            results.extend(
                zip(*pair_ids, *correlate_with_rows(matrix[row], matrix[other_rows]))
            )
        return pd.DataFrame(results, columns=output_cols)

    key_type = series.schema[key].dataType.simpleString()
    schema = (
        f"{key}_a {key_type}, {key}_b {key_type}, n_weeks bigint, correlation double"
    )
    return (
        tiles.groupBy("row_block", "column_block")
        .applyInPandas(correlate_tile, schema)
        .where(col("n_weeks") >= min_weeks)
    )
