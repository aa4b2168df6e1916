"""Two-way fixed effects model: ln(sales) = store effect + department effect.

Given the department effects, the optimal store effect is the store's mean residual. This
eliminates the high-cardinality store dimension and leaves one equation per department. Small
systems are solved directly, and larger ones with the conjugate gradient method in Spark.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, exp, lit, log, struct

from shelfpulse.columns import SALES_COL, SERIES_KEY
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.workspace import broadcast_within_limit, materialize, stage

MAX_DIRECT_DEPTS = 512

# Convergence threshold for the root mean square of the departments' mean residuals.
TOLERANCE = 1e-11

# The error may rise temporarily; fail only after this many iterations without a new minimum.
PATIENCE = 50


def store_dept_effects(
    sales: DataFrame, max_direct_depts: int = MAX_DIRECT_DEPTS
) -> DataFrame:
    """Return each series' typical sales, the sales the model predicts, and their ratio."""
    series_stats = materialize(
        drop_nulls(sales.filter(col(SALES_COL) > 0), *SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_weeks"), avg(log(SALES_COL)).alias("log_sales"))
    )
    dept_residuals = materialize(
        _sum_by_dept(
            _center_by_store(series_stats, col("log_sales"), "centred"),
            "centred",
            "residual",
        )
    )
    n_depts = dept_residuals.count()
    if 0 < n_depts <= max_direct_depts:
        effects = _solve_directly(series_stats, dept_residuals)
    else:
        effects = _solve_iteratively(series_stats, dept_residuals, n_depts)

    with_effects = series_stats.join(broadcast_within_limit(effects, n_depts), "dept")
    return _center_by_store(
        with_effects, col("log_sales") - col("effect"), "local"
    ).select(
        *SERIES_KEY,
        "n_weeks",
        exp("log_sales").alias("typical_sales"),
        exp(col("log_sales") - col("local")).alias("expected_sales"),
        exp("local").alias("local_factor"),
    )


def _center_by_store(series_stats: DataFrame, value: Column, name: str) -> DataFrame:
    store_mean = (F.sum(value * col("n_weeks")) / F.sum("n_weeks")).alias("store_mean")
    with_means = series_stats.join(
        series_stats.groupBy("store").agg(store_mean), "store"
    )
    return with_means.withColumn(name, value - col("store_mean"))


def _sum_by_dept(series_stats: DataFrame, value: str, name: str) -> DataFrame:
    weighted_sum = F.sum(col(value) * col("n_weeks")).alias(name)
    return series_stats.groupBy("dept").agg(
        F.sum("n_weeks").alias("n_rows"), weighted_sum
    )


def _solve_directly(series_stats: DataFrame, dept_residuals: DataFrame) -> DataFrame:
    """Build the normal equations with a distributed matrix product and solve them on the driver."""
    dept_table = dept_residuals.toArrow().sort_by("dept")
    dept_ids, n_rows, residuals = (
        dept_table[name].to_numpy() for name in ("dept", "n_rows", "residual")
    )

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((len(dept_ids), len(dept_ids)))
        for batch in batches:
            dept, n_weeks = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            store_index = batch["cells"].value_parent_indices().to_numpy()
            counts = np.zeros((batch.num_rows, len(dept_ids)))
            counts[store_index, np.searchsorted(dept_ids, dept)] = n_weeks
            gram += counts.T @ (counts / counts.sum(axis=1, keepdims=True))
        yield pa.record_batch({"place": np.arange(gram.size), "part": gram.ravel()})

    gram_entries = (
        series_stats.groupBy("store")
        .agg(collect_list(struct("dept", "n_weeks")).alias("cells"))
        .mapInArrow(compute_partial_gram, "place bigint, part double")
        .groupBy("place")
        .agg(F.sum("part").alias("entry"))
        .toArrow()
    )
    normal_matrix = np.diag(n_rows) - gram_entries.sort_by("place")[
        "entry"
    ].to_numpy().reshape(len(dept_ids), -1)
    # The effects are identified only up to a constant, so drop near-zero eigenvalues.
    scale = np.sqrt(n_rows)
    eigenvalues, eigenvectors = np.linalg.eigh(normal_matrix / np.outer(scale, scale))
    basis = eigenvectors[:, eigenvalues > TOLERANCE]
    effects = basis @ (
        basis.T @ (residuals / scale) / eigenvalues[eigenvalues > TOLERANCE]
    )
    return series_stats.sparkSession.createDataFrame(
        pa.table({"dept": dept_ids, "effect": effects / scale})
    )


def _solve_iteratively(
    series_stats: DataFrame, dept_residuals: DataFrame, n_depts: int
) -> DataFrame:
    """Solve by preconditioned conjugate gradients, storing vectors as one row per department."""

    def sum_expr(df: DataFrame, expr: str) -> float:
        return df.agg(F.sum(F.expr(expr))).first()[0] or 0.0

    mean_residual = col("residual") / col("n_rows")
    state = dept_residuals.withColumns({"effect": lit(0.0), "direction": mean_residual})
    error = sum_expr(state, "pow(residual, 2) / n_rows")
    target_error = TOLERANCE**2 * sum_expr(state, "n_rows")
    min_error, stalled_iterations = error, 0
    while error > target_error:
        stalled_iterations = 0 if error < min_error else stalled_iterations + 1
        min_error = min(error, min_error)
        if stalled_iterations > PATIENCE:
            raise ArithmeticError(
                f"The effects do not converge: error {error:g}, goal {target_error:g}."
            )
        directions = broadcast_within_limit(state.select("dept", "direction"), n_depts)
        centered = _center_by_store(
            series_stats.join(directions, "dept"), col("direction"), "centred"
        )
        matvec_product = _sum_by_dept(centered, "centred", "response").drop("n_rows")
        state = stage(state.join(matvec_product, "dept"), "dept-effects")
        step_size = error / sum_expr(state, "direction * response")
        state = state.withColumns(
            {
                "effect": col("effect") + col("direction") * step_size,
                "residual": col("residual") - col("response") * step_size,
            }
        ).drop("response")
        previous_error = error
        error = sum_expr(state, "pow(residual, 2) / n_rows")
        beta = error / previous_error
        state = state.withColumn("direction", mean_residual + col("direction") * beta)
    return state.select("dept", "effect")
