"""NumPy kernels for computations that have no built-in Spark expression.

Each runs on the executors, on arrays that Spark has already grouped and bounded in size.
"""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum eigenvalue for a correlation matrix to be treated as full rank.
RANK_TOLERANCE = 1e-10

# Prevents rounding error from dropping a value that lies exactly on a clipping bound.
CLIP_TOLERANCE = 1e-12


def correlate_with_rows(
    series: np.ndarray, matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlap count and Pearson correlation of a series with each row of a matrix.

    NaN marks a missing date. The correlation is NaN where either side is constant.
    """
    overlap_mask = ~np.isnan(series) & ~np.isnan(matrix)
    counts = overlap_mask.sum(axis=1)

    def center_and_normalize(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series becomes exactly 0.
        row_min = np.where(overlap_mask, values, np.inf).min(axis=1, keepdims=True)
        shifted = np.where(overlap_mask, values - row_min, 0.0)
        centered = np.where(
            overlap_mask, shifted - (shifted.sum(axis=1) / counts)[:, None], 0.0
        )
        return centered / np.linalg.norm(centered, axis=1, keepdims=True)

    with np.errstate(invalid="ignore", divide="ignore"):
        products = center_and_normalize(series) * center_and_normalize(matrix)
    return counts, products.sum(axis=1).clip(-1, 1)


def solve_normal_equations(
    upper_triangle: np.ndarray, moments: np.ndarray
) -> np.ndarray | None:
    """Solve X'X b = X'y, given the row-major upper triangle of X'X; None if b is not unique."""
    gram = np.zeros((len(moments), len(moments)))
    gram[np.triu_indices_from(gram)] = upper_triangle
    gram += np.triu(gram, 1).T
    if not np.isfinite(gram).all() or gram.diagonal().min() <= 0:
        return None
    scale = np.sqrt(gram.diagonal())
    scaled = gram / np.outer(scale, scale)
    if np.linalg.eigvalsh(scaled)[0] < RANK_TOLERANCE:
        return None
    return np.linalg.solve(scaled, moments / scale) / scale


def sigma_clip(values: np.ndarray, n_sigmas: float) -> tuple[int, int, float, float]:
    """Remove outliers until convergence; return (inlier count, iterations, mean, sample std)."""
    n_iterations = 0
    while values.min() < values.max():
        mean, std = values.mean(), values.std(ddof=1)
        inliers = values[np.abs(values - mean) <= n_sigmas * std * (1 + CLIP_TOLERANCE)]
        if len(inliers) == len(values):
            return len(values), n_iterations, mean, std
        values, n_iterations = inliers, n_iterations + 1
    return len(values), n_iterations, values[0], 0.0
