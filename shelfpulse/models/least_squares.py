"""Weighted least squares for any number of groups of any size.

A fit needs only the cross-product sums of its columns. These are partially aggregated before the
shuffle and can be rolled up into coarser groups, so fitting several levels takes a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from shelfpulse.functions.kernels import solve_normal_equations

# A centered sum of squares below this fraction of the uncentered sum is treated as rounding error.
NOISE_TOLERANCE = 1e-12


@pandas_udf(ArrayType(DoubleType()))
def _solve_batch(grams: pd.Series, moments: pd.Series) -> pd.Series:
    return pd.Series(map(solve_normal_equations, grams, moments), dtype=object)


@dataclass(frozen=True)
class LeastSquares:
    """A linear model of ``target`` on ``features``, with no implicit intercept."""

    features: Sequence[str]
    target: str
    weight: str

    def _feature_pairs(self) -> list[tuple[str, str]]:
        return list(combinations_with_replacement(self.features, 2))

    def _products(self) -> dict[str, tuple[str, str]]:
        pairs = [
            *self._feature_pairs(),
            *((name, self.target) for name in self.features),
        ]
        return {f"{a}__{b}": (a, b) for a, b in pairs}

    def _row_sums(self) -> list[Column]:
        terms = {
            name: f"{self.weight} * {a} * {b}"
            for name, (a, b) in self._products().items()
        }
        terms = {"n_rows": "1", "total_weight": self.weight, **terms}
        return [expr(f"sum({term}) AS {name}") for name, term in terms.items()]

    def sums(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the cross-product sums, ``n_rows`` and ``total_weight`` of each group."""
        return df.groupBy(*keys).agg(*self._row_sums())

    def within_sums(
        self,
        df: DataFrame,
        keys: Sequence[str],
        absorbed: str,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Compute :meth:`sums` for a model with one fixed effect per level of ``absorbed``.

        Centering the sums on each level's means absorbs any number of fixed effects
        (Frisch-Waugh-Lovell). ``n_levels`` is the number of levels. Uncentered weighted sums of the
        columns in ``also`` are computed in the same pass.
        """
        sum_cols = (*self.features, self.target, *also)
        weighted_sums = (
            expr(f"sum({self.weight} * {name}) AS {name}") for name in sum_cols
        )
        level_sums = df.groupBy(*keys, absorbed).agg(*self._row_sums(), *weighted_sums)

        def centered_sum(name: str, a: str, b: str) -> Column:
            centered = f"{name} - {a} * {b} / total_weight"
            term = (
                f"if({centered} > {NOISE_TOLERANCE} * {name}, {centered}, 0)"
                if a == b
                else centered
            )
            return expr(f"sum({term}) AS {name}")

        return level_sums.groupBy(*keys).agg(
            count("*").alias("n_levels"),
            *(F.sum(name).alias(name) for name in ("n_rows", "total_weight", *also)),
            *(centered_sum(name, a, b) for name, (a, b) in self._products().items()),
        )

    def pool(
        self, sums: DataFrame, keys: Sequence[str], also: Sequence[str] = ()
    ) -> DataFrame:
        """Roll up the sums into coarser groups."""
        sum_cols = ("n_rows", "total_weight", *also, *self._products())
        return sums.groupBy(*keys).agg(
            *(expr(f"sum({name}) AS {name}") for name in sum_cols)
        )

    def coefficients(
        self, prior_rows: float | str = 0.0, prior: str | None = None
    ) -> Column:
        """Solve for the coefficients from a row of sums, or return null without a unique solution.

        ``prior_rows``, a number or a column name, sets the ridge penalty. It shrinks the
        coefficients towards the array in column ``prior``, or towards 0, with the strength of that
        many average-weight rows with a feature value of 1.
        """
        penalty = f"double({prior_rows}) * total_weight / n_rows"
        gram = (
            f"{a}__{b} + {penalty if a == b else 0}" for a, b in self._feature_pairs()
        )
        moments = (
            f"{name}__{self.target} + {penalty} * {f'{prior}[{i}]' if prior else 0}"
            for i, name in enumerate(self.features)
        )
        return _solve_batch(
            expr(f"array({', '.join(gram)})"), expr(f"array({', '.join(moments)})")
        )

    def explained(self, coefficients: str) -> Column:
        """Compute the reduction in squared error that a coefficient array gives a row of sums."""
        coefs = {name: f"{coefficients}[{i}]" for i, name in enumerate(self.features)}
        linear_terms = (
            f"2 * {coefs[name]} * {name}__{self.target}" for name in self.features
        )
        quadratic_terms = (
            f"{1 if a == b else 2} * {coefs[a]} * {coefs[b]} * {a}__{b}"
            for a, b in self._feature_pairs()
        )
        return expr(f"{' + '.join(linear_terms)} - ({' + '.join(quadratic_terms)})")

    def predict(self, coefficients: str) -> Column:
        """Predict the target from a row's feature columns and coefficient array."""
        terms = (
            f"{name} * {coefficients}[{i}]" for i, name in enumerate(self.features)
        )
        return expr(" + ".join(terms))
