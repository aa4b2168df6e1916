"""Per-series regression with a linear trend and one annual harmonic."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    cos,
    count,
    covar_pop,
    date_add,
    hypot,
    lit,
    sin,
    sqrt,
    try_divide,
    unix_date,
)

from shelfpulse.columns import SALES_COL, SERIES_KEY, WEEK_COL
from shelfpulse.functions.aggregates import has_variation
from shelfpulse.functions.arithmetic import sum_columns
from shelfpulse.functions.dates import DAYS_PER_WEEK

DAYS_PER_YEAR = 365.25

# Fitting annual seasonality requires a full year of observations.
MIN_WEEKS = 52

Vector = list[Column]


def _regression_terms(date: Column) -> Vector:
    """Return the regressors: time in years and its annual sine and cosine terms.

    Shifting the time origin changes only the intercept and the seasonal phase, so all series
    share one origin. This avoids an extra pass to find each series' first date.
    """
    years = unix_date(date) / DAYS_PER_YEAR
    return [years, sin(years * math.tau), cos(years * math.tau)]


def _dot(a: Vector, b: Vector) -> Column:
    return sum_columns(x * y for x, y in zip(a, b, strict=True))


def _cross(a: Vector, b: Vector) -> Vector:
    return [a[i] * b[j] - a[j] * b[i] for i, j in ((1, 2), (2, 0), (0, 1))]


def _unpack_vector(name: str) -> Vector:
    return [col(name)[i] for i in range(3)]


def trend_models(series: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Return each series' yearly trend, seasonal amplitude, RMSE and next-week forecast.

    A single aggregation computes the covariances, and Cramer's rule solves each series' three
    normal equations. Short or constant series are excluded.
    """
    term_names = ("years", "sine", "cosine")
    moments = (
        series.withColumns(
            dict(zip(term_names, _regression_terms(col(WEEK_COL)), strict=True))
        )
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_weeks"),
            has_variation(SALES_COL).alias("is_varying"),
            date_add(F.max(WEEK_COL), DAYS_PER_WEEK).alias("next_week"),
            avg(SALES_COL).alias("mean"),
            # A series has one value per date, so the list size is bounded by the date range.
            collect_list(array(*term_names, SALES_COL)).alias("points"),
            array(*(avg(name) for name in term_names)).alias("centre"),
            *(
                array(*(covar_pop(*sorted((row, name))) for name in term_names)).alias(
                    f"with_{row}"
                )
                for row in (*term_names, SALES_COL)
            ),
        )
        .filter((col("n_weeks") >= min_weeks) & col("is_varying"))
    )

    cov_years, cov_sine, cov_cosine, cov_sales = (
        _unpack_vector(f"with_{row}") for row in (*term_names, SALES_COL)
    )
    cofactors = [
        _cross(cov_sine, cov_cosine),
        _cross(cov_cosine, cov_years),
        _cross(cov_years, cov_sine),
    ]
    determinant = _dot(cov_years, cofactors[0])
    solution = array(
        *(try_divide(_dot(row, cov_sales), determinant) for row in cofactors)
    )

    slopes = _unpack_vector("slopes")

    def predict(terms: Vector | Column) -> Column:
        centered_terms = [
            terms[i] - mean for i, mean in enumerate(_unpack_vector("centre"))
        ]
        return col("mean") + _dot(slopes, centered_terms)

    # Sum squared residuals directly: total minus explained variance loses precision for close fits.
    sse = aggregate("points", lit(0.0), lambda acc, x: acc + (x[3] - predict(x)) ** 2)
    return moments.withColumn("slopes", solution).select(
        *SERIES_KEY,
        "n_weeks",
        slopes[0].alias("yearly_trend"),
        hypot(slopes[1], slopes[2]).alias("amplitude"),
        sqrt(sse / col("n_weeks")).alias("rmse"),
        "next_week",
        predict(_regression_terms(col("next_week"))).alias("forecast"),
    )
