"""Demand models trained across series, using only data from before the forecast period."""

from collections.abc import Iterator
from contextlib import contextmanager
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    explode,
    floor,
    lit,
    log2,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfpulse.columns import SERIES_WEEK_KEY, SERIES_KEY, WEEK_COL, WEIGHT_COL
from shelfpulse.functions.labels import UNKNOWN_TIER
from shelfpulse.models.baselines import error_sums
from shelfpulse.models.forecast_cases import (
    FEATURES,
    FORECAST_HORIZON_DAYS,
    training_cutoff,
    forecast_cases,
    open_forecast_cases,
)
from shelfpulse.models.least_squares import LeastSquares
from shelfpulse.operators.quantiles import exact_quantiles
from shelfpulse.operators.rows import attach_scalars, explode_dimensions
from shelfpulse.operators.segmentation import build_pair_profile, assign_stability_tiers
from shelfpulse.workspace import broadcast_if_small, materialize, stage

MODEL = LeastSquares(FEATURES, target="miss", weight=WEIGHT_COL)

# Ridge penalty that keeps the model close to the base forecast when training data is scarce.
PRIOR_ROWS = 5.0

# Number of pseudo-observations used to shrink an error quantile towards that of a wider pool.
PRIOR_ERRORS = 50.0

N_FOLDS = 3

# Minimum relative error reduction required to choose a segmented model over the global one.
MIN_GAIN = 0.01


def _forecast_column() -> Column:
    return col("base") + col("scale") * zeroifnull(MODEL.predict("coefficients"))


@contextmanager
def _forecast_all_cases(
    sales: DataFrame, features: DataFrame, stores: DataFrame
) -> Iterator[DataFrame]:
    """Yield all cases with a ``forecast``. Fitting needs only sums, so the cases are not staged."""
    with open_forecast_cases(sales, features, stores, training_cutoff(sales)) as cases:
        sums = MODEL.sums(cases.filter(col("lookback") > 0), [])
        fitted = materialize(
            sums.select(MODEL.coefficients(PRIOR_ROWS).alias("coefficients"))
        )
        yield attach_scalars(cases, fitted).withColumn("forecast", _forecast_column())


def global_forecast(
    sales: DataFrame, features: DataFrame, stores: DataFrame
) -> DataFrame:
    """Forecast the last 13 weeks of every series with enough history, using one global model."""
    with _forecast_all_cases(sales, features, stores) as cases:
        holdout = cases.filter(col("lookback") == 0)
        return stage(
            holdout.select(*SERIES_WEEK_KEY, "actual_sales", "forecast"), "forecasts"
        )


def upper_forecast(
    sales: DataFrame, features: DataFrame, stores: DataFrame, probability: float = 0.9
) -> DataFrame:
    """Compute an upper prediction bound for the last 13 weeks at the given coverage probability.

    The bound is the forecast plus a multiplier times the series' spread. The multiplier is the
    quantile of the model's past errors among series with similar noise (conformal prediction).
    Small samples are shrunk towards the pooled quantile, which in turn is shrunk towards the
    normal quantile.
    """
    noise_band = floor(log2(try_divide("spread", "scale")))
    error = try_divide(col("actual_sales") - col("forecast"), col("spread"))
    with _forecast_all_cases(sales, features, stores) as cases:
        banded = cases.withColumn("noise_band", noise_band)
        lookback = col("lookback")
        calibration = banded.filter(lookback > 0).select(
            "noise_band", error.alias("error")
        )
        errors = stage(calibration, "forecast-errors")
        value_cols = ("actual_sales", "forecast", "spread", "noise_band")
        holdout = stage(
            banded.filter(lookback == 0).select(*SERIES_WEEK_KEY, *value_cols),
            "forecasts",
        )

    def estimate_multipliers(keys: list[str], prior: float) -> DataFrame:
        quantiles = exact_quantiles(errors, keys, "error", {"q": probability})
        shrunk = (col("n") * col("q") + PRIOR_ERRORS * prior) / (
            col("n") + PRIOR_ERRORS
        )
        return quantiles.select(*keys, shrunk.alias("multiple")).dropna()

    z_score = NormalDist().inv_cdf(probability)
    (pooled,) = estimate_multipliers([], z_score).first() or (z_score,)
    by_band = estimate_multipliers(["noise_band"], pooled)
    multiplier = coalesce("multiple", lit(pooled))
    return (
        # Safe to broadcast: a band is a binary exponent, and a double has only about 2,000 of them.
        holdout.join(broadcast(by_band), "noise_band", "left")
        .withColumn("upper_forecast", col("forecast") + multiplier * col("spread"))
        .select(*SERIES_WEEK_KEY, "actual_sales", "upper_forecast")
    )


def select_models(
    sales: DataFrame, features: DataFrame, stores: DataFrame, n_folds: int = N_FOLDS
) -> DataFrame:
    """Select the global, per-department or per-tier model for each department and tier.

    Uses expanding-window cross-validation: each of the last ``n_folds`` quarters is forecast by
    models trained on all earlier quarters. Tiers are assigned from data before the first fold.
    """
    last_origin = training_cutoff(sales)
    fold_lookbacks = [quarter * FORECAST_HORIZON_DAYS for quarter in range(n_folds)]
    segment_keys = ["dept", "stability_tier"]
    early_sales = sales.filter(
        col(WEEK_COL) <= date_sub(last_origin, max(fold_lookbacks))
    )
    tiers = assign_stability_tiers(build_pair_profile(early_sales)).select(
        *SERIES_KEY, "stability_tier"
    )
    cases = forecast_cases(sales, features, stores, last_origin, labels=tiers)
    cases = cases.fillna({"stability_tier": UNKNOWN_TIER})

    scopes = {
        "global": lit("all"),
        "per_dept": col("dept"),
        "per_tier": col(segment_keys[1]),
    }
    model_key = ["lookback", "dimension", "segment"]
    sums = MODEL.sums(cases, ["lookback", *segment_keys]).withColumnRenamed(
        "lookback", "learnt_at"
    )
    training = sums.withColumn("lookback", explode(lit(fold_lookbacks))).filter(
        "learnt_at > lookback"
    )
    models = MODEL.pool(
        explode_dimensions(training, scopes, *training.columns), model_key
    ).select(*model_key, MODEL.coefficients(PRIOR_ROWS).alias("coefficients"))
    forecasts = (
        explode_dimensions(
            cases.filter(col("lookback").isin(fold_lookbacks)), scopes, *cases.columns
        )
        .join(broadcast_if_small(models), model_key, "left")
        .withColumn("forecast", _forecast_column())
    )
    return _select_best_model(
        error_sums(forecasts, [*segment_keys, "dimension"]), segment_keys, list(scopes)
    )


def _select_best_model(
    errors: DataFrame, segment_keys: list[str], model_names: list[str]
) -> DataFrame:
    model = col("dimension")
    wape = try_divide("absolute_error", "absolute_sales")
    adjusted_error = col("absolute_error") * when(
        model == "global", 1 - MIN_GAIN
    ).otherwise(1.0)
    return errors.groupBy(*segment_keys).agg(
        F.max("n_forecasts").alias("n_forecasts"),
        *(
            F.max(when(model == name, wape)).alias(f"wape_{name}")
            for name in model_names
        ),
        min_by(model, struct(adjusted_error, model)).alias("chosen_model"),
    )
