"""Effects of weather, prices, unemployment, holidays and promotions on department sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log, when

from shelfpulse.columns import (
    SALES_COL,
    CONDITION_COLS,
    HOLIDAY_COL,
    PROMO_COL,
    WEIGHT_COL,
)
from shelfpulse.models.least_squares import LeastSquares
from shelfpulse.operators.merge import with_weighted_features
from shelfpulse.operators.rows import drop_nulls

MODEL = LeastSquares((*CONDITION_COLS, "holiday", "promo"), "log_sales", WEIGHT_COL)

MIN_ROWS = 100


def condition_effects(
    sales: DataFrame, features: DataFrame, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Regress log sales on the six features for each department, with store fixed effects.

    The fixed effects make each estimate a *within*-store effect, so that large stores in warm
    regions do not confound the temperature effect. The coefficients are null for a department
    with too few rows or with collinear features.
    """
    joined = with_weighted_features(
        sales.filter(col(SALES_COL) > 0),
        features,
        *CONDITION_COLS,
        HOLIDAY_COL,
        PROMO_COL,
    )
    training_df = drop_nulls(joined, "dept", *CONDITION_COLS, HOLIDAY_COL).withColumns(
        {
            "holiday": col(HOLIDAY_COL).cast("double"),
            "promo": col(PROMO_COL).cast("double"),
            "log_sales": log(SALES_COL),
        }
    )
    n_rows = col("total_weight")
    fitted = MODEL.within_sums(training_df, ["dept"], absorbed="store").withColumn(
        "fit", when(n_rows >= min_rows, MODEL.coefficients())
    )
    return fitted.select(
        "dept",
        n_rows.alias("n_rows"),
        col("n_levels").alias("n_stores"),
        *(col("fit")[i].alias(f"coef_{name}") for i, name in enumerate(MODEL.features)),
    )
