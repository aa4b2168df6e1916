"""Estimate the sales lift of each markdown type by department, season and store size.

The weekly response is log sales minus the series' mean log sales in non-promoted weeks of the
same season. Responses are compared only between stores in the same size band and week (week
fixed effects), so holidays, trend and campaign timing do not confound the markdown effect.

Each markdown type contributes two concave spend features, which together can model saturating
or continued growth. Sparse segments are regularized by hierarchical shrinkage: each segment is
shrunk towards its department's model, and each department towards the chain-wide model. The
shrinkage strength is selected on holdout weeks.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    exp,
    explode,
    expm1,
    first,
    get,
    greatest,
    inline,
    lit,
    log,
    log1p,
    month,
    struct,
    weekofyear,
    when,
    zeroifnull,
)

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    MARKDOWN_COLS,
    SERIES_KEY,
    STORE_WEEK_KEY,
    WEEK_COL,
    WEIGHT_COL,
)
from shelfpulse.functions.aggregates import money_sum
from shelfpulse.functions.markdowns import fill_missing
from shelfpulse.models.least_squares import LeastSquares
from shelfpulse.operators.binning import bin_index, compute_quantile_edges
from shelfpulse.operators.rows import attach_scalars, drop_nulls
from shelfpulse.operators.skew import transform_within_groups
from shelfpulse.workspace import materialize, stage

logger = logging.getLogger(__name__)

SEGMENT_KEY = ["dept", "season", "size_band"]

# Three months each, starting with December.
SEASONS = ["winter", "spring", "summer", "autumn"]

SIZE_QUANTILES = (1 / 3, 2 / 3)

# Spend levels at which the fitted curves are evaluated, as multiples of the typical spend.
SPEND_LEVELS = {"low": 0.25, "typical": 1.0, "high": 4.0}

# Candidate shrinkage strengths: the row count at which a model and its parent get equal weight.
PRIOR_ROWS_GRID = [30.0, 300.0, 3000.0, 30_000.0]

# Every Nth week is held out to tune the shrinkage strength. The final fit uses all weeks.
HOLDOUT_INTERVAL = 5

MODEL = LeastSquares(
    [
        f"{markdown_col}_{curve}"
        for markdown_col in MARKDOWN_COLS
        for curve in ("levelling", "rising")
    ],
    target="response",
    weight=WEIGHT_COL,
)


def promotion_response(
    sales: DataFrame, features: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the estimated lift for each segment, markdown type and spend level.

    ``lift`` is the relative gain over a week without that markdown, and ``extra_sales`` is the
    corresponding weekly sales amount for one department in a typical store.
    """
    weekly_spend = stage(_weekly_markdown_spend(features, stores), "weekly-spends")
    # Safe to broadcast: one row for each of the four size bands.
    typical_spend = broadcast(materialize(_geometric_mean_spend(weekly_spend)))
    responses = (
        _weekly_responses(sales, weekly_spend)
        .join(typical_spend, "size_band")
        .withColumns(
            {
                **_response_curve_features(),
                "is_held_out": weekofyear(WEEK_COL) % HOLDOUT_INTERVAL == 0,
            }
        )
    )
    split_sums = materialize(
        MODEL.within_sums(
            responses, [*SEGMENT_KEY, "is_held_out"], absorbed=WEEK_COL, also=["usual"]
        )
    )
    segment_sums = MODEL.pool(split_sums, SEGMENT_KEY, also=["usual"])

    curve_points = (
        _response_curve_point(markdown_col, level)
        for markdown_col in MARKDOWN_COLS
        for level in SPEND_LEVELS
    )
    curves = (
        _fit_with_shrinkage(segment_sums, [_select_prior_rows(split_sums)])
        .withColumn("baseline_sales", exp(col("usual") / col("n_rows")))
        .join(typical_spend, "size_band")
        .select(*SEGMENT_KEY, inline(array(*curve_points)), "n_rows", "baseline_sales")
    )
    extra_sales = col("baseline_sales") * col("lift")
    return drop_nulls(curves, "markdown").withColumn("extra_sales", extra_sales)


def _weekly_markdown_spend(features: DataFrame, stores: DataFrame) -> DataFrame:
    """Return markdown spend per store and week, with the size band (1 to 3, or 0 if unknown)."""
    size_band = bin_index(
        "store_size", compute_quantile_edges(stores, "store_size", SIZE_QUANTILES)
    )
    spend_aggs = [
        greatest(avg(fill_missing(name)), lit(0.0)).alias(name)
        for name in MARKDOWN_COLS
    ]

    def aggregate_by_week(df: DataFrame) -> DataFrame:
        return drop_nulls(df, WEEK_COL).groupBy(*STORE_WEEK_KEY).agg(*spend_aggs)

    return (
        transform_within_groups(
            drop_nulls(features, "store"), ["store"], aggregate_by_week
        )
        .join(stores.select("store", size_band.alias("size_band")), "store", "left")
        .fillna({"size_band": 0})
    )


def _geometric_mean_spend(weekly_spend: DataFrame) -> DataFrame:
    """Return geometric mean spend per size band. log(0) is null, so zero spend is excluded."""
    means = (exp(avg(log(name))).alias(f"typical_{name}") for name in MARKDOWN_COLS)
    return weekly_spend.groupBy("size_band").agg(*means)


def _weekly_responses(sales: DataFrame, weekly_spend: DataFrame) -> DataFrame:
    """Compute the weekly ``response`` for series with non-promoted weeks in the same season."""
    season = get(lit(SEASONS), (month(WEEK_COL) % 12 / 3).cast("int"))
    store_week_cols = [*MARKDOWN_COLS, "size_band"]
    non_promoted_log_sales = when(greatest(*MARKDOWN_COLS) == 0, log(SALES_COL))

    def add_spend_and_baseline(df: DataFrame) -> DataFrame:
        # Each store-week's spend row has a null department, so it sorts first in the window.
        store_week_window = Window.partitionBy(*STORE_WEEK_KEY).orderBy("dept")
        running_window = store_week_window.rowsBetween(Window.unboundedPreceding, 0)
        return (
            df.groupBy(*SERIES_WEEK_KEY)
            .agg(
                money_sum(SALES_COL).alias(SALES_COL),
                *(F.max(name).alias(name) for name in store_week_cols),
            )
            .withColumns(
                {name: first(name).over(running_window) for name in store_week_cols}
            )
            .filter((col(SALES_COL) > 0) & col("size_band").isNotNull())
            .withColumn("season", season)
            .withColumn(
                "usual",
                avg(non_promoted_log_sales).over(
                    Window.partitionBy(*SERIES_KEY, "season")
                ),
            )
        )

    # Union instead of join: a join could not reuse the partitioning by store that all steps share.
    valid_sales = drop_nulls(sales, *SERIES_WEEK_KEY).select(
        *SERIES_WEEK_KEY, SALES_COL
    )
    enriched_sales = transform_within_groups(
        valid_sales.unionByName(weekly_spend, allowMissingColumns=True),
        ["store"],
        add_spend_and_baseline,
    )
    response = log(SALES_COL) - col("usual")
    return drop_nulls(enriched_sales, "usual").withColumns(
        {"response": response, WEIGHT_COL: lit(1.0)}
    )


def _response_curve_features() -> dict[str, Column]:
    features = {}
    for markdown_col in MARKDOWN_COLS:
        relative_spend = zeroifnull(col(markdown_col) / col(f"typical_{markdown_col}"))
        features[f"{markdown_col}_levelling"] = relative_spend / (relative_spend + 1)
        features[f"{markdown_col}_rising"] = log1p(relative_spend)
    return features


def _fit_with_shrinkage(segment_sums: DataFrame, prior_rows: list[float]) -> DataFrame:
    """Add the ``fit`` coefficients, returning one row per segment and shrinkage strength."""
    chain_fit = MODEL.pool(segment_sums, []).select(
        MODEL.coefficients(prior_rows=1.0).alias("chain")
    )
    dept_fits = (
        attach_scalars(MODEL.pool(segment_sums, ["dept"]), materialize(chain_fit))
        .withColumn("prior_rows", explode(lit(prior_rows)))
        .select(
            "dept",
            "prior_rows",
            MODEL.coefficients("prior_rows", "chain").alias("department"),
        )
    )
    segment_fit = MODEL.coefficients("prior_rows", "department")
    return segment_sums.join(dept_fits, "dept").withColumn("fit", segment_fit)


def _select_prior_rows(split_sums: DataFrame) -> float:
    """Return the shrinkage with the best holdout score, or the strongest if there is no holdout."""
    is_held_out = col("is_held_out")
    fits = _fit_with_shrinkage(split_sums.filter(~is_held_out), PRIOR_ROWS_GRID)
    scores = dict(
        split_sums.filter(is_held_out)
        .join(fits.select(*SEGMENT_KEY, "prior_rows", "fit"), SEGMENT_KEY)
        .groupBy("prior_rows")
        .agg(zeroifnull(F.sum(MODEL.explained("fit"))))
        .collect()
    )
    logger.info(
        "Held-out squared error explained, by prior rows: %s", sorted(scores.items())
    )
    return max(
        PRIOR_ROWS_GRID, key=lambda candidate: (scores.get(candidate, 0.0), candidate)
    )


def _response_curve_point(markdown_col: str, level: str) -> Column:
    relative_spend = SPEND_LEVELS[level]
    feature_index = MODEL.features.index(f"{markdown_col}_levelling")
    levelling_coef = col("fit")[feature_index]
    rising_coef = col("fit")[feature_index + 1]
    return struct(
        lit(markdown_col).alias("markdown_kind"),
        lit(level).alias("spend_level"),
        (col(f"typical_{markdown_col}") * relative_spend).alias("markdown"),
        expm1(
            levelling_coef * (relative_spend / (relative_spend + 1))
            + rising_coef * math.log1p(relative_spend)
        ).alias("lift"),
    )
