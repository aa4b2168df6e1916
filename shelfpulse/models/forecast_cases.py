"""Forecast cases: target values paired with point-in-time features.

A forecast is made at an *origin* and covers the next 13 weeks. Origins are spaced 13 weeks apart
across the full history, so each observation is a target once. An origin is identified by its
``lookback``, the number of days before the training cutoff; cases with lookback 0 form the holdout
set. To prevent data leakage, a case's features use only sales up to its origin, plus the holidays
and markdowns planned for its week.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    array_union,
    arrays_zip,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    weekofyear,
    when,
    zeroifnull,
)

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    MARKDOWN_TOTAL_COL,
    SERIES_KEY,
    STORE_WEEK_KEY,
    WEEK_COL,
    WEIGHT_COL,
)
from shelfpulse.functions.arithmetic import clamp
from shelfpulse.functions.dates import DAYS_PER_RETAIL_YEAR
from shelfpulse.operators.merge import join_stores, select_features
from shelfpulse.operators.rows import union_all, drop_nulls
from shelfpulse.operators.segmentation import MIN_WEEKS
from shelfpulse.operators.series import build_pair_series
from shelfpulse.operators.skew import SkewSubset, split_tables_by_skew
from shelfpulse.workspace import broadcast_within_limit, cached, materialize, stage

FORECAST_HORIZON_DAYS = 91

MAX_WEEKS_PER_YEAR = 53

# Half-lives, in days, of the three exponentially weighted estimates of a series' level.
HALF_LIVES = {"recent_level": 28, "level": 182, "lasting_level": 3650}

# Number of pseudo-observations used to shrink a seasonal index towards 1.
SEASON_PRIOR_VALUES = 1.0

# For a previously unseen week of the year, unknown seasonality dominates the error and masks other
# effects. Such cases get this relative weight, which grows with the seasonal index's sample size.
UNSEEN_SEASON_WEIGHT = 0.05

# Deviations are clipped to this multiple of a series' scale, so that spikes do not distort the fit.
MAX_DEVIATION = 1.5

# Divisors that scale markdowns and store sizes to roughly unit magnitude.
MARKDOWN_UNIT = 10_000.0
STORE_SIZE_UNIT = 100_000.0

FEATURES = (
    "bias",
    "momentum",
    "reversion",
    "season_strength",
    "own_season",
    "holiday",
    "promotion",
    "promotion_by_size",
)


def training_cutoff(
    sales: DataFrame, horizon_days: int = FORECAST_HORIZON_DAYS
) -> Column:
    """Return the last training date, one horizon before the latest observation in any series."""
    max_date = (
        drop_nulls(sales, *SERIES_WEEK_KEY, SALES_COL).agg(F.max(WEEK_COL)).first()[0]
    )
    return date_sub(lit(max_date).cast("date"), horizon_days)


def forecast_cases(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    last_origin: Column,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Return one staged row per observation whose series has enough history at its origin.

    ``base`` is the initial forecast: the series' level times its department's seasonal index.
    ``miss`` is its residual and the regression target. The target and ``FEATURES`` are normalized
    by the series' ``scale``, so series of any volume can share a model. ``spread`` is the series'
    typical error in currency units. A case's ``weight`` grows with its series' sales volume.
    ``labels`` must have at most one row per pair; its non-key columns are joined to the cases.

    Only the feature inputs are staged: they mostly repeat across rows, so they take a fraction of
    the storage that the features would.
    """
    with _prepare_case_inputs(sales, features, stores, last_origin, labels) as inputs:
        staged = stage(inputs, "forecast-cases")
    return _with_features(
        staged, [] if labels is None else labels.drop(*SERIES_KEY).columns
    )


@contextmanager
def open_forecast_cases(
    sales: DataFrame, features: DataFrame, stores: DataFrame, last_origin: Column
) -> Iterator[DataFrame]:
    """Yield the rows of :func:`forecast_cases`, recomputed for each action instead of staged.

    Stage or materialize any results before exiting the context.
    """
    with _prepare_case_inputs(sales, features, stores, last_origin, None) as inputs:
        yield _with_features(inputs, [])


@contextmanager
def _prepare_case_inputs(
    sales: DataFrame,
    features: DataFrame,
    stores: DataFrame,
    last_origin: Column,
    labels: DataFrame | None,
) -> Iterator[DataFrame]:
    """Yield the feature inputs for each case. Sources are shuffled once, by store, and cached."""

    def cache_eagerly(df: DataFrame) -> DataFrame:
        # Spark only knows a cached DataFrame's partitioning once the cache is populated.
        cache_stack.enter_context(cached(df)).count()
        return df

    def build_cases(subset: SkewSubset, series_arrays: DataFrame) -> DataFrame:
        eligible = _explode_origins(series_arrays, last_origin).filter(
            col("n_known") >= MIN_WEEKS
        )
        origins = subset.join(
            cache_eagerly(_deseasonalized_levels(eligible, seasons)),
            series_arrays,
            SERIES_KEY,
            "inner",
        )
        if labels is not None:
            origins = subset.join(origins, subset.rows_of(labels), SERIES_KEY)
        covariates = cache_eagerly(_store_week_covariates(subset, features, stores))
        return subset.join(
            _explode_targets(origins, seasons), covariates, STORE_WEEK_KEY
        )

    subsets = split_tables_by_skew(
        ["store"], *(drop_nulls(df, "store") for df in (sales, features))
    )
    with ExitStack() as cache_stack:
        totals = (
            build_pair_series(subset.rows_of(sales), in_place=not subset.is_hot)
            for subset in subsets
        )
        series_dfs = [cache_eagerly(_collect_series_arrays(df)) for df in totals]
        all_origins = union_all(_explode_origins(df, last_origin) for df in series_dfs)
        seasonal_indexes = materialize(_seasonal_indexes(all_origins))
        seasons = broadcast_within_limit(
            seasonal_indexes, seasonal_indexes.count() * MAX_WEEKS_PER_YEAR
        )
        yield union_all(
            build_cases(*args) for args in zip(subsets, series_dfs, strict=True)
        )


def _collect_series_arrays(series: DataFrame) -> DataFrame:
    """Collect each series into one row with sorted ``dates`` and corresponding ``amounts``."""
    # A series has one value per date, so the date range bounds the size of this array.
    points = sort_array(collect_list(struct(WEEK_COL, SALES_COL))).alias("points")
    dates, amounts = (col("points")[name] for name in (WEEK_COL, SALES_COL))
    collected = series.groupBy(*SERIES_KEY).agg(points)
    return collected.select(*SERIES_KEY, dates.alias("dates"), amounts.alias("amounts"))


def _explode_origins(series_arrays: DataFrame, last_origin: Column) -> DataFrame:
    """Explode each series into a row for the last origin and each earlier origin with a target.

    At each origin, the first ``n_known`` values are history and the next ``n_targets`` are targets.
    """

    def to_lookback(date: Column) -> Column:
        quarters_back = floor(datediff(last_origin, date) / FORECAST_HORIZON_DAYS) + 1
        return (quarters_back * FORECAST_HORIZON_DAYS).cast("int")

    date_transforms = {"lookbacks": to_lookback, "weeks_of_year": weekofyear}
    lookback = col("lookback")
    lookbacks = col("lookbacks")
    n_earlier = array_position(lookbacks, lookback).cast("int") - 1
    return (
        series_arrays.withColumns(
            {name: transform("dates", fn) for name, fn in date_transforms.items()}
        )
        .withColumn("past", F.filter(lookbacks, lambda days: days > 0))
        .withColumn("lookback", explode(array_union("past", array(lit(0)))))
        .select(
            *series_arrays.columns,
            "weeks_of_year",
            lookback,
            date_sub(last_origin, lookback).alias("origin"),
            when(lookback > 0, n_earlier).otherwise(size("past")).alias("n_known"),
            (size(lookbacks) - size(array_remove(lookbacks, lookback))).alias(
                "n_targets"
            ),
        )
    )


def _explode_history(origins: DataFrame) -> DataFrame:
    """Explode each origin into one row per known observation, with its ``age`` at that origin."""
    history = F.slice("amounts", 1, col("n_known"))
    position = col("place")
    return origins.select(
        "*", posexplode(history).alias("place", SALES_COL)
    ).withColumns(
        {
            "age": datediff("origin", get("dates", position)),
            "week_of_year": get("weeks_of_year", position),
        }
    )


def _explode_targets(origins: DataFrame, seasons: DataFrame) -> DataFrame:
    """Explode each origin into its targets, with their seasonal index and prior-year value."""
    target_slices = (
        F.slice(name, col("n_known") + 1, "n_targets") for name in ("dates", "amounts")
    )
    targets = origins.join(seasons, ["lookback", "dept"], "left").select(
        "*", inline(arrays_zip(*target_slices)).alias(WEEK_COL, SALES_COL)
    )
    last_year_pos = (
        array_position("dates", date_sub(WEEK_COL, DAYS_PER_RETAIL_YEAR)).cast("int")
        - 1
    )
    return (
        _with_season(targets.withColumn("week_of_year", weekofyear(WEEK_COL)))
        .withColumn("last_year", get("amounts", last_year_pos))
        .drop("dates", "amounts", "n_known", "n_targets")
    )


def _with_season(df: DataFrame) -> DataFrame:
    """Replace the full-year ``seasons`` array with the entry for each row's week."""
    entry = get("seasons", col("week_of_year") - 1)
    defaults = {"season": 1.0, "n_seasonal": 0}
    with_season = df.withColumns({name: entry[name] for name in defaults})
    return with_season.fillna(defaults).drop("seasons", "week_of_year")


def _seasonal_indexes(origins: DataFrame) -> DataFrame:
    """Compute each department's week-of-year seasonal indexes, relative to its series' means.

    Returns one row per origin and department, with the ``seasons`` array ordered by week.
    """
    total = aggregate(
        F.slice("amounts", 1, col("n_known")), lit(0.0), lambda acc, x: acc + x
    )
    active_series = origins.withColumn("mean", try_divide(total, "n_known")).filter(
        col("mean") > 0
    )
    n_values = count("*")
    raw_index = F.sum(greatest(SALES_COL, lit(0.0))) / F.sum("mean")
    index = (raw_index * n_values + SEASON_PRIOR_VALUES) / (
        n_values + SEASON_PRIOR_VALUES
    )
    weeks = sequence(lit(1), lit(MAX_WEEKS_PER_YEAR))
    weekly_indexes = transform(weeks, lambda week: try_element_at("by_week", week))
    return (
        _explode_history(active_series)
        .groupBy("lookback", "dept", "week_of_year")
        .agg(struct(index.alias("season"), n_values.alias("n_seasonal")).alias("index"))
        .groupBy("lookback", "dept")
        .agg(
            map_from_entries(collect_list(struct("week_of_year", "index"))).alias(
                "by_week"
            )
        )
        .select("lookback", "dept", weekly_indexes.alias("seasons"))
    )


def _deseasonalized_levels(origins: DataFrame, seasons: DataFrame) -> DataFrame:
    """Estimate each series' deseasonalized levels, scale and residual noise at each origin."""
    amount, season = col(SALES_COL), col("season")
    # Cap the exponent so that the weights of a long-inactive series do not underflow to zero.
    decay_weights = {
        f"{level}_fade": exp(math.log(0.5) * least(col("age") / half_life, lit(500.0)))
        for level, half_life in HALF_LIVES.items()
    }

    def decayed_sum(term: Column, level: str = "level") -> Column:
        return F.sum(term * col(f"{level}_fade"))

    levels = {
        name: decayed_sum(amount, name) / decayed_sum(season, name)
        for name in HALF_LIVES
    }
    season_ss = decayed_sum(season * season)
    residual_ss = (
        decayed_sum(amount * amount) - decayed_sum(amount * season) ** 2 / season_ss
    )
    return (
        _with_season(
            _explode_history(origins.join(seasons, ["lookback", "dept"], "left"))
        )
        .withColumns(decay_weights)
        .groupBy("lookback", *SERIES_KEY, "n_known", "n_targets")
        .agg(
            avg(F.abs(amount)).alias("scale"),
            sqrt(greatest(residual_ss, lit(0.0)) / season_ss).alias("noise"),
            *(level.alias(name) for name, level in levels.items()),
        )
    )


def _store_week_covariates(
    subset: SkewSubset, features: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return planned holidays, markdowns and store size, deduplicated by store and week."""
    store_weeks = (
        subset.rows_of(select_features(features, HOLIDAY_COL, MARKDOWN_TOTAL_COL))
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            bool_or(HOLIDAY_COL).alias(HOLIDAY_COL),
            F.max(MARKDOWN_TOTAL_COL).alias(MARKDOWN_TOTAL_COL),
        )
    )
    return join_stores(store_weeks, stores.select("store", "store_size"))


def _with_features(cases: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    level, season = col("level"), col("season")
    base = level * season
    promotion = base * log1p(greatest(MARKDOWN_TOTAL_COL, lit(0.0)) / MARKDOWN_UNIT) / 4
    deviations = {
        "miss": col(SALES_COL) - base,
        "bias": base / 4,
        "momentum": (col("recent_level") - level) * season,
        "reversion": (col("lasting_level") - level) * season,
        "season_strength": base - level,
        "own_season": col("last_year") - col("lasting_level") * season,
        "holiday": when(col(HOLIDAY_COL), base / 4),
        "promotion": promotion,
        "promotion_by_size": promotion * log(col("store_size") / STORE_SIZE_UNIT),
    }

    def scale_and_clip(amount: Column) -> Column:
        scaled = zeroifnull(try_divide(amount, col("scale")))
        return clamp(scaled, -MAX_DEVIATION, MAX_DEVIATION)

    shrinkage = SEASON_PRIOR_VALUES / (col("n_seasonal") + SEASON_PRIOR_VALUES)
    return cases.select(
        "lookback",
        *SERIES_WEEK_KEY,
        col(SALES_COL).alias("actual_sales"),
        base.alias("base"),
        "scale",
        (col("scale") * (1 - shrinkage * (1 - UNSEEN_SEASON_WEIGHT))).alias(WEIGHT_COL),
        (col("noise") * season).alias("spread"),
        *(scale_and_clip(amount).alias(name) for name, amount in deviations.items()),
        *passthrough_cols,
    )
