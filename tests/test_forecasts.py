"""Tests for the trained models: holdout accuracy, data leakage and recovery of known effects."""

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shelfpulse.catalog import discover_queries, load_reference_sql
from shelfpulse.columns import SALES_COL, SERIES_WEEK_KEY, SERIES_KEY, WEEK_COL
from shelfpulse.models import forecast
from shelfpulse.models.forecast_cases import training_cutoff, forecast_cases
from shelfpulse.plans import planning
from shelfpulse.sources.tables import read_merge_inputs, read_sales
from tests.comparison import assert_same_rows
from tests.tables import format_week_date, write_tables

QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in discover_queries("plans").items()
    if not load_reference_sql(query)
}


def build_holdout_with_forecasts(spark, data_dir, forecasts_df):
    """Join holdout rows with per-series baselines and the given forecasts, and validate them."""
    sales_pdf = (
        read_sales(spark, data_dir)
        .dropna(subset=[*SERIES_WEEK_KEY, SALES_COL])
        .toArrow()
        .to_pandas()
    )
    weekly_pdf = sales_pdf.groupby(list(SERIES_WEEK_KEY), as_index=False)[
        SALES_COL
    ].sum()
    is_train = weekly_pdf[WEEK_COL] <= weekly_pdf[WEEK_COL].max() - datetime.timedelta(
        days=91
    )
    train_groups = weekly_pdf[is_train].groupby(list(SERIES_KEY))[SALES_COL]
    baselines_pdf = train_groups.agg(
        n="count", past_mean="mean", past_q90=lambda x: x.quantile(0.9)
    )
    holdout_pdf = weekly_pdf[~is_train].merge(
        baselines_pdf.query("n >= 12"), on=list(SERIES_KEY)
    )

    joined_pdf = holdout_pdf.merge(
        forecasts_df.toArrow().to_pandas(),
        "outer",
        list(SERIES_WEEK_KEY),
        validate="1:1",
    )
    assert np.isfinite(joined_pdf.drop(columns=WEEK_COL).to_numpy(float)).all()
    assert np.allclose(joined_pdf["actual_sales"], joined_pdf[SALES_COL])
    return joined_pdf


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_global_forecast_beats_series_mean_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    holdout_pdf = build_holdout_with_forecasts(
        spark, data_dir, planning.global_demand_forecast(spark, data_dir)
    )
    errors = (
        holdout_pdf[["forecast", "past_mean"]]
        .sub(holdout_pdf[SALES_COL], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast"] <= 0.85 * errors["past_mean"]


@pytest.mark.parametrize("data", ["small_dir", "medium_dir"])
def test_upper_forecast_has_about_90_percent_coverage(spark, request, data):
    data_dir = request.getfixturevalue(data)
    holdout_pdf = build_holdout_with_forecasts(
        spark, data_dir, planning.upper_demand_forecast(spark, data_dir)
    )
    errors = holdout_pdf[["upper_forecast", "past_q90"]].sub(
        holdout_pdf[SALES_COL], axis=0
    )
    pinball_losses = np.maximum(0.1 * errors, -0.9 * errors).sum()
    assert 0.8 <= (errors["upper_forecast"] >= 0).mean() <= 0.97
    assert pinball_losses["upper_forecast"] < pinball_losses["past_q90"]


@pytest.mark.parametrize("model", [forecast.global_forecast, forecast.upper_forecast])
def test_holdout_sales_do_not_leak_into_forecasts(spark, dirty_dir, model):
    sales_df, features_df, stores_df = read_merge_inputs(spark, dirty_dir)
    original_df = model(sales_df, features_df, stores_df)
    build_holdout_with_forecasts(spark, dirty_dir, original_df)

    perturbed_sales = when(
        col(WEEK_COL) > training_cutoff(sales_df), col(SALES_COL) * -7 + 1000
    )
    perturbed_df = model(
        sales_df.withColumn(SALES_COL, perturbed_sales.otherwise(col(SALES_COL))),
        features_df,
        stores_df,
    )
    assert_same_rows(
        perturbed_df.drop("actual_sales"), original_df.drop("actual_sales")
    )


def test_each_observation_with_enough_history_is_a_target_once(spark, dirty_dir):
    sales_df, features_df, stores_df = read_merge_inputs(spark, dirty_dir)
    observations = (
        sales_df.dropna(subset=[*SERIES_WEEK_KEY, SALES_COL])
        .select(*SERIES_WEEK_KEY)
        .distinct()
        .collect()
    )
    max_date = max(row.week_date for row in observations)
    expected = []
    for *series_key, date in observations:
        lookback = (max_date - date).days // 91 * 91
        origin = max_date - datetime.timedelta(days=lookback + 91)
        if sum(key == series_key and day <= origin for *key, day in observations) >= 12:
            expected.append((lookback, *series_key, date))
    cases_df = forecast_cases(
        sales_df, features_df, stores_df, training_cutoff(sales_df)
    )
    assert len({lookback for lookback, *_ in expected}) > 6
    assert_same_rows(cases_df.select("lookback", *SERIES_WEEK_KEY), expected)


def test_error_metrics_match_forecasts(spark, dirty_dir):
    forecasts_pdf = (
        planning.global_demand_forecast(spark, dirty_dir).toArrow().to_pandas()
    )
    errors = (forecasts_pdf["forecast"] - forecasts_pdf["actual_sales"]).abs()
    wape = errors.sum() / forecasts_pdf["actual_sales"].abs().sum()
    expected = (len(forecasts_pdf), errors.mean(), math.sqrt((errors**2).mean()), wape)
    assert_same_rows(planning.global_forecast_errors(spark, dirty_dir), [expected])


def write_synthetic_stores(data_dir, n_stores, multiplier):
    """Write synthetic tables where sales are ``multiplier(dept, markdown1)`` times a noisy level."""
    rng = random.Random(0)
    sales, features = [], []
    for store in range(n_stores):
        levels = {dept: rng.uniform(1000, 3000) for dept in (1, 2)}
        for week_idx in range(130):
            # Promotions are more likely in peak weeks, which confounds a naive uplift estimate.
            is_peak = week_idx % 52 % 4 == 0
            spends = [
                rng.lognormvariate(9, 1) * (rng.random() < 0.2 + 0.5 * is_peak)
                for _ in "12"
            ]
            raw_markdowns = (*(f"{spend:.2f}" for spend in spends), "NA", "NA", "NA")
            features.append(
                (
                    store,
                    format_week_date(week_idx),
                    50.0,
                    3.0,
                    *raw_markdowns,
                    200.0,
                    5.0,
                    False,
                )
            )
            for dept, level in levels.items():
                amount = (
                    level
                    * (1 + is_peak)
                    * multiplier(dept, spends[0])
                    * rng.gauss(1, 0.02)
                )
                sales.append(
                    (store, dept, format_week_date(week_idx), round(amount, 2), False)
                )
    stores = [(store, "A", 100_000) for store in range(n_stores)]
    return write_tables(
        data_dir, dept_sales=sales, store_features=features, stores=stores
    )


def test_per_dept_models_beat_global_model_on_opposite_responses(spark, tmp_path):
    def multiplier(dept, spend):
        return 1 + (0.2 if dept == 1 else -0.2) * math.log1p(spend / 10_000)

    data_dir = write_synthetic_stores(tmp_path, 12, multiplier)
    selections = planning.segment_model_selection(spark, data_dir).collect()
    assert sum(row.n_forecasts for row in selections) == 12 * 2 * 3 * 13
    for row in selections:
        wape_by_model = {
            name: row[f"wape_{name}"] for name in ("global", "per_dept", "per_tier")
        }
        assert wape_by_model["per_dept"] < wape_by_model["global"]
        assert wape_by_model[row.chosen_model] == min(wape_by_model.values())


def test_promo_model_recovers_known_response(spark, tmp_path):
    def multiplier(dept, spend):
        return 1 + (0.3 * spend / (spend + 8000) if dept == 1 else 0)

    data_dir = write_synthetic_stores(tmp_path, 150, multiplier)
    curve_points = planning.promo_response_model(spark, data_dir).collect()
    assert len(curve_points) == 2 * 4 * 2 * 3
    for row in curve_points:
        is_markdown1 = row.markdown_kind == "markdown1"
        true_lift = multiplier(row.dept, row.markdown) - 1 if is_markdown1 else 0
        assert row.lift == pytest.approx(true_lift, abs=0.025)
        assert row.extra_sales == pytest.approx(row.lift * row.baseline_sales)


@pytest.mark.parametrize(
    "query", [planning.segment_model_selection, planning.promo_response_model]
)
def test_dirty_inputs_produce_finite_values(spark, dirty_dir, query):
    rows = query(spark, dirty_dir).collect()
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_inputs_produce_no_rows(spark, empty_dir, name):
    assert QUERIES_WITHOUT_SQL[name](spark, empty_dir).collect() == []
