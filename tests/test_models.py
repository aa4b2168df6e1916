"""Tests comparing the exactly specified models with single-node reference implementations."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from shelfpulse.columns import (
    SALES_COL,
    CONDITION_COLS,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    MARKDOWN_COLS,
    SERIES_KEY,
    PROMO_COL,
    WEEK_COL,
)
from shelfpulse.models import two_way
from shelfpulse.models.clipping import clipped_baseline
from shelfpulse.models.conditions import condition_effects
from shelfpulse.models.inventory import reorder_points
from shelfpulse.models.shapes import shape_clusters
from shelfpulse.models.trend import trend_models
from shelfpulse.models.two_way import store_dept_effects
from shelfpulse.operators.merge import with_features
from shelfpulse.operators.segmentation import build_pair_profile, assign_stability_tiers
from shelfpulse.plans import planning
from shelfpulse.sources.tables import read_features, read_sales
from tests.comparison import assert_same_rows
from tests.tables import SALES_SCHEMA, make_df, make_series_rows, week


@pytest.fixture(params=["dirty_dir", "small_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_complete_rows(df, *required_cols):
    return df.dropna(subset=required_cols).toArrow().to_pandas()


def load_weekly_sales(spark, data_dir):
    sales = collect_complete_rows(
        read_sales(spark, data_dir), *SERIES_WEEK_KEY, SALES_COL
    )
    return sales.groupby(list(SERIES_WEEK_KEY), as_index=False)[SALES_COL].sum()


def compute_fitted_effects(sales):
    rows = collect_complete_rows(sales, *SERIES_KEY).query("weekly_sales > 0")
    design = pd.get_dummies(rows[list(SERIES_KEY)].astype(str)).to_numpy(float)
    log_sales = np.log(rows[SALES_COL])
    rows = rows.assign(
        log=log_sales, fit=design @ np.linalg.lstsq(design, log_sales)[0]
    )
    return [
        (
            *pair,
            len(group),
            *np.exp(
                [group.log.mean(), group.fit.mean(), (group.log - group.fit).mean()]
            ),
        )
        for pair, group in rows.groupby(list(SERIES_KEY))
    ]


def test_store_dept_effects_match_reference(spark, data_dir):
    expected = compute_fitted_effects(read_sales(spark, data_dir))
    assert_same_rows(planning.store_dept_effects(spark, data_dir), expected)


@pytest.mark.parametrize("max_direct_depts", [0, 10], ids=["iterated", "direct"])
def test_store_dept_effects_handle_disconnected_components(cramped, max_direct_depts):
    cells = {
        (1, 1): [5, 7],
        (1, 2): [90],
        (2, 1): [1],
        (2, 2): [3, 4, 8],
        (2, 3): [2],
        (3, 3): [6],
    }
    cells |= {(7, 8): [10], (7, 9): [30], (8, 8): [20, 5], (8, 9): [25], (9, 10): [4]}
    rows = [
        row
        for pair, amounts in cells.items()
        for row in make_series_rows(*pair, amounts)
    ]
    sales = make_df(cramped, SALES_SCHEMA, rows)
    assert_same_rows(
        store_dept_effects(sales, max_direct_depts), compute_fitted_effects(sales)
    )


def clipped(amounts, n_rounds=0):
    if amounts.nunique() == 1:
        return len(amounts), n_rounds, amounts.iloc[0], 0.0
    inliers = amounts[(amounts - amounts.mean()).abs() <= 3 * amounts.std()]
    if len(inliers) < len(amounts):
        return clipped(inliers, n_rounds + 1)
    return len(amounts), n_rounds, amounts.mean(), amounts.std()


def test_clipped_baselines_match_reference(spark, data_dir):
    sales_by_pair = collect_complete_rows(
        read_sales(spark, data_dir), *SERIES_KEY, SALES_COL
    ).groupby(list(SERIES_KEY))[SALES_COL]
    expected = [
        (*pair, len(x), *clipped(x)) for pair, x in sales_by_pair if len(x) >= 12
    ]
    assert max(row[4] for row in expected) > 1
    assert_same_rows(planning.clipped_pair_baseline(spark, data_dir), expected)


def test_sigma_clipping_iterates_and_keeps_boundary_values(either_session):
    rows = [
        *make_series_rows(1, 1, [0.1] * 30 + [50.0, 4000.0]),
        *make_series_rows(1, 2, [0.0] * 33 + [-0.3, 0.3] * 2),
    ]
    baselines = clipped_baseline(make_df(either_session, SALES_SCHEMA, rows))
    assert_same_rows(
        baselines, [(1, 1, 32, 30, 2, 0.1, 0.0), (1, 2, 37, 37, 0, 0.0, 0.1)]
    )


def test_trend_models_match_reference(spark, data_dir):
    def build_design_matrix(days):
        years = np.asarray(days) / 365.25
        angles = math.tau * years
        return np.column_stack(
            [np.ones_like(years), years, np.sin(angles), np.cos(angles)]
        )

    expected = []
    for pair, rows in load_weekly_sales(spark, data_dir).groupby(list(SERIES_KEY)):
        if len(rows) >= 52 and rows[SALES_COL].nunique() > 1:
            days = [(date - rows[WEEK_COL].min()).days for date in rows[WEEK_COL]]
            beta = np.linalg.lstsq(build_design_matrix(days), rows[SALES_COL])[0]
            rmse = math.sqrt(
                ((build_design_matrix(days) @ beta - rows[SALES_COL]) ** 2).mean()
            )
            next_week = rows[WEEK_COL].max() + datetime.timedelta(days=7)
            forecast = build_design_matrix([max(days) + 7])[0] @ beta
            amplitude = math.hypot(*beta[2:])
            expected.append(
                (*pair, len(rows), beta[1], amplitude, rmse, next_week, forecast)
            )
    assert_same_rows(planning.pair_trend_models(spark, data_dir), expected)


def test_condition_effects_match_reference(spark, data_dir):
    regressors = [*CONDITION_COLS, HOLIDAY_COL, PROMO_COL]
    merged = with_features(
        read_sales(spark, data_dir), read_features(spark, data_dir), *regressors
    )
    expected = []
    valid_rows = collect_complete_rows(merged, "dept", *regressors).query(
        "weekly_sales > 0"
    )
    for dept, rows in valid_rows.groupby("dept"):
        design = np.column_stack(
            [rows[regressors], pd.get_dummies(rows["store"])]
        ).astype(float)
        beta, _, rank, _ = np.linalg.lstsq(design, np.log(rows[SALES_COL]))
        is_estimable = len(rows) >= 100 and rank == design.shape[1]
        coefficients = beta[:6] if is_estimable else [None] * 6
        expected.append((dept, len(rows), rows["store"].nunique(), *coefficients))
    assert_same_rows(planning.dept_driver_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    "replacement",
    [
        {"cpi": "store * 0.1 + 211.3"},
        {"cpi": "temperature * 0.3 + 1"},
        dict.fromkeys(MARKDOWN_COLS, "0D"),
    ],
    ids=["constant within stores", "collinear", "never promoted"],
)
def test_rank_deficient_design_returns_null_coefficients(spark, dirty_dir, replacement):
    features = read_features(spark, dirty_dir).where("store < 10")
    altered = features.selectExpr(
        *(f"{replacement.get(c, c)} AS {c}" for c in features.columns)
    )
    effects = condition_effects(read_sales(spark, dirty_dir), altered).collect()
    assert max(row.n_rows for row in effects) >= 100
    assert {value for row in effects for value in row[3:]} == {None}


@pytest.mark.parametrize("unchecked_steps", [50, 0])
def test_shape_clusters_are_compact_and_converged(spark, data_dir, unchecked_steps):
    series = load_weekly_sales(spark, data_dir)
    months = pd.to_datetime(series[WEEK_COL]).dt.month
    means = series.groupby([*SERIES_KEY, months])[SALES_COL].mean().unstack().round(9)
    means = means[(means > 0).all(axis=1)]
    shapes = means.div(means.mean(axis=1), axis=0)

    actual = shape_clusters(
        read_sales(spark, data_dir), unchecked_steps=unchecked_steps
    )
    actual = actual.toArrow().to_pandas()
    actual = actual.set_index(list(SERIES_KEY)).sort_index()
    assert list(actual.index) == list(shapes.index)
    assert list(actual["peak_month"]) == list(means.idxmax(axis=1))
    assert set(actual["cluster_no"]) == set(range(6))

    centroids = shapes.groupby(actual["cluster_no"]).mean().to_numpy()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), actual["cluster_no"]]
    assert list(actual["distance"]) == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= (
        (shapes - shapes.mean()) ** 2
    ).to_numpy().sum() / 2


@pytest.mark.parametrize(
    "peaks", [[3] * 30 + [7, 12], [5] * 8], ids=["three shapes", "one shape"]
)
def test_one_cluster_per_shape_when_fewer_shapes_than_k(spark, peaks):
    def make_year_rows(dept, peak):
        amounts = (
            dept * (5.0 if week(week_no).month == peak else 1.0)
            for week_no in range(53)
        )
        return make_series_rows(1, dept, amounts)

    rows = [
        row
        for dept, peak in enumerate(peaks, start=1)
        for row in make_year_rows(dept, peak)
    ]
    clusters = shape_clusters(make_df(spark, SALES_SCHEMA, rows)).collect()
    labels = [
        label for _, label in {(row.peak_month, row.cluster_no) for row in clusters}
    ]
    assert sorted(labels) == list(range(len(set(peaks))))


def test_trend_model_fits_linear_series_exactly(spark):
    series = make_df(
        spark,
        SALES_SCHEMA,
        make_series_rows(1, 1, (1_000.0 + 9_000 * n for n in range(150))),
    )
    assert trend_models(series).first().rmse < 1e-6


def test_store_dept_effects_raise_on_non_convergence(spark, dirty_dir, monkeypatch):
    monkeypatch.setattr(two_way, "PATIENCE", 0)
    with pytest.raises(ArithmeticError, match="do not converge"):
        store_dept_effects(read_sales(spark, dirty_dir), max_direct_depts=0)


def test_replenishment_backtest_matches_weekly_simulation(spark, data_dir):
    series = load_weekly_sales(spark, data_dir)
    sales = read_sales(spark, data_dir)
    cutoff = series[WEEK_COL].max() - datetime.timedelta(days=364)
    week_nos = series[WEEK_COL].map(lambda date: ((date - cutoff).days - 1) // 7)
    demands = (
        series.groupby([*SERIES_KEY, week_nos])[SALES_COL].sum().clip(lower=0).to_dict()
    )
    tiers = assign_stability_tiers(
        build_pair_profile(sales.where(sales[WEEK_COL] <= cutoff))
    )

    expected = []
    for *pair, tier, _, _, _, reorder_point in reorder_points(tiers).collect():
        stock = reorder_point
        open_orders = [0.0, 0.0]
        weekly_stats = []
        for week_no in range(52):
            stock += open_orders.pop(0)
            demand = demands.get((*pair, week_no), 0.0)
            served = min(stock, demand)
            stock -= served
            open_orders.append(reorder_point - stock - sum(open_orders))
            weekly_stats.append((demand, served, demand - served > 0.005, stock))
        demand, served, n_stockouts, total_stock = np.sum(weekly_stats, axis=0)
        fill_rate = served / demand if demand else None
        expected.append(
            (
                *pair,
                tier,
                reorder_point,
                demand,
                served,
                fill_rate,
                int(n_stockouts),
                total_stock / 52,
            )
        )
    assert_same_rows(planning.replenishment_backtest(spark, data_dir), expected)
