"""Tests that approximate aggregations stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    SERIES_KEY,
    PROMO_COL,
    WEEK_COL,
)
from shelfpulse.functions.labels import TIERS, UNKNOWN_TIER
from shelfpulse.operators.approximate import approx_period_coverage
from shelfpulse.operators.merge import with_features
from shelfpulse.plans import estimates, risk
from shelfpulse.sources.tables import read_features, read_sales
from tests.comparison import assert_same_rows


@pytest.fixture(params=["dirty_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(estimate, amounts, probability, relative_error):
    n = len(amounts)
    assert amounts.min() <= estimate <= amounts.max()
    assert (amounts < estimate).sum() <= (probability + relative_error) * n + 1
    assert (amounts <= estimate).sum() >= (probability - relative_error) * n - 1


def test_dept_quantiles_are_within_rank_error(spark, data_dir):
    sales_pdf = (
        read_sales(spark, data_dir).toArrow().to_pandas().dropna(subset=[SALES_COL])
    )
    groups = sales_pdf.groupby("dept")[SALES_COL]
    rows = estimates.approx_dept_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * groups.ngroups
    for row in rows:
        amounts = groups.get_group(row.dept)
        assert row.n_sales == len(amounts)
        assert_within_rank_error(row.estimate, amounts, row.percent / 100, 0.001)


def test_event_quartiles_are_within_rank_error(spark, data_dir):
    sales_df = read_sales(spark, data_dir)
    features_df = read_features(spark, data_dir)
    merged_df = with_features(sales_df, features_df, HOLIDAY_COL, PROMO_COL)
    groups = (
        merged_df.toArrow()
        .to_pandas()
        .dropna(subset=[SALES_COL])
        .groupby([HOLIDAY_COL, PROMO_COL])[SALES_COL]
    )
    rows = estimates.approx_event_quartiles(spark, data_dir).collect()
    assert len(rows) == 4
    for row in rows:
        amounts = groups.get_group((row[HOLIDAY_COL], row[PROMO_COL]))
        assert (row.n_sales, row.mean_sales) == (
            len(amounts),
            pytest.approx(amounts.mean()),
        )
        for col_name, probability in (
            ("q25", 0.25),
            ("median_sales", 0.5),
            ("q75", 0.75),
        ):
            assert_within_rank_error(row[col_name], amounts, probability, 0.001)


def test_period_coverage_approximates_distinct_counts(spark, data_dir):
    sales_pdf = (
        read_sales(spark, data_dir).dropna(subset=SERIES_WEEK_KEY).toArrow().to_pandas()
    )
    dates = sales_pdf[WEEK_COL].astype(str)
    periods_pdf = pd.concat(
        sales_pdf.assign(period=key) for key in (dates.str[:7], dates.str[:4], "all")
    )
    groups = periods_pdf.groupby("period")
    rows = estimates.approx_monthly_coverage(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        group_pdf = groups.get_group(row.period)
        assert row.n_rows == len(group_pdf)
        exact_counts = (
            group_pdf["store"].nunique(),
            group_pdf.groupby(list(SERIES_KEY)).ngroups,
        )
        assert (row.approx_stores, row.approx_pairs) == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_high_cardinality_coverage_ignores_duplicates_and_row_order(spark):
    sales_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id div 6 AS store", "id % 6 AS dept", "date '2022-01-07' AS week_date"
    )
    baseline_df = approx_period_coverage(sales_df).drop("n_rows")
    assert baseline_df.first()[1:] == pytest.approx((10_000, 60_000), rel=0.05)
    result_df = approx_period_coverage(sales_df.union(sales_df).repartition(5))
    assert_same_rows(result_df.drop("n_rows"), baseline_df)


def test_tiers_match_estimated_cut_points(spark, data_dir):
    tiers_pdf = estimates.approx_stability_tiers(spark, data_dir).toArrow().to_pandas()
    assert len(tiers_pdf) == risk.established_pairs(spark, data_dir).count()
    ((low_cut, high_cut),) = (
        tiers_pdf[["low_cut", "high_cut"]].drop_duplicates().to_numpy()
    )
    cv = tiers_pdf["cv_sales"]
    assert_within_rank_error(low_cut, cv.dropna(), 0.33, 0.005)
    assert_within_rank_error(high_cut, cv.dropna(), 0.66, 0.005)
    expected = np.select(
        [cv <= low_cut, cv <= high_cut, cv > high_cut], TIERS, UNKNOWN_TIER
    )
    assert list(tiers_pdf["stability_tier"]) == list(expected)
