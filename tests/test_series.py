"""Tests for date gaps, rolling means, sales indexes and correlations on small time series."""

import datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from shelfpulse.columns import SALES_COL, SERIES_KEY, WEEK_COL
from shelfpulse.operators import cadence, series
from shelfpulse.operators.correlation import compute_correlation_matrix
from tests.comparison import assert_same_rows
from tests.tables import FIRST_FRIDAY, SALES_SCHEMA, make_df, make_series_rows, week


def make_sales_on_days(spark, day_offsets, amount=1.0):
    dates = (FIRST_FRIDAY + datetime.timedelta(days=offset) for offset in day_offsets)
    return make_df(spark, SALES_SCHEMA, [(1, 1, date, amount) for date in dates])


def collect_in_time_order(df, column):
    return [row[column] for row in df.orderBy(WEEK_COL, column).collect()]


def test_gaps_use_date_order_and_are_zero_for_duplicate_dates(spark):
    sales = make_sales_on_days(spark, [28, 0, 21, 7, 21])
    assert collect_in_time_order(cadence.date_gaps(sales), "gap_days") == [
        None,
        7,
        0,
        14,
        7,
    ]
    assert_same_rows(
        cadence.filter_abnormal_gaps(cadence.gap_counts(sales)), [(0, 1), (14, 1)]
    )


def test_gap_counts_aggregate_to_one_map_per_series(spark):
    counts = cadence.gap_counts(
        make_sales_on_days(spark, [0, 7, 21, 28]), by=SERIES_KEY
    )
    assert [tuple(row) for row in cadence.build_gap_maps(counts).collect()] == [
        (1, 1, 3, {7: 2, 14: 1})
    ]


def test_coverage_counts_distinct_dates(spark):
    coverage = cadence.compute_series_coverage(
        make_sales_on_days(spark, [0, 7, 7, 21, 28, 35, 41])
    ).first()
    assert coverage[4:] == (6, 7, pytest.approx(6 / 7), 14, 3)


def test_store_with_only_returns_counts_as_closed(spark):
    sales = make_sales_on_days(spark, [0, 7, 35]).union(
        make_sales_on_days(spark, [21], amount=-5.0)
    )
    assert_same_rows(cadence.find_closure_periods(sales), [(1, week(1), week(5), 3)])


def test_rolling_means_use_row_based_windows(spark):
    sales = series.build_pair_series(
        make_df(spark, SALES_SCHEMA, make_series_rows(1, 1, [10, 20, None, 30, 40, 50]))
    )
    rolling_means = series.with_rolling_means(sales, SERIES_KEY, SALES_COL, sizes=[4])
    assert collect_in_time_order(rolling_means, "roll_4w") == [10, 15, 20, 25, 35]


def test_sales_index_with_zero_mean_returns_null_or_original_value(spark):
    sales = make_df(spark, SALES_SCHEMA, make_series_rows(1, 1, [0.1, 0.2, -0.3]))
    assert (
        collect_in_time_order(
            series.sales_index(sales, SERIES_KEY, SALES_COL), "sales_index"
        )
        == [None] * 3
    )
    with_fallback = series.sales_index(
        sales, SERIES_KEY, SALES_COL, keep_if_mean_zero=True
    )
    assert collect_in_time_order(with_fallback, "sales_index") == [0.1, 0.2, -0.3]


def test_yoy_growth_aligns_by_date_when_weeks_are_missing(spark):
    amounts = {0: -10.0, 2: 0.0, 52: 5.0, 53: 1.0, 54: 1.0}
    sales = make_df(
        spark,
        SALES_SCHEMA,
        [(1, 1, week(week_no), x) for week_no, x in amounts.items()],
    )
    assert collect_in_time_order(series.with_yoy_growth(sales), "growth") == [
        None,
        None,
        1.5,
        None,
        None,
    ]


@pytest.mark.parametrize("block_size", [2, 100])
def test_correlation_matrix_matches_pandas_for_any_block_size(spark, block_size):
    rng = np.random.default_rng(0)
    wide = pd.DataFrame(
        rng.normal(1e9, 5, (30, 9)), columns=[-5, 2**60, 2**60 + 1, *range(6)]
    )
    wide[0] = 0.1
    wide = wide.mask(rng.random(wide.shape) < np.linspace(0, 0.6, 9))
    rows = [
        (dept, week(week_no), x)
        for dept in wide
        for week_no, x in wide[dept].dropna().items()
    ]
    totals = make_df(spark, "dept bigint, week_date date, weekly_sales double", rows)

    expected = []
    for a, b in combinations(sorted(wide), 2):
        overlap = wide[[a, b]].dropna() - 1e9
        if len(overlap) >= 12:
            expected.append(
                (
                    a,
                    b,
                    len(overlap),
                    None if 0 in (a, b) else overlap[a].corr(overlap[b]),
                )
            )
    assert_same_rows(
        compute_correlation_matrix(totals, "dept", 12, block_size), expected
    )
