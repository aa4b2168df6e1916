"""Tests for quantiles, summary statistics, binning and box plots against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from shelfpulse.operators.binning import compute_histogram, assign_quantile_bins
from shelfpulse.operators.boxplot import find_box_outliers, compute_box_stats
from shelfpulse.operators.quantiles import compute_cut_points, exact_quantiles
from shelfpulse.operators.summaries import (
    describe_large_groups,
    describe_small_groups,
    compute_shape_moments,
)
from tests.comparison import assert_same_rows
from tests.tables import make_df, values

QUANTILES = {
    "lowest": 0.0,
    "p1": 0.01,
    "p33": 0.33,
    "third": 1 / 3,
    "median": 0.5,
    "highest": 1.0,
}


def make_edge_case_groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "heavy tail": rng.lognormal(8, 2, 900).round(2),
        "both signs": rng.normal(0, 1, 501),
        "mostly one value": np.where(
            rng.random(800) < 0.7, 19.99, rng.uniform(19.9, 20.1, 800)
        ),
        "within one coarse cell": 1000 + rng.random(600),
        "constant": np.full(70, 0.1),
        "single": np.array([-4.0]),
        "two": np.array([0.0, -0.0]),
    }


def make_weighted_df(spark, groups):
    """Return a DataFrame with random weights and nulls, and each group's expanded pandas Series."""
    rng = np.random.default_rng(1)
    rows = [(None, 1.0, 1), ("only nulls", None, 2)]
    expanded = {"only nulls": np.array([])}
    for name, numbers in groups.items():
        weights = (
            rng.integers(1, 4, len(numbers)) if len(numbers) > 2 else [1] * len(numbers)
        )
        rows += [
            (name, None, 5),
            *((name, *pair) for pair in zip(numbers, weights, strict=True)),
        ]
        expanded[name] = np.repeat(numbers, weights)
    df = make_df(spark, "k string, x double, w bigint", rows).repartition(4)
    return df, {name: pd.Series(numbers) for name, numbers in expanded.items()}


def nan_as_null(*stats):
    return tuple(None if pd.isna(stat) else stat for stat in stats)


def test_large_groups_match_pandas(either_session):
    df, series_by_group = make_weighted_df(either_session, make_edge_case_groups())
    summary_df = describe_large_groups(
        df, ["k"], "x", QUANTILES, weight="w", with_shape=True
    )
    stat_names = ("count", "sum", "mean", "std", "min", "max", "skew", "kurt")
    expected = [
        (
            name,
            *nan_as_null(*(getattr(x, stat_name)() for stat_name in stat_names)),
            *nan_as_null(*x.quantile(list(QUANTILES.values()))),
        )
        for name, x in series_by_group.items()
    ]
    assert_same_rows(summary_df, expected)


def test_small_groups_match_pandas(either_session):
    df, series_by_group = make_weighted_df(either_session, make_edge_case_groups())
    expected = [
        (
            name,
            len(x),
            *nan_as_null(
                x.sum(), x.mean(), x.std(), *x.quantile([*QUANTILES.values()])
            ),
        )
        for name, x in series_by_group.items()
    ]
    assert_same_rows(
        describe_small_groups(df, ["k"], "x", QUANTILES, weight="w"), expected
    )


@pytest.mark.parametrize(
    "numbers",
    [
        1 + np.arange(101) * np.finfo(float).eps,
        np.concatenate(
            [-np.logspace(-300, 307, 50), [0.0], np.logspace(-300, 307, 50)]
        ),
    ],
    ids=["neighbouring doubles", "the whole range of doubles"],
)
def test_quantiles_are_bit_exact(cramped, numbers):
    result_df = exact_quantiles(
        values(cramped, numbers), [], "x", {"a": 0.07, "b": 0.57, "c": 0.99}
    )
    assert tuple(result_df.first()) == (101, *np.sort(numbers)[[7, 57, 99]])


def test_cut_points_for_multiple_columns(either_session):
    df = make_df(
        either_session, "a double, b double", [(float(i), None) for i in range(31)]
    )
    cut_points = compute_cut_points(df, ["a", "b"], [0.33, 0.66])
    assert cut_points == [pytest.approx([9.9, 19.8]), [None, None]]


def test_quantiles_reject_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="probability"):
        exact_quantiles(values(spark, [1.0]), [], "x", {"p75": 75})


@pytest.mark.parametrize(
    ("numbers", "expected"),
    [
        ([1, 2, 4, 8, 30], (1.975910, 3.985969)),
        ([3] * 5, (0, 0)),
        ([1, 2, 4], (0.935220, None)),
        ([1, 2], (None, None)),
    ],
)
def test_skewness_and_kurtosis_are_sample_estimates(spark, numbers, expected):
    moments = compute_shape_moments(values(spark, numbers), [], "x").first()
    assert (moments.skewness, moments.kurtosis) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("numbers", "n_bins"),
    [
        ([0, 1, 10], 5),
        ([3, 3], 4),
        ([0, 0], 3),
        (np.arange(-70, 71) / 10, 50),
        (np.arange(31) / 10, 30),
    ],
)
def test_histograms_match_numpy(spark, numbers, n_bins):
    counts, edges = np.histogram(numbers, n_bins)
    expected = zip(range(n_bins), edges[:-1], edges[1:], counts, strict=True)
    assert_same_rows(
        compute_histogram(values(spark, [*numbers, None]), "x", n_bins), expected
    )


def test_quantile_bins_keep_ties_together_and_deduplicate_edges(spark):
    binned_df, bins_df = assign_quantile_bins(
        values(spark, [1, 1, 1, 1, 2, 3, 4, 5, None]), "x", 4, "bin"
    )
    assert_same_rows(bins_df, [(1, 1, 1.5), (2, 1.5, 3.25), (3, 3.25, 5)])
    assert_same_rows(
        binned_df.groupBy("bin").count(), [(1, 4), (2, 2), (3, 2), (None, 1)]
    )


def test_constant_column_has_no_quantile_bins(spark):
    binned_df, bins_df = assign_quantile_bins(values(spark, [2, 2]), "x", 5, "bin")
    assert bins_df.isEmpty()
    assert_same_rows(binned_df, [(2, None)] * 2)


def test_whiskers_end_at_last_value_within_fences(spark):
    df = values(spark, [1, 2, 4, 8, 30])
    assert_same_rows(compute_box_stats(df, value="x"), [(5, 2, 4, 8, 1, 8, 1)])
    assert_same_rows(find_box_outliers(df, value="x"), [(30, "high", 17)])


def test_whisker_is_clamped_to_quartile(spark):
    assert (
        compute_box_stats(values(spark, [0, 0, 0, 100]), value="x").first().whisker_high
        == 25
    )


def test_value_on_fence_is_not_an_outlier(spark):
    assert find_box_outliers(
        values(spark, [-0.2, 0.1, 0.2, 0.3, 0.6]), value="x"
    ).isEmpty()
