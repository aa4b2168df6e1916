"""Tests for the main reports against pandas on the dirty tables, without the reference SQL."""

import numpy as np
import pandas as pd
import pytest

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    MARKDOWN_COLS,
    SERIES_KEY,
    STORE_WEEK_KEY,
    WEEK_COL,
)
from shelfpulse.plans import (
    departments,
    distribution,
    promotions,
    quality,
    risk,
    stores,
    trends,
)
from shelfpulse.sources.tables import MergeInputs, read_merge_inputs
from tests.comparison import assert_same_rows

SUMMARY_STATS = ["count", "mean", "median", "std"]


@pytest.fixture(scope="module")
def inputs(spark, dirty_dir) -> MergeInputs:
    tables = read_merge_inputs(spark, dirty_dir)
    return MergeInputs(*(df.toArrow().to_pandas(date_as_object=False) for df in tables))


@pytest.fixture(scope="module")
def merged(inputs) -> pd.DataFrame:
    features = inputs.features.dropna(subset=list(STORE_WEEK_KEY))
    return inputs.sales.merge(
        features, "left", list(STORE_WEEK_KEY), suffixes=("_sales", "")
    )


@pytest.fixture(scope="module")
def tiers(inputs) -> pd.DataFrame:
    series_stats = figures(inputs.sales, list(SERIES_KEY)).query("count >= 12")
    low_cut, high_cut = series_stats["cv"].quantile([0.33, 0.66])
    conditions = [
        series_stats["cv"].isna(),
        series_stats["cv"] <= low_cut,
        series_stats["cv"] <= high_cut,
    ]
    labels = ["Unknown", "Stable", "Semi-Volatile"]
    return series_stats.assign(tier=np.select(conditions, labels, "Highly Volatile"))


@pytest.fixture
def check(spark, dirty_dir):
    def assert_report_matches(report, expected: pd.DataFrame) -> None:
        rows = (
            expected.astype(object)
            .where(expected.notna(), None)
            .itertuples(index=False)
        )
        assert_same_rows(report(spark, dirty_dir), list(rows))

    return assert_report_matches


def figures(sales: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    stats = (
        sales.groupby(keys)[SALES_COL].agg(["count", "mean", "std", "sum"]).round(10)
    )
    stats.insert(3, "cv", stats["std"] / stats["mean"].replace(0, np.nan))
    return stats.reset_index()


def build_rankings(sorted_tables: dict[str, pd.DataFrame], top_n: int) -> pd.DataFrame:
    top_rows = {name: pdf.head(top_n) for name, pdf in sorted_tables.items()}
    ranked = {
        name: pdf.set_axis(range(1, len(pdf) + 1)) for name, pdf in top_rows.items()
    }
    return pd.concat(ranked).reset_index()


def test_validation_report(check, merged):
    valid_rows = merged.dropna(subset=list(SERIES_WEEK_KEY)).sort_values(WEEK_COL)
    gap_days = valid_rows.groupby(list(SERIES_KEY))[WEEK_COL].diff().dt.days.dropna()
    counts = {
        "merged_rows": len(merged),
        "unreadable_dates": merged[WEEK_COL].isna().sum(),
        "holiday_mismatches": (merged[HOLIDAY_COL] != merged["is_holiday_sales"]).sum(),
        "duplicate_rows": merged.drop(columns="is_holiday_sales").duplicated().sum(),
        "duplicate_keys": merged.duplicated(list(SERIES_WEEK_KEY)).sum(),
        "negative_sales": (merged[SALES_COL] < 0).sum(),
        "zero_sales": (merged[SALES_COL] == 0).sum(),
        "abnormal_gaps": (gap_days != 7).sum(),
    }
    check(quality.retail_validation_report, pd.Series(counts).reset_index())


def test_duplicate_keys(check, merged):
    flagged = merged.assign(
        is_copy=merged.drop(columns="is_holiday_sales").duplicated()
    )
    key_counts = flagged.groupby(list(SERIES_WEEK_KEY), dropna=False)["is_copy"].agg(
        ["size", "sum"]
    )
    key_counts.insert(1, "extra", key_counts["size"] - 1)
    check(quality.duplicate_keys, key_counts.query("extra > 0").reset_index())


def test_promo_uplift(check, merged):
    summary = merged.groupby(merged[list(MARKDOWN_COLS)].sum(axis=1).round(6) > 0)[
        SALES_COL
    ].agg(SUMMARY_STATS)
    uplifts = (summary / summary.loc[False] - 1)[["mean", "median"]].add_suffix(
        "_uplift"
    )
    check(promotions.promo_uplift, summary.join(uplifts).reset_index())


def test_extreme_sales(check, merged):
    rows = merged[[*SERIES_WEEK_KEY, SALES_COL, HOLIDAY_COL]].sort_values(
        [*SERIES_WEEK_KEY, HOLIDAY_COL]
    )
    sorted_tables = {
        side: rows.sort_values(SALES_COL, ascending=side == "lowest", kind="stable")
        for side in ("highest", "lowest")
    }
    check(distribution.extreme_sales, build_rankings(sorted_tables, 10))


def test_stability_tier_summary(check, tiers):
    agg_spec = {"store": "size", "cv": "mean", "mean": "mean", "sum": "sum"}
    summary = tiers.groupby("tier").agg(agg_spec)
    summary["share"] = summary["sum"] / summary["sum"].sum()
    check(risk.stability_tier_summary, summary.reset_index())


def test_tier_counts_are_sorted_by_count_descending(spark, dirty_dir, tiers):
    expected = (
        tiers["tier"]
        .value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
    )
    assert list(map(tuple, risk.tier_counts(spark, dirty_dir).collect())) == list(
        expected.items()
    )


def test_high_impact_risk(check, tiers):
    top_quartile = tiers[tiers["mean"] >= tiers["mean"].quantile(0.75)]
    high_risk = top_quartile.query("tier == 'Highly Volatile'").sort_values(
        ["mean", "cv"], ascending=False
    )
    assert len(high_risk)
    check(risk.high_impact_risk, build_rankings({"all": high_risk}, 15).iloc[:, 1:])


def test_store_type_summary(check, inputs):
    summary = (
        inputs.sales.merge(inputs.stores)
        .groupby("store_type")[SALES_COL]
        .agg(SUMMARY_STATS)
    )
    summary.insert(0, "rank", summary["mean"].rank(ascending=False))
    check(stores.store_type_summary, summary.reset_index())


def test_size_bin_summary(check, inputs):
    active_stores = inputs.stores[inputs.stores["store"].isin(inputs.sales["store"])]
    edges = active_stores["store_size"].quantile(np.linspace(0, 1, 6)).round(6).unique()
    active_stores = active_stores.assign(
        bin=pd.cut(active_stores["store_size"], edges, include_lowest=True)
    )
    summary = (
        inputs.sales.merge(active_stores)
        .groupby("bin", observed=False)[SALES_COL]
        .agg(SUMMARY_STATS)
    )
    bins = {"no": range(1, len(edges)), "lower": edges[:-1], "upper": edges[1:]}
    bins = pd.DataFrame(bins, summary.index).assign(
        n_stores=active_stores["bin"].value_counts()
    )
    check(stores.size_bin_summary, bins.join(summary))


def test_store_volatility_ranking(check, inputs):
    by_cv = (
        figures(inputs.sales, ["store"])
        .drop(columns="sum")
        .sort_values("cv", ascending=False)
    )
    positive_mean = by_cv.query("mean > 0")
    sorted_tables = {
        "highest_cv": by_cv,
        "most_volatile": positive_mean,
        "most_stable": positive_mean[::-1],
    }
    check(stores.store_volatility_ranking, build_rankings(sorted_tables, 10))


def test_dept_ranking(check, inputs):
    dept_stats = figures(inputs.sales, ["dept"]).drop(columns=["std", "cv"])
    sorted_tables = {
        side: dept_stats.sort_values("mean", ascending=side == "bottom", kind="stable")
        for side in ("top", "bottom")
    }
    check(departments.dept_ranking, build_rankings(sorted_tables, 15))


def test_seasonality(check, inputs):
    dated_sales = inputs.sales.dropna(subset=WEEK_COL)
    date_parts = {
        trends.seasonality_by_week: dated_sales[WEEK_COL].dt.isocalendar()["week"],
        trends.seasonality_by_month: dated_sales[WEEK_COL].dt.month,
    }
    for report, date_part in date_parts.items():
        check(
            report,
            dated_sales.groupby(date_part)[SALES_COL]
            .agg(["count", "mean"])
            .reset_index(),
        )
