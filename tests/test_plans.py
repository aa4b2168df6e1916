"""Tests for the physical plan properties that affect scalability: shuffles, scans and joins."""

import re

import pytest

from shelfpulse.catalog import discover_queries
from shelfpulse.limits import MAX_BROADCAST_ROWS
from shelfpulse.sources.tables import read_sales
from tests.events import measure

REPORT_QUERIES = discover_queries("plans")


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that gets a report's physical plan with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name, settings=None):
        for key, value in (settings or {}).items():
            session.conf.set(key, value)
        REPORT_QUERIES[name](session, small_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("pair_stats", 1),
        ("pair_coverage", 1),
        ("date_gaps", 1),
        ("pair_rolling_means", 1),
        ("pair_outlier_weeks", 1),
        ("pair_trend_models", 1),
        ("year_over_year_growth", 1),
        ("sales_histogram", 1),
        ("sales_box_outliers", 0),
        ("sorted_sales_preview", 0),
    ],
)
def test_final_plan_has_expected_shuffles_and_no_python_udfs(plan_of, name, n_shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"- Exchange ", plan)) == n_shuffles
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_unused_date_column_and_calendar_join_are_pruned(plan_of):
    plan = plan_of("store_volatility")
    assert "ReadSchema: struct<store:bigint,weekly_sales:double>" in plan
    assert "Join" not in plan


def test_filter_on_computed_keys_is_pushed_down(plan_of):
    assert re.search(r"PushedFilters: \[In\(dept", plan_of("contrast_dept_sales"))


@pytest.mark.parametrize(
    ("limit", "keys"), [(1000, {"date_text", "store"}), (1, {"date_text"})]
)
def test_merge_broadcasts_calendar_always_and_stores_within_limit(plan_of, limit, keys):
    plan = plan_of("retail_rows", {MAX_BROADCAST_ROWS: limit})
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", plan)) == keys


def test_global_rank_uses_range_partitioned_windows(plan_of):
    partition_cols = re.findall(
        r"windowspecdefinition\((\w+)", plan_of("sales_concentration")
    )
    assert set(partition_cols) == {"_range"}


@pytest.mark.parametrize(
    ("name", "options", "most_scans", "most_shuffles"),
    [
        ("weekly_sales_trend", {}, 1, 0),
        ("sales_box_outliers", {}, 3, 0),
        ("merge_shape_check", {}, 1, 0),
        ("sales_sample", {"size": 500}, 3, 0),
        ("markdown_sales_sample", {"size": 500}, 3, 0),
        # In these queries, one scan reads only the key columns to detect hot keys.
        ("retail_validation_report", {}, 2, 1),
        ("duplicate_keys", {}, 2, 1),
        ("promo_response_model", {}, 2, 1),
    ],
)
def test_sales_scans_and_shuffles_are_bounded_across_spark_jobs(
    spark, large_dir, name, options, most_scans, most_shuffles
):
    n_sales = read_sales(spark, large_dir).count()
    metrics = measure(spark, lambda: REPORT_QUERIES[name](spark, large_dir, **options))
    # Allow for a few scans and shuffles of the features table, which has a tenth as many rows.
    assert metrics.rows_read / n_sales < most_scans + 0.7
    assert metrics.rows_shuffled / n_sales < most_shuffles + 0.55
