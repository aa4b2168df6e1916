"""Tests that task sizes stay bounded as data grows and that sales are not repeatedly shuffled."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when

from shelfpulse.catalog import discover_queries
from shelfpulse.limits import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    MAX_SCAN_BYTES,
    MAX_TASK_ROWS,
    MIN_SCAN_TASKS,
)
from shelfpulse.models.forecast_cases import (
    training_cutoff,
    forecast_cases,
    open_forecast_cases,
)
from shelfpulse.operators import skew
from shelfpulse.sources.tables import (
    read_in_splits,
    read_merge_inputs,
    read_raw,
    table_path,
)
from tests.comparison import assert_same_rows
from tests.events import measure
from tests.tables import FEED_START, make_df, format_week_date, write_tables

QUERIES = discover_queries("plans") | discover_queries("jobs")

N_STORES, N_DEPTS, N_WEEKS = 150, 4, 120
N_SALES = N_STORES * N_DEPTS * N_WEEKS
TASK_ROWS = 4000

# With these settings, a plain Spark scan reads the sales table in two tasks.
SMALL_SCAN_CONFIG = {
    MAX_SCAN_BYTES: 16_000,
    MIN_SCAN_TASKS: 2,
    "spark.sql.files.openCostInBytes": 1,
}


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write a synthetic retail chain dataset with one sales correction per series."""
    rng = random.Random(0)
    sales, features, reports = [], [], []
    for store in range(N_STORES):
        for week_no in range(N_WEEKS):
            date = format_week_date(week_no)
            is_holiday = week_no % 13 == 0
            markdowns = (
                str(rng.choice([0, rng.randrange(9000)])),
                "NA",
                "NA",
                "NA",
                "NA",
            )
            temp_and_fuel, economic_indicators = (
                [rng.random(), rng.random()] for _ in range(2)
            )
            features.append(
                (
                    store,
                    date,
                    *temp_and_fuel,
                    *markdowns,
                    *economic_indicators,
                    is_holiday,
                )
            )
            for dept in range(N_DEPTS):
                sales.append(
                    (store, dept, date, rng.randrange(10**5, 10**6) / 100, is_holiday)
                )
        for dept in range(N_DEPTS):
            reports.append(
                (
                    len(reports),
                    FEED_START,
                    store,
                    dept,
                    format_week_date(5),
                    1.0,
                    False,
                    None,
                )
            )
    return write_tables(
        tmp_path_factory.mktemp("chain"),
        dept_sales=sales,
        store_features=features,
        stores=[(store, "A", 100_000) for store in range(N_STORES)],
        sales_reports=reports,
    )


@pytest.fixture(scope="module")
def long_file_dir(chain_dir, tmp_path_factory):
    """Write the synthetic sales to a single Parquet file with many row groups."""
    data_dir = str(tmp_path_factory.mktemp("long_file"))
    sales = pq.read_table(table_path(chain_dir, "dept_sales"))
    pq.write_table(sales, table_path(data_dir, "dept_sales"), row_group_size=1000)
    return data_dir


def make_session(spark, settings):
    """Create a session that does not auto-broadcast or coalesce the small test tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for key, value in {MAX_TASK_ROWS: TASK_ROWS, **settings}.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize(
    ("name", "settings", "most_shuffles"),
    [
        ("segment_model_selection", {}, 2),
        ("dept_driver_regression", {}, 1.6),
        ("holiday_uplift_by_pair", {}, 1.35),
        ("upper_demand_forecast", {}, 2.2),
        ("global_demand_forecast", {}, 2),
        ("global_forecast_errors", {}, 2),
        ("refresh_risk_table", {MAX_BROADCAST_ROWS: 0}, 1.35),
        ("holiday_delta", {}, 2.4),
        ("build_feature_table", {}, 1.35),
    ],
)
def test_shuffle_volume_per_sales_row_is_bounded(
    spark, chain_dir, name, settings, most_shuffles
):
    session = make_session(spark, settings)
    metrics = measure(session, lambda: QUERIES[name](session, chain_dir))
    # Each shuffle of the features table adds 0.25 to the ratio.
    assert metrics.rows_shuffled / N_SALES < most_shuffles


@pytest.mark.parametrize(
    "name",
    [
        "retail_validation_report",
        "duplicate_keys",
        "full_analysis_run",
        "promo_response_model",
        "replenishment_backtest",
        "build_feature_table",
        "pair_rolling_means",
        "pair_sales_index",
        "year_over_year_growth",
        "baseline_forecast_backtest",
        "pair_outlier_weeks",
        "pair_trend_models",
    ],
)
def test_input_rows_per_task_are_bounded(spark, chain_dir, name):
    session = make_session(spark, {})
    metrics = measure(session, lambda: QUERIES[name](session, chain_dir))
    # Allow for some skew, since hash partitioning is uneven with so few stores.
    assert metrics.largest_task < 2.25 * TASK_ROWS


@pytest.mark.parametrize(
    "name",
    [
        "replenishment_backtest",
        "pair_rolling_means",
        "pair_sales_index",
        "year_over_year_growth",
        "baseline_forecast_backtest",
        "pair_outlier_weeks",
        "pair_trend_models",
    ],
)
def test_shuffle_write_rows_per_task_are_bounded(spark, long_file_dir, name):
    session = make_session(spark, SMALL_SCAN_CONFIG)
    metrics = measure(session, lambda: QUERIES[name](session, long_file_dir))
    assert metrics.largest_sender <= TASK_ROWS


def test_read_in_splits_preserves_rows_and_session_state(spark, long_file_dir):
    session = make_session(spark, SMALL_SCAN_CONFIG)
    original_conf = session.conf.getAll
    active_session = SparkSession.active()
    split_df = read_in_splits(session, long_file_dir, "dept_sales")
    assert split_df.sparkSession is session
    assert SparkSession.active() is active_session
    assert session.conf.getAll == original_conf
    raw_df = read_raw(session, long_file_dir, "dept_sales")
    assert raw_df.rdd.getNumPartitions() == 2
    assert split_df.rdd.getNumPartitions() > N_SALES / TASK_ROWS
    assert split_df.exceptAll(raw_df).isEmpty() and raw_df.exceptAll(split_df).isEmpty()


@pytest.mark.parametrize(
    ("name", "most_bytes"),
    [
        ("upper_demand_forecast", 12),
        ("global_demand_forecast", 3),
        ("global_forecast_errors", 3),
    ],
)
def test_training_cases_are_not_written_to_disk(spark, chain_dir, name, most_bytes):
    session = make_session(spark, {})
    metrics = measure(session, lambda: QUERIES[name](session, chain_dir))
    # The holdout set is a ninth of the values. The upper forecast adds one double per past error.
    assert metrics.bytes_written / N_SALES < most_bytes


def test_open_forecast_cases_matches_staged_cases(either_session, spark, dirty_dir):
    reference_inputs, inputs = (
        read_merge_inputs(session, dirty_dir) for session in (spark, either_session)
    )
    staged = forecast_cases(*reference_inputs, training_cutoff(reference_inputs.sales))
    with open_forecast_cases(*inputs, training_cutoff(inputs.sales)) as cases:
        assert_same_rows(cases, staged)


def test_skew_handling_does_not_change_forecast_cases(spark, dirty_dir):
    def build_cases(max_group_rows, n_splits):
        session = make_session(spark, {MAX_GROUP_ROWS: max_group_rows})
        sales, features, stores = read_merge_inputs(session, dirty_dir)
        copies = explode(sequence(lit(1), when(col("store") == 1, 100).otherwise(1)))
        features = features.withColumn("copy", copies).drop("copy")
        assert len(skew.split_tables_by_skew(["store"], sales, features)) == n_splits
        labels = make_df(
            session, "store bigint, dept bigint, tag string", [(1, 1, "a"), (2, 1, "b")]
        )
        return forecast_cases(sales, features, stores, training_cutoff(sales), labels)

    assert_same_rows(
        build_cases(max_group_rows=5000, n_splits=2),
        build_cases(max_group_rows=100_000, n_splits=1),
    )


@pytest.mark.parametrize(
    ("how", "keep_groups"), [("left", True), ("inner", True), ("left", False)]
)
def test_size_aware_join_matches_plain_join(spark, how, keep_groups):
    session = make_session(spark, {MAX_TASK_ROWS: 40, MAX_GROUP_ROWS: 50})
    keys = [(group, day) for group in (None, 1, 2, 3, 4) for day in (None, 1, 2, 3)]
    unmatched_keys = [(1, 9), (9, 1)]
    hot_keys = [(2, 1), (None, 1)] * 60
    fanout_keys = [(3, 1)] * 30
    left = make_df(session, "g bigint, d int", keys * 2 + unmatched_keys + hot_keys)
    right_rows = [(*key, x) for key in keys + [(8, 1)] for x in (None, 1)]
    right = make_df(
        session,
        "g bigint, d int, x int",
        right_rows + [(*key, 2) for key in fanout_keys],
    )
    joined = skew.size_aware_join(left, right, ["g", "d"], how, keep_groups=keep_groups)
    assert joined.columns == ["g", "d", "x"]
    assert_same_rows(joined, left.join(right, ["g", "d"], how))
