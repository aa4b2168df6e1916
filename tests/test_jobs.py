"""Tests for batch job outputs, including failure recovery and idempotent reruns."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfpulse.catalog import load_reference_sql
from shelfpulse.columns import SERIES_WEEK_KEY
from shelfpulse.jobs.analysis import AnalysisPipeline, full_analysis_run
from shelfpulse.jobs.csv_import import (
    csv_to_full_analysis,
    csv_to_retail_table,
    import_csv_folders,
    load_sales_csv,
)
from shelfpulse.jobs.retail_table import InvalidDatesError, build_retail_table
from shelfpulse.jobs.risk_table import RiskTable, refresh_risk_table
from shelfpulse.jobs.sales_table import SalesTable, upsert_sales_reports
from shelfpulse.plans.quality import required_columns, retail_validation_report
from shelfpulse.sources.filesystem import compute_fingerprint
from shelfpulse.sources.schemas import SchemaError
from shelfpulse.sources.tables import (
    read_merge_inputs,
    read_raw,
    read_sales,
    table_path,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.stops import stopped_while_writing
from tests.tables import (
    DIRTY_FILES,
    FEED_START,
    make_dirty_tables,
    format_week_date,
    write_tables,
)


def test_retail_table_is_sorted_and_overwrites_partial_output(
    spark, dirty_dir, tmp_path
):
    with stopped_while_writing("/retail"):
        build_retail_table(spark, dirty_dir, str(tmp_path / "new"))
    retail = build_retail_table(spark, dirty_dir, str(tmp_path / "new"))
    assert_matches_sql(retail, load_reference_sql(build_retail_table), dirty_dir)

    files = sorted((tmp_path / "new/retail").glob("*.parquet"))
    keys = pq.read_table(files, columns=list(SERIES_WEEK_KEY))
    assert keys == keys.sort_by([(name, "ascending") for name in SERIES_WEEK_KEY])


def test_strict_dates_raises_after_writing_merge_report(spark, tmp_path):
    def make_feature_row(store, date, is_holiday):
        return (store, date, *[None] * 9, is_holiday)

    data_dir = write_tables(
        tmp_path / "data",
        dept_sales=[(1, 1, "07/01/2022", 1.0, True)] * 2 + [(2, 1, "soon", 1.0, True)],
        store_features=[
            make_feature_row(1, "7/1/2022", flag) for flag in (True, False, True)
        ],
        stores=[(1, "A", 10)],
    )
    with pytest.raises(InvalidDatesError):
        build_retail_table(spark, data_dir, str(tmp_path), strict_dates=True)
    assert not (tmp_path / "retail").exists()
    assert dict(spark.read.parquet(f"{tmp_path}/merge_report").collect()) == {
        "sales_rows": 3,
        "sales_without_date": 1,
        "features_without_date": 0,
        "rows_with_features": 7,
        "unmatched_by_features": 1,
        "rows_with_stores": 7,
        "unmatched_by_stores": 1,
        "holiday_mismatches": 3,
        "repeated_sales_keys": 1,
        "repeated_feature_keys": 2,
        "repeated_store_keys": 0,
        "most_feature_matches": 3,
        "most_store_matches": 1,
    }


def test_missing_column_fails_merge_but_only_warns_in_validation(
    spark, tmp_path, caplog
):
    data_dir = write_tables(tmp_path / "data")
    stores_path = Path(table_path(data_dir, "stores"), "0.parquet")
    pq.write_table(pq.read_table(stores_path).drop_columns("store_size"), stores_path)
    with pytest.raises(SchemaError, match="store_size is missing"):
        build_retail_table(spark, data_dir)
    with caplog.at_level(logging.WARNING):
        assert retail_validation_report(spark, data_dir).count() == 8
    assert "lacks required columns: store_size" in caplog.text
    missing_columns = required_columns(spark, data_dir).where("NOT is_present")
    assert_same_rows(missing_columns, [("store_size", False, False)])


def test_required_column_is_checked_only_in_its_source_table(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    sales_path = Path(table_path(data_dir, "dept_sales"), "0.parquet")
    pq.write_table(pq.read_table(sales_path).drop_columns("is_holiday"), sales_path)
    assert required_columns(spark, data_dir).where("NOT is_present").isEmpty()


def test_rejected_lines_are_quarantined_with_reason(spark, dirty_dir, tmp_path):
    load_sales_csv(spark, dirty_dir, str(tmp_path))
    quarantine = spark.read.parquet(f"{tmp_path}/sales_lines/status=quarantined")
    plain_file = "sales/plain + 100%.csv"
    all_columns = "Store, Dept, Date, Weekly_Sales, IsHoliday"
    expected = [
        (plain_file, 8, "field count differs from header"),
        (plain_file, 9, "field count differs from header"),
        (plain_file, 10, "quote left open"),
        (plain_file, 11, "unreadable Store"),
        (plain_file, 12, "unreadable Dept"),
        (plain_file, 13, "unreadable Date"),
        (plain_file, 14, "unreadable Weekly_Sales"),
        (plain_file, 15, "unreadable IsHoliday"),
        (plain_file, 16, "unreadable Store"),
        *(
            ("sales/misspelt.csv", n, "file header lacks or repeats Store")
            for n in (1, 2)
        ),
        *(
            ("sales/doubled.csv", n, "file header lacks or repeats Dept")
            for n in (1, 2)
        ),
        ("sales/open quote.csv", 1, f"file header lacks or repeats {all_columns}"),
        ("sales/headless.csv", 2, "file has no header"),
    ]
    assert_same_rows(quarantine.select("file_path", "line_no", "reason"), expected)
    raw_lines = quarantine.select("file_path", "line_no", "line")
    assert raw_lines.exceptAll(read_raw(spark, dirty_dir, "csv_lines")).isEmpty()


def test_csv_folder_import_matches_csv_lines_import(spark, dirty_dir, tmp_path):
    for i, (name, lines) in enumerate(DIRTY_FILES.items()):
        folder = tmp_path / Path(name).parent
        folder.mkdir(exist_ok=True)
        (folder / f"export {i}.csv").write_text("\n".join(lines), encoding="utf-8")
    folders = (
        str(tmp_path / name) for name in ("sales", "features", "stores", "output")
    )
    import_csv_folders(spark, *folders, analyse=True)
    retail = spark.read.parquet(f"{tmp_path}/output/retail")
    assert_matches_sql(retail, load_reference_sql(csv_to_retail_table), dirty_dir)

    # The test data has a duplicate store key, which fans out the merge but not the analysis.
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/output/stores_set_aside").drop("store_type"),
        [
            (1, 9, "conflicting rows"),
            (1, 8, "conflicting rows"),
            (None, 7, "missing store"),
        ],
    )
    analysis_retail = spark.read.parquet(
        f"{tmp_path}/output/analysis/build_retail_table"
    )
    n_sales, n_features, n_store_rows = 4, 2, 2
    assert retail.where("store = 1").count() == n_sales * n_features * n_store_rows
    store_sizes = analysis_retail.where("store = 1").select("store_size")
    assert_same_rows(store_sizes, [(None,)] * n_sales * n_features)


def test_csv_to_full_analysis_returns_control_totals(spark, medium_dir, tmp_path):
    with stopped_while_writing("/promo_uplift"):
        csv_to_full_analysis(spark, medium_dir, str(tmp_path))
    totals = csv_to_full_analysis(spark, medium_dir, str(tmp_path))

    tables = {
        path.name: pq.read_table(path) for path in (tmp_path / "analysis").iterdir()
    }
    columns = [
        (name, field.name, table[field.name].to_pandas())
        for name, table in tables.items()
        for field in table.schema
        if field.type in ("int64", "double")
    ]
    assert len(tables) == 18
    expected = [
        (*key, len(col), col.count(), float(col.abs().sum())) for *key, col in columns
    ]
    assert_same_rows(totals, expected)
    counts = (
        tables["retail_validation_report"].to_pandas().set_index("check_name")["n_rows"]
    )
    assert tables["build_retail_table"].num_rows == counts["merged_rows"]


def test_changed_inputs_overwrite_analysis_tables(spark, tmp_path):
    def save_and_count(n_weeks):
        sales = [
            (1, 1, format_week_date(week_no), 1.0, False) for week_no in range(n_weeks)
        ]
        data_dir = write_tables(tmp_path / "data", dept_sales=sales)
        inputs = read_merge_inputs(spark, data_dir)
        pipeline = AnalysisPipeline(
            inputs, compute_fingerprint(spark, [data_dir]), str(tmp_path / "output")
        )
        return pipeline.save({"sales": lambda: inputs.sales})["sales"].count()

    assert [save_and_count(3), save_and_count(0)] == [3, 0]


@pytest.fixture
def report_batches(spark, dirty_dir):
    """Return two overlapping batches of sales reports, with the later batch first."""
    reports = read_raw(spark, dirty_dir, "sales_reports")
    hours_expr = f"(unix_seconds(reported_at) - {FEED_START.timestamp()}) / 3600"
    return reports.where(f"{hours_expr} > 100"), reports.where(f"{hours_expr} < 130")


def test_upsert_handles_out_of_order_batches_and_interrupted_writes(
    spark, dirty_dir, tmp_path, report_batches
):
    later, earlier = report_batches
    table = SalesTable(spark, str(tmp_path))
    table.create(read_sales(spark, dirty_dir))
    table.merge(later)
    before_failure = table.read().toArrow()
    with stopped_while_writing("sales/version=2"):
        table.merge(earlier)
    assert_same_rows(table.read(), before_failure)

    table.merge(earlier)
    assert_matches_sql(
        table.read(), load_reference_sql(upsert_sales_reports), dirty_dir
    )
    rewritten_partitions = {
        path.name for path in (tmp_path / "sales/version=2").glob("quarter=*")
    }
    assert rewritten_partitions == {
        "quarter=2022Q4",
        "quarter=2023Q1",
        "quarter=2023Q2",
    }

    reasons = dict(
        table.quarantine.read_current().select("report_id", "reason").collect()
    )
    null_store_ids = {
        row[0] for row in make_dirty_tables()["sales_reports"] if row[2] is None
    }
    assert {
        report_id for report_id, reason in reasons.items() if reason == "missing store"
    } == null_store_ids
    assert len(set(reasons.values())) == 4


def test_risk_refresh_recovers_from_interrupted_run(
    spark, dirty_dir, tmp_path, report_batches
):
    later, earlier = report_batches
    table = RiskTable(read_sales(spark, dirty_dir), str(tmp_path))
    table.create()
    table.refresh(later)
    with stopped_while_writing("risk/version=2"):
        table.refresh(earlier)
    table.refresh(later.limit(1))
    assert_matches_sql(table.read(), load_reference_sql(refresh_risk_table), dirty_dir)


@pytest.mark.parametrize("job", [upsert_sales_reports, refresh_risk_table])
def test_job_is_idempotent(spark, dirty_dir, tmp_path, job):
    job(spark, dirty_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, dirty_dir, str(tmp_path)), load_reference_sql(job), dirty_dir
    )
