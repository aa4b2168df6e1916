"""Tests for schemas, CSV files and versioned tables. The malformed files are synthetic."""

import gzip

import pytest
from pyspark.sql.types import StructType

from shelfpulse.functions.parsing import parse_date
from shelfpulse.sources.csv_files import read_lines, scan_csv
from shelfpulse.sources.parquet import is_write_complete, write_parquet
from shelfpulse.sources.schemas import STORES_SCHEMA, SchemaError, check_schema
from shelfpulse.sources.tables import DATE_LOOKUP_END, DATE_LOOKUP_START, with_week_date
from shelfpulse.sources.versioned import KeyedTable, VersionedTable
from tests.comparison import assert_same_rows
from tests.tables import BAD_DATES, make_df

FILE_SCHEMA = (
    StructType().add("Store", "long").add("Type", "string").add("Size", "double")
)


def test_check_schema_reports_all_mismatches(spark):
    df = make_df(spark, "store string, store_size bigint, remark string", [])
    with pytest.raises(
        SchemaError, match="store_type is missing; store is string, not bigint"
    ):
        check_schema(df, STORES_SCHEMA, "stores")


def test_date_lookup_matches_parse_date(spark):
    n_days = (DATE_LOOKUP_END - DATE_LOOKUP_START).days
    days = spark.range(-40, n_days + 40).selectExpr(
        f"date '{DATE_LOOKUP_START}' + int(id) AS day"
    )
    date_strings = days.selectExpr(
        "explode(array(date_format(day, 'dd/MM/yyyy'), date_format(day, 'M/d/yyyy'))) AS date_text"
    ).union(make_df(spark, "date_text string", [(text,) for text in BAD_DATES]))
    result = with_week_date(date_strings.withColumn("parsed", parse_date("date_text")))
    assert result.filter("week_date <=> parsed").count() == date_strings.count()


def test_scan_csv_resolves_columns_by_name(spark, tmp_path):
    path = tmp_path / "store list.csv"
    path.write_text('Size,Extra,Type,Store\n1.5,x,"a, ""b""",1\nNaN,x,NA,2\n,x,,NA\n')
    expected = [(1, 'a, "b"', 1.5), (2, None, None), (None, None, None)]
    assert_same_rows(scan_csv(spark, str(path), FILE_SCHEMA), expected)
    assert_same_rows(scan_csv(spark, str(path)).select(*FILE_SCHEMA.names), expected)


def test_scan_csv_raises_on_missing_column_or_malformed_value(spark, tmp_path):
    (tmp_path / "short.csv").write_text("Store,Type\n1,A\n")
    with pytest.raises(SchemaError, match="Size"):
        scan_csv(spark, str(tmp_path / "short.csv"), FILE_SCHEMA)
    (tmp_path / "bad.csv").write_text("Store,Type,Size\none,A,5\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        scan_csv(spark, str(tmp_path / "bad.csv"), FILE_SCHEMA).collect()


def test_read_lines_preserves_line_numbers_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    lines = ["" if number % 50 == 0 else f"line {number} é" for number in range(1, 900)]
    lines[300] = "x" * 7000
    (tmp_path / "a + 100%.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested/b.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[:5]).encode())
    )

    expected = [
        (f"file:{tmp_path}/{name}", number, line)
        for name, content in {
            "a + 100%.csv": lines,
            "nested/b.csv.gz": lines[:5],
        }.items()
        for number, line in enumerate(content, start=1)
    ]
    assert_same_rows(read_lines(session, str(tmp_path)), expected)


def test_write_parquet_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").exists()


def test_write_parquet_forces_static_overwrite_and_success_marker(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    for n_rows in (3, 1):
        df = write_parquet(
            session.range(n_rows).selectExpr("id", "id AS p"), str(tmp_path), "p"
        )
    assert_same_rows(df, [(0, 0)])
    assert is_write_complete(session, str(tmp_path))


def test_uncommitted_version_is_ignored_and_rewritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.write(spark.range(0, 2), 0)
    table.write(spark.range(50, 60), 1)
    (tmp_path / "version=1/_SUCCESS").unlink()
    assert_same_rows(table.read_all(), [(0,), (1,)])

    table.write(spark.range(2, 3), table.next_version())
    table.write(spark.range(70, 80), 1)
    assert_same_rows(table.read_all(), [(0,), (1,), (2,)])
    assert_same_rows(table.read_latest(), [(2,)])


def test_keyed_table_reads_only_versions_since_last_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), keys=["k"], snapshot_every=2)
    changes = [[("a", 9), ("b", 9)], [("a", None)], [("c", 3), ("b", 2)], []]
    for version, rows in enumerate(changes):
        table.upsert(make_df(spark, "k string, x bigint", rows), version)
    (live_paths,) = table.live_parts().values()
    assert [path.rpartition("/")[0] for path in live_paths] == [table.folder(2)]
    assert_same_rows(table.read_current(), [("a", None), ("b", 2), ("c", 3)])
    assert_same_rows(
        table.read_current(make_df(spark, "k string", [("b",)])), [("b", 2)]
    )
