"""Assertions for comparing Spark results with each other and with reference SQL queries."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfpulse.sources.schemas import INPUT_SCHEMAS
from shelfpulse.sources.tables import table_path

SPARK_TYPES = {"VARCHAR": "string"}

TOLERANCE = 1e-8


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in INPUT_SCHEMAS:
        path = Path(table_path(data_dir, table_name))
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(table_name)
    return connection


def _sort_canonically(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point noise cannot change the order."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 6).cast(pa.float32())
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate(exact_columns + rounded_columns)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual_df: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = actual_df.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif not isinstance(expected, pa.Table):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    assert actual.num_rows == expected.num_rows, f"{actual.slice(0, 10).to_pylist()}"

    actual, sorted_expected = _sort_canonically(actual), _sort_canonically(expected)
    for name, left, right in zip(
        actual.column_names, actual.columns, sorted_expected.columns, strict=True
    ):
        if pa.types.is_floating(left.type):
            tolerance = pc.multiply(pc.add(pc.abs(right), 1.0), TOLERANCE)
            is_equal = pc.less_equal(pc.abs(pc.subtract(left, right)), tolerance)
        else:
            is_equal = pc.equal(left, right)
        both_null = pc.and_(left.is_null(), right.is_null())
        mismatch_idx = pc.index(pc.coalesce(is_equal, both_null), False).as_py()
        assert (
            mismatch_idx < 0
        ), f"{name}: {actual.take([mismatch_idx]).to_pylist()} != {sorted_expected.take([mismatch_idx]).to_pylist()}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of ``sql`` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        assert_same_rows(actual_df, pa.table(expected))
