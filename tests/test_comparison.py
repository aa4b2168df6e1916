"""Tests that the shared DataFrame assertion helpers detect mismatches."""

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import make_df

ROWS = [("a", 1.0), ("a", 1.0), (None, None)]


def test_ignores_row_order_and_floating_point_error(spark):
    df = make_df(spark, "k string, x double", ROWS)
    assert_same_rows(df, [(None, None), ("a", 1.0 + 1e-12), ("a", 1.0)])


@pytest.mark.parametrize(
    "other",
    [
        [("a", 1.0), (None, None)],
        [("a", 1.0), (None, None), (None, None)],
        [("a", 1.0), ("a", 1.000001), (None, None)],
        [("a", 1.0), ("b", 1.0), (None, None)],
        [("a", 1.0), ("a", 1.0), (None, 0.0)],
        [("a", 1.0), ("a", 1.0), (None, float("nan"))],
    ],
)
def test_detects_row_mismatch(spark, other):
    with pytest.raises(AssertionError):
        assert_same_rows(make_df(spark, "k string, x double", ROWS), other)


def test_detects_column_type_mismatch(spark, empty_dir):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.range(1), "SELECT 0::DOUBLE AS id", empty_dir)
