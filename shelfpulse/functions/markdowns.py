"""Markdown total, active count and promotion flag. A null markdown means no promotion."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from shelfpulse.columns import MARKDOWN_COLS
from shelfpulse.functions.arithmetic import sum_columns, cents


def fill_missing(column: str, value: float = 0.0) -> Column:
    """Replace nulls in the column with ``value``."""
    return coalesce(column, lit(value))


def markdown_total(columns: Sequence[str] = MARKDOWN_COLS) -> Column:
    """Return the total amount across the markdown columns; negative markdowns reduce it."""
    return sum_columns(cents(fill_missing(column)) for column in columns) / 100


def markdown_active_count(columns: Sequence[str] = MARKDOWN_COLS) -> Column:
    """Count the markdown columns with a positive value."""
    return sum_columns((fill_missing(column) > 0).cast("bigint") for column in columns)


def markdown_active_flag(columns: Sequence[str] = MARKDOWN_COLS) -> Column:
    """Return whether the markdown total is positive, which defines a promotion week."""
    return markdown_total(columns) > 0
