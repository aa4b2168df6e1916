"""Strict parsers for string columns.

Spark's casts are too lenient for raw exports: they parse ``3d`` as 3.0 and accept ``NaN`` as a
number. Each parser here validates the format first and returns null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nanvl,
    octet_length,
    raise_error,
    regexp_extract_all,
    replace,
    split,
    transform,
    try_to_date,
    when,
)

from shelfpulse.columns import ColumnLike, as_column

# Accepted formats. Possessive quantifiers keep matching linear on very long malformed input.
DAY_MONTH_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# One comma-terminated CSV field: any mix of unquoted and quoted segments.
CSV_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


def parse_date(text: ColumnLike, *, strict: bool = False) -> Column:
    """Parse a day/month/year date, with or without leading zeros.

    Invalid input returns null, or fails the query if ``strict`` is set.
    """
    text = as_column(text)
    date = when(text.rlike(DAY_MONTH_YEAR_PATTERN), try_to_date(text, "d/M/yyyy"))
    if not strict:
        return date
    parse_error = raise_error(concat(lit("Not a day/month/year date: "), text))
    return coalesce(date, when(text.isNotNull(), parse_error))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces."""
    text = as_column(text)
    # A failed cast throws and catches an exception internally, so only cast well-formed text.
    number = when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Infinity * 0 is NaN, which becomes null. Unlike a conditional, this parses the text only once.
    return nanvl(number + number * 0, lit(None).cast("double"))


def parse_integer(text: ColumnLike) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_boolean(text: ColumnLike) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    text = as_column(text)
    return when(text.rlike(BOOLEAN_PATTERN), text.try_cast("boolean"))


def split_csv_line(line: ColumnLike) -> Column:
    """Split on commas outside double quotes and unquote the fields; null if a quote is unclosed."""
    line = as_column(line)
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN))
    unquoted_split = when(~line.contains('"'), split(line, ","))
    return unquoted_split.when(n_quotes % 2 == 0, transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)
