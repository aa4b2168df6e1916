"""Date and calendar expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    month,
    unix_seconds,
    weekofyear,
    year,
)

from shelfpulse.columns import ColumnLike

DAYS_PER_WEEK = 7

# Exactly 52 weeks, so that year-over-year comparisons align on the same weekday.
DAYS_PER_RETAIL_YEAR = 364

SECONDS_PER_DAY = 86_400


def calendar_parts(date: ColumnLike) -> dict[str, Column]:
    """Extract the calendar year, calendar month and ISO week.

    The year is not the ISO year: 1 January 2021 has year 2021 but week 53.
    """
    return {
        "year": year(date).cast("bigint"),
        "month_of_year": month(date).cast("bigint"),
        "week_of_year": weekofyear(date).cast("bigint"),
    }


def days_between(earlier: ColumnLike, later: ColumnLike) -> Column:
    """Return the number of days from ``earlier`` to ``later``."""
    return datediff(later, earlier).cast("bigint")


def utc_day(timestamp: ColumnLike) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
