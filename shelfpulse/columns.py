"""Column names shared across the library."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

WEEK_COL = "week_date"
SALES_COL = "weekly_sales"
HOLIDAY_COL = "is_holiday"
PROMO_COL = "markdown_active_flag"
MARKDOWN_TOTAL_COL = "markdown_total"

# Each (store, department) pair identifies one time series.
SERIES_KEY = ("store", "dept")
SERIES_WEEK_KEY = (*SERIES_KEY, WEEK_COL)
STORE_WEEK_KEY = ("store", WEEK_COL)

MARKDOWN_COLS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
CONDITION_COLS = ("temperature", "fuel_price", "cpi", "unemployment")

# Frequency weight: the number of identical rows that a row represents after deduplication.
WEIGHT_COL = "weight"

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name or expression to a Column."""
    return col(column) if isinstance(column, str) else column


def get_weight_column(df: DataFrame) -> str | None:
    """Return the name of the weight column, or None if the DataFrame is unweighted."""
    return WEIGHT_COL if WEIGHT_COL in df.columns else None
