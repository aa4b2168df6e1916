"""Table schema definitions and schema validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfpulse.columns import MARKDOWN_COLS


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


DEPT_SALES_SCHEMA = _build_schema(
    store=LongType(),
    dept=LongType(),
    date_text=StringType(),
    weekly_sales=DoubleType(),
    is_holiday=BooleanType(),
)

STORE_FEATURES_SCHEMA = _build_schema(
    store=LongType(),
    date_text=StringType(),
    temperature=DoubleType(),
    fuel_price=DoubleType(),
    **dict.fromkeys(MARKDOWN_COLS, StringType()),
    cpi=DoubleType(),
    unemployment=DoubleType(),
    is_holiday=BooleanType(),
)

STORES_SCHEMA = _build_schema(
    store=LongType(), store_type=StringType(), store_size=LongType()
)

SALES_REPORTS_SCHEMA = _build_schema(
    report_id=LongType(),
    reported_at=TimestampType(),
    store=LongType(),
    dept=LongType(),
    date_text=StringType(),
    weekly_sales=DoubleType(),
    is_holiday=BooleanType(),
    note=StringType(),
)

CSV_LINES_SCHEMA = _build_schema(
    file_path=StringType(), line_no=LongType(), line=StringType()
)

# Target table for sales report upserts. Each row records its source report, if any.
STORED_SALES_SCHEMA = _build_schema(
    store=LongType(),
    dept=LongType(),
    week_date=DateType(),
    weekly_sales=DoubleType(),
    is_holiday=BooleanType(),
    reported_at=TimestampType(),
    report_id=LongType(),
)

# The merged table used as the input for analysis and modeling.
RETAIL_SCHEMA = _build_schema(
    store=LongType(),
    dept=LongType(),
    week_date=DateType(),
    weekly_sales=DoubleType(),
    temperature=DoubleType(),
    fuel_price=DoubleType(),
    **dict.fromkeys(MARKDOWN_COLS, DoubleType()),
    cpi=DoubleType(),
    unemployment=DoubleType(),
    is_holiday=BooleanType(),
    store_type=StringType(),
    store_size=LongType(),
)

INPUT_SCHEMAS = {
    "dept_sales": DEPT_SALES_SCHEMA,
    "store_features": STORE_FEATURES_SCHEMA,
    "stores": STORES_SCHEMA,
    "sales_reports": SALES_REPORTS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required column names that are missing from the DataFrame."""
    return [name for name in required if name not in df.columns]


def check_schema(df: DataFrame, expected: StructType, table_name: str) -> None:
    """Raise a single :class:`SchemaError` listing all mismatches. Extra columns are allowed."""
    errors = [f"{name} is missing" for name in find_missing_columns(df, expected.names)]
    for field in df.schema:
        if (
            field.name in expected.names
            and field.dataType != expected[field.name].dataType
        ):
            expected_type = expected[field.name].dataType.simpleString()
            errors.append(
                f"{field.name} is {field.dataType.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
