"""Parse raw CSV lines, given as ``(file_path, line_no, line)``, into typed rows.

Spark's CSV reader maps columns by position and assumes one header for all files. Incoming files
vary in column order, and rejected lines must be traceable to their source. Each line is therefore
joined to its own file's layout and validated against it, and large files are parsed in parallel.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    nullif,
    regexp_replace,
    size,
    transform,
    when,
)

from shelfpulse.functions.parsing import (
    parse_boolean,
    parse_date,
    parse_decimal,
    parse_integer,
    split_csv_line,
)
from shelfpulse.workspace import broadcast_if_small

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
NULL_VALUES = ("", "NA")
LINE_KEY = ("file_path", "line_no")


@dataclass(frozen=True)
class CsvColumn:
    """A required CSV column. Lines with unparseable values are rejected unless ``lenient``."""

    header: str
    name: str
    parse: Callable[[Column], Column] = lambda text: text
    lenient: bool = False


@dataclass(frozen=True)
class CsvDataset:
    """A CSV export definition. In a multi-dataset batch, its files are under ``<name>/``."""

    name: str
    columns: tuple[CsvColumn, ...]

    def owns_file(self) -> Column:
        """Return a predicate that matches this dataset's lines in a multi-dataset batch."""
        return col("file_path").startswith(f"{self.name}/")


# Source headers of the three exports, mapped to their target column names and parsers.
SALES_CSV = CsvDataset(
    "sales",
    (
        CsvColumn("Store", "store", parse_integer),
        CsvColumn("Dept", "dept", parse_integer),
        CsvColumn("Date", "week_date", parse_date),
        CsvColumn("Weekly_Sales", "weekly_sales", parse_decimal),
        CsvColumn("IsHoliday", "is_holiday", parse_boolean),
    ),
)
FEATURES_CSV = CsvDataset(
    "features",
    (
        CsvColumn("Store", "store", parse_integer),
        CsvColumn("Date", "week_date", parse_date),
        CsvColumn("Temperature", "temperature", parse_decimal),
        CsvColumn("Fuel_Price", "fuel_price", parse_decimal),
        *(
            CsvColumn(f"MarkDown{i}", f"markdown{i}", parse_decimal, lenient=True)
            for i in range(1, 6)
        ),
        CsvColumn("CPI", "cpi", parse_decimal),
        CsvColumn("Unemployment", "unemployment", parse_decimal),
        CsvColumn("IsHoliday", "is_holiday", parse_boolean),
    ),
)
STORES_CSV = CsvDataset(
    "stores",
    (
        CsvColumn("Store", "store", parse_integer),
        CsvColumn("Type", "store_type"),
        CsvColumn("Size", "store_size", parse_integer),
    ),
)
CSV_DATASETS = (SALES_CSV, FEATURES_CSV, STORES_CSV)


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line into a ``names`` array, which is empty on an unclosed quote."""
    header_line = regexp_replace("line", rf"\A{BYTE_ORDER_MARK}", "")
    names = coalesce(split_csv_line(header_line), array())
    return lines.filter(col("line_no") == 1).select("file_path", names.alias("names"))


def check_headers(lines: DataFrame) -> DataFrame:
    """Report each required column's presence and index for every file in a multi-dataset batch."""
    required = coalesce(
        *(
            when(
                dataset.owns_file(), lit([column.header for column in dataset.columns])
            )
            for dataset in CSV_DATASETS
        )
    )
    column_index = nullif(array_position("names", col("column_name")), lit(0)) - 1
    return (
        lines.select("file_path")
        .distinct()
        .join(_parse_headers(lines), "file_path", "left")
        .withColumn("column_name", explode(required))
        .select(
            "file_path",
            "column_name",
            column_index.isNotNull().alias("is_present"),
            column_index.alias("column_no"),
        )
    )


def _resolve_file_layouts(lines: DataFrame, dataset: CsvDataset) -> DataFrame:
    """Return each file's field count, required column indexes and header error, if any."""
    required = lit([column.header for column in dataset.columns])
    names = col("names")
    invalid_headers = F.filter(
        required, lambda h: size(names) - size(array_remove(names, h)) != 1
    )
    header_error = concat(
        lit("file header lacks or repeats "), array_join(invalid_headers, ", ")
    )
    return _parse_headers(lines).select(
        "file_path",
        size(names).alias("n_fields"),
        transform(required, lambda h: array_position(names, h).cast("int") - 1).alias(
            "places"
        ),
        when(size(invalid_headers) > 0, header_error).alias("file_fault"),
    )


def _field_text(column_index: Column) -> Column:
    field = get("fields", column_index)
    return when(~field.isin(*NULL_VALUES), field)


def parse_lines(lines: DataFrame, dataset: CsvDataset) -> DataFrame:
    """Parse and validate all non-empty data lines, plus the header line of each rejected file.

    Valid rows have typed values and a null ``reason``. Rejected rows have a rejection
    ``reason`` and keep the raw ``line``.
    """
    text_cols = {
        f"{column.name}_text": _field_text(col("places")[index])
        for index, column in enumerate(dataset.columns)
    }
    parsed_cols = {
        column.name: column.parse(col(f"{column.name}_text"))
        for column in dataset.columns
    }
    reason = (
        when(col("n_fields").isNull(), "file has no header")
        .when(col("file_fault").isNotNull(), col("file_fault"))
        .when(col("fields").isNull(), "quote left open")
        .when(size("fields") != col("n_fields"), "field count differs from header")
    )
    for column in dataset.columns:
        if not column.lenient:
            parse_failed = (
                col(f"{column.name}_text").isNotNull() & col(column.name).isNull()
            )
            reason = reason.when(parse_failed, f"unreadable {column.header}")

    is_data = (col("line_no") != 1) & (col("line") != "")
    is_rejected_header = (col("line_no") == 1) & col("file_fault").isNotNull()
    return (
        lines.join(
            broadcast_if_small(_resolve_file_layouts(lines, dataset)),
            "file_path",
            "left",
        )
        .filter(is_data | is_rejected_header)
        .withColumn("fields", split_csv_line("line"))
        .withColumns(text_cols)
        .withColumns(parsed_cols)
        .withColumn("reason", reason)
        .withColumn("line", when(col("reason").isNotNull(), col("line")))
        .select(*LINE_KEY, *parsed_cols, "reason", "line")
    )
