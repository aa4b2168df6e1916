"""The stored sales table and the job that upserts sales reports into it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, concat, lit, year

from shelfpulse.columns import WEEK_COL
from shelfpulse.operators import corrections
from shelfpulse.sources.schemas import STORED_SALES_SCHEMA
from shelfpulse.sources.tables import check_inputs, read_raw, read_sales
from shelfpulse.sources.versioned import KeyedTable, PartitionedTable
from shelfpulse.workspace import materialize, new_scratch_path

PARTITION_COL = "quarter"


def _with_partition_column(df: DataFrame) -> DataFrame:
    quarter = concat(
        year(WEEK_COL).cast("string"), lit("Q"), F.quarter(WEEK_COL).cast("string")
    )
    return df.withColumn(PARTITION_COL, coalesce(quarter, lit("undated")))


class SalesTable:
    """Sales table partitioned by quarter. A merge rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = PartitionedTable(
            spark, f"{output_dir}/sales", STORED_SALES_SCHEMA, PARTITION_COL
        )
        self.quarantine = KeyedTable(
            spark, f"{output_dir}/quarantine", keys=["report_id"]
        )

    def create(self, sales: DataFrame) -> None:
        """Write the initial load. Does nothing if the table is already initialized."""
        self.table.replace_partitions(
            _with_partition_column(corrections.to_stored_sales(sales)), version=0
        )

    def merge(self, raw_reports: DataFrame) -> None:
        """Upsert the valid reports atomically and quarantine the invalid ones."""
        reports = corrections.parse_report_dates(raw_reports)
        invalid_reports = corrections.filter_invalid_reports(reports).distinct()
        self.quarantine.upsert(invalid_reports, self.quarantine.next_version())

        latest_reports = materialize(corrections.get_latest_reports(reports))
        quarters = (
            _with_partition_column(latest_reports)
            .agg(collect_set(PARTITION_COL))
            .first()[0]
        )
        affected_sales = self.table.read_current(only=quarters)
        merged = _with_partition_column(
            corrections.upsert_reports(affected_sales, latest_reports)
        )
        self.table.replace_partitions(merged, self.table.next_version())

    def read(self) -> DataFrame:
        """Return the current snapshot. ``report_id`` is null for rows no report has updated."""
        return self.table.read_current().drop("reported_at")


def upsert_sales_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected reports into ``<output_dir>/sales`` and return that table.

    The first run initializes the table from the sales in ``data_dir``. Later runs merge their
    reports incrementally.
    """
    check_inputs(spark, data_dir, ["dept_sales", "sales_reports"])
    table = SalesTable(spark, output_dir or new_scratch_path(spark, "sales-table"))
    table.create(read_sales(spark, data_dir))
    table.merge(read_raw(spark, data_dir, "sales_reports"))
    return table.read()
