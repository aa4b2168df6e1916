"""Validation, deduplication and upserts for the report feed, shared by batch and streaming jobs.

Each report holds the full sales amount for one (store, department, week) key, and the latest
report per key wins. Selecting the latest is a max aggregation, so the result is independent of
report order, batching and duplicate delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    when,
)

from shelfpulse.columns import (
    SALES_COL,
    SERIES_WEEK_KEY,
    HOLIDAY_COL,
    SERIES_KEY,
    WEEK_COL,
)
from shelfpulse.functions.parsing import parse_date
from shelfpulse.operators.rows import filter_by_keys, drop_nulls
from shelfpulse.sources.schemas import STORED_SALES_SCHEMA
from shelfpulse.workspace import broadcast_within_limit, hint_hash_join

# Reports are ordered by issue time, then by id.
REPORT_ORDER_COLUMNS = ("reported_at", "report_id")


def parse_report_dates(raw_reports: DataFrame) -> DataFrame:
    """Add ``week_date``, keeping the raw date text so quarantined reports can be repaired."""
    return raw_reports.withColumn(WEEK_COL, parse_date("date_text"))


def rejection_reason() -> Column:
    """Return the reason a parsed report is invalid, or null if it is valid."""
    return (
        when(col("store").isNull(), "missing store")
        .when(col("dept").isNull(), "missing dept")
        .when(col(WEEK_COL).isNull(), "unreadable date")
        .when(col(SALES_COL).isNull(), "missing amount")
    )


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep the parsed reports that have a complete key and a non-null amount."""
    return drop_nulls(reports, *SERIES_WEEK_KEY, SALES_COL)


def filter_invalid_reports(reports: DataFrame) -> DataFrame:
    """Keep the parsed reports that fail validation and add the rejection ``reason``."""
    return drop_nulls(reports.withColumn("reason", rejection_reason()), "reason")


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest valid report per key, using partial aggregation before the shuffle."""
    latest = F.max(struct(*REPORT_ORDER_COLUMNS, SALES_COL, HOLIDAY_COL)).alias(
        "latest"
    )
    latest_reports = filter_valid_reports(reports).groupBy(*SERIES_WEEK_KEY).agg(latest)
    return latest_reports.select(*SERIES_WEEK_KEY, "latest.*").select(
        *STORED_SALES_SCHEMA.names
    )


def to_stored_sales(sales: DataFrame) -> DataFrame:
    """Convert sales to the stored table schema, with null report lineage columns."""
    lineage_types = {"reported_at": "timestamp", "report_id": "bigint"}
    null_columns = {
        name: lit(None).cast(data_type) for name, data_type in lineage_types.items()
    }
    return sales.withColumns(null_columns).select(*STORED_SALES_SCHEMA.names)


def upsert_reports(stored_sales: DataFrame, latest_reports: DataFrame) -> DataFrame:
    """Upsert reports into the stored sales, leaving one row per reported key.

    A stored row from a later report is kept, so the upsert is idempotent and order-independent.
    ``latest_reports`` should be materialized. While it is small, stored rows are not shuffled;
    otherwise they are shuffled by series key, which co-locates each series for later steps.
    """
    n_reports = latest_reports.count()
    report_keys = broadcast_within_limit(
        latest_reports.select(*SERIES_WEEK_KEY), n_reports
    )
    existing_reports = filter_by_keys(
        drop_nulls(stored_sales, "report_id"), report_keys, SERIES_WEEK_KEY
    )
    # The size of each series' date set is bounded by the date range.
    reported_weeks = latest_reports.groupBy(*SERIES_KEY).agg(
        collect_set(WEEK_COL).alias("_reported")
    )
    unchanged_sales = (
        stored_sales.join(
            hint_hash_join(reported_weeks, n_reports), list(SERIES_KEY), "left"
        )
        .filter(~coalesce(array_contains("_reported", col(WEEK_COL)), lit(False)))
        .select(*SERIES_WEEK_KEY, *stored_sales.drop(*SERIES_WEEK_KEY).columns)
    )
    return unchanged_sales.unionByName(
        get_latest_reports(latest_reports.unionByName(existing_reports))
    )
