"""Build the merged table, the single source for downstream analysis and modelling."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.merge import build_retail
from shelfpulse.operators.ranking import sort_by_series
from shelfpulse.operators.validation import merge_report
from shelfpulse.sources.parquet import write_parquet
from shelfpulse.sources.tables import check_inputs, read_merge_inputs, read_sales
from shelfpulse.workspace import new_scratch_path

logger = logging.getLogger(__name__)


class InvalidDatesError(ValueError):
    """Raised when ``strict_dates`` is set and the inputs have missing or unparseable dates."""


def build_retail_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict_dates: bool = False,
) -> DataFrame:
    """Merge the inputs into ``<output_dir>/retail`` and return that table."""
    check_inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "retail-table")
    inputs = read_merge_inputs(spark, data_dir)
    return publish_retail(*inputs, output_dir, strict_dates=strict_dates)


def publish_retail(
    sales_df: DataFrame,
    features_df: DataFrame,
    stores_df: DataFrame,
    output_dir: str,
    *,
    strict_dates: bool = False,
) -> DataFrame:
    """Write and log ``merge_report``, then write ``retail`` sorted by series and date.

    The report covers row counts after each join, invalid dates, duplicate keys and mismatched
    holiday flags. With ``strict_dates``, an invalid date raises :class:`InvalidDatesError` and
    leaves the existing ``retail`` table unchanged.
    """
    report_df = write_parquet(
        merge_report(sales_df, features_df, stores_df), f"{output_dir}/merge_report"
    )
    metrics = dict(report_df.collect())
    logger.info("Merge report: %s", metrics)

    n_invalid_dates = metrics["sales_without_date"] + metrics["features_without_date"]
    if n_invalid_dates and strict_dates:
        raise InvalidDatesError(f"{n_invalid_dates} rows have no readable date.")
    if n_invalid_dates:
        logger.warning(
            "%d rows have no readable date and will match nothing.", n_invalid_dates
        )

    retail_df = build_retail(
        sales_df,
        features_df,
        stores_df,
        most_feature_matches=metrics["most_feature_matches"],
        most_store_matches=metrics["most_store_matches"],
    )
    sorted_df = sort_by_series(retail_df, metrics["rows_with_stores"])
    return write_parquet(sorted_df, f"{output_dir}/retail")


def export_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales with parsed dates to ``<output_dir>/sales``, for consumers that need no joins."""
    check_inputs(spark, data_dir, ["dept_sales"])
    output_dir = output_dir or new_scratch_path(spark, "sales-export")
    return write_parquet(read_sales(spark, data_dir), f"{output_dir}/sales")
