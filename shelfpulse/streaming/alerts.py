"""Alerts for reported sales values outside their series' historical range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.columns import SALES_COL, SERIES_WEEK_KEY, SERIES_KEY
from shelfpulse.operators.boxplot import filter_iqr_outliers
from shelfpulse.operators.corrections import filter_valid_reports
from shelfpulse.operators.quantiles import QUARTILES
from shelfpulse.operators.segmentation import MIN_WEEKS
from shelfpulse.operators.summaries import describe_small_groups
from shelfpulse.sources.parquet import write_if_absent
from shelfpulse.sources.tables import read_sales
from shelfpulse.sources.versioned import VersionedTable
from shelfpulse.streaming.feed import (
    FeedJob,
    deduplicate_deliveries,
    filter_to_batch_keys,
)
from shelfpulse.workspace import broadcast_if_small


def _compute_historical_quartiles(history_df: DataFrame) -> DataFrame:
    summary_df = describe_small_groups(history_df, SERIES_KEY, SALES_COL, QUARTILES)
    return summary_df.filter(col("n") >= MIN_WEEKS).select(*SERIES_KEY, "q25", "q75")


class SalesAlertsJob(FeedJob):
    """Appends one alert per report outside its series' IQR fences.

    The fences are computed from the sales history on the first run and are not updated by
    incoming reports. Corrections do not retract alerts.
    """

    further_inputs = ("dept_sales",)

    def __init__(self, history_df: DataFrame, output_dir: str | None = None) -> None:
        super().__init__(history_df.sparkSession, output_dir)
        self.quartiles = write_if_absent(
            self.spark,
            lambda: _compute_historical_quartiles(history_df),
            f"{self.output_dir}/quartiles",
        )
        self.alerts = VersionedTable(self.spark, f"{self.output_dir}/alerts")

    def transform(self, reports_df: DataFrame) -> DataFrame:
        return deduplicate_deliveries(
            filter_valid_reports(reports_df).select(
                "report_id", *SERIES_WEEK_KEY, SALES_COL
            )
        )

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        quartiles_df = broadcast_if_small(
            filter_to_batch_keys(self.quartiles, batch_df, SERIES_KEY)
        )
        outliers_df = filter_iqr_outliers(batch_df.join(quartiles_df, list(SERIES_KEY)))
        self.alerts.write(
            outliers_df.select(*batch_df.columns, "side", "fence"), batch_id
        )

    def read(self) -> DataFrame:
        return self.alerts.read_all()


def stream_sales_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived reports against the sales history and return the alerts raised."""
    return SalesAlertsJob(read_sales(spark, data_dir), output_dir).replay(data_dir)
