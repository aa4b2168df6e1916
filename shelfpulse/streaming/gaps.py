"""Detect gaps in the weekly cadence as reports arrive, and retract those filled by late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    inline,
    sort_array,
)

from shelfpulse.columns import SERIES_WEEK_KEY, SERIES_KEY, WEEK_COL
from shelfpulse.functions.dates import DAYS_PER_WEEK, days_between
from shelfpulse.operators.cadence import collect_series_dates, zip_with_previous_date
from shelfpulse.sources.parquet import write_if_absent
from shelfpulse.sources.tables import read_sales
from shelfpulse.sources.versioned import KeyedTable
from shelfpulse.streaming.feed import FeedJob, filter_to_batch_keys


class GapMonitorJob(FeedJob):
    """Flags each reported date that is not exactly seven days after its series' previous date.

    The streaming state is the set of reported dates per series. All open gaps of a series are
    stored in one row, so upserting that row also retracts the gaps that have been filled.
    """

    further_inputs = ("dept_sales",)

    def __init__(self, history_df: DataFrame, output_dir: str | None = None) -> None:
        super().__init__(history_df.sparkSession, output_dir)
        self.history = write_if_absent(
            self.spark,
            lambda: collect_series_dates(history_df).select(
                *SERIES_KEY, col("dates").alias("history_dates")
            ),
            f"{self.output_dir}/history_dates",
        )
        self.gaps = KeyedTable(
            self.spark, f"{self.output_dir}/gaps", SERIES_KEY, bucket_by=["store"]
        )

    def transform(self, reports_df: DataFrame) -> DataFrame:
        return collect_series_dates(reports_df).select(*SERIES_KEY, "dates")

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        known_dates = sort_array(
            array_union("dates", coalesce("history_dates", "dates"))
        )
        open_gaps = F.filter(
            zip_with_previous_date("known"),
            lambda date_pair: (
                days_between(date_pair["previous_date"], date_pair[WEEK_COL])
                != DAYS_PER_WEEK
            )
            & array_contains("dates", date_pair[WEEK_COL]),
        )
        history_df = filter_to_batch_keys(self.history, batch_df, SERIES_KEY)
        series_df = batch_df.join(history_df, list(SERIES_KEY), "left").withColumn(
            "known", known_dates
        )
        self.gaps.upsert(
            series_df.select(*SERIES_KEY, open_gaps.alias("gaps")), batch_id
        )

    def read(self) -> DataFrame:
        gaps_df = self.gaps.read_current().select(*SERIES_KEY, inline("gaps"))
        gap_days = days_between("previous_date", WEEK_COL).alias("gap_days")
        return gaps_df.select(*SERIES_WEEK_KEY, "previous_date", gap_days)


def stream_gap_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived reports against the sales history and return the open gaps."""
    return GapMonitorJob(read_sales(spark, data_dir), output_dir).replay(data_dir)
