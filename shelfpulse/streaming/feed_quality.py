"""Daily data quality metrics for the report feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, isnull, lit, when

from shelfpulse.columns import SALES_COL, WEEK_COL
from shelfpulse.functions.dates import days_between, utc_day
from shelfpulse.sources.versioned import VersionedTable
from shelfpulse.streaming.feed import FeedJob, count_deliveries

# A report issued more than this many days after its week date counts as delayed.
MAX_DELAY_DAYS = 7


def _quality_conditions() -> dict[str, Column]:
    """Map each metric name to the predicate that selects the distinct reports it counts."""
    return {
        "n_reports": lit(True),
        "n_bad_keys": isnull("store") | isnull("dept") | isnull(WEEK_COL),
        "n_missing": isnull(SALES_COL),
        "n_negative": col(SALES_COL) < 0,
        "n_zero": col(SALES_COL) == 0,
        "n_delayed": days_between(WEEK_COL, "report_day") > MAX_DELAY_DAYS,
    }


class FeedQualityJob(FeedJob):
    """Counts deliveries, distinct reports and data quality issues by UTC report date.

    The stream aggregates each delivery at two levels: by report, to detect new reports, and
    by day alone, to keep a running count of that day's deliveries.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        super().__init__(spark, output_dir)
        self.days = VersionedTable(spark, f"{self.output_dir}/days")

    def transform(self, reports_df: DataFrame) -> DataFrame:
        report_columns = {"report_id": col("report_id"), **_quality_conditions()}
        exploded_df = reports_df.withColumns(
            {
                "report_day": utc_day("reported_at"),
                "by_report": explode(lit([True, False])),
            }
        )
        group_keys = (
            when(col("by_report"), column).alias(name)
            for name, column in report_columns.items()
        )
        return count_deliveries(exploded_df.select("report_day", *group_keys))

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        metric_names = list(_quality_conditions())
        n_deliveries = F.max("n_deliveries").alias("n_deliveries")
        daily_df = batch_df.groupBy("report_day").agg(
            n_deliveries,
            *(count_if(col("is_new") & col(name)).alias(name) for name in metric_names),
        )
        if batch_id > 0:
            previous_df = self.days.read_versions([batch_id - 1]).select(
                *daily_df.columns
            )
            grouped = previous_df.unionByName(daily_df).groupBy("report_day")
            daily_df = grouped.agg(
                n_deliveries, *(F.sum(name).alias(name) for name in metric_names)
            )
        self.days.write(daily_df, batch_id)

    def read(self) -> DataFrame:
        return self.days.read_latest()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived reports into daily counts of duplicates, bad keys and suspect values."""
    return FeedQualityJob(spark, output_dir).replay(data_dir)
