"""Streaming aggregates over the latest sales values, where corrections replace earlier reports."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
)

from shelfpulse.columns import SALES_COL, SERIES_WEEK_KEY, SERIES_KEY, WEEK_COL
from shelfpulse.functions.aggregates import money_mean, money_sum, sample_std
from shelfpulse.functions.arithmetic import coefficient_of_variation
from shelfpulse.operators.corrections import REPORT_ORDER_COLUMNS, get_latest_reports
from shelfpulse.sources.versioned import N_BUCKETS, KeyedTable
from shelfpulse.streaming.feed import FeedJob
from shelfpulse.workspace import broadcast_if_small

ROLLING_WEEKS = 4


class LatestReportSummaryJob(FeedJob):
    """Maintains the latest report per series and week, and one summary row per ``group``.

    The stream emits the latest report for each key in a batch, and only the affected groups
    are re-aggregated. Recomputing them instead of applying deltas ensures that an extreme
    value leaves no residual floating-point error once it is corrected.
    """

    group: tuple[str, ...]

    # The grouping column that the tables are bucketed by. A batch reads only affected buckets.
    bucket_column: str

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        n_buckets: int = N_BUCKETS,
    ) -> None:
        super().__init__(spark, output_dir)
        bucket_options = {"bucket_by": [self.bucket_column], "n_buckets": n_buckets}
        self.figures = KeyedTable(
            spark, f"{self.output_dir}/figures", SERIES_WEEK_KEY, **bucket_options
        )
        self.summary = KeyedTable(
            spark, f"{self.output_dir}/summary", self.group, **bucket_options
        )

    @abstractmethod
    def summarise(self, sales_df: DataFrame) -> DataFrame:
        """Aggregate the latest sales values into one row per group."""

    def transform(self, reports_df: DataFrame) -> DataFrame:
        return get_latest_reports(reports_df).drop(*REPORT_ORDER_COLUMNS)

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.figures.upsert(batch_df.select(*SERIES_WEEK_KEY, SALES_COL), batch_id)
        affected_groups_df = broadcast_if_small(batch_df.select(*self.group).distinct())
        self.summary.upsert(
            self.summarise(self.figures.read_current(affected_groups_df)), batch_id
        )

    def read(self) -> DataFrame:
        return self.summary.read_current()


class WeeklyTotalsJob(LatestReportSummaryJob):
    """Computes total sales and the number of reporting stores per department and week."""

    group = ("dept", WEEK_COL)
    bucket_column = WEEK_COL

    def summarise(self, sales_df: DataFrame) -> DataFrame:
        return sales_df.groupBy(*self.group).agg(
            count("*").alias("n_stores"), money_sum(SALES_COL).alias("total_sales")
        )


class PairVolatilityJob(LatestReportSummaryJob):
    """Computes each series' mean, standard deviation, CV and mean of the latest four weeks."""

    group = SERIES_KEY
    bucket_column = "store"

    def summarise(self, sales_df: DataFrame) -> DataFrame:
        mean = money_mean(SALES_COL)
        std = sample_std(SALES_COL)
        # A series has one current value per date, so the number of dates bounds the array size.
        sales_by_week_desc = sort_array(
            collect_list(struct(WEEK_COL, SALES_COL)), asc=False
        )
        recent_sales = F.slice(sales_by_week_desc[SALES_COL], 1, ROLLING_WEEKS)
        return sales_df.groupBy(*self.group).agg(
            count("*").alias("n_weeks"),
            mean.alias("mean_sales"),
            std.alias("std_sales"),
            coefficient_of_variation(std, mean).alias("cv_sales"),
            F.max(WEEK_COL).alias("last_week"),
            (
                aggregate(recent_sales, lit(0.0), lambda acc, x: acc + x)
                / size(recent_sales)
            ).alias("roll_4w"),
        )


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived reports and return each department's current weekly totals."""
    return WeeklyTotalsJob(spark, output_dir).replay(data_dir)


def stream_pair_volatility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived reports and return each series' current mean and volatility."""
    return PairVolatilityJob(spark, output_dir).replay(data_dir)
