"""Enrich incoming reports in the same way as the merged retail table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, quarter, when, year

from shelfpulse.columns import STORE_WEEK_KEY, WEEK_COL
from shelfpulse.operators.corrections import (
    rejection_reason,
    filter_invalid_reports,
    filter_valid_reports,
)
from shelfpulse.operators.merge import build_retail
from shelfpulse.sources.tables import read_features, read_stores
from shelfpulse.sources.versioned import VersionedTable
from shelfpulse.streaming.feed import (
    FeedJob,
    deduplicate_deliveries,
    filter_to_batch_keys,
)
from shelfpulse.workspace import materialize, stage


def _year_quarter() -> Column:
    return year(WEEK_COL) * 10 + quarter(WEEK_COL)


class RetailAppendJob(FeedJob):
    """Appends each valid report once, with features and store data, and quarantines the rest."""

    further_inputs = ("store_features", "stores")

    def __init__(
        self, features: DataFrame, stores: DataFrame, output_dir: str | None = None
    ):
        super().__init__(features.sparkSession, output_dir)
        # Parse the features once per run, partitioned by quarter so batches can prune partitions.
        rebalanced_df = features.withColumn("quarter", _year_quarter()).hint(
            "rebalance", "quarter"
        )
        self.features = stage(rebalanced_df, "features", "quarter")
        self.stores = stores
        self.retail = VersionedTable(self.spark, f"{self.output_dir}/retail")
        self.quarantine = VersionedTable(self.spark, f"{self.output_dir}/quarantine")

    def transform(self, reports_df: DataFrame) -> DataFrame:
        # Notes can be very long and state never expires, so keep them only for quarantined rows.
        note = when(rejection_reason().isNotNull(), col("note"))
        return deduplicate_deliveries(reports_df.withColumn("note", note))

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.write(filter_invalid_reports(batch_df), batch_id)
        valid_df = filter_valid_reports(batch_df)
        quarters = valid_df.agg(collect_set(_year_quarter())).first()[0]
        features_df = self.features.filter(col("quarter").isin(quarters)).drop(
            "quarter"
        )
        features_df = materialize(
            filter_to_batch_keys(features_df, valid_df, STORE_WEEK_KEY)
        )
        enriched_df = build_retail(
            valid_df, features_df, self.stores, leading=["report_id"]
        )
        self.retail.write(enriched_df, batch_id)

    def read(self) -> DataFrame:
        return self.retail.read_all()


def stream_retail_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived reports into a deduplicated, enriched table."""
    features_df = read_features(spark, data_dir)
    stores_df = read_stores(spark, data_dir)
    return RetailAppendJob(features_df, stores_df, output_dir).replay(data_dir)
