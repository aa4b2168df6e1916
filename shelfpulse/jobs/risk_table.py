"""Create the risk table and refresh it incrementally from sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfpulse.columns import SERIES_WEEK_KEY, SERIES_KEY
from shelfpulse.operators import corrections
from shelfpulse.operators.rows import filter_by_keys
from shelfpulse.operators.segmentation import (
    PROFILE_COLUMNS,
    compute_pair_stats,
    build_pair_profile,
    assign_stability_tiers,
)
from shelfpulse.sources.tables import check_inputs, read_raw, read_sales
from shelfpulse.sources.versioned import KeyedTable, VersionedTable
from shelfpulse.workspace import hint_hash_join, materialize, new_scratch_path


class RiskTable:
    """Versioned stability tiers for a fixed sales history with all received reports upserted."""

    def __init__(self, history_df: DataFrame, output_dir: str) -> None:
        spark = history_df.sparkSession
        self.history = history_df
        self.table = VersionedTable(spark, f"{output_dir}/risk")
        self.standing = KeyedTable(
            spark,
            f"{output_dir}/risk_reports",
            keys=SERIES_WEEK_KEY,
            precedence=corrections.REPORT_ORDER_COLUMNS,
        )

    def create(self) -> None:
        """Write the initial tiers as version 0, unless that version already exists."""
        if not self.table.has(0):
            initial_columns = {
                "previous_tier": col("stability_tier"),
                "was_reported": lit(False),
            }
            self.table.write(
                assign_stability_tiers(build_pair_profile(self.history)).withColumns(
                    initial_columns
                ),
                0,
            )

    def refresh(self, raw_reports_df: DataFrame) -> None:
        """Recompute statistics for the reported series, then update the thresholds and all tiers.

        Statistics are recomputed rather than adjusted, so no report is ever double-counted.
        Reports are persisted first, so a refresh interrupted later is completed by the next one.
        """
        version = max(self.standing.next_version(), 1)
        reports_df = corrections.parse_report_dates(raw_reports_df)
        self.standing.upsert(corrections.get_latest_reports(reports_df), version)

        pending_df = self.standing.read_versions(
            range(self.table.next_version(), version + 1)
        )
        keys_df = materialize(pending_df.select(*SERIES_KEY).distinct())
        reported_keys_df = hint_hash_join(keys_df, keys_df.count())
        corrected_df = corrections.upsert_reports(
            corrections.to_stored_sales(
                filter_by_keys(self.history, reported_keys_df, SERIES_KEY)
            ),
            materialize(self.standing.read_current(reported_keys_df)),
        )
        updated_df = compute_pair_stats(corrected_df).withColumn(
            "was_reported", lit(True)
        )
        unchanged_df = (
            self.read()
            .join(reported_keys_df, list(SERIES_KEY), "left_anti")
            .select(*updated_df.columns)
        )
        tiers_df = assign_stability_tiers(
            materialize(updated_df.unionByName(unchanged_df))
        )

        initial_df = self.table.read_versions([0]).select(*SERIES_KEY, "previous_tier")
        columns = (
            *SERIES_KEY,
            *PROFILE_COLUMNS,
            "stability_tier",
            "previous_tier",
            "was_reported",
        )
        self.table.write(
            tiers_df.join(initial_df, list(SERIES_KEY), "left").select(*columns),
            version,
        )

    def read(self) -> DataFrame:
        """Return the current tier of each series, with its initial tier in ``previous_tier``."""
        return self.table.read_latest()


def refresh_risk_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh ``<output_dir>/risk`` from the sales reports in ``data_dir`` and return it."""
    check_inputs(spark, data_dir, ["dept_sales", "sales_reports"])
    table = RiskTable(
        read_sales(spark, data_dir), output_dir or new_scratch_path(spark, "risk-table")
    )
    table.create()
    table.refresh(read_raw(spark, data_dir, "sales_reports"))
    return table.read()
