"""End-to-end analysis pipeline: merge, validate, analyse, segment and write all results."""

import logging
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shelfpulse import __version__
from shelfpulse.columns import PROMO_COL
from shelfpulse.functions.markdowns import markdown_active_flag
from shelfpulse.jobs.parallel import run_concurrently
from shelfpulse.operators import (
    cadence,
    departments,
    segmentation,
    series,
    stores,
    summaries,
    uplift,
    validation,
)
from shelfpulse.operators.merge import build_retail
from shelfpulse.operators.profiling import duplicate_rows
from shelfpulse.operators.ranking import sort_by_series, union_with_labels
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.sources.filesystem import exists, compute_fingerprint, touch
from shelfpulse.sources.parquet import is_write_complete, write_parquet
from shelfpulse.sources.tables import (
    MERGE_INPUTS,
    MergeInputs,
    check_inputs,
    read_merge_inputs,
    table_path,
)
from shelfpulse.workspace import new_scratch_path

logger = logging.getLogger(__name__)

RETAIL_OUTPUT = "build_retail_table"

TableBuilders = dict[str, Callable[[], DataFrame]]


class AnalysisPipeline:
    """Write the merged table and 17 reports, each under its own name in ``output_dir``.

    Each completed table gets a marker file named after the input ``fingerprint`` and the library
    version. A run skips tables that have the current marker and overwrites those that are
    partially written or stale.
    """

    def __init__(self, inputs: MergeInputs, fingerprint: str, output_dir: str) -> None:
        self.spark = inputs.sales.sparkSession
        self.inputs, self.output_dir = inputs, output_dir
        self._marker = f"_MADE_FROM_{fingerprint}_BY_{__version__}"
        self._profile: DataFrame | None = None
        self._profile_lock = Lock()

    def run(self, retail_df: DataFrame | None = None) -> dict[str, DataFrame]:
        """Write missing or stale tables, and return all tables read back from storage.

        Pass ``retail_df`` if the merged table for these inputs has already been written elsewhere.
        """
        if (
            duplicate_rows(drop_nulls(self.inputs.stores, "store"), "store")
            .first()
            .n_duplicates
        ):
            raise ValueError(
                "The store list names a store twice, so its sales would count twice."
            )
        retail_builder = {RETAIL_OUTPUT: self._retail}
        tables = self.save(
            (retail_builder if retail_df is None else {}) | self._from_inputs()
        )
        return tables | self.save(
            self._from_retail(tables.get(RETAIL_OUTPUT, retail_df))
        )

    def _retail(self) -> DataFrame:
        return sort_by_series(build_retail(*self.inputs), self.inputs.sales.count())

    def _from_inputs(self) -> TableBuilders:
        sales_df, features_df, stores_df = self.inputs
        return {
            "retail_validation_report": lambda: validation.build_validation_report(
                sales_df, features_df
            ),
            "gap_distribution": lambda: cadence.gap_distribution(sales_df),
            "sales_distribution_profile": lambda: summaries.profile_distribution(
                sales_df
            ),
            "weekly_sales_trend": lambda: series.compute_sales_trend(sales_df),
            "seasonality_by_week": lambda: series.compute_seasonality(
                sales_df, "week_of_year"
            ),
            "seasonality_by_month": lambda: series.compute_seasonality(
                sales_df, "month_of_year"
            ),
            "store_type_summary": lambda: stores.store_type_summary(
                sales_df, stores_df
            ),
            "size_bin_summary": lambda: stores.size_bin_summary(sales_df, stores_df),
            "store_volatility_ranking": lambda: stores.store_volatility_ranking(
                sales_df
            ),
            "dept_stats": lambda: departments.dept_stats(sales_df),
            "dept_seasonality_comparison": lambda: departments.compare_seasonality(
                sales_df
            ),
            "demand_quadrants": lambda: self._quadrants().drop(
                "std_sales", "total_sales"
            ),
            "representative_pair_series": lambda: segmentation.get_representative_series(
                sales_df, self._quadrants()
            ),
            "stability_tier_summary": lambda: segmentation.summarize_tiers(
                self._tiers()
            ),
            "high_impact_risk": lambda: segmentation.high_impact_risk(self._tiers()),
        }

    @staticmethod
    def _from_retail(retail_df: DataFrame) -> TableBuilders:
        """Return builders for reports that read the saved merged table to avoid repeating joins."""
        flagged_df = retail_df.withColumn(PROMO_COL, markdown_active_flag())
        return {
            "holiday_uplift": lambda: uplift.holiday_uplift(flagged_df),
            "promo_uplift": lambda: uplift.promo_uplift(flagged_df),
        }

    def _pair_profile(self) -> DataFrame:
        """Return per-series statistics, computed once and shared by four reports."""
        with self._profile_lock:
            if self._profile is None:
                self._profile = segmentation.build_pair_profile(self.inputs.sales)
            return self._profile

    def _quadrants(self) -> DataFrame:
        return segmentation.demand_quadrants(self._pair_profile())

    def _tiers(self) -> DataFrame:
        return segmentation.assign_stability_tiers(self._pair_profile())

    def save(self, builders: TableBuilders) -> dict[str, DataFrame]:
        """Write the given tables if missing or stale, and return them read back from storage."""

        def write_if_stale(name: str) -> DataFrame:
            path = f"{self.output_dir}/{name}"
            if is_write_complete(self.spark, path) and exists(
                self.spark, f"{path}/{self._marker}"
            ):
                logger.info("%s is up to date.", name)
                return self.spark.read.parquet(path)
            df = write_parquet(builders[name](), path)
            touch(self.spark, f"{path}/{self._marker}")
            logger.info("Wrote %s.", name)
            return df

        return dict(
            zip(
                builders,
                run_concurrently(self.spark, write_if_stale, builders),
                strict=True,
            )
        )


def full_analysis_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged table and 17 reports, or resume an interrupted run."""
    check_inputs(spark, data_dir)
    fingerprint = compute_fingerprint(
        spark, [table_path(data_dir, name) for name in MERGE_INPUTS]
    )
    output_dir = output_dir or new_scratch_path(spark, "analysis")
    tables = AnalysisPipeline(
        read_merge_inputs(spark, data_dir), fingerprint, output_dir
    ).run()
    row_counts = {
        name: df.agg(count("*").alias("n_rows")) for name, df in tables.items()
    }
    return union_with_labels(row_counts, "output_name")
