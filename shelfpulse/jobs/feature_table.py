"""Build the feature table used to train forecasting models."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators.model_inputs import feature_rows
from shelfpulse.sources.parquet import write_parquet
from shelfpulse.sources.tables import check_inputs, read_merge_inputs
from shelfpulse.workspace import new_scratch_path


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write weekly lag, calendar and exogenous features per series to ``<output_dir>/features``."""
    check_inputs(spark, data_dir)
    path = f"{output_dir or new_scratch_path(spark, 'feature-table')}/features"
    return write_parquet(feature_rows(*read_merge_inputs(spark, data_dir)), path)
