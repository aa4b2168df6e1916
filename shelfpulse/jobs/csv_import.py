"""Ingest raw CSV exports into typed tables and build the merged table.

Exports are read either from directories of files or from the ``csv_lines`` table in a data
directory. Each dataset is parsed once and written to ``<output_dir>/<dataset>_lines``. Valid
lines go to the ``status=accepted`` partition, and invalid lines, with their rejection reasons,
to ``status=quarantined``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from shelfpulse.functions.labels import conditional_label
from shelfpulse.jobs.analysis import AnalysisPipeline
from shelfpulse.jobs.parallel import run_concurrently
from shelfpulse.jobs.retail_table import publish_retail
from shelfpulse.operators.merge import validate_stores
from shelfpulse.operators.profiling import compute_control_totals
from shelfpulse.operators.ranking import union_with_labels
from shelfpulse.operators.rows import drop_nulls
from shelfpulse.sources.csv_files import read_lines
from shelfpulse.sources.csv_lines import (
    CSV_DATASETS,
    FEATURES_CSV,
    LINE_KEY,
    SALES_CSV,
    STORES_CSV,
    CsvDataset,
    parse_lines,
)
from shelfpulse.sources.filesystem import compute_fingerprint
from shelfpulse.sources.parquet import write_parquet
from shelfpulse.sources.tables import MergeInputs, read_raw, table_path
from shelfpulse.workspace import materialize, new_scratch_path

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def load_lines(lines_df: DataFrame, dataset: CsvDataset, output_dir: str) -> DataFrame:
    """Parse a dataset's lines, write them partitioned by status and return the accepted rows."""
    status = conditional_label(col("reason").isNull(), ACCEPTED, QUARANTINED)
    parsed_df = parse_lines(lines_df, dataset).withColumn("status", status)
    saved_df = write_parquet(parsed_df, f"{output_dir}/{dataset.name}_lines", "status")
    return saved_df.filter(col("status") == ACCEPTED).drop("status", "reason", "line")


def _read_raw_lines(
    spark: SparkSession, data_dir: str, dataset: CsvDataset
) -> DataFrame:
    return read_raw(spark, data_dir, "csv_lines").filter(dataset.owns_file())


def _load_dataset(
    spark: SparkSession, data_dir: str, dataset: CsvDataset, output_dir: str | None
) -> DataFrame:
    lines_df = _read_raw_lines(spark, data_dir, dataset)
    return load_lines(
        lines_df, dataset, output_dir or new_scratch_path(spark, "csv-import")
    )


def load_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sales CSV exports, quarantining invalid files and lines."""
    return _load_dataset(spark, data_dir, SALES_CSV, output_dir)


def load_features_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the features CSV exports. A non-numeric markdown is treated as null, not an error."""
    return _load_dataset(spark, data_dir, FEATURES_CSV, output_dir)


def load_stores_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the stores CSV exports."""
    return _load_dataset(spark, data_dir, STORES_CSV, output_dir)


def _load_all_datasets(
    spark: SparkSession, line_reader: Callable[[CsvDataset], DataFrame], output_dir: str
) -> MergeInputs:
    def load(dataset: CsvDataset) -> DataFrame:
        return load_lines(line_reader(dataset), dataset, output_dir).drop(*LINE_KEY)

    return MergeInputs(*run_concurrently(spark, load, CSV_DATASETS))


def csv_to_retail_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all CSV exports, merge them into ``<output_dir>/retail`` and return that table."""
    output_dir = output_dir or new_scratch_path(spark, "csv-import")
    inputs = _load_all_datasets(
        spark, partial(_read_raw_lines, spark, data_dir), output_dir
    )
    return publish_retail(*inputs, output_dir)


def _run_analysis(
    inputs: MergeInputs,
    fingerprint: str,
    output_dir: str,
    retail_df: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Run the analysis on deduplicated stores, reusing ``retail_df`` if no duplicates were dropped.

    Store rows with a null key or conflicting values are quarantined in ``stores_set_aside``.
    Their sales rows are kept.
    """
    validated_df = materialize(validate_stores(inputs.stores))
    write_parquet(drop_nulls(validated_df, "reason"), f"{output_dir}/stores_set_aside")
    stores_df = validated_df.filter(isnull("reason")).drop("reason")
    if (
        retail_df is not None
        and stores_df.count() < drop_nulls(inputs.stores, "store").count()
    ):
        retail_df = None
    return AnalysisPipeline(
        inputs._replace(stores=stores_df), fingerprint, f"{output_dir}/analysis"
    ).run(retail_df)


def csv_to_full_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full analysis on the CSV exports and return control totals for each output table."""
    output_dir = output_dir or new_scratch_path(spark, "csv-import")
    inputs = _load_all_datasets(
        spark, partial(_read_raw_lines, spark, data_dir), output_dir
    )
    tables = _run_analysis(
        inputs,
        compute_fingerprint(spark, [table_path(data_dir, "csv_lines")]),
        output_dir,
    )
    return union_with_labels(
        {name: compute_control_totals(df) for name, df in tables.items()}, "output_name"
    )


def import_csv_folders(
    spark: SparkSession,
    sales_dir: str,
    features_dir: str,
    stores_dir: str,
    output_dir: str,
    *,
    analyse: bool = False,
) -> DataFrame:
    """Like :func:`csv_to_retail_table`, but read each dataset from a CSV file or directory.

    If ``analyse`` is set, also run the full analysis and write it to ``<output_dir>/analysis``.
    """
    input_paths = {
        SALES_CSV: sales_dir,
        FEATURES_CSV: features_dir,
        STORES_CSV: stores_dir,
    }
    inputs = _load_all_datasets(
        spark, lambda dataset: read_lines(spark, input_paths[dataset]), output_dir
    )
    retail_df = publish_retail(*inputs, output_dir)
    if analyse:
        _run_analysis(
            inputs,
            compute_fingerprint(spark, [*input_paths.values()]),
            output_dir,
            retail_df,
        )
    return retail_df
