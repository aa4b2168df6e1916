"""Command-line interface. Run ``shelfpulse <command> --help`` for usage."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfpulse.catalog import discover_queries
from shelfpulse.jobs.csv_import import import_csv_folders
from shelfpulse.operators.ranking import asc_order
from shelfpulse.session import build_session
from shelfpulse.sources.filesystem import exists
from shelfpulse.sources.parquet import write_parquet
from shelfpulse.sources.schemas import INPUT_SCHEMAS
from shelfpulse.sources.tables import (
    check_inputs,
    read_features,
    read_sales,
    read_stores,
    table_path,
)
from shelfpulse.streaming.alerts import SalesAlertsJob
from shelfpulse.streaming.feed import FILES_PER_BATCH, FeedJob
from shelfpulse.streaming.feed_quality import FeedQualityJob
from shelfpulse.streaming.gaps import GapMonitorJob
from shelfpulse.streaming.retail_append import RetailAppendJob
from shelfpulse.streaming.standing import PairVolatilityJob, WeeklyTotalsJob
from shelfpulse.workspace import releasing_staged_tables

REPORTS = discover_queries("plans")
JOBS = discover_queries("jobs") | discover_queries("streaming")

FEED_JOBS: dict[str, Callable[[SparkSession, str, str], FeedJob]] = {
    "retail_append": lambda spark, data_dir, output_dir: RetailAppendJob(
        read_features(spark, data_dir), read_stores(spark, data_dir), output_dir
    ),
    "weekly_totals": lambda spark, _, output_dir: WeeklyTotalsJob(spark, output_dir),
    "pair_volatility": lambda spark, _, output_dir: PairVolatilityJob(
        spark, output_dir
    ),
    "gap_monitor": lambda spark, data_dir, output_dir: GapMonitorJob(
        read_sales(spark, data_dir), output_dir
    ),
    "sales_alerts": lambda spark, data_dir, output_dir: SalesAlertsJob(
        read_sales(spark, data_dir), output_dir
    ),
    "feed_quality": lambda spark, _, output_dir: FeedQualityJob(spark, output_dir),
}

# Input and usage errors, reported with a message rather than a stack trace.
USER_ERRORS = (AnalysisException, FileExistsError, FileNotFoundError, ValueError)

DEFAULT_SHOW_ROWS = 20


def _show_sorted(df: DataFrame, n_rows: int = DEFAULT_SHOW_ROWS) -> None:
    """Show rows sorted by all columns, a natural order since key or rank columns come first."""
    df.orderBy(*asc_order(*df.columns)).show(n_rows, truncate=False)


def _get_validated_session(data_dir: str) -> SparkSession:
    """Build a Spark session and validate the input tables that exist in ``data_dir``."""
    spark = build_session()
    existing_tables = [
        name for name in INPUT_SCHEMAS if exists(spark, table_path(data_dir, name))
    ]
    if not existing_tables:
        raise FileNotFoundError(
            f"{data_dir} has none of the tables {', '.join(INPUT_SCHEMAS)}."
        )
    check_inputs(spark, data_dir, existing_tables)
    return spark


def _list_queries(_: argparse.Namespace) -> None:
    for title, queries in (("Reports", REPORTS), ("Jobs", JOBS)):
        print(f"{title}:")
        for name, query in sorted(queries.items()):
            summary = inspect.getdoc(query).splitlines()[0].replace("``", "")
            print(f"  {name:32}{summary}")


def _run_report(args: argparse.Namespace) -> None:
    result_df = REPORTS[args.name](_get_validated_session(args.data), args.data)
    if args.output:
        result_df = write_parquet(result_df, f"{args.output}/{args.name}")
    _show_sorted(result_df, args.rows)


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    options = {"strict_dates": True} if args.strict_dates else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise ValueError(f"{args.name} does not take --strict-dates.")
    job(_get_validated_session(args.data), args.data, args.output, **options).show(
        truncate=False
    )


def _import_csv(args: argparse.Namespace) -> None:
    input_paths = (args.sales, args.features, args.stores)
    retail_df = import_csv_folders(
        build_session(), *input_paths, args.output, analyse=args.analyse
    )
    retail_df.show(truncate=False)


def _run_stream(args: argparse.Namespace) -> None:
    job = FEED_JOBS[args.name](
        _get_validated_session(args.data), args.data, args.output
    )
    query = job.start(
        args.inbox, args.files_per_batch, args.interval, args.state_partitions
    )
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfpulse", description="Retail demand analytics."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, summary: str, choices: Sequence[str] = ()
    ):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument("name", choices=choices, metavar="NAME")
            subparser.add_argument(
                "--data", required=True, help="folder with the input tables"
            )
        return subparser

    add_command("list", _list_queries, "list the reports and jobs")

    report = add_command(
        "report", _run_report, "compute a report and show it", sorted(REPORTS)
    )
    report.add_argument(
        "--output", help="also save it as the Parquet table OUTPUT/NAME"
    )
    report.add_argument(
        "--rows", type=int, default=DEFAULT_SHOW_ROWS, help="rows to show"
    )

    job = add_command("job", _run_job, "run a job that writes tables", sorted(JOBS))
    job.add_argument("--output", required=True, help="folder for the job's tables")
    job.add_argument(
        "--strict-dates", action="store_true", help="stop on an unreadable date"
    )

    import_csv = add_command(
        "import-csv", _import_csv, "build the merged table from CSV files"
    )
    for option in ("--sales", "--features", "--stores"):
        import_csv.add_argument(
            option, required=True, help="a file or a folder of files"
        )
    import_csv.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    import_csv.add_argument(
        "--analyse", action="store_true", help="also run the whole study"
    )

    follow = add_command(
        "follow", _run_stream, "process arriving report files", sorted(FEED_JOBS)
    )
    follow.add_argument(
        "--inbox", required=True, help="folder where the Parquet files arrive"
    )
    follow.add_argument(
        "--output", required=True, help="folder for the tables and the checkpoint"
    )
    follow.add_argument(
        "--interval", help="such as '1 minute'; without it, end once caught up"
    )
    follow.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    follow.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first start"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfpulse").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        with releasing_staged_tables():
            args.run(args)
    except USER_ERRORS as error:
        raise SystemExit(f"shelfpulse: {error}") from error
