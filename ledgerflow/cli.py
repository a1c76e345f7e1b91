"""Command-line interface to ingest, refresh, publish, inspect runs, and run streams and queries."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ledgerflow.deployment import Deployment
from ledgerflow.operators.runs import FULL, INCREMENTAL
from ledgerflow.operators.summary import sort_by_fraud_rate
from ledgerflow.plans.file_ledger import LedgeredSource
from ledgerflow.plans.ingest import APPEND, OVERWRITE
from ledgerflow.plans.merges import (
    CorrectedSummary,
    CurrentTransactions,
    RunningDistinctCounts,
)
from ledgerflow.plans.publish import (
    publish_enriched,
    quarantine_malformed,
    split_by_quality,
)
from ledgerflow.plans.tracking import NotPendingError
from ledgerflow.queries import get_query_catalog
from ledgerflow.settings import Settings, SettingsError
from ledgerflow.sources.csv_files import read_lines
from ledgerflow.sources.marks import WatermarkColumnError
from ledgerflow.streaming.alerts import CashoutAlerts, WatchlistAlerts
from ledgerflow.streaming.daily_close import DailyClose
from ledgerflow.streaming.intake import CsvStreamIngest, ReplayDeduplicator
from ledgerflow.streaming.run_board import RunStateTracker
from ledgerflow.streaming.scoring import FraudScoring
from ledgerflow.streaming.summaries import LiveSummary, LoadSummaries

PUBLICATIONS = {"enriched": publish_enriched, "quality-split": split_by_quality}
INCREMENTAL_TABLES = {
    "current-transactions": CurrentTransactions,
    "corrected-summary": CorrectedSummary,
    "distinct-to-date": RunningDistinctCounts,
}
STREAMS = {
    "csv-intake": CsvStreamIngest,
    "replay-filter": ReplayDeduplicator,
    "load-summaries": LoadSummaries,
    "live-summary": LiveSummary,
    "daily-close": DailyClose,
    "watchlist-alerts": WatchlistAlerts,
    "cashout-alerts": CashoutAlerts,
    "fraud-scoring": FraudScoring,
    "run-board": RunStateTracker,
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]

MAX_PRINTED_ROWS = 10_000


class TooManyRowsError(ValueError):
    """Raised when a result is too large to collect and print on the driver."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. Results are printed as JSON lines."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("ledgerflow")
    spark = builder.config("spark.ui.enabled", options.spark_ui).getOrCreate()
    try:
        return options.command(spark, options) or 0
    except (
        SettingsError,
        NotPendingError,
        WatermarkColumnError,
        TooManyRowsError,
    ) as error:
        parser.error(str(error))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV deliveries into the source table."""
    Deployment(spark, options.settings).ingest(options.mode, options.load_no)


def _ingest_new_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a delivery's previously unseen files and print file and row counts by status."""
    source = LedgeredSource(spark, options.output)
    source.ingest(options.input, options.delivery_no)
    files = (
        source.ledger()
        .filter(col("delivery_no") == options.delivery_no)
        .groupBy("status")
    )
    _print_rows(
        files.agg(count("*").alias("files"), F.sum("rows_loaded").alias("rows_loaded"))
    )


def _submit_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register a pending refresh and print its task id so a scheduler can start it later."""
    task_id = Deployment(spark, options.settings).tracker.submit(options.run_type)
    print(json.dumps({"task_id": task_id}))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a full or incremental refresh and print its run record."""
    deployment = Deployment(spark, options.settings)
    print(json.dumps(deployment.tracked_refresh(options.run_type, options.task_id)))


def _show_summary(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the target table, sorted by descending fraud rate."""
    _print_rows(sort_by_fraud_rate(Deployment(spark, options.settings).target.read()))


def _show_status(spark: SparkSession, options: argparse.Namespace) -> int:
    """Print the state, counts and timings of all runs, or of a single run."""
    runs = Deployment(spark, options.settings).tracker.status(options.task_id)
    if options.task_id and runs.isEmpty():
        print(f"No run has the id {options.task_id}", file=sys.stderr)
        return 1
    _write_or_print(runs, options.output)
    return 0


def _history(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the records of all completed runs."""
    tracker = Deployment(spark, options.settings).tracker
    if options.restore:
        tracker.restore_history()
    _write_or_print(tracker.history(), options.output)


def _manage_watermark(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the watermark, optionally setting or resetting it first."""
    watermark = Deployment(spark, options.settings).mark
    if options.reset or options.set is not None:
        watermark.move_to(options.set)
    print(
        json.dumps(
            {
                "name": watermark.name,
                "column": watermark.column,
                "value": watermark.position().value,
            }
        )
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the source's valid rows with their derived columns, or its clean and rejected rows."""
    PUBLICATIONS[options.table](
        Deployment(spark, options.settings).source.read(), options.output
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> int:
    """Merge one source load into an incrementally maintained table."""
    source_df = Deployment(spark, options.settings).source.read()
    load_df = source_df.filter(col("load_no") == options.load_no)
    # Merging a load before it has arrived would mark it as processed.
    if load_df.isEmpty():
        print(f"The source has no load {options.load_no}", file=sys.stderr)
        return 1
    INCREMENTAL_TABLES[options.table](spark, options.output).merge(
        load_df, options.load_no
    )
    return 0


def _check_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine malformed CSV lines and print counts by file and reason."""
    quarantine = quarantine_malformed(
        read_lines(spark, options.input), options.quarantine
    )
    _print_rows(quarantine.read().groupBy("file_name", "reason").count())


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on files as they arrive in a directory."""
    job = STREAMS[options.job](spark, options.inbox, options.output)
    job.start(options.every).awaitTermination()
    if options.show:
        _print_rows(job.result())


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    _write_or_print(
        get_query_catalog()[options.name](spark, options.data_dir), options.output
    )


def _write_or_print(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _print_rows(df)


def _print_rows(df: DataFrame) -> None:
    """Print all rows as JSON lines, or raise before printing if over ``MAX_PRINTED_ROWS``."""
    rows = df.take(MAX_PRINTED_ROWS + 1)
    if len(rows) > MAX_PRINTED_ROWS:
        raise TooManyRowsError(
            f"More than {MAX_PRINTED_ROWS} rows; store them with --output"
        )
    for row in rows:
        print(json.dumps(row.asDict(), default=lambda timestamp: timestamp.isoformat()))


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, needs_settings: bool = True
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        if needs_settings:
            subparser.add_argument(
                "--settings",
                type=_load_settings,
                default="settings.toml",
                metavar="FILE",
            )
        return subparser

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("--mode", choices=[OVERWRITE, APPEND])
    ingest.add_argument("--load-no", type=int, help="store this number with every row")

    ingest_new = add_command("ingest-new", _ingest_new_files, needs_settings=False)
    ingest_new.add_argument("input", help="a CSV file or a folder of them")
    ingest_new.add_argument("--delivery-no", type=int, required=True)
    ingest_new.add_argument(
        "--output", required=True, help="folder that holds the table and its ledger"
    )

    add_command("submit", _submit_refresh).add_argument(
        "run_type", choices=[FULL, INCREMENTAL]
    )
    refresh = add_command("refresh", _refresh)
    refresh.add_argument("run_type", choices=[FULL, INCREMENTAL])
    refresh.add_argument("--task-id", help="carry out this submitted run")
    add_command("summary", _show_summary)
    status = add_command("status", _show_status)
    history = add_command("history", _history)
    status.add_argument("task_id", nargs="?")
    history.add_argument(
        "--restore", action="store_true", help="rebuild lost records from the log"
    )

    watermark_action = add_command(
        "mark", _manage_watermark
    ).add_mutually_exclusive_group()
    watermark_action.add_argument(
        "--set", metavar="VALUE", help="make the next run read beyond this value"
    )
    watermark_action.add_argument(
        "--reset", action="store_true", help="make the next run read everything"
    )

    publish = add_command("publish", _publish)
    publish.add_argument("table", choices=PUBLICATIONS)
    publish.add_argument(
        "--output", required=True, help="Parquet table to write or replace"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("table", choices=INCREMENTAL_TABLES)
    merge.add_argument("--load-no", type=int, required=True)
    merge.add_argument("--output", required=True, help="folder that holds the table")

    check_csv = add_command("check-csv", _check_csv, needs_settings=False)
    check_csv.add_argument("input", help="a CSV file or a folder of them")
    check_csv.add_argument(
        "--quarantine", required=True, help="Parquet table to write or replace"
    )

    stream = add_command("stream", _stream, needs_settings=False)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the tables and the checkpoint"
    )
    stream_mode = stream.add_mutually_exclusive_group()
    stream_mode.add_argument(
        "--every", metavar="INTERVAL", help='keep running, e.g. every "1 minute"'
    )
    stream_mode.add_argument(
        "--show", action="store_true", help="print what is stored at the end"
    )

    query = add_command("query", _query, needs_settings=False)
    query.add_argument(
        "name", choices=get_query_catalog(), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--data-dir", required=True, help="folder that holds the tables")
    for report in (status, history, query):
        report.add_argument(
            "--output", help="write a new Parquet table here instead of printing"
        )
    return parser
