"""Search-keyword revenue reports from web hit logs. Paths may be local or on any Hadoop store."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from touchledger.catalog import QUERIES
from touchledger.jobs.archive import load_archive
from touchledger.jobs.incremental import ingest_load
from touchledger.jobs.quarantine import ACCEPTED, QUARANTINE, validate_feed
from touchledger.jobs.reports import report_as_of, report_each_file, report_folder
from touchledger.jobs.restatement import CHANGES, merge_hits
from touchledger.operators.report import ORDERINGS
from touchledger.rules import ReportFormat, Rules
from touchledger.session import session_builder
from touchledger.sources.feeds import watch_feed
from touchledger.sources.tables import read_hit_table
from touchledger.storage import Location
from touchledger.streaming.credit import FolderReportStream


def read_settings(spark: SparkSession, path: str | None) -> tuple[Rules, ReportFormat]:
    """Read a JSON object with any fields of :class:`Rules` and :class:`ReportFormat`."""
    settings = json.loads(Location(spark, path).require().read_text()) if path else {}
    rules, report_format = (
        config_cls(
            **{
                f.name: settings.pop(f.name)
                for f in fields(config_cls)
                if f.name in settings
            }
        )
        for config_cls in (Rules, ReportFormat)
    )
    if settings:
        raise ValueError(f"Unknown settings: {', '.join(sorted(settings))}")
    return rules, report_format


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a report next to an exported log, or next to each log in a directory."""
    result = report_each_file(
        spark, args.input, args.rules, args.layout, args.input_delimiter
    )
    for row in result.summaries.orderBy("file").toLocalIterator():
        print(
            f"{row.report}: {row.hits_read} hits read, {row.sales_credited} sales credited "
            f"to {row.pairs_credited} pairs"
        )


def _report_folder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read all feed files under a path as one log, and publish its report."""
    ordering = ORDERINGS[args.order]
    report = report_folder(
        spark,
        args.input,
        args.output,
        args.rules,
        args.layout,
        ordering,
        args.input_delimiter,
    )
    print(f"{report.path}: {report.row_count} rows")


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a report for each run time, using the Parquet hits received before it."""
    hits = read_hit_table(spark, args.input)
    print(
        *report_as_of(hits, args.run_time, args.output, args.rules, args.layout),
        sep="\n",
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate feed files and split them into accepted hits and quarantined records."""
    tables = validate_feed(spark, args.input, args.output, args.input_delimiter)
    for table_name in (ACCEPTED, QUARANTINE):
        print(f"{table_name}: {tables.read(table_name).count()} records")


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new and changed feed files into a typed hit archive partitioned by date."""
    loaded_files = load_archive(
        spark,
        args.input,
        args.archive,
        args.rules,
        args.input_delimiter,
        args.compare_content,
    )
    print(f"{len(loaded_files)} files loaded")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the saved keyword totals with one Parquet batch of hits."""
    changed = ingest_load(read_hit_table(spark, args.input), args.state, args.rules)
    print("Load taken" if changed else "Nothing new in this load")


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge Parquet hits, however late they arrive, into the saved table of attributed sales."""
    tables = merge_hits(read_hit_table(spark, args.input), args.state, args.rules)
    print(f"{tables.read(CHANGES).count()} sales added or recredited")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a refreshed report whenever feed files arrive in a directory."""
    job = FolderReportStream(spark, args.state, args.rules, args.output, args.layout)
    feed = watch_feed(spark, args.input, args.input_delimiter)
    if args.once:
        job.catch_up(feed)
    else:
        job.start(feed, processingTime="1 minute")
        spark.streams.awaitAnyTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a warehouse directory; show the first rows or save the result."""
    result_df = QUERIES[args.name](
        spark, Location(spark, args.warehouse).require().path
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.orderBy(*result_df.columns).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_job_parser(
        name: str, handler, *path_args: str, reads_text: bool = False
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        for path_arg in path_args:
            job_parser.add_argument(path_arg)
        job_parser.add_argument(
            "--settings", help="a JSON file of rules and report format"
        )
        if reads_text:
            job_parser.add_argument(
                "--input-delimiter", default="\t", help="default: tab"
            )
        return job_parser

    add_job_parser("report", _report, "input", reads_text=True)
    folder_parser = add_job_parser(
        "report-folder", _report_folder, "input", "output", reads_text=True
    )
    folder_parser.add_argument("--order", choices=ORDERINGS, default="time")
    daily_parser = add_job_parser("daily", _daily, "input", "output")
    daily_parser.add_argument(
        "run_time", nargs="+", type=datetime.fromisoformat, help="ISO 8601, UTC"
    )
    add_job_parser("validate", _validate, "input", "output", reads_text=True)
    archive_parser = add_job_parser(
        "archive", _archive, "input", "archive", reads_text=True
    )
    archive_parser.add_argument(
        "--compare-content",
        action="store_true",
        help="go by checksums, not by size and time",
    )
    add_job_parser("load", _load, "input", "state")
    add_job_parser("restate", _restate, "input", "state")
    watch_parser = add_job_parser(
        "watch", _watch, "input", "state", "output", reads_text=True
    )
    watch_parser.add_argument(
        "--once", action="store_true", help="stop after the files now present"
    )

    query_help_lines = (
        f"  {name:<31}{inspect.getdoc(query_fn)}" for name, query_fn in QUERIES.items()
    )
    query_parser = subparsers.add_parser(
        "query",
        help=_query.__doc__,
        epilog="queries:\n" + "\n".join(query_help_lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.set_defaults(run=_query, settings=None)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("warehouse")
    query_parser.add_argument("--save", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("touchledger").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    try:
        args.rules, args.layout = read_settings(spark, args.settings)
        args.run(spark, args)
    except (FileNotFoundError, ValueError) as error:
        print(f"touchledger: {error}", file=sys.stderr)
        return 1
    return 0
