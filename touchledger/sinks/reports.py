"""Write and read keyword reports, each a single timestamped, delimited file."""

from __future__ import annotations

import itertools
import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, transform

from touchledger.functions.delimited import field_value, join_fields, split_fields
from touchledger.operators.report import report_values
from touchledger.plans.literals import literal_table
from touchledger.rules import DEFAULT_FORMAT, ReportFormat
from touchledger.sinks.files import write_text_files
from touchledger.sources.records import read_records
from touchledger.storage import Location

log = logging.getLogger(__name__)

# A report's file name is its UTC run time in this format, followed by the configured suffix.
RUN_TIME_FORMAT = "%Y-%m-%d_%H-%M-%S"
_RUN_TIME_PATTERN = r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d"


@dataclass(frozen=True)
class PublishedReport:
    """A published report's path, row count and, while still readable, its rows."""

    path: str
    row_count: int
    rows: DataFrame | None


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def report_names(
    report_format: ReportFormat, run_time: datetime | None = None
) -> Iterator[str]:
    """Yield candidate file names at one-second increments from ``run_time`` (default: now)."""
    start_time = as_utc(run_time or datetime.now(timezone.utc))
    for seconds in itertools.count():
        yield (start_time + timedelta(seconds=seconds)).strftime(
            RUN_TIME_FORMAT
        ) + report_format.suffix


def report_pattern(report_format: ReportFormat) -> str:
    """Return a regex, valid in Python and Spark, for paths that end in a full report file name."""
    return f"/{_RUN_TIME_PATTERN}{re.escape(report_format.suffix)}$"


def report_location(
    folder: Location,
    report_format: ReportFormat = DEFAULT_FORMAT,
    run_time: datetime | None = None,
) -> Location:
    """Return the report location for ``run_time``, or for the next unused timestamp if omitted."""
    candidates = (folder / name for name in report_names(report_format, run_time))
    return next(
        candidate for candidate in candidates if run_time or not candidate.exists()
    )


def write_reports(
    ranked: DataFrame,
    key: str,
    targets: Mapping[str, str],
    report_format: ReportFormat = DEFAULT_FORMAT,
) -> None:
    """Write one report per ``key`` value to its qualified path. Empty reports are header-only."""
    header = join_fields(
        [lit(heading) for heading in report_format.header], report_format.delimiter
    )
    files = literal_table(
        ranked.sparkSession, [[name] for name in targets], "file string"
    )
    lines = files.select("file", lit(0).alias("line_no"), header.alias("line")).union(
        ranked.select(
            key, "position", join_fields(report_values(), report_format.delimiter)
        )
    )
    write_text_files(lines, targets, report_format.line_end)
    for target in targets.values():
        log.info("Published %s", target)


def write_report(
    ranked: DataFrame, path: str, report_format: ReportFormat = DEFAULT_FORMAT
) -> None:
    """Write ranked totals to a file that must not exist yet."""
    target = Location(ranked.sparkSession, path).qualified
    write_reports(
        ranked.withColumn("report", lit(path)), "report", {path: target}, report_format
    )


def publish_report(
    ranked: DataFrame,
    folder: str,
    report_format: ReportFormat = DEFAULT_FORMAT,
    run_time: datetime | None = None,
) -> PublishedReport:
    """Write a timestamped report to a folder, preserving reports from earlier runs."""
    path = report_location(
        Location(ranked.sparkSession, folder), report_format, run_time
    ).path
    write_report(ranked, path, report_format)
    row_count = ranked.count()
    log.info("The report has %d rows", row_count)
    return PublishedReport(path, row_count, ranked)


def list_reports(
    spark: SparkSession, folder: str, report_format: ReportFormat = DEFAULT_FORMAT
) -> list[str]:
    """Return the paths of the reports in a folder, oldest first."""
    location = Location(spark, folder)
    paths = (f"{location.path}/{name}" for name in location.names())
    return [path for path in paths if re.search(report_pattern(report_format), path)]


def read_reports(
    spark: SparkSession,
    paths: Sequence[str],
    report_format: ReportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read reports back as ``file``, ``position``, ``domain``, ``keyword`` and ``revenue``."""
    records = read_records(spark, paths, report_format.delimiter, cr_ends_lines=False)
    record = regexp_replace("record", r"\r\z", "")
    values = transform(split_fields(record, report_format.delimiter), field_value)
    return records.select(
        "file",
        col("record_no").alias("position"),
        coalesce(values[0], lit("")).alias("domain"),
        values[1].alias("keyword"),
        values[2].cast("decimal(38,2)").alias("revenue"),
    )
