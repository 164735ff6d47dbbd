"""Jobs that publish keyword reports."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import datetime, time, timedelta
from functools import reduce
from operator import or_
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from touchledger.functions.commerce import has_event
from touchledger.functions.delimited import TAB
from touchledger.operators.attribution import (
    ARRIVAL_ORDER,
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    AttributionVariant,
    credit_sales_by_variant,
    credit_sales,
    extract_attribution_events,
)
from touchledger.operators.hits import (
    has_query,
    is_sale,
    is_touch,
    parse_hits,
    with_revenue,
    with_touch,
    with_visitor_and_time,
)
from touchledger.operators.report import (
    keyword_performance,
    rank_by_revenue,
    sales_and_revenue,
    sum_by_engine_keyword,
)
from touchledger.plans.literals import literal_table
from touchledger.plans.scratch import materialize, materialize_result, scratch_scope
from touchledger.rules import DEFAULT_FORMAT, DEFAULT_RULES, ReportFormat, Rules
from touchledger.sinks.reports import (
    PublishedReport,
    as_utc,
    publish_report,
    report_location,
    report_names,
    report_pattern,
    write_reports,
)
from touchledger.sources.exports import read_exports
from touchledger.sources.feeds import read_feed
from touchledger.sources.files import list_files
from touchledger.storage import Location

# The time of day, in UTC, of the scheduled run.
DAILY_RUN_TIME = time(6, 0)


def report_folder(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    rules: Rules = DEFAULT_RULES,
    layout: ReportFormat = DEFAULT_FORMAT,
    order: Sequence[str] = TIME_ORDER,
    input_delimiter: str = TAB,
    keep_rows: bool = False,
) -> PublishedReport:
    """Read all feed files under a path as one log, and publish its keyword report.

    Intermediate tables are removed unless ``keep_rows`` is set to also return the report DataFrame.
    """
    with nullcontext() if keep_rows else scratch_scope(spark):
        ranked = keyword_performance(
            read_feed(spark, input_path, input_delimiter), rules, order
        )
        report = publish_report(ranked, output_folder, layout)
    return report if keep_rows else replace(report, rows=None)


@dataclass(frozen=True)
class FileReports:
    """The result of :func:`report_each_file`.

    Attributes:
        summaries: one row per ``file``, with ``report``, ``hits_read``, ``sales_credited`` and
            ``pairs_credited``.
        rows: the rows of all reports, each with its source ``file``, if ``keep_rows`` was set.
    """

    summaries: DataFrame
    rows: DataFrame | None = None


def report_each_file(
    spark: SparkSession,
    input_path: str,
    rules: Rules = DEFAULT_RULES,
    layout: ReportFormat = DEFAULT_FORMAT,
    input_delimiter: str = TAB,
    keep_rows: bool = False,
) -> FileReports:
    """Write a report next to an exported log, or next to every log under a folder.

    Each file is an independent log in its own folder. Columns are matched by header and sales are
    credited in file order, so timestamps are not required. All files go through one Spark plan.
    Intermediate tables are removed unless ``keep_rows`` is set to also return the report DataFrame.
    """
    report_paths = _resolve_report_paths(list_files(spark, input_path), layout)
    if not report_paths:
        raise FileNotFoundError(f"No logs under {input_path}")

    def publish() -> FileReports:
        hits = (
            read_exports(spark, [input_path], input_delimiter)
            .where(~col("file").rlike(report_pattern(layout)))
            .withColumnRenamed("record_no", "hit_seq")
        )
        # Keep other hits as nulls, which take no space, so they can be counted without a rescan.
        event = when(
            is_touch() | is_sale(),
            struct("hit_seq", "ip", *ENGINE_KEYWORD_KEY, "revenue"),
        )
        parsed = materialize(
            parse_hits(hits, rules).select("file", event.alias("event"))
        )
        events = parsed.where(col("event").isNotNull()).select("file", "event.*")
        sales = credit_sales(events, ARRIVAL_ORDER, visitor=["file", "ip"])
        ranked = rank_by_revenue(
            sales.groupBy("file", *ENGINE_KEYWORD_KEY).agg(*sales_and_revenue()), "file"
        )
        write_reports(ranked, "file", report_paths, layout)
        return FileReports(
            _summarize(report_paths, parsed, ranked), ranked.drop("sales")
        )

    if keep_rows:
        return publish()
    return FileReports(materialize_result(spark, lambda: publish().summaries))


def _resolve_report_paths(paths: Sequence[str], layout: ReportFormat) -> dict[str, str]:
    """Map each non-report file to its report path. All reports share one unused file name."""
    is_report = re.compile(report_pattern(layout)).search
    folders = {path: path.rpartition("/")[0] for path in paths if not is_report(path)}
    if len(set(folders.values())) < len(folders):
        raise ValueError(
            "Each log needs a folder of its own, to tell whose report is whose"
        )
    existing_names = {path.rpartition("/")[2] for path in paths}
    report_name = next(
        name for name in report_names(layout) if name not in existing_names
    )
    return {path: f"{folder}/{report_name}" for path, folder in folders.items()}


def _summarize(
    report_paths: Mapping[str, str], hits: DataFrame, ranked: DataFrame
) -> DataFrame:
    hit_counts = hits.groupBy("file").agg(count("*").alias("hits_read"))
    credited_counts = ranked.groupBy("file").agg(
        F.sum("sales").alias("sales_credited"), count("*").alias("pairs_credited")
    )
    files = literal_table(
        hits.sparkSession, list(report_paths.items()), "file string, report string"
    )
    return (
        files.join(hit_counts, "file", "left")
        .join(credited_counts, "file", "left")
        .fillna(0)
    )


def daily_run_times(last_received_at: datetime, runs: int) -> list[datetime]:
    """Return consecutive daily run times, ending with the first one after ``last_received_at``."""
    last_run = datetime.combine(last_received_at.date(), DAILY_RUN_TIME)
    if last_run <= last_received_at:
        last_run += timedelta(days=1)
    return [last_run - timedelta(days=days) for days in reversed(range(runs))]


def report_as_of(
    hits: DataFrame,
    run_times: Sequence[datetime],
    output_folder: str,
    rules: Rules = DEFAULT_RULES,
    layout: ReportFormat = DEFAULT_FORMAT,
) -> list[str]:
    """Publish one report per run time, covering all hits received before that time.

    Runs whose report already exists are skipped, so the call is safe to retry after an
    interruption. The log is parsed and shuffled once for all runs. Returns the report paths.
    """
    folder = Location(hits.sparkSession, output_folder)
    targets = {
        str(as_utc(run)): report_location(folder, layout, run) for run in run_times
    }
    pending_runs = {
        run: target.qualified for run, target in targets.items() if not target.exists()
    }
    if pending_runs:
        received_before = {
            run: col("received_at") < lit(run).cast("timestamp_ntz")
            for run in pending_runs
        }
        events = extract_attribution_events(
            hits.where(received_before[max(pending_runs)]), rules, "received_at"
        )
        variants = {
            run: AttributionVariant.of_events(predicate)
            for run, predicate in received_before.items()
        }
        with scratch_scope(hits.sparkSession):
            sales = credit_sales_by_variant(events, variants, "run")
            write_reports(
                rank_by_revenue(sum_by_engine_keyword(sales, "run"), "run"),
                "run",
                pending_runs,
                layout,
            )
    return [target.path for target in targets.values()]


def _credit_by_rule_set(hits: DataFrame, rule_sets: Mapping[str, Rules]) -> DataFrame:
    """Credit sales under every rule set, parsing referrers once per distinct search config."""
    purchase_codes = sorted({rules.purchase_event for rules in rule_sets.values()})
    is_purchase = reduce(
        or_, (has_event(col("event_list"), code) for code in purchase_codes)
    )
    events = with_visitor_and_time(hits.where(has_query() | is_purchase))

    search_configs, columns, variants = [], [], {}
    for index, (name, rules) in enumerate(rule_sets.items()):
        search_configs.append((rules.engines, rules.keyword_params))
        touch_col = f"pair{search_configs.index(search_configs[-1])}"
        revenue_col = f"revenue{index}"
        if touch_col not in columns:
            events = with_touch(events, rules).withColumn(
                touch_col, when(is_touch(), struct(*ENGINE_KEYWORD_KEY))
            )
            columns.append(touch_col)
        events = with_revenue(events, rules).withColumnRenamed("revenue", revenue_col)
        columns.append(revenue_col)
        variants[name] = AttributionVariant(col(touch_col), col(revenue_col))
    return credit_sales_by_variant(
        events.select("ip", *TIME_ORDER, *columns), variants, "rule_set"
    )


def report_by_rule_set(
    hits: DataFrame,
    rule_sets: Mapping[str, Rules],
    output_folder: str,
    layout: ReportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Publish one report per named rule set, each in a subfolder ``rule_set=<name>``.

    The log is read and shuffled once for all rule sets. Returns the rows of all the reports.
    """
    if not rule_sets:
        raise ValueError("At least one rule set is needed")
    sales = _credit_by_rule_set(hits, rule_sets)
    ranked = rank_by_revenue(sum_by_engine_keyword(sales, "rule_set"), "rule_set")
    folder = Location(hits.sparkSession, output_folder)
    report_paths = {
        name: report_location(
            folder / f"rule_set={quote(name, safe='')}", layout
        ).qualified
        for name in rule_sets
    }
    write_reports(ranked, "rule_set", report_paths, layout)
    return ranked
