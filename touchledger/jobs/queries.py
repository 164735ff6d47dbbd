"""Preconfigured entry points that run the report jobs over a warehouse folder.

Each publishes under ``output``, or in scratch space by default, and returns the published rows
with monetary columns cast to double.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, to_date

from touchledger.functions.times import is_late, parse_epoch
from touchledger.jobs.reports import daily_run_times, report_as_of, report_by_rule_set
from touchledger.jobs.restatement import CHANGES, merge_hits
from touchledger.operators.report import keyword_performance
from touchledger.plans.scratch import create_scratch_folder
from touchledger.sinks.reports import as_utc, publish_report, read_reports, write_report
from touchledger.sources.tables import (
    read_hits,
    read_rule_sets,
    read_rules,
    cast_decimals_to_double,
)


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_folder(spark, "output").path


def sink_report_tsv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the keyword report to the file ``report.tsv``, and read it back."""
    path = f"{_folder(spark, output)}/report.tsv"
    write_report(
        keyword_performance(read_hits(spark, data_dir), read_rules(spark, data_dir)),
        path,
    )
    return cast_decimals_to_double(read_reports(spark, [path]).drop("file"))


def sink_report_timestamped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the keyword report with the run timestamp in its file name, and read it back."""
    ranked = keyword_performance(
        read_hits(spark, data_dir), read_rules(spark, data_dir)
    )
    report = publish_report(ranked, _folder(spark, output))
    return cast_decimals_to_double(read_reports(spark, [report.path]).drop("file"))


def daily_report_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the last three daily reports and read them back. The latest covers the whole log."""
    hits = read_hits(spark, data_dir)
    (last_received_at,) = hits.agg(F.max("received_at")).first()
    run_times = daily_run_times(
        last_received_at or as_utc(datetime.now(timezone.utc)), runs=3
    )
    paths = report_as_of(
        hits, run_times, _folder(spark, output), read_rules(spark, data_dir)
    )
    run_date = to_date(substring_index(substring_index("file", "/", -1), "_", 1))
    reports = read_reports(spark, paths).withColumn("file", run_date)
    return cast_decimals_to_double(reports.withColumnRenamed("file", "run_date"))


def keyword_report_by_rule_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one keyword report for each rule set in the warehouse."""
    rule_sets = dict(read_rule_sets(spark, data_dir))
    hits = read_hits(spark, data_dir)
    return cast_decimals_to_double(
        report_by_rule_set(hits, rule_sets, _folder(spark, output))
    )


def late_hit_restatement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store credited sales for on-time hits, merge in the late hits, and return the change log."""
    hits = read_hits(spark, data_dir)
    rules = read_rules(spark, data_dir)
    folder = _folder(spark, output)
    is_late_hit = is_late(parse_epoch(col("hit_time_gmt")), col("received_at"))
    merge_hits(hits.where(~is_late_hit), folder, rules)
    changes = merge_hits(hits.where(is_late_hit), folder, rules).read(CHANGES)
    return cast_decimals_to_double(
        changes.select(
            "hit_seq",
            "change_kind",
            "old_domain",
            "old_keyword",
            "domain",
            "keyword",
            "revenue",
        )
    )
