"""Validation of raw feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from touchledger.functions.delimited import TAB, is_well_quoted
from touchledger.functions.text import strip_or_empty, parse_integer
from touchledger.functions.times import is_dated
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import materialize, scratch_scope
from touchledger.sinks.tables import TableSet, update_tables
from touchledger.sources.feeds import parse_feed_lines, read_feed_lines
from touchledger.sources.tables import HIT_COLUMNS

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def with_rejection_reason(lines: DataFrame, delimiter: str = TAB) -> DataFrame:
    """Parse numbered feed lines and add a rejection ``reason``, which is null for valid records."""
    line = col("line")
    field_count = size("fields")
    headers = materialize_lookup(
        lines.where(col("record_no") == 0).select("file_name", line.alias("header"))
    )
    reason = (
        when(line == col("header"), "repeated_header")
        .when(~is_well_quoted(line, delimiter), "bad_quote")
        .when(field_count < len(HIT_COLUMNS), "too_few_fields")
        .when(field_count > len(HIT_COLUMNS), "too_many_fields")
        .when(~is_dated(col("hit_time")), "bad_time")
        .when(strip_or_empty("ip") == "", "blank_ip")
    )
    return (
        parse_feed_lines(lines.join(headers, "file_name"), delimiter)
        .withColumn("hit_time", parse_integer(col("hit_time_gmt")))
        .select("file_name", "record_no", reason.alias("reason"), "line", *HIT_COLUMNS)
    )


def validate_feed(
    spark: SparkSession, input_path: str, output_folder: str, delimiter: str = TAB
) -> TableSet:
    """Split a feed's records into the ``accepted`` and ``quarantine`` tables.

    A permissive read silently pads, truncates or misaligns malformed lines. Here they are
    quarantined with their location and reason. Valid records are stored in the twelve hit columns.
    """
    is_valid = col("reason").isNull()
    with scratch_scope(spark), update_tables(spark, output_folder) as tables:
        validated = with_rejection_reason(read_feed_lines(spark, input_path), delimiter)
        records = materialize(
            validated.withColumn("line", when(~is_valid, col("line")))
        )
        tables.replace(ACCEPTED, records.where(is_valid).select(*HIT_COLUMNS))
        tables.replace(QUARANTINE, records.where(~is_valid).drop(*HIT_COLUMNS))
    return tables
