"""Read feed files: a header line, then one hit per line with the twelve hit columns in order.

Fields are mapped by position, so short rows are padded with nulls and long rows are truncated.
Blank lines are skipped. Attribution needs only the order of hits, which :func:`read_feed` and
:func:`watch_feed` provide in a single pass. Numbering the records requires materializing the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    ltrim,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    transform,
)
from pyspark.sql.streaming import DataStreamReader

from touchledger.functions.delimited import TAB, field_value, split_fields
from touchledger.plans.numbering import number_rows_by_block
from touchledger.sources.files import InputFiles, file_stream, split_start
from touchledger.sources.records import read_records
from touchledger.sources.tables import HIT_COLUMNS, HIT_SCHEMA

# Sort key for the input splits of a file scan.
FILE_ORDER = ("file_name", "split")


def _scan_hits(
    reader: DataFrameReader | DataStreamReader, source: InputFiles, delimiter: str
) -> DataFrame:
    raw_hits = reader.schema(HIT_SCHEMA).csv(
        source.pattern, sep=delimiter, header=True, escape='"', recursiveFileLookup=True
    )
    return raw_hits.select(
        source.file_name().alias("file_name"),
        split_start().alias("split"),
        *HIT_COLUMNS,
    )


def with_arrival_order(scan_df: DataFrame) -> DataFrame:
    """Add a ``hit_seq`` struct that sorts by file name and line. Call directly after the scan."""
    line_id = monotonically_increasing_id().alias("line")
    return scan_df.select(struct(*FILE_ORDER, line_id).alias("hit_seq"), "*").drop(
        *FILE_ORDER
    )


def read_feed(spark: SparkSession, path: str, delimiter: str = TAB) -> DataFrame:
    """Read a file, a glob, or all files under a folder or prefix as a single hit log."""
    return with_arrival_order(
        _scan_hits(spark.read, InputFiles.at(spark, path), delimiter)
    )


def read_multiline_feed(
    spark: SparkSession, path: str, delimiter: str = TAB
) -> DataFrame:
    """Read a feed whose quoted fields contain line breaks. Slower than :func:`read_feed`."""
    records = read_records(spark, [path], delimiter).withColumnRenamed("record", "line")
    hit_seq = struct("file", "record_no").alias("hit_seq")
    return parse_feed_lines(records, delimiter).select(hit_seq, *HIT_COLUMNS)


def watch_feed(spark: SparkSession, folder: str, delimiter: str = TAB) -> DataFrame:
    """Stream the feed files that land in a folder. Apply :func:`with_arrival_order` per batch."""
    return _scan_hits(file_stream(spark), InputFiles.at(spark, folder), delimiter)


def read_numbered_feed(
    spark: SparkSession, path: str, delimiter: str = TAB
) -> DataFrame:
    """Read a feed with a sequential, 1-based ``hit_seq`` across files, for storing in a table."""
    scan_df = _scan_hits(spark.read, InputFiles.at(spark, path), delimiter)
    numbered_hits = number_rows_by_block(
        scan_df, lit(0), struct(*FILE_ORDER), "hit_seq"
    )
    return numbered_hits.select("hit_seq", *HIT_COLUMNS)


def read_feed_lines(
    spark: SparkSession, path: str, file_names: Sequence[str] = ()
) -> DataFrame:
    """Read each record as an unparsed ``line``, optionally restricted to ``file_names``.

    Each file's header has ``record_no`` 0.
    """
    source = InputFiles.at(spark, path)
    lines = (
        spark.read.text(
            source.patterns_of(file_names) or source.pattern, recursiveFileLookup=True
        )
        .select(
            source.file_name().alias("file_name"),
            split_start().alias("split"),
            make_valid_utf8("value").alias("line"),
        )
        .where(ltrim("value", lit(" \t")) != "")
    )
    numbered_lines = number_rows_by_block(
        lines, col("file_name"), col("split"), "line_no"
    )
    return numbered_lines.select(
        "file_name", (col("line_no") - 1).alias("record_no"), "line"
    )


def parse_feed_lines(lines: DataFrame, delimiter: str = TAB) -> DataFrame:
    """Drop the headers from numbered lines, and add the raw ``fields`` and the hit columns."""
    return (
        lines.where(col("record_no") > 0)
        .withColumn("fields", split_fields(col("line"), delimiter))
        .withColumn("values", transform("fields", field_value))
        .withColumns(
            {name: get("values", index) for index, name in enumerate(HIT_COLUMNS)}
        )
    )


def read_feed_records(
    spark: SparkSession, path: str, delimiter: str = TAB
) -> DataFrame:
    """Read feed files with each hit's ``file_name`` and 1-based ``record_no`` within that file."""
    records = parse_feed_lines(read_feed_lines(spark, path), delimiter)
    return records.select("file_name", "record_no", *HIT_COLUMNS)
