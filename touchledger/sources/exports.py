"""Read exported logs, where each file has its own header and quoted fields may span lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, get, lit, transform, when

from touchledger.functions.delimited import TAB, field_value, split_fields
from touchledger.sources.records import read_records
from touchledger.sources.tables import HIT_COLUMNS


def _field_indexes(header: Column, delimiter: str) -> Column:
    """Return the index of each hit column's last occurrence in the header, or null if absent."""
    names = transform(split_fields(header, delimiter), field_value)

    def find_last_index(column_name: Column) -> Column:
        return array_max(
            transform(names, lambda name, index: when(name == column_name, index))
        )

    return transform(lit(list(HIT_COLUMNS)), find_last_index)


def read_exports(
    spark: SparkSession, paths: Sequence[str], delimiter: str = TAB
) -> DataFrame:
    """Read files, or all files under folders, resolving the hit columns by header name.

    Each hit includes its source ``file`` and 1-based ``record_no`` within that file. Missing
    columns are null, extra columns are dropped, and duplicate names resolve to the last occurrence.
    Headers are parsed as data, so files with different schemas are read in a single pass.
    """
    records = read_records(
        spark, paths, delimiter, partial(_field_indexes, delimiter=delimiter)
    )
    fields = (get("fields", col("header")[i]) for i in range(len(HIT_COLUMNS)))
    return (
        records.withColumn("fields", split_fields(col("record"), delimiter))
        .withColumns(dict(zip(HIT_COLUMNS, fields, strict=True)))
        .select(
            "file", "record_no", *(field_value(col(c)).alias(c) for c in HIT_COLUMNS)
        )
    )
