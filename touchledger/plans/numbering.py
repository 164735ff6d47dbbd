"""Consecutive row numbering without shuffling an entire table or group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import materialize


def number_rows_by_block(
    df: DataFrame, group: Column, block: Column, output_col: str
) -> DataFrame:
    """Assign 1-based row numbers within each group, following the existing row order.

    A *block* is a contiguous range of rows that one task reads in order, such as a file split or a
    sorted partition, and ``block`` orders a group's blocks. Only one count per block is shuffled.
    The input is materialized first, because a second read might be partitioned differently.
    """
    indexed = materialize(
        df.withColumns(
            {"_group": group, "_block": block, "_id": monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("_group").orderBy("_block")
    )
    offset = cumulative_count - col("last_id")
    offsets = (
        indexed.groupBy("_group", "_block")
        .agg(count("*").alias("size"), F.max("_id").alias("last_id"))
        .select("_group", "_block", offset.alias("_shift"))
    )
    joined = indexed.join(materialize_lookup(offsets), ["_group", "_block"])
    return joined.select((col("_id") + col("_shift")).alias(output_col), *df.columns)


def with_position(
    df: DataFrame, order: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the row number by ``order`` within each group, using a distributed sort."""
    group = struct(*group_cols) if group_cols else lit(0)
    return number_rows_by_block(
        df.orderBy(*group_cols, *order), group, spark_partition_id(), "position"
    )
