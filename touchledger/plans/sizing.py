"""Size estimates and query plan checks that do not trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs to ``df``; very large if Spark has no statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def is_small(df: DataFrame) -> bool:
    """Return whether the input is small enough for a single task, based on the session config.

    True if it is within the broadcast threshold and shuffle partition coalescing is enabled.
    """
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    coalesce_enabled = conf.coalesceShufflePartitionsEnabled()
    return (
        coalesce_enabled
        and estimate_input_bytes(df) <= conf.autoBroadcastJoinThreshold()
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a scan with no transformations to recompute on a second read."""
    return df._jdf.queryExecution().analyzed().children().isEmpty()


def reads_text(df: DataFrame) -> bool:
    """Return whether ``df`` reads CSV, JSON or text files, which do not support columnar reads."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    formats = (
        leaves.apply(i).simpleString(1).rpartition(" ")[2] for i in range(leaves.size())
    )
    return any(name in ("csv", "json", "text") for name in formats)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)
