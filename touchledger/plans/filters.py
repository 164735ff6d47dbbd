"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``df.where(condition)``, but evaluate each column only once.

    Catalyst pushes a filter below a projection by inlining the projected expressions, so a filter
    on a parsed keyword would parse each referrer several times. Exploding an array that is null
    for non-matching rows drops the same rows and is not subject to predicate pushdown.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(1))))).drop("_kept")
