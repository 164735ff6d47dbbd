"""Helpers for lookup joins with skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchledger.plans.scratch import materialize
from touchledger.plans.sizing import is_plain_scan


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Prepare a lookup table with one row per key for the right side of a skewed join.

    The table is materialized without a join hint, so Spark broadcasts it only if its actual size
    is within the session's threshold. Otherwise adaptive query execution splits the skewed
    partitions, which it cannot do if either side comes directly from an aggregation.
    """
    return lookup_df if is_plain_scan(lookup_df) else materialize(lookup_df)
