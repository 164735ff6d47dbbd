"""Time-based split of hits into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval

HOLDOUT_DAYS = 14


def received_before_holdout(
    hits: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> Column:
    """Return a predicate for hits received more than ``holdout_days`` before the latest hit."""
    cutoff = F.max("received_at") - make_dt_interval(lit(holdout_days))
    (cutoff_str,) = hits.agg(cutoff.cast("string")).first()
    return col("received_at") < lit(cutoff_str).cast("timestamp_ntz")
