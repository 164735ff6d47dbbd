"""Streaming heavy-hitter detection for search keywords, using a fixed-size sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_divide

from touchledger.operators.hits import search_touches
from touchledger.plans.scratch import materialize
from touchledger.rules import DEFAULT_RULES, Rules
from touchledger.sinks.tables import TableTransaction
from touchledger.streaming.base import TableStreamJob

COUNTERS = "counters"


class FrequentKeywordStream(TableStreamJob):
    """Tracks the keywords that account for at least ``min_share`` of all touches.

    The state is a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012) of at most
    ``capacity`` counters. For N total touches, a counter never overestimates the true count and
    underestimates it by at most N / (capacity + 1), regardless of batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        min_share: float = 0.005,
        capacity: int = 2000,
    ):
        if min_share * (capacity + 1) <= 1:
            raise ValueError(
                "The capacity must exceed 1 / min_share, or keywords could be missed"
            )
        super().__init__(spark, folder, rules)
        self.min_share = min_share
        self.capacity = capacity

    def prepare(self, hits: DataFrame) -> DataFrame:
        return search_touches(hits, self.rules).select("keyword")

    def merge(self, batch: DataFrame, transaction: TableTransaction) -> None:
        counts = batch.withColumn("touches", lit(1))
        if COUNTERS in transaction:
            counts = counts.unionByName(transaction.read(COUNTERS))
        top_counts = materialize(
            counts.groupBy("keyword")
            .agg(F.sum("touches").alias("touches"))
            .orderBy(desc("touches"), "keyword")
            .limit(self.capacity + 1)
        )
        # Subtract the (capacity + 1)-th largest count from every counter to evict the excess ones.
        num_counters, min_count = top_counts.agg(count("*"), F.min("touches")).first()
        decrement = min_count if num_counters > self.capacity else 0
        counters = top_counts.withColumn("touches", col("touches") - decrement)
        transaction.replace(COUNTERS, counters.where(col("touches") > 0))
        transaction.notes["all_touches"] = (
            transaction.notes.get("all_touches", 0) + batch.count()
        )
        transaction.notes["max_error"] = (
            transaction.notes.get("max_error", 0) + decrement
        )

    def result(self) -> DataFrame:
        """Return all keywords that may meet ``min_share``, with lower bounds on their counts."""
        tables = self.tables
        upper_bound = col("touches") + tables.notes["max_error"]
        return (
            tables.read(COUNTERS)
            .withColumn("all_touches", lit(tables.notes["all_touches"]).cast("bigint"))
            .where(try_divide(upper_bound, "all_touches") >= self.min_share)
        )
