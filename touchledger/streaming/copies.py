"""Streaming deduplication of hits that are delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchledger.operators.hits import fingerprint
from touchledger.sinks.tables import TableTransaction
from touchledger.sources.tables import HIT_COLUMNS
from touchledger.streaming.base import ROCKSDB_STATE_CONFIG, TableStreamJob

DEDUPLICATED_HITS = "first_copies"


class DeduplicatedHitStream(TableStreamJob):
    """Keeps the first occurrence of each hit, regardless of how late its duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary row within a batch and shuffle all duplicates of a
    hit to one task. Instead, the state store holds the minimum ``hit_seq`` per fingerprint, which
    is partially aggregated before the shuffle, and only the hit with that ``hit_seq`` is kept.
    """

    output_mode = "update"
    query_settings = ROCKSDB_STATE_CONFIG

    def prepare(self, hits: DataFrame) -> DataFrame:
        first_seqs = hits.groupBy(fingerprint().alias("hit")).agg(
            F.min("hit_seq").alias("first_seq")
        )
        return first_seqs.select("first_seq").unionByName(
            hits.select("hit_seq", *HIT_COLUMNS), allowMissingColumns=True
        )

    def merge(self, batch: DataFrame, transaction: TableTransaction) -> None:
        first_seqs = batch.select(col("first_seq").alias("hit_seq"))
        transaction.append(
            DEDUPLICATED_HITS,
            batch.drop("first_seq").join(first_seqs, "hit_seq", "left_semi"),
        )

    def result(self) -> DataFrame:
        return self.tables.read(DEDUPLICATED_HITS)
