"""Exact deduplication that avoids shuffle skew from large duplicate groups.

A Misra-Gries summary finds candidate heavy hitters among the digests (Misra and Gries, 1982; merged
as in Agarwal et al., 2012). They are counted exactly, and the key of the row to keep is broadcast
for each, so their duplicates are resolved map-side. Every other digest has at most
``rows / (counters + 1)`` rows and is grouped by a regular shuffle.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lower,
    max_by,
    monotonically_increasing_id,
    struct,
)

from touchledger.llm.corpus import row_key, text_bytes, select_id_and_text
from touchledger.llm.tasks import Batches, make_arrow_udf, map_partitions
from touchledger.llm.words import to_bytes_list
from touchledger.plans.scratch import materialize, materialize_result
from touchledger.plans.sizing import get_shuffle_parallelism

_MIN_COUNTERS = 1024
_COUNTERS_PER_PARTITION = 4


def mark_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Group texts that are identical after lowercasing A-Z and mark the largest ``doc_id`` as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.
    Null and empty texts form one group. A null id sorts before any other. If several rows in a
    group share its largest id, only one of them is kept. ``counters`` sets the summary size and
    bounds the broadcast size; it does not affect the result.
    """
    digests = materialize(
        select_id_and_text(docs).select(
            "doc_id",
            _digest(docs.sparkSession).alias("digest"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    sort_key = struct("doc_id", "row_no")
    heavy_hitters = broadcast(
        materialize(find_heavy_hitters(digests, sort_key, counters))
    )
    digest_window = Window.partitionBy("digest")
    non_skewed = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "winner": F.max(sort_key).over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(non_skewed)
        .select(
            "doc_id",
            col("winner.doc_id").alias("keep_id"),
            "group_size",
            (col("row_no") == col("winner.row_no")).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the kept row of each :func:`mark_exact_duplicates` group, with all its columns."""
    spark = docs.sparkSession
    rows = docs.select(
        struct("*").alias("row"), row_key().alias("key"), _digest(spark).alias("digest")
    )
    heavy_hitters = materialize_result(
        spark,
        lambda: find_heavy_hitters(materialize(rows.drop("row")), col("key"), counters),
    )
    candidates = rows.join(broadcast(heavy_hitters), "digest", "left").where(
        col("winner").isNull() | (col("winner") == col("key"))
    )
    return (
        candidates.groupBy("digest")
        .agg(max_by("row", "key").alias("row"))
        .select("row.*")
    )


def find_heavy_hitters(
    digests: DataFrame, sort_key: Column, counters: int | None = None
) -> DataFrame:
    """Return each duplicated ``digest`` that occurs in over ``1 / (counters + 1)`` of the rows.

    The result has at most ``counters`` rows. ``group_size`` is the digest's exact count and
    ``winner`` is its maximum ``sort_key``. By default there are enough counters that no other
    digest fills a quarter of a partition.
    """
    num_partitions = get_shuffle_parallelism(digests.sparkSession)
    counters = counters or max(_MIN_COUNTERS, _COUNTERS_PER_PARTITION * num_partitions)

    def summarize_partition(batches: Batches) -> Iterator[Sequence]:
        summary = misra_gries(
            (to_bytes_list(batch["digest"]) for batch in batches), counters
        )
        yield list(summary), list(summary.values())

    candidates = (
        map_partitions(
            digests.select("digest"),
            summarize_partition,
            "digest binary, at_least bigint",
        )
        .groupBy("digest")
        .agg(F.sum("at_least").alias("at_least"))
        .orderBy(desc("at_least"), "digest")
        .limit(counters)
    )
    return (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max(sort_key).alias("winner"), count("*").alias("group_size"))
        .where(col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def misra_gries(batches: Iterable[Sequence], counters: int) -> Counter:
    """Return at most ``counters`` values, each undercounted by at most ``n / (counters + 1)``."""
    summary: Counter = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            decrement = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {value: n - decrement for value, n in summary.items() if n > decrement}
            )
    return summary


def _digest(spark: SparkSession) -> Column:
    def sha256(texts: pa.Array) -> list[bytes]:
        return [hashlib.sha256(text.lower()).digest() for text in to_bytes_list(texts)]

    return make_arrow_udf(spark, sha256, "binary")(text_bytes())
