"""Pack documents into fixed-size training sequences by minimum bin slack (Gupta and Ho, 1999).

A document is split only if it is longer than a sequence. Pieces of equal length are
interchangeable, so packing is planned on the length histogram, which has at most ``capacity``
entries regardless of corpus size. Each piece is then assigned a slot by its rank within its length.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from touchledger.llm.arrays import lengths_to_bounds, parent_indices
from touchledger.llm.corpus import select_id_and_text
from touchledger.llm.tasks import map_chunks, get_or_build_for_step
from touchledger.llm.vocabularies import broadcast_vocabulary
from touchledger.llm.word_tokens import WordTokenizer
from touchledger.llm.words import Texts
from touchledger.plans.literals import literal_table
from touchledger.plans.scratch import materialize
from touchledger.plans.sizing import get_shuffle_parallelism

CAPACITY = 2048
END_ID = 1

_SALT_BUCKETS_PER_PARTITION = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack it into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` within that sequence. If
    ``with_ids`` is true, ``token_ids`` is included as little-endian unsigned 32-bit integers.
    Sequences are numbered from 0 and filled contiguously from offset 0.

    A null or blank text contains only ``end_id``. All rows are packed, including duplicates and
    null ids. Pieces of equal length are assigned slots deterministically, based on their content.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    spark = docs.sparkSession
    pieces = _tokenize_and_split(docs, tokenizer_file, capacity, end_id)
    pieces = materialize(pieces if with_ids else pieces.drop("token_ids"))
    counts = dict(pieces.groupBy("length").count().collect())
    slots = literal_table(
        spark,
        list(_iter_plan_slots(plan_sequences(counts, capacity))),
        "length bigint, first_rank bigint, end_rank bigint, each bigint, "
        "first_sequence bigint, first_offset bigint",
    )
    rank = col("rank")
    assigned = (
        _rank_within_length(pieces, counts)
        .join(broadcast(slots), "length")
        .where((rank >= col("first_rank")) & (rank < col("end_rank")))
    )
    return assigned.selectExpr(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
        *["token_ids"] * with_ids,
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id``, ``n_tokens``, ``doc_ids`` and ``token_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    size = col("n_tokens")
    pad_length = when(bit_count(size) == 1, 0).otherwise(capacity - size).cast("int")
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.doc_id").alias("doc_ids"),
            concat(token_ids, padding).alias("token_ids"),
        )
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns as (multiset of piece lengths, number of sequences using it).

    Each pattern starts with the longest remaining piece, which is the hardest to place later. It is
    repeated until too few pieces of some length remain, so plan size grows only with ``capacity``.
    """
    remaining = Counter(counts)
    lengths = sorted(length for length, count in counts.items() if count)
    while lengths:
        longest = lengths[-1]
        candidates = reversed(lengths[: bisect_right(lengths, capacity - longest)])
        available = (
            (length, remaining[length] - (length == longest)) for length in candidates
        )
        pattern = Counter([longest]) + solve_subset_sum(available, capacity - longest)
        repeats = min(
            remaining[length] // per_seq for length, per_seq in pattern.items()
        )
        for length, per_seq in pattern.items():
            remaining[length] -= per_seq * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def solve_subset_sum(available: Iterable[tuple[int, int]], capacity: int) -> Counter:
    """Return the multiset of lengths with the largest sum that does not exceed ``capacity``.

    ``available`` holds (length, count) pairs, and earlier pairs are preferred. Bit ``s`` of the
    ``sums`` bitset is set if the lengths processed so far can add up to ``s``.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available:
        history.append((length, sums))
        usable = min(count, capacity // length)
        multiplier = 1
        while usable:
            multiplier = min(multiplier, usable)
            sums |= (sums << multiplier * length) & capacity_mask
            usable = usable - multiplier
            multiplier = 2 * multiplier
        if sums >> capacity:
            break

    chosen: Counter = Counter()
    total = sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        while not prev_sums >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def _iter_plan_slots(plan: Iterable[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence id and offset for each length in each pattern."""
    used: Counter = Counter()
    sequence_id = 0
    for pattern, repeats in plan:
        offset = 0
        for length, per_seq in sorted(pattern.items(), reverse=True):
            yield length, used[length], used[
                length
            ] + per_seq * repeats, per_seq, sequence_id, offset
            used[length] += per_seq * repeats
            offset += per_seq * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting skewed lengths to rank them in parallel.

    There is at most one salt bucket per length plus a few per partition, which bounds the size of
    both broadcasts.
    """
    spark = pieces.sparkSession
    bucket_rows = sum(counts.values()) / (
        _SALT_BUCKETS_PER_PARTITION * get_shuffle_parallelism(spark)
    )
    bucket_counts = [
        (length, math.ceil(count / bucket_rows)) for length, count in counts.items()
    ]
    key_cols = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    salted = pieces.join(
        broadcast(literal_table(spark, bucket_counts, "length bigint, cells bigint")),
        "length",
    ).withColumn("cell", pmod(xxhash64(*key_cols), "cells"))

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("cell"))
    sizes = salted.groupBy("length", "cell").count()
    offsets = sizes.select(
        "length", "cell", (running_count - col("count")).alias("earlier")
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "cell").orderBy(*key_cols)
    )
    return salted.join(broadcast(offsets), ["length", "cell"]).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def split_into_pieces(chunk: pa.RecordBatch) -> Sequence:
        # Tasks on the same worker share the tokenizer's cache of encoded words.
        ids, bounds = get_or_build_for_step(WordTokenizer, vocabulary.value).encode(
            chunk["text"]
        )
        ids = np.insert(ids, bounds[1:], end_id)
        sizes = np.diff(bounds) + 1
        piece_bounds = lengths_to_bounds(-(-sizes // capacity))
        doc_indices = parent_indices(piece_bounds)
        starts = (np.arange(len(doc_indices)) - piece_bounds[doc_indices]) * capacity
        lengths = np.minimum(sizes[doc_indices] - starts, capacity)
        token_ids = Texts(ids.view(np.uint8), 4 * lengths_to_bounds(lengths)).to_arrow()
        return (
            chunk["doc_id"].take(doc_indices),
            starts,
            lengths,
            sizes[doc_indices],
            token_ids,
        )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
    return map_chunks(select_id_and_text(docs), split_into_pieces, schema).withColumn(
        "ids_crc32", crc32("token_ids")
    )
