"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, struct
from xxhash import xxh64_intdigest

from touchledger.llm.corpus import ROW_KEY_TYPE, row_key, select_id_and_text
from touchledger.llm.hamming import find_hamming_edges
from touchledger.llm.tasks import map_chunks
from touchledger.llm.words import to_bytes_list
from touchledger.plans.components import connected_components
from touchledger.plans.scratch import materialize, materialize_result

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed fingerprint of the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    words is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    votes, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        votes += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * votes > n_shingles).view("<i8")[0])


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. For each row,
    returns ``doc_id``, ``fingerprint`` as 16 hex digits and ``component_id``, the smallest id in
    its component. Null and blank texts have fingerprint 0 and are linked like any other. Null ids
    sort last, and duplicate rows belong to the same component.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    representatives = materialize_result(
        docs.sparkSession,
        lambda: _find_group_representatives(fingerprints, max_distance),
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row with the smallest id per :func:`simhash_components` group, unchanged."""

    def find_keys_to_keep() -> DataFrame:
        representatives = _find_group_representatives(
            _compute_fingerprints(docs, shingle_words), max_distance
        )
        return representatives.select(col("leader").alias("key")).distinct()

    rows = docs.select(struct("*").alias("row"), row_key().alias("key")).dropDuplicates(
        ["key"]
    )
    keys_to_keep = materialize_result(docs.sparkSession, find_keys_to_keep)
    return rows.join(keys_to_keep, "key").select("row.*")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_chunk(chunk: pa.RecordBatch) -> Sequence:
        return chunk["key"], [
            simhash(text, shingle_words) for text in to_bytes_list(chunk["text"])
        ]

    keyed = select_id_and_text(docs).select(row_key().alias("key"), "text")
    return materialize(
        map_chunks(keyed, hash_chunk, f"key {ROW_KEY_TYPE}, fingerprint bigint")
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the key of its group's representative row."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnumbered"), "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    labels = materialize(connected_components(find_hamming_edges(nodes, max_distance)))
    labeled = materialize(
        nodes.join(labels.toDF("fingerprint", "component"), "fingerprint")
    )
    min_keys = materialize(
        labeled.groupBy("component").agg(F.min("first").alias("first_of_all"))
    )
    representatives = labeled.join(min_keys, "component").select(
        "fingerprint", "first_of_all"
    )
    return nodes.join(representatives, "fingerprint", "left").select(
        "fingerprint", coalesce("first_of_all", "first")["key"].alias("leader")
    )
