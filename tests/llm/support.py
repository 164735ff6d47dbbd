"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable, Sequence
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from touchledger.plans.literals import literal_table

Document = tuple[int | None, str | None]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *("key", "row", "digest", "anchors", "holder", "start", "spans", "kept", "winner"),
    *(
        "score",
        "toxic",
        "length",
        "count",
        "fingerprint",
        "token_ids",
        "n_tokens",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    df = literal_table(spark, list(rows), "doc_id bigint, text string")
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random space-separated words, some containing non-ASCII characters."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=num_words)
    return " ".join(f"{'wéÜ語'[n % 23] if n % 23 < 4 else 'w'}{n}" for n in word_ids)


def edge_case_documents() -> list[Document]:
    """Return rows covering nulls, blanks, very long text, duplicates, and reused or extreme IDs."""
    shared_text = random_text(1, 150)
    long_text = random_text(2, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "One"),
        (5, "oNE"),
        (6, shared_text),
        (6, shared_text),
        (7, random_text(3, 90)),
        (7, random_text(4, 90) + "\n" + shared_text),
        (None, shared_text + " tail"),
        (None, random_text(5, 70)),
        (None, None),
        (8, long_text),
        (9, "start\u00a0here\x00 " + long_text[200_000:203_000] + "  end \U0001f600"),
        (-(2**63), random_text(6, 80)),
        (2**63 - 1, random_text(6, 80) + " more"),
    ]


def read_documents(data_dir: Path) -> list[Document]:
    table = pq.read_table(data_dir / "documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def removed_spans(keep_mask: Sequence[int]) -> list[tuple[int, int]]:
    """Return the [start, end) span of each maximal run of zeros in the mask."""
    runs = (
        list(run)
        for keep, run in groupby(range(len(keep_mask)), keep_mask.__getitem__)
        if not keep
    )
    return [(run[0], run[-1] + 1) for run in runs]


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()
