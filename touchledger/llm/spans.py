"""Helpers to collect, merge and remove half-open spans of a document."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array, struct

from touchledger.llm.arrays import lengths_to_bounds

Span = tuple[int, int]

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def collect_spans_by_row(matches: DataFrame) -> DataFrame:
    """Aggregate distinct (``start``, ``end``) pairs into a sorted ``spans`` array per ``key``."""
    spans = sort_array(collect_set(struct("start", "end")))
    return matches.groupBy("key").agg(spans.alias("spans"))


def merge_overlapping_spans(column: pa.Array) -> Iterator[list[Span]]:
    """Merge adjacent or overlapping spans in each sorted list. A null yields an empty list."""
    spans = column.flatten()
    starts, ends = (spans.field(name).to_numpy().tolist() for name in ("start", "end"))
    for first, last in pairwise(
        lengths_to_bounds(column.value_lengths().fill_null(0).to_numpy())
    ):
        merged: list[Span] = []
        for start, end in zip(starts[first:last], ends[first:last], strict=True):
            if merged and start <= merged[-1][1]:
                merged[-1] = merged[-1][0], max(end, merged[-1][1])
            else:
                merged.append((start, end))
        yield merged


def outside(content: Sequence, spans: list[Span]) -> Iterator[Sequence]:
    """Yield the slices of ``content`` not covered by the sorted ``spans``, which may overlap."""
    cursor = 0
    for start, end in spans:
        yield content[cursor:start]
        cursor = max(cursor, end)
    yield content[cursor:]
