"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003) for finding duplicate passages.

A window's *anchor* is its n-gram with the minimum hash, taking the leftmost on ties. It depends
only on the window's content, so identical windows have the same anchor at the same offset. Adjacent
windows usually share an anchor, so a text has far fewer anchors than windows. Hashes only select
candidates for comparison: a collision adds work but never changes the result.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set

from touchledger.llm.arrays import run_start_mask
from touchledger.plans.scratch import materialize, materialize_result
from touchledger.plans.sizing import get_shuffle_parallelism

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 15
_MIN_SKEW_THRESHOLD = 256


class Anchors(NamedTuple):
    """One entry for each run of consecutive windows that have the same anchor."""

    text: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray
    place: np.ndarray
    value: np.ndarray

    def select(self, indexer: np.ndarray) -> Anchors:
        return Anchors(*(column[indexer] for column in self))


def winnow(symbols: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> Anchors:
    """Return the anchors of all windows within a single text. Positions index into ``symbols``."""
    if len(symbols) < window:
        return Anchors(*np.zeros((len(Anchors._fields), 0), np.int64))
    batches = [
        _find_anchor_changes(symbols, start, window, gram)
        for start in range(0, len(symbols) - window + 1, _WINDOW_BATCH_SIZE)
    ]
    combined = np.concatenate(batches, axis=1)
    changes, positions, hashes = combined[:, run_start_mask(combined[1])]

    stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    splits = np.unique(np.concatenate([changes, bounds, stops]))
    starts = splits[:-1]
    text_idx = np.searchsorted(bounds, starts, "right") - 1
    run_idx = np.searchsorted(changes, starts, "right") - 1
    return Anchors(
        text_idx, starts, np.diff(splits), positions[run_idx], hashes[run_idx]
    ).select(starts < stops[text_idx])


@cache
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _find_anchor_changes(
    symbols: np.ndarray, start: int, window: int, gram: int
) -> np.ndarray:
    """Return the window index, anchor position and hash for each anchor change in one batch."""
    size = _WINDOW_BATCH_SIZE + window - 1
    batch = symbols[start : start + size]
    prefix_sums = np.zeros(len(batch) + 1, np.uint64)
    np.cumsum(
        batch * _powers(_HASH_BASE, size + 1)[1 : len(batch) + 1], out=prefix_sums[1:]
    )
    hashes = prefix_sums[gram:] - prefix_sums[:-gram]
    hashes *= _powers(pow(_HASH_BASE, -1, 1 << 64), size)[: len(hashes)]

    # Pack each position into the low bits of its hash so the sliding minimum also gives the argmin.
    position_mask = np.uint64((1 << size.bit_length()) - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered, grams_per_window = 1, window - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    changes = np.flatnonzero(run_start_mask(minima))
    positions = (minima[changes] & position_mask).astype(np.int64)
    return np.stack(
        [changes + start, positions + start, hashes[positions].view(np.int64)]
    )


def with_shared_anchors(
    texts: DataFrame, postings: DataFrame, is_shared: Column
) -> DataFrame:
    """Filter ``texts`` to rows with shared anchors and add those as an ``anchors`` array.

    ``postings`` has a row for each ``anchor`` of each ``holder``, the join key to ``texts``.
    ``is_shared`` is an aggregate condition over an anchor's postings. Only these narrow rows are
    grouped by anchor, and each array is shorter than its text.
    """

    def collect_shared_anchors() -> DataFrame:
        materialized = materialize(postings)
        shared_anchors = (
            materialized.groupBy("anchor")
            .agg(is_shared.alias("shared"))
            .where("shared")
        )
        shared_postings = materialized.join(
            materialize(shared_anchors.select("anchor")), "anchor", "left_semi"
        )
        return shared_postings.groupBy("holder").agg(
            collect_set("anchor").alias("anchors")
        )

    return texts.join(
        materialize_result(texts.sparkSession, collect_shared_anchors), "holder"
    )


def compute_skew_threshold(df: DataFrame, max_threshold: int) -> int:
    """Return the row limit per anchor: the clamped mean rows per task of a materialized ``df``."""
    return min(
        max_threshold,
        max(
            _MIN_SKEW_THRESHOLD, df.count() // get_shuffle_parallelism(df.sparkSession)
        ),
    )
