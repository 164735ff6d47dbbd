"""Remove passages that appear in an earlier document, using seed-and-extend matching.

1. Join documents on winnowed anchors. Each occurrence of a shared anchor is a *seed*. A seed holds
   only the words of the windows that selected it, which avoids sending whole documents to matches.
2. Extend each seed left and right against the earliest seed in its group. Maximal repeats at least
   one window long are removed from the later document.
3. A window that crosses a mismatch can still match another seed, but only one with the same word
   at that position. Regroup those seeds into smaller groups and repeat from step 2.

The result is exact, and a group of ``n`` seeds needs ``n`` comparisons per iteration rather than an
all-pairs comparison. Skewed groups are processed with Spark joins until each fits in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from touchledger.llm.arrays import run_start_indices, run_start_mask
from touchledger.llm.corpus import ROW_KEY_TYPE, row_key, select_id_and_text
from touchledger.llm.extension import Alignment, Windows
from touchledger.llm.spans import (
    SPANS_TYPE,
    merge_overlapping_spans,
    outside,
    collect_spans_by_row,
)
from touchledger.llm.tasks import Batches, map_chunks, map_partitions, rebatch_by_key
from touchledger.llm.winnowing import (
    Anchors,
    compute_skew_threshold,
    winnow,
    with_shared_anchors,
)
from touchledger.llm.words import Texts, Words, to_bytes_list, hash_vocabulary
from touchledger.plans.scratch import materialize, materialize_result

WINDOW_WORDS = 50
GROUP_ROWS = 4096

# ``place`` is the anchor's word offset in its document, and ``lead`` is its offset in ``text``.
# Candidate windows start ``nearest`` to ``farthest`` words before the anchor. In periodic text,
# the same seed repeats for another ``echo`` words.
_SEED_SCHEMA = (
    f"group bigint, nearest int, farthest int, key {ROW_KEY_TYPE}, "
    "place bigint, echo bigint, lead int, text binary"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, max_group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a row with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the
    original input. Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the
    maximal removed ``spans`` as word offsets, and ``kept_text``, the remaining words joined by
    single spaces.

    Null texts are treated as empty. Repeats within a document or between rows with the same id are
    kept. Rows with a null id are excluded from matching. ``max_group_rows`` limits the seeds per
    group processed in one task and does not affect the result.
    """
    if window < 1 or max_group_rows < 1:
        raise ValueError("window and group_rows must be at least 1")
    texts = select_id_and_text(docs).select(row_key().alias("key"), "text")
    search = _RepeatSearch(window, gram=max(1, window // 3))
    spans = materialize_result(
        docs.sparkSession,
        lambda: collect_spans_by_row(
            _find_maximal_repeats(_build_seeds(texts, search), search, max_group_rows)
        ),
    )
    return map_chunks(
        texts.join(spans, "key", "left"),
        _remove_spans,
        f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, kept_text binary",
    ).withColumn("kept_text", col("kept_text").cast("string"))


def _build_seeds(texts: DataFrame, search: _RepeatSearch) -> DataFrame:
    docs = texts.where(col("key.doc_id").isNotNull()).withColumn(
        "holder", xxhash64("key")
    )
    postings = map_chunks(
        docs, search.postings, "anchor bigint, holder bigint, doc_id bigint"
    )
    candidate_docs = with_shared_anchors(
        docs, postings, F.min("doc_id") < F.max("doc_id")
    )
    return materialize(map_chunks(candidate_docs, search.seeds, _SEED_SCHEMA))


def _find_maximal_repeats(
    seeds: DataFrame, search: _RepeatSearch, max_group_rows: int
) -> DataFrame:
    """Return the ``key``, ``start`` and ``end`` of every maximal repeat."""
    repeat_schema = f"key {ROW_KEY_TYPE}, start bigint, end bigint"
    repeat_dfs = []
    unskewed_dfs = []
    skew_threshold = compute_skew_threshold(seeds, max_group_rows)
    while True:
        group_sizes = seeds.groupBy("group").count()
        hot_keys = materialize(
            group_sizes.where(col("count") > skew_threshold).select("group")
        )
        if hot_keys.isEmpty():
            break
        unskewed_dfs.append(seeds.join(hot_keys, "group", "left_anti"))
        earliest = F.min(struct("key.doc_id", "lead", "text")).alias("earliest")
        earliest_seeds = (
            seeds.join(hot_keys, "group", "left_semi").groupBy("group").agg(earliest)
        )
        pairs = seeds.join(materialize(earliest_seeds), "group")
        repeat_dfs.append(map_chunks(pairs, search.repeats_of_pairs, repeat_schema))
        seeds = materialize(map_chunks(pairs, search.regroup_pairs, _SEED_SCHEMA))

    remaining_seeds = reduce(DataFrame.unionByName, unskewed_dfs, seeds)
    grouped = remaining_seeds.repartition("group").sortWithinPartitions("group")
    return reduce(
        DataFrame.union,
        repeat_dfs,
        map_partitions(grouped, search.finish, repeat_schema),
    )


def _init_candidate_windows(seeds: pa.RecordBatch) -> Windows:
    return Windows(
        np.arange(len(seeds)), *(seeds[name].to_numpy() for name in Windows._fields[1:])
    )


@dataclass(frozen=True)
class _RepeatSearch:
    """Executor-side steps of the seed-and-extend search."""

    window: int
    gram: int

    def postings(self, chunk: pa.RecordBatch) -> Sequence:
        anchors = self._anchors(Texts.of(chunk["text"]).words())
        anchors = anchors.select(run_start_mask(anchors.text, anchors.value))
        doc_ids = chunk["key"].field("doc_id")
        return (
            anchors.value,
            chunk["holder"].take(anchors.text),
            doc_ids.take(anchors.text),
        )

    def seeds(self, chunk: pa.RecordBatch) -> Sequence:
        texts = Texts.of(chunk["text"])
        words = texts.words()
        anchors = self._anchors(words)
        anchors = anchors.select(
            np.isin(anchors.value, chunk["anchors"].flatten().to_numpy())
        )
        last_word = anchors.first_window + anchors.windows + self.window - 2
        excerpts = texts.excerpts(
            words.starts[anchors.first_window], words.ends[last_word]
        )

        is_run_start = run_start_mask(
            anchors.text, excerpts.dictionary_encode().indices.to_numpy()
        )
        is_run_start[1:] |= np.diff(anchors.first_window) != anchors.windows[:-1]
        run_span = (
            anchors.place[np.roll(is_run_start, -1)] - anchors.place[is_run_start]
        )
        anchors = anchors.select(is_run_start)
        lead = anchors.place - anchors.first_window
        offset = anchors.place - words.bounds[anchors.text]
        keys = chunk["key"].take(anchors.text)
        seed_texts = excerpts.filter(is_run_start)
        return (
            anchors.value,
            lead - anchors.windows + 1,
            lead,
            keys,
            offset,
            run_span,
            lead,
            seed_texts,
        )

    def repeats_of_pairs(self, pairs: pa.RecordBatch) -> Sequence:
        _, left, right = self._extend_pairs(pairs)
        earliest_doc_ids = pairs["earliest"].field("doc_id").to_numpy()
        return self._long_repeats(
            pairs, np.arange(len(pairs)), earliest_doc_ids, left, right
        )

    def regroup_pairs(self, pairs: pa.RecordBatch) -> Sequence:
        alignment, left, right = self._extend_pairs(pairs)
        pending = alignment.regroup(_init_candidate_windows(pairs), left, right)
        passthrough = pairs.select(["key", "place", "echo", "lead", "text"]).take(
            pending.row
        )
        return pending.group, pending.nearest, pending.farthest, *passthrough.columns

    def finish(self, batches: Batches) -> Iterator[Sequence]:
        """Extend and regroup complete seed groups until no candidate windows remain."""
        for seeds in rebatch_by_key(batches, "group"):
            alignment = self._align(seeds["text"], seeds["lead"])
            doc_ids = seeds["key"].field("doc_id").to_numpy()
            pending = _init_candidate_windows(seeds)
            while len(pending.row):
                pending = pending.select(
                    np.lexsort((doc_ids[pending.row], pending.group))
                )
                earliest_rows = pending.row[
                    run_start_indices(run_start_mask(pending.group))
                ]
                left, right = alignment.extend(pending.row, earliest_rows)
                yield self._long_repeats(
                    seeds, pending.row, doc_ids[earliest_rows], left, right
                )
                pending = alignment.regroup(pending, left, right)

    def _anchors(self, words: Words) -> Anchors:
        codes, vocabulary = words.encode()
        return winnow(
            hash_vocabulary(vocabulary)[codes], words.bounds, self.window, self.gram
        )

    def _align(self, texts: pa.Array, leads: pa.Array) -> Alignment:
        words = Texts.of(texts).words()
        codes, vocabulary = words.encode()
        lengths = np.diff(words.bounds)
        return Alignment(
            codes, hash_vocabulary(vocabulary), lengths, leads.to_numpy(), self.window
        )

    def _extend_pairs(
        self, pairs: pa.RecordBatch
    ) -> tuple[Alignment, np.ndarray, np.ndarray]:
        texts, leads = (
            pa.concat_arrays([pairs[name], pairs["earliest"].field(name)])
            for name in ("text", "lead")
        )
        alignment = self._align(texts, leads)
        rows = np.arange(len(pairs))
        return alignment, *alignment.extend(rows, rows + len(pairs))

    def _long_repeats(
        self,
        seeds: pa.RecordBatch,
        rows: np.ndarray,
        earliest_doc_ids: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> Sequence:
        is_later = seeds["key"].field("doc_id").to_numpy()[rows] > earliest_doc_ids
        is_duplicate = is_later & (left + right >= self.window)
        offset, run_span = (seeds[name].to_numpy()[rows] for name in ("place", "echo"))
        starts = offset - left
        ends = offset + right + run_span
        return (
            seeds["key"].take(rows[is_duplicate]),
            starts[is_duplicate],
            ends[is_duplicate],
        )


def _remove_spans(chunk: pa.RecordBatch) -> Sequence:
    rows = []
    for text, spans in zip(
        to_bytes_list(chunk["text"]),
        merge_overlapping_spans(chunk["spans"]),
        strict=True,
    ):
        words = text.split()
        kept_words = list(chain.from_iterable(outside(words, spans)))
        rows.append(
            (len(words), len(words) - len(kept_words), spans, b" ".join(kept_words))
        )
    return chunk["key"].field("doc_id"), *zip(*rows, strict=True)
