"""Remove long repeated byte strings using sharded suffix arrays.

Implements the exact-substring deduplication of Lee et al., "Deduplicating training data makes
language models better" (2022), without building a corpus-wide suffix array. Windows are partitioned
by their winnowed anchor, so all occurrences of a string end up in the same shard:

1. Combine consecutive windows with the same anchor into a *segment*. Drop anchors that occur only
   once, since they cannot be in a repeat, and deduplicate identical segments, keeping their count.
2. Split the segments of skewed anchors where they differ from a pivot segment, then repartition.
3. Sort each shard's suffixes within a task. Adjacent suffixes that share a window are repeats.

Word-level passages are found by running the same search on texts encoded as one hash per word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from touchledger.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_start_indices,
    run_start_mask,
    batch_slices,
)
from touchledger.llm.corpus import ROW_KEY_TYPE, row_key, text_bytes, select_id_and_text
from touchledger.llm.extension import Alignment, Windows
from touchledger.llm.induced_sort import sorted_suffixes
from touchledger.llm.spans import (
    SPANS_TYPE,
    Span,
    merge_overlapping_spans,
    outside,
    collect_spans_by_row,
)
from touchledger.llm.spill import SpillingArray, SpillWorkspace
from touchledger.llm.tasks import (
    Batches,
    make_arrow_udf,
    iter_chunks,
    map_chunks,
    map_partitions,
    rebatch_by_key,
)
from touchledger.llm.winnowing import (
    Anchors,
    compute_skew_threshold,
    winnow,
    with_shared_anchors,
)
from touchledger.llm.words import Texts, to_bytes_list, hash_vocabulary
from touchledger.plans.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
)
from touchledger.plans.sizing import get_shuffle_parallelism

# Encodes a text column as the bytes to search.
TextEncoder = Callable[[pa.Array], Texts]

WINDOW_BYTES = 400

# A ``matched`` segment is a substring of its anchor's pivot, so their distinct count is bounded.
_SEGMENT_SCHEMA = (
    f"anchor bigint, occurrences bigint, matched boolean, key {ROW_KEY_TYPE}, "
    "start bigint, text binary"
)
_ALIGN_BATCH_SIZE = 2048
_SCAN_BATCH_SIZE = 1 << 16
# Never occurs in UTF-8, which keeps runs of the same byte short. The value does not affect results.
_SEPARATOR = 0xFF
_HASH_BYTES = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding and spill settings. These do not affect the results.

    ``shard_bytes`` is the maximum text size per suffix array, unless a single anchor exceeds it.
    ``anchor_segments`` is the maximum number of distinct segments per anchor. ``memory_bytes`` is
    the memory budget per queue or array, including a shard's text. Data beyond the budget spills
    to ``spill_dir``, which defaults to a directory under ``spark.checkpoint.dir``.
    """

    shard_bytes: int = 1 << 20
    anchor_segments: int = 4096
    memory_bytes: int = 32 << 20
    spill_dir: str | None = None


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of ``window`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. Returns one row per input row with ``doc_id``,
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` and ``kept``, the remaining bytes,
    which may not be valid UTF-8.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Matching
    ignores ids, so duplicate rows count as repeats.
    """

    def remove_spans(chunk: pa.RecordBatch) -> Sequence:
        rows = []
        for text, spans in zip(
            to_bytes_list(chunk["text"]),
            merge_overlapping_spans(chunk["spans"]),
            strict=True,
        ):
            kept_bytes = b"".join(outside(text, spans))
            rows.append((len(text), len(text) - len(kept_bytes), spans, kept_bytes))
        return chunk["key"].field("doc_id"), *zip(*rows, strict=True)

    texts = select_id_and_text(docs).select(row_key().alias("key"), "text")
    return map_chunks(
        texts.join(_find_repeated_spans(docs, window, sharding), "key", "left"),
        remove_spans,
        f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary",
    )


def strip_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    sharding: ShardingConfig = ShardingConfig(),
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``docs`` with the spans found by :func:`remove_repeated_bytes` removed from ``text``.

    Partially removed multi-byte characters are dropped, and ``n_chars`` is recomputed if present.
    All rows are retained, even if their text becomes empty. Rows without repeats, including those
    with null text, are unchanged.

    If ``passage_words`` is set, repeated runs of that many words are also removed, regardless of
    byte length or spacing. Words are split on ASCII whitespace and compared by 64-bit hash, and
    whitespace inside a removed passage is removed with it. Byte-level and word-level repeats are
    both detected in the original input.
    """

    def remove_spans(
        texts: pa.Array, spans: pa.Array, passages: pa.Array
    ) -> list[str | None]:
        pairs = zip(
            merge_overlapping_spans(spans),
            _to_passage_spans(texts, passages),
            strict=True,
        )
        combined_spans = (
            sorted(byte_spans + passage_spans) for byte_spans, passage_spans in pairs
        )
        return [
            (
                "".join(
                    part.decode(errors="ignore") for part in outside(text, row_spans)
                )
                if row_spans
                else None
            )
            for text, row_spans in zip(
                to_bytes_list(texts), combined_spans, strict=True
            )
        ]

    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    df = docs.select(struct("*").alias("row"), row_key().alias("key"))
    df = df.join(_find_repeated_spans(docs, window, sharding), "key", "left")
    if passage_words is None:
        df = df.withColumn("passages", lit(None).cast(SPANS_TYPE))
    else:
        hash_spans = _find_repeated_spans(
            docs, passage_words * _HASH_BYTES, sharding, _hash_words
        )
        df = df.join(hash_spans.withColumnRenamed("spans", "passages"), "key", "left")
    has_repeats = col("spans").isNotNull() | col("passages").isNotNull()
    remove_spans_udf = make_arrow_udf(docs.sparkSession, remove_spans, "string")
    stripped = df.withColumn(
        "kept",
        remove_spans_udf(
            when(has_repeats, text_bytes("row.text")), "spans", "passages"
        ),
    )
    updated_row = col("row").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        char_count = length("kept").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", char_count)
    return stripped.select(
        when(has_repeats, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def _hash_words(texts: pa.Array) -> Texts:
    """Encode each word as a fixed-width hash, so a word count maps to a fixed byte length."""
    words = Texts.of(texts).words()
    codes, vocabulary = words.encode()
    return Texts(
        hash_vocabulary(vocabulary)[codes].view(np.uint8), words.bounds * _HASH_BYTES
    )


def _to_passage_spans(texts: pa.Array, hash_spans: pa.Array) -> Iterator[list[Span]]:
    """Map ``hash_spans`` to byte spans in each original text, keeping only fully covered words."""
    content = Texts.of(texts.fill_null(b""))
    words = content.words()
    for row, spans in enumerate(merge_overlapping_spans(hash_spans)):
        word_slice = slice(*words.bounds[row : row + 2])
        text_start = content.bounds[row]
        starts, ends = (
            words.starts[word_slice] - text_start,
            words.ends[word_slice] - text_start,
        )
        runs = (
            (math.ceil(start / _HASH_BYTES), end // _HASH_BYTES - 1)
            for start, end in spans
        )
        yield [(starts[first], ends[last]) for first, last in runs]


def _find_repeated_spans(
    docs: DataFrame,
    window: int,
    sharding: ShardingConfig,
    spell: TextEncoder = Texts.of,
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession

    def compute_spans() -> DataFrame:
        shared_segments = _find_shared_segments(docs, window, spell)
        segments = _split_skewed_anchors(
            shared_segments, window, sharding.anchor_segments
        )
        distinct_segments = segments.groupBy("anchor", "digest", "text").agg(
            count("*").alias("copies"), F.sum("occurrences").alias("occurrences")
        )
        partitioned_segments = (
            distinct_segments.repartition(get_shuffle_parallelism(spark), "anchor")
            .withColumn(
                "occurrences", F.sum("occurrences").over(Window.partitionBy("anchor"))
            )
            .where(col("occurrences") > 1)
            .sortWithinPartitions("anchor")
        )
        spill_dir = (
            sharding.spill_dir or create_scratch_folder(spark, "spill").qualified
        )
        repeats = map_partitions(
            partitioned_segments,
            partial(
                _search_shards, window=window, sharding=sharding, spill_dir=spill_dir
            ),
            "digest binary, first bigint, last bigint",
        )
        matches = segments.select("digest", "key", "start").join(
            materialize(repeats), "digest"
        )
        start, end = (col("start") + col(name) for name in ("first", "last"))
        return collect_spans_by_row(
            matches.select("key", start.alias("start"), (end + window).alias("end"))
        )

    return materialize_result(spark, compute_spans)


def _materialize_with_digest(segments: DataFrame) -> DataFrame:
    return materialize(segments.withColumn("digest", unhex(sha2("text", 256))))


def _find_shared_segments(
    docs: DataFrame, window: int, spell: TextEncoder = Texts.of
) -> DataFrame:
    def build_postings(chunk: pa.RecordBatch) -> Sequence:
        anchors, occurrences = _anchors_to_segments(
            _anchors(spell(chunk["text"]), window), window
        )
        return anchors.value, chunk["holder"].take(anchors.text), occurrences

    keyed_docs = select_id_and_text(docs).select(row_key().alias("key"), "text")
    texts = keyed_docs.withColumns({"holder": xxhash64("key"), "start": lit(0)})
    postings = map_chunks(
        texts, build_postings, "anchor bigint, holder bigint, occurrences bigint"
    )
    candidate_docs = with_shared_anchors(texts, postings, F.sum("occurrences") > 1)
    extract_segments = partial(_extract_segments, window=window, spell=spell)
    return _materialize_with_digest(
        map_chunks(candidate_docs, extract_segments, _SEGMENT_SCHEMA)
    )


def _split_skewed_anchors(segments: DataFrame, window: int, limit: int) -> DataFrame:
    """Split anchors with more than ``limit`` distinct unmatched segments, keeping all windows."""
    unskewed_dfs = []
    limit = compute_skew_threshold(segments, limit)
    while True:
        unmatched = segments.where("NOT matched").groupBy("anchor")
        segment_counts = unmatched.agg(count_distinct(xxhash64("digest")).alias("size"))
        hot_keys = materialize(
            segment_counts.where(col("size") > limit).select("anchor")
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, unskewed_dfs, segments)
        unskewed_dfs.append(segments.join(hot_keys, "anchor", "left_anti"))
        longest_text = max_by("text", struct(length("text"), "digest")).alias("pivot")
        pivots = (
            segments.join(hot_keys, "anchor", "left_semi")
            .groupBy("anchor")
            .agg(longest_text)
        )
        pairs = segments.join(materialize(pivots), "anchor")
        split_segments = partial(_split_at_mismatches, window=window)
        segments = _materialize_with_digest(
            map_partitions(pairs, split_segments, _SEGMENT_SCHEMA)
        )


def _anchors(texts: Texts, window: int) -> Anchors:
    return winnow(texts.data, texts.bounds, window, gram=max(1, window // 4))


def _anchors_to_segments(anchors: Anchors, window: int) -> tuple[Anchors, np.ndarray]:
    """Return the segments and their anchor counts, which can exceed 1 in periodic text."""
    is_contiguous = np.append(
        False, np.diff(anchors.first_window) == anchors.windows[:-1]
    )[: len(anchors.text)]
    run_starts = run_start_indices(
        run_start_mask(anchors.text, anchors.value) | ~is_contiguous
    )
    buckets = (anchors.first_window - anchors.first_window[run_starts]) // window
    starts = np.flatnonzero(run_start_mask(run_starts, buckets))
    segments = anchors.select(starts)._replace(
        windows=np.add.reduceat(anchors.windows, starts)
    )
    return segments, np.diff(starts, append=len(run_starts))


def _extract_segments(
    chunk: pa.RecordBatch, window: int, spell: TextEncoder
) -> Sequence:
    texts = spell(chunk["text"])
    segments, occurrences = _anchors_to_segments(_anchors(texts, window), window)
    is_shared = np.isin(segments.value, chunk["anchors"].flatten().to_numpy())
    return _build_segment_columns(
        chunk, texts, segments.select(is_shared), window, occurrences[is_shared], False
    )


def _split_at_mismatches(batches: Batches, window: int) -> Iterator[Sequence]:
    """Split each segment into the windows that match its ``pivot`` and those on either side."""
    for chunk in iter_chunks(batches):
        texts = Texts.of(pa.concat_arrays([chunk["text"], chunk["pivot"]]))
        anchors = _anchors(texts, window)
        # A periodic pivot has many anchors. Use the middle one, whose windows cover a full period.
        bounds = np.searchsorted(anchors.text, len(chunk) + np.arange(len(chunk) + 1))
        pivots = (bounds[:-1] + bounds[1:]) // 2
        for indices in np.array_split(
            np.arange(bounds[0]), 1 + bounds[0] // _ALIGN_BATCH_SIZE
        ):
            paired = anchors.select(np.append(indices, pivots[anchors.text[indices]]))
            rows = np.arange(len(indices))
            leads = paired.place - paired.first_window
            lengths = paired.windows + window - 1
            content = texts.data[concat_ranges(paired.first_window, lengths)]
            alignment = Alignment(
                content, np.arange(256, dtype=np.uint64), lengths, leads, window
            )
            extents = alignment.extend(rows, rows + len(indices))

            groups = chunk["anchor"].to_numpy()[paired.text[rows]]
            candidates = Windows(
                rows, groups, (leads - paired.windows + 1)[rows], leads[rows]
            )
            for matched, select_windows in (
                (True, alignment.matched),
                (False, alignment.regroup),
            ):
                subset = select_windows(candidates, *extents)
                offsets = paired.place[subset.row]
                counts = subset.farthest - subset.nearest + 1
                first_window = offsets - subset.farthest
                runs = Anchors(
                    paired.text[subset.row], first_window, counts, offsets, subset.group
                )
                segments, occurrences = _anchors_to_segments(runs, window)
                yield _build_segment_columns(
                    chunk, texts, segments, window, occurrences, matched
                )


def _build_segment_columns(
    chunk: pa.RecordBatch,
    texts: Texts,
    segments: Anchors,
    window: int,
    occurrences: np.ndarray,
    matched: bool,
) -> Sequence:
    starts = (
        segments.first_window
        - texts.bounds[segments.text]
        + chunk["start"].to_numpy()[segments.text]
    )
    content = texts.excerpts(
        segments.first_window, segments.first_window + segments.windows + window - 1
    )
    flags = np.full(len(starts), matched)
    return (
        segments.value,
        occurrences,
        flags,
        chunk["key"].take(segments.text),
        starts,
        content,
    )


def _search_shards(
    batches: Batches, window: int, sharding: ShardingConfig, spill_dir: str
) -> Iterator[Sequence]:
    for _, group in groupby(
        _iter_shard_batches(batches, sharding.shard_bytes), itemgetter(0)
    ):
        with SpillWorkspace(spill_dir, sharding.memory_bytes) as workspace:
            shard = _Shard.load(map(itemgetter(1), group), window, workspace)
            shard.mark_repeats(window, workspace)
            yield from shard.repeated_windows()


def _iter_shard_batches(
    batches: Batches, shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(shard_id, segments)`` pairs, keeping each anchor's segments in one batch."""
    shard_id, used_bytes = 0, 0
    for segments in rebatch_by_key(batches, "anchor"):
        bounds = np.append(
            np.flatnonzero(run_start_mask(segments["anchor"].to_numpy())), len(segments)
        )
        byte_offsets = lengths_to_bounds(pc.binary_length(segments["text"]).to_numpy())[
            bounds
        ]
        start = 0
        while start < len(bounds) - 1:
            if used_bytes + byte_offsets[start + 1] - byte_offsets[start] > shard_bytes:
                shard_id, used_bytes = shard_id + 1, 0
            end = (
                start
                + next(
                    batch_slices(byte_offsets[start:], shard_bytes - used_bytes)
                ).stop
            )
            yield shard_id, segments[bounds[start] : bounds[end]]
            start, used_bytes = (
                end,
                used_bytes + byte_offsets[end] - byte_offsets[start],
            )


class _Shard(NamedTuple):
    """Concatenated segments, stored in workspace arrays so they need not fit in memory.

    ``seen`` holds the known occurrence count of the window at each offset, capped at 2. It is 0
    where a full window does not fit in the segment.
    """

    text: np.ndarray
    seen: np.ndarray
    digests: np.ndarray
    bounds: np.ndarray

    @classmethod
    def load(cls, batches: Batches, window: int, workspace: SpillWorkspace) -> _Shard:
        text, seen, digests = (SpillingArray(workspace, np.uint8) for _ in range(3))
        bounds = SpillingArray(workspace, np.int64)
        bounds.append(np.zeros(1))
        for batch in batches:
            segments = Texts.of(batch["text"])
            sizes = np.diff(segments.bounds) + 1
            copies = np.minimum(batch["copies"].to_numpy(), 2).astype(np.uint8)
            run_values = np.column_stack([copies, np.zeros_like(copies)])
            run_lengths = np.column_stack([sizes - window, np.full_like(sizes, window)])
            bounds.append(text.size + np.cumsum(sizes))
            text.append(np.insert(segments.data, segments.bounds[1:], _SEPARATOR))
            seen.append(np.repeat(run_values.ravel(), run_lengths.ravel()))
            digests.append(Texts.of(batch["digest"]).data)
        return cls(text.finish(), seen.finish(), digests.finish(), bounds.finish())

    def mark_repeats(self, window: int, workspace: SpillWorkspace) -> None:
        """Mark repeats in ``seen`` by grouping sorted suffixes that start with the same window."""
        last_id = 0
        offsets = np.zeros(0, np.int64)
        group_ids = np.zeros(0, np.int64)
        for suffixes, lcp in sorted_suffixes(self.text, workspace):
            batch_group_ids = last_id + np.cumsum(lcp < window)
            last_id = batch_group_ids[-1]
            is_window = self.seen[suffixes] > 0
            offsets = np.append(offsets[-1:], suffixes[is_window])
            group_ids = np.append(group_ids[-1:], batch_group_ids[is_window])
            same_group = group_ids[1:] == group_ids[:-1]
            self.seen[offsets[1:][same_group]] = self.seen[offsets[:-1][same_group]] = 2

    def repeated_windows(self) -> Iterator[Sequence]:
        """Yield the segment digest and first and last offsets of each run of repeated windows."""
        digests = self.digests.reshape(len(self.bounds) - 1, -1)
        for batch_slice in batch_slices(self.bounds, _SCAN_BATCH_SIZE):
            start = self.bounds[batch_slice.start]
            end = self.bounds[batch_slice.stop]
            run_bounds = start + np.flatnonzero(
                np.diff(self.seen[start:end] == 2, prepend=False)
            )
            run_starts, run_ends = run_bounds.reshape(-1, 2).T
            segment = np.searchsorted(self.bounds, run_starts, "right") - 1
            offsets = self.bounds[segment]
            yield list(
                map(bytes, digests[segment])
            ), run_starts - offsets, run_ends - 1 - offsets
