"""Build the suffix array and longest common prefix (LCP) array of a shard in external memory.

Uses induced sorting (SA-IS). A suffix is *L-type* if it is larger than the next suffix and *S-type*
if smaller; an S-type suffix preceded by an L-type one is *LMS* (leftmost S). Given the sorted LMS
suffixes, one ascending pass sorts all L-type suffixes and one descending pass all S-type suffixes.
The LMS suffixes are sorted by assigning integer names to the LMS substrings and recursively sorting
the suffixes of that reduced text.

Each pass is a loop over a disk-backed priority queue of (key, suffix, LCP) tuples, so neither array
is ever fully held in memory. See Nong, Zhang and Chan (2009), and Bingmann, Fischer and Osipov,
"Inducing suffix and LCP arrays in external memory" (2013). Unlike in that paper, symbols are looked
up directly in the text, which is memory-mapped when it is large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from touchledger.llm.arrays import run_start_mask
from touchledger.llm.spill import SpillingQueue, SpillWorkspace

# Batches of (suffix positions, LCP of each suffix with the previous one in sort order).
Suffixes = Iterator[tuple[np.ndarray, np.ndarray]]

MAX_SYMBOLS = (1 << 31) - 2

# A queue key packs the bucket into the high bits and a logical timestamp into the low bits. Each
# symbol has two buckets: first the suffixes induced by the pass, then its seed suffixes.
_TIME_BITS = 32
_NO_BUCKET = (1 << 31) - 1
_BLOCK = 1 << 16
_MIN_BATCH_SIZE = 1 << 11
# Approximate memory per symbol needed to sort a text by prefix doubling.
_DOUBLING_BYTES = 64


def sorted_suffixes(text: np.ndarray, workspace: SpillWorkspace) -> Suffixes:
    """Yield all suffixes of a text of non-negative integers in descending order, with LCPs."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"A shard can hold at most {MAX_SYMBOLS} symbols")
    if not len(text):
        return
    lms_positions = _find_lms_positions(text, workspace)
    l_pass = _InductionPass(text, workspace, descending=False, with_prefixes=True)
    l_pass.take_reversed(_sort_lms_suffixes(text, lms_positions, workspace))
    for suffixes, lcp, _ in l_pass.turn().run():
        yield suffixes, lcp


class _InductionPass:
    """A single induced sorting pass. Each dequeued suffix may enqueue its predecessor."""

    def __init__(
        self,
        text: np.ndarray,
        workspace: SpillWorkspace,
        descending: bool,
        with_prefixes: bool,
    ):
        self._text = text
        self._workspace = workspace
        self._descending = descending
        self._top = text.max()
        self._queue = SpillingQueue(workspace)
        self._minima = (
            _RunningMinima(int(self._top) + 1, workspace) if with_prefixes else None
        )
        if not descending:
            # The last suffix is induced by the empty suffix, which sorts before all others.
            last = np.array([len(text) - 1])
            self._push(2 * self._ranks(last).astype(np.int64), 0, last, 0)

    def take_unsorted(self, suffixes: np.ndarray) -> None:
        """Seed the queue with suffixes given in text order, bucketed by first symbol only."""
        suffixes = suffixes[self._ranks(suffixes).argsort(kind="stable")]
        self._push(
            2 * self._ranks(suffixes).astype(np.int64) + 1, suffixes, suffixes, 0
        )

    def take_reversed(self, batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        """Seed the queue with suffixes sorted in the opposite direction to this pass."""
        time, pending = len(self._text), np.zeros(0, np.int64)

        def push_seeds(suffixes: np.ndarray, lcp: np.ndarray | int) -> None:
            times = np.arange(time - len(suffixes), time)
            self._push(
                2 * self._ranks(suffixes).astype(np.int64) + 1, times, suffixes, lcp
            )

        # Reversing the order shifts the LCPs by one: each suffix takes the next suffix's value.
        for suffixes, lcp in batches:
            if len(suffixes):
                ready = np.concatenate([pending, suffixes[:-1]])
                push_seeds(ready[::-1], lcp[::-1][: len(ready)])
                time, pending = time - len(ready), suffixes[-1:]
        push_seeds(pending, 0)

    def turn(self) -> _InductionPass:
        """Run this ascending pass and return a descending pass seeded with its L-type suffixes."""
        s_pass = _InductionPass(
            self._text, self._workspace, True, self._minima is not None
        )
        s_pass.take_reversed(
            (batch[induced], lcp[induced]) for batch, lcp, induced in self.run()
        )
        return s_pass

    def run(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of sorted suffixes, their LCPs and a mask of those this pass induced."""
        time = 1
        width = 1
        last_bucket = -2
        last_suffix = 0
        while (min_key := self._queue.least_key()) is not None:
            first_bucket = min_key >> _TIME_BITS
            bucket, suffixes, lcp, target = self._pop_settled(
                min(first_bucket + width, _NO_BUCKET)
            )
            sources = np.flatnonzero(target != _NO_BUCKET)
            sources = sources[self._ranks(suffixes[sources] - 1).argsort(kind="stable")]
            targets, induced_lcp = target[sources], 0
            if self._minima is not None:
                self._mend_seams(bucket, suffixes, lcp, last_bucket, last_suffix)
                induced_lcp = 1 + self._minima.advance(lcp, time, sources, targets >> 1)
            self._push(targets, time + sources, suffixes[sources] - 1, induced_lcp)
            yield suffixes, lcp, bucket & 1 == 0

            time = time + len(bucket)
            last_bucket = bucket[-1]
            last_suffix = suffixes[-1]
            desired_width = 2 * width if len(bucket) < _MIN_BATCH_SIZE else width // 2
            width = max(1, min(desired_width, int(target.min()) - first_bucket))

    def _pop_settled(self, end_bucket: int) -> tuple[np.ndarray, ...]:
        """Pop tuples below ``end_bucket``, stopping where a suffix they induce would sort."""
        rows = self._queue.pop_below(end_bucket << _TIME_BITS)
        bucket = rows[:, 0] >> _TIME_BITS
        suffixes = rows[:, 1].copy()
        target = 2 * self._ranks(suffixes - 1).astype(np.int64)
        target[(target < bucket) | (suffixes == 0)] = _NO_BUCKET
        count = len(rows)
        if target.min() < bucket[-1]:
            count = int((bucket > np.minimum.accumulate(target)).argmax())
            self._queue.push(rows[count:])
        return (
            bucket[:count],
            suffixes[:count],
            rows[:count, 2].astype(np.int32),
            target[:count],
        )

    def _mend_seams(
        self, bucket, suffixes, lcp, last_bucket: int, last_suffix: int
    ) -> None:
        """Recompute LCPs at bucket boundaries, as induced LCPs are only valid within a bucket."""
        heads = np.flatnonzero(np.diff(bucket, prepend=last_bucket))
        lcp[heads] = 0
        heads = heads[
            np.where(heads, bucket[heads - 1], last_bucket) >> 1 == bucket[heads] >> 1
        ]
        prev_suffixes = np.where(heads, suffixes[heads - 1], last_suffix)
        lcp[heads] = _common_prefix_lengths(self._text, suffixes[heads], prev_suffixes)

    def _ranks(self, suffixes: np.ndarray) -> np.ndarray:
        symbols = self._text[suffixes]
        return self._top - symbols if self._descending else symbols

    def _push(self, buckets: np.ndarray, times, suffixes: np.ndarray, lcp) -> None:
        rows = np.empty((len(buckets), 3), np.int64)
        rows[:, 0], rows[:, 1], rows[:, 2] = (
            buckets << _TIME_BITS | times,
            suffixes,
            lcp,
        )
        self._queue.push(rows)


class _RunningMinima:
    """Track the LCP of each suffix with the previous suffix that induced into the same bucket.

    This is a range minimum query over the LCPs between the two. Earlier batches are reduced to a
    monotonic stack of the values that are smaller than all later ones.
    """

    def __init__(self, alphabet_size: int, workspace: SpillWorkspace):
        self._last_used = workspace.zeros(alphabet_size, np.int32)
        self._times = np.zeros(0, np.int64)
        self._values = np.zeros(0, np.int32)

    def advance(
        self, lcp: np.ndarray, time: int, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Add a batch and return range minima for its ``sources``, presorted by ``symbols``."""
        values = np.concatenate([self._values, lcp])
        is_first = run_start_mask(symbols)
        ranges = np.empty((len(sources), 2), np.int64)
        ranges[:, 1] = len(self._values) + sources + 1
        ranges[1:, 0] = ranges[:-1, 1]
        ranges[is_first, 0] = self._times.searchsorted(
            self._last_used[symbols[is_first]], "right"
        )
        minima = np.minimum.reduceat(np.append(values, values[-1]), ranges.ravel())[::2]

        is_last = np.roll(is_first, -1)
        self._last_used[symbols[is_last]] = time + sources[is_last]
        stack_indices = np.flatnonzero(
            run_start_mask(np.minimum.accumulate(values[::-1]))[::-1]
        )
        n_old = stack_indices.searchsorted(len(self._times))
        new_times = time + stack_indices[n_old:] - len(self._times)
        self._times = np.concatenate([self._times[stack_indices[:n_old]], new_times])
        self._values = values[stack_indices]
        return minima


def _common_prefix_lengths(
    text: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    limit: np.ndarray | int = MAX_SYMBOLS,
) -> np.ndarray:
    """Compute the LCP of each pair of suffixes by direct comparison, capped at ``limit``."""
    max_lcp = np.minimum(len(text) - np.maximum(a, b), limit)
    lcp = np.zeros(len(a), np.int64)
    active, stride = np.flatnonzero(max_lcp > 0), 1
    while len(active):
        offsets = lcp[active, None] + np.arange(stride)
        same = text.take(a[active, None] + offsets, mode="clip") == text.take(
            b[active, None] + offsets, mode="clip"
        )
        matched = (
            np.logical_and.accumulate(same, axis=1).sum(axis=1)
            if stride > 1
            else same[:, 0]
        )
        lcp[active] += matched
        active = active[(matched == stride) & (lcp[active] < max_lcp[active])]
        stride = max(1, min(2 * stride, _MIN_BATCH_SIZE // max(1, len(active))))
    return np.minimum(lcp, max_lcp)


def _find_lms_positions(text: np.ndarray, workspace: SpillWorkspace) -> np.ndarray:
    """Return all LMS positions, followed by the text length as a sentinel."""
    positions = workspace.zeros(len(text) // 2 + 1, np.int32)
    count = 0
    changes = np.zeros(0, np.int64)
    for start in range(0, len(text), _BLOCK):
        block = text[start : start + _BLOCK + 1]
        changes = np.append(
            changes[-1:], start + np.flatnonzero(block[1:] != block[:-1])
        )
        is_l_type = text[changes] > text[changes + 1]
        block_lms = changes[:-1][is_l_type[:-1] & ~is_l_type[1:]] + 1
        positions[count : count + len(block_lms)] = block_lms
        count += len(block_lms)
    positions[count] = len(text)
    return positions[: count + 1]


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, workspace: SpillWorkspace
) -> np.ndarray:
    """Assign each LMS substring an integer name that preserves its sort order."""
    count = len(lms_positions) - 1
    # LMS positions are never adjacent, so position // 2 is a unique key.
    index_lookup = workspace.zeros(len(text) // 2 + 1, np.int32)
    l_pass = _InductionPass(text, workspace, descending=False, with_prefixes=False)
    for start in range(0, count, _BLOCK):
        block = lms_positions[start : min(start + _BLOCK, count)]
        index_lookup[block >> 1] = np.arange(start, start + len(block))
        l_pass.take_unsorted(block)

    # The last LMS substring extends past the end of the text, so it never compares equal.
    names = workspace.zeros(count, np.int32)
    name = count
    prev_index = count - 1
    for suffixes, _, induced in l_pass.turn().run():
        positions = suffixes[induced & (suffixes > 0)]
        indices = index_lookup[positions[text[positions - 1] > text[positions]] >> 1]
        if len(indices):
            padded_indices = np.append(prev_index, indices)
            starts = lms_positions[padded_indices].astype(np.int64)
            sizes = lms_positions[padded_indices + 1] - starts + 1
            limit = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
            same = (
                _common_prefix_lengths(text, starts[1:], starts[:-1], limit)
                == sizes[1:]
            )
            names[indices] = name - np.cumsum(~same)
            name, prev_index = names[indices[-1]], indices[-1]
    return names


def _sort_lms_suffixes(
    text: np.ndarray, lms_positions: np.ndarray, workspace: SpillWorkspace
) -> Suffixes:
    """Yield the LMS suffixes in descending order by suffix sorting the reduced text."""
    if len(lms_positions) == 1:
        return
    names = _name_lms_substrings(text, lms_positions, workspace)
    fits_in_memory = len(names) * _DOUBLING_BYTES <= workspace.memory_bytes
    batches = (
        _sort_by_prefix_doubling(names)
        if fits_in_memory
        else sorted_suffixes(names, workspace)
    )
    prev_index = len(names)
    for indices, reduced_lcp in batches:
        # Skip the LMS substrings known to match and compare only the first one that differs.
        prev_indices = np.append(prev_index, indices[:-1])
        a, b = (
            lms_positions[i + reduced_lcp].astype(np.int64)
            for i in (indices, prev_indices)
        )
        positions = lms_positions[indices].astype(np.int64)
        yield positions, a - positions + _common_prefix_lengths(text, a, b)
        prev_index = indices[-1]


def _sort_by_prefix_doubling(text: np.ndarray) -> Suffixes:
    """Sort suffixes in memory as the base case of the recursion (Manber and Myers, 1993)."""
    order = text.argsort()
    # ``levels[k]`` ranks the first ``2 ** k`` symbols of each suffix; the empty suffix has rank 0.
    levels = [np.append(text + 1, 0).astype(np.int32)]
    while True:
        ranks = levels[-1]
        prefix_len = 1 << (len(levels) - 1)
        pairs = ranks[order].astype(np.int64) << 32 | ranks.take(
            order + prefix_len, mode="clip"
        )
        permutation = pairs.argsort(kind="stable")
        order = order[permutation]
        distinct = run_start_mask(pairs[permutation])
        if distinct.all():
            break
        levels.append(np.zeros_like(ranks))
        levels[-1][order] = np.cumsum(distinct, dtype=np.int32)

    padded_order = np.append(len(text), order[::-1])
    for start in range(0, len(text), _BLOCK):
        block = padded_order[start : start + _BLOCK + 1]
        lcp = np.zeros(len(block) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(levels))):
            lcp += (ranks[block[1:] + lcp] == ranks[block[:-1] + lcp]) * (1 << level)
        yield block[1:], lcp
