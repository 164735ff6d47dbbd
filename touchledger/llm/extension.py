"""Match extension outward from a shared anchor, for word or byte sequences.

All occurrences of an anchor are compared with one of them, the *pivot*. A window around the anchor
either lies within the match, or has a first mismatch identified by a position and a symbol. The
outcome depends only on the window's content, so equal windows always stay in the same group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from touchledger.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Windows(NamedTuple):
    """Windows of each ``row``, starting ``nearest`` to ``farthest`` symbols before its anchor."""

    row: np.ndarray
    group: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def select(self, indexer: np.ndarray) -> Windows:
        return Windows(*(column[indexer] for column in self))


class Alignment:
    """Text segments stored as matrix rows, with all anchors starting in the same column.

    ``codes`` holds the concatenated segments, and ``anchor_offsets`` gives the anchor's offset in
    each. ``hashes`` maps every code to a hash that is consistent across tasks.
    """

    def __init__(
        self,
        codes: np.ndarray,
        hashes: np.ndarray,
        lengths: np.ndarray,
        anchor_offsets: np.ndarray,
        window: int,
    ):
        self._window, self._hashes = window, hashes
        # Anchors start in column ``window``, which leaves the first and last columns as padding.
        self._codes = np.full((len(lengths), 2 * window + 1), -1, np.int32)
        self._codes[
            parent_indices(lengths_to_bounds(lengths)),
            concat_ranges(window - anchor_offsets, lengths),
        ] = codes

    def extend(
        self, rows: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right match lengths, measured from the start of the anchor."""
        row_codes = self._codes[rows]
        mismatches = (row_codes != self._codes[pivots]) | (row_codes < 0)
        left_mismatches = mismatches[:, self._window - 1 :: -1]
        right_mismatches = mismatches[:, self._window :]
        return left_mismatches.argmax(axis=1), right_mismatches.argmax(axis=1)

    def matched(self, windows: Windows, left: np.ndarray, right: np.ndarray) -> Windows:
        """Return the windows that lie within the match, with their groups unchanged."""
        nearest = np.maximum(windows.nearest, self._window - right)
        farthest = np.minimum(windows.farthest, left)
        return windows._replace(nearest=nearest, farthest=farthest).select(
            nearest <= farthest
        )

    def regroup(self, windows: Windows, left: np.ndarray, right: np.ndarray) -> Windows:
        """Return the windows that contain a mismatch, regrouped by its position and symbol."""
        past_left = windows._replace(nearest=np.maximum(windows.nearest, left + 1))
        within_left = np.minimum(windows.farthest, left)
        past_right = windows._replace(
            farthest=np.minimum(within_left, self._window - right - 1)
        )
        mismatched = Windows(
            *map(np.concatenate, zip(past_left, past_right, strict=True))
        )
        column = self._window + np.concatenate([-left - 1, right])
        symbol_hash = self._hashes[self._codes[mismatched.row, column]]
        group = (
            (mismatched.group.view(np.uint64) + column.astype(np.uint64))
            * _HASH_MULTIPLIER
            ^ symbol_hash
        ) * _HASH_MULTIPLIER
        return mismatched._replace(group=group.view(np.int64)).select(
            mismatched.nearest <= mismatched.farthest
        )
