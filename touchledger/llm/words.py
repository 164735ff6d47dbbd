"""Vectorized word splitting that avoids creating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest


def byte_class(members: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true at the given byte values."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Create a view of an Arrow column, which must not contain nulls."""
        binary_column = column.cast(pa.large_binary())
        _, offsets, data_buffer = binary_column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary_column.offset : binary_column.offset + len(binary_column) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lower_ascii(self) -> Texts:
        return Texts(np.frombuffer(bytearray(self.data).lower(), np.uint8), self.bounds)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the given slices of ``data``, which may overlap."""
        data = self.data.tobytes()
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return pa.array([data[start:end] for start, end in spans], pa.binary())

    def words(
        self, word_bytes: np.ndarray = NOT_SPACE, cuts: np.ndarray | None = None
    ) -> Words:
        """Split into runs of ``word_bytes``, also breaking before each offset in ``cuts``."""
        in_word = np.frombuffer(
            self.data.tobytes().translate(word_bytes.tobytes()), bool
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        if cuts is not None:
            continues_word[cuts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Words as offsets into ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        offsets = np.full(2 * len(self.starts) + 1, len(self.data))
        offsets[:-1:2], offsets[1::2] = self.starts, self.ends
        words_and_gaps = Texts(self.data, offsets).to_arrow()
        return words_and_gaps.take(np.arange(0, len(offsets) - 1, 2))

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their codes and the vocabulary."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each byte string, deterministic across tasks."""
    return np.fromiter(
        map(xxh3_64_intdigest, to_bytes_list(vocabulary)), np.uint64, len(vocabulary)
    )


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a binary column to a list; several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()
