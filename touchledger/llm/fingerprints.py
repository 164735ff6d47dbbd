"""Document fingerprints from prefix polynomial hashes (Karp and Rabin, 1987).

One pass over a text computes the hash of every prefix. The hash of any span can be derived from
two entries, so spans are compared in constant time, and the longest common extension of two
positions is found by binary search. Positions and lengths are measured in code points.

Hashes are computed modulo three primes, 93 bits in total. Equal spans always have equal hashes. The
bases are fixed so that fingerprints can be persisted; they do not resist adversarial collisions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchledger.llm.arrays import lengths_to_bounds
from touchledger.llm.corpus import text_bytes
from touchledger.llm.tasks import make_arrow_udf
from touchledger.llm.words import to_bytes_list

# The three largest primes below 2 ** 31, each with an arbitrary base larger than any code point.
_PRIMES_AND_BASES = (
    (2147483647, 950706376),
    (2147483629, 1327217885),
    (2147483587, 1583458089),
)
_BLOCK_BITS = 16
_BLOCK = 1 << _BLOCK_BITS
_FINGERPRINT_TYPE = (
    "struct<n_chars: bigint, fingerprint: string, comparisons: array<struct<"
    "fingerprint: string, common_prefix: bigint, common_suffix: bigint, likeness: double>>>"
)


@cache
def _powers(base: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < _BLOCK:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers


def _mod_pow(base: int, exponents: np.ndarray, prime: int) -> np.ndarray:
    high = _powers(pow(base, _BLOCK, prime), prime)[exponents >> _BLOCK_BITS]
    return high * _powers(base, prime)[exponents & (_BLOCK - 1)] % prime


def _prefix_array(symbols: np.ndarray, prime: int, base: int) -> np.ndarray:
    """Return prefix hashes: entry ``i`` sums ``(symbols[j] + 1) * base ** j`` over ``j < i``."""
    prefixes = np.zeros(len(symbols) + 1, np.int32)
    for start in range(0, len(symbols), _BLOCK):
        block = symbols[start : start + _BLOCK].astype(np.int64) + 1
        block_prefixes = (
            np.cumsum(block * _powers(base, prime)[: len(block)] % prime) % prime
        )
        shifted = block_prefixes * pow(base, start, prime) + prefixes[start]
        prefixes[start + 1 : start + 1 + len(block)] = shifted % prime
    return prefixes


class PrefixHashes:
    """Prefix hash arrays for a text column. Methods take and return one value per text."""

    def __init__(self, column: pa.Array):
        texts = [text.decode(errors="replace") for text in to_bytes_list(column)]
        symbols = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._origins = lengths_to_bounds(self.lengths)[:-1]
        self._prefixes = [
            _prefix_array(symbols, *hash_params) for hash_params in _PRIMES_AND_BASES
        ]

    def span_hashes(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Return one row of residues per span. Spans must lie within their texts."""
        offsets = self._origins + starts
        residues = []
        for prefixes, (prime, base) in zip(
            self._prefixes, _PRIMES_AND_BASES, strict=True
        ):
            prefix_diff = (
                prefixes[offsets + lengths].astype(np.int64) - prefixes[offsets]
            )
            residues.append(
                prefix_diff * _mod_pow(pow(base, -1, prime), offsets, prime) % prime
            )
        return np.column_stack(residues)

    def fingerprints(self) -> list[str]:
        """Encode the length and three residues of each full text as 32 hexadecimal digits."""
        fields = np.column_stack(
            [self.lengths, self.span_hashes(0, self.lengths)]
        ).astype(">u4")
        return [row.tobytes().hex() for row in fields]

    def extension(
        self,
        positions: np.ndarray,
        other: PrefixHashes,
        other_positions: np.ndarray,
        backward=False,
    ) -> np.ndarray:
        """Return the match length after the two positions, or before them if ``backward``."""
        remaining = np.minimum(
            self.lengths - positions, other.lengths - other_positions
        )
        high = np.minimum(positions, other_positions) if backward else remaining
        low = np.zeros_like(high)
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backward else 0
            hashes = self.span_hashes(positions - shift, mid)
            matches = (hashes == other.span_hashes(other_positions - shift, mid)).all(
                axis=1
            )
            low = np.where(matches, mid, low)
            high = np.where(matches, high, mid - 1)
        return low


def fingerprint_documents(
    docs: DataFrame, compare_with: Sequence[str] = ()
) -> DataFrame:
    """Fingerprint each ``text`` and compare it with the ``compare_with`` columns of the same row.

    Adds or replaces ``n_chars``, ``fingerprint`` and ``comparisons``, an array with one entry per
    compared column: its ``fingerprint``, the non-overlapping ``common_prefix`` and
    ``common_suffix`` lengths, and ``likeness``, the fraction of the longer text that they cover.

    Null texts are treated as empty, and two empty texts have ``likeness`` 1. Rows are processed
    independently, regardless of id; a text needs about 20 bytes of memory per code point.
    """

    def fingerprint_batch(texts: pa.Array, *other_columns: pa.Array) -> list[tuple]:
        hashes = PrefixHashes(texts)
        column_comparisons = [
            _compare(hashes, PrefixHashes(column)) for column in other_columns
        ]
        rows = zip(
            hashes.lengths.tolist(),
            hashes.fingerprints(),
            *column_comparisons,
            strict=True,
        )
        return [
            (length, fingerprint, comparisons)
            for length, fingerprint, *comparisons in rows
        ]

    fingerprint_udf = make_arrow_udf(
        docs.sparkSession, fingerprint_batch, _FINGERPRINT_TYPE
    )
    result = fingerprint_udf(*map(text_bytes, ["text", *compare_with]))
    output_cols = "n_chars", "fingerprint", "comparisons"
    return docs.withColumns({name: result[name] for name in output_cols})


def _compare(left: PrefixHashes, right: PrefixHashes) -> list[tuple]:
    start = np.zeros_like(left.lengths)
    prefix = left.extension(start, right, start)
    suffix = left.extension(left.lengths, right, right.lengths, backward=True)
    suffix = np.minimum(suffix, np.minimum(left.lengths, right.lengths) - prefix)
    max_len = np.maximum(left.lengths, right.lengths)
    similarity = np.divide(
        prefix + suffix, max_len, out=np.ones(len(max_len)), where=max_len > 0
    )
    columns = (
        right.fingerprints(),
        prefix.tolist(),
        suffix.tolist(),
        similarity.tolist(),
    )
    return list(zip(*columns, strict=True))


def compare_spans(pairs: DataFrame) -> DataFrame:
    """Compare ``text`` at ``start`` with ``other_text`` at ``other_start`` (both zero-based).

    Adds or replaces ``equal`` (both spans of ``length`` are in bounds and match), and the match
    lengths ``forward`` and ``backward`` from the starts. All three are null if a start is null or
    out of bounds, and ``equal`` is false for a null or negative length.
    """

    def compare_batch(
        texts: pa.Array, other_texts: pa.Array, *span_arrays: pa.Array
    ) -> pa.Array:
        left = PrefixHashes(texts)
        right = PrefixHashes(other_texts)
        start, other_start, length = (
            column.fill_null(-1).to_numpy() for column in span_arrays
        )
        remaining = np.minimum(left.lengths - start, right.lengths - other_start)
        valid_start = (start >= 0) & (other_start >= 0) & (remaining >= 0)
        valid_span = valid_start & (length >= 0) & (length <= remaining)
        start = start * valid_start
        other_start = other_start * valid_start
        length = length * valid_span
        matches = left.span_hashes(start, length) == right.span_hashes(
            other_start, length
        )
        result_arrays = [
            valid_span & matches.all(axis=1),
            left.extension(start, right, other_start),
            left.extension(start, right, other_start, backward=True),
        ]
        return pa.StructArray.from_arrays(
            result_arrays, output_cols, mask=pa.array(~valid_start)
        )

    output_cols = ["equal", "forward", "backward"]
    return_type = "struct<equal: boolean, forward: bigint, backward: bigint>"
    span_cols = (col(name).cast("long") for name in ("start", "other_start", "length"))
    compare_udf = make_arrow_udf(pairs.sparkSession, compare_batch, return_type)
    result = compare_udf(text_bytes(), text_bytes("other_text"), *span_cols)
    return pairs.withColumns({name: result[name] for name in output_cols})
