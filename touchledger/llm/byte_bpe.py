"""Byte-level BPE with tiktoken and a local rank file.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per document,
which a data loader reads with ``numpy.frombuffer``.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchledger.llm.corpus import select_id_and_text
from touchledger.llm.tasks import make_arrow_udf, map_chunks
from touchledger.llm.vocabularies import broadcast_vocabulary
from touchledger.llm.words import to_bytes_list

# Pre-tokenization pattern for GPT-2 style rank files. BPE merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SEGMENT_CHARS = 1 << 14

# Positions where a split pattern match always ends: before whitespace that follows non-whitespace,
# and before punctuation that follows a letter. These ranges (Latin, kana, Han and Hangul) are
# letters in every version of Unicode, so it does not matter which one tiktoken was built with.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})"
    r"|(?<=[A-Za-zぁ-ゖァ-ヺ一-龥가-힣])(?=\p{P})"
)
_SPACE_RUN = regex.compile(r"\p{White_Space}+")
_DECODE_BATCH_SIZE = 1 << 16


def split_at_safe_boundaries(text: str, segment_chars: int) -> Iterator[str]:
    """Split text about every ``segment_chars`` characters without changing its tokenization."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class ByteBpe:
    """A byte-level BPE codec built from the contents of a rank file."""

    def __init__(self, rank_file: str):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        shared_kwargs = {"mergeable_ranks": ranks, "special_tokens": {}}
        self._by_pattern = tiktoken.Encoding(
            "by_pattern", pat_str=SPLIT_PATTERN, **shared_kwargs
        )
        self._as_one_match = tiktoken.Encoding(
            "as_one_match", pat_str="(?s).+", **shared_kwargs
        )

    def encode(self, text: str, segment_chars: int = SEGMENT_CHARS) -> bytes:
        return b"".join(
            np.array(ids, "<u4").tobytes()
            for segment in split_at_safe_boundaries(text, segment_chars)
            for ids in self._encode_segment(segment, segment_chars)
        )

    def _encode_segment(self, segment: str, segment_chars: int) -> Iterator[list[int]]:
        """Encode a segment, isolating long whitespace runs that overflow tiktoken's matcher."""
        start = 0
        for run in (
            _SPACE_RUN.finditer(segment) if len(segment) > 2 * segment_chars else ()
        ):
            if len(run[0]) > segment_chars:
                # The split pattern leaves the last space of a run for the next match.
                end = run.end() - (run.end() < len(segment))
                yield self._by_pattern.encode_ordinary(segment[start : run.start()])
                yield self._as_one_match.encode_ordinary(segment[run.start() : end])
                start = end
        yield self._by_pattern.encode_ordinary(segment[start:])

    def decode(self, token_ids: bytes) -> bytes:
        ids = np.frombuffer(token_ids, "<u4")
        return b"".join(
            self._by_pattern.decode_bytes(
                ids[start : start + _DECODE_BATCH_SIZE].tolist()
            )
            for start in range(0, len(ids), _DECODE_BATCH_SIZE)
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: str) -> ByteBpe:
    return ByteBpe(rank_file)


def encode_documents(
    docs: DataFrame, rank_file: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Encode every text as tiktoken would, returning ``doc_id``, ``n_tokens`` and ``token_ids``.

    Special token strings are encoded as ordinary text. Null and empty texts have no tokens, and
    invalid UTF-8 is replaced with U+FFFD. Long texts are encoded in segments of about
    ``segment_chars``, which never changes the token ids. Every row is encoded regardless of its id.
    """
    if segment_chars < 1:
        raise ValueError("segment_chars must be at least 1")
    broadcast_ranks = broadcast_vocabulary(docs.sparkSession, rank_file)

    def encode(chunk: pa.RecordBatch) -> Sequence:
        codec = _get_codec(broadcast_ranks.value)
        texts = (text.decode(errors="replace") for text in to_bytes_list(chunk["text"]))
        encoded = [codec.encode(text, segment_chars) for text in texts]
        return chunk["doc_id"], [len(ids) // 4 for ids in encoded], encoded

    return map_chunks(
        select_id_and_text(docs),
        encode,
        "doc_id bigint, n_tokens bigint, token_ids binary",
    )


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add or replace ``decoded``, the raw bytes decoded from ``token_ids`` (empty for null).

    The result is binary rather than text because a slice of a document's ids can end mid-character.
    """
    broadcast_ranks = broadcast_vocabulary(encoded.sparkSession, rank_file)

    def decode(token_ids: pa.Array) -> list[bytes]:
        codec = _get_codec(broadcast_ranks.value)
        return [codec.decode(ids or b"") for ids in to_bytes_list(token_ids)]

    decode_udf = make_arrow_udf(encoded.sparkSession, decode, "binary")
    return encoded.withColumn("decoded", decode_udf(col("token_ids")))
