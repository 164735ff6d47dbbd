"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from touchledger.llm.words import Texts, to_bytes_list, byte_class

# Preprocessing config of CLIP-style tokenizers. They ignore case and whitespace, and no token spans
# from letters into punctuation, so a text's token ids are the concatenation of its words' ids.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_LETTERS = byte_class(string.ascii_letters.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
_CACHE_BYTES = 48 << 20
_ENCODE_BATCH_SIZE = 1024


class WordTokenizer:
    """A caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    Special token strings are treated as ordinary text. Tokenizers not known to support per-word
    encoding fall back to encoding whole texts, which is several times slower.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        config = json.loads(tokenizer_json)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        self.wordwise = (normalizers, pre_tokenizers) == (
            _WORDWISE_NORMALIZERS,
            _WORDWISE_PRE_TOKENIZERS,
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        if not self.wordwise:
            packed = Texts.of(self._packed_ids(column))
            return packed.data.view("<u4"), packed.bounds // 4
        texts = _lowercase_ascii(Texts.of(column))
        punct_positions = np.flatnonzero(_PUNCTUATION[texts.data])
        words = texts.words(
            cuts=punct_positions[_LETTERS[texts.data[punct_positions - 1]]]
        )
        codes, vocabulary = words.encode()
        packed = Texts.of(self._cached_ids(vocabulary).take(codes))
        return packed.data.view("<u4"), packed.bounds[words.bounds] // 4

    def _cached_ids(self, words: pa.Array) -> pa.Array:
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        word_indices = pc.index_in(self._known_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        self._known_words, self._known_ids = (
            pa.concat_arrays([self._known_words, new_words]),
            pa.concat_arrays([self._known_ids, self._packed_ids(new_words)]),
        )
        return self._known_ids.take(cache_indices)

    def _packed_ids(self, texts: pa.Array) -> pa.Array:
        packed = [pa.array([], pa.large_binary())]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = to_bytes_list(texts[start : start + _ENCODE_BATCH_SIZE])
            decoded = [text.decode(errors="replace") for text in batch]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
            )
            id_bytes = ids.values.to_numpy().astype("<u4").view(np.uint8)
            packed.append(Texts(id_bytes, ids.offsets.to_numpy() * 4).to_arrow())
        return pa.concat_arrays(packed)


def _lowercase_ascii(texts: Texts) -> Texts:
    """Lowercase A-Z, except before a possible combining mark, as composition can depend on case."""
    lowercased = texts.lower_ascii().data
    accented_positions = np.flatnonzero(texts.data[1:] >= 0xCC)
    lowercased[accented_positions] = texts.data[accented_positions]
    return Texts(lowercased, texts.bounds)
