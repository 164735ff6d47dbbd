from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents, edge_case_documents, read_documents
from tests.support import assert_same_rows
from touchledger.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_sequences,
)
from touchledger.llm.queries import PACKING_TOKENIZER_FILE, packed_pieces
from touchledger.llm.vocabularies import vocabulary_path
from touchledger.llm.word_tokens import WordTokenizer


def read_tokenizer_file(filename: str = PACKING_TOKENIZER_FILE) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def reference_token_ids(
    texts, filename: str = PACKING_TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_file(filename))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def validate_and_get_sequence_sizes(pieces, rows, capacity: int) -> list[int]:
    """Assert that pieces match the input and are packed contiguously, and return sequence sizes."""
    expected = []
    for (doc_id, _), ids in zip(
        rows, reference_token_ids(text for _, text in rows), strict=True
    ):
        for start in range(0, len(ids) + 1, capacity):
            piece_tokens = [*ids, 1][start : start + capacity]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece_tokens),
                    zlib.crc32(pack_token_ids(piece_tokens)),
                    len(ids) + 1,
                )
            )
    assert_same_rows([piece[:5] for piece in pieces], expected)

    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    sizes = []
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
        sizes.append(sum(lengths))
    return sizes


def test_packs_edge_cases_and_skewed_lengths(any_spark):
    rows = [
        *edge_case_documents(),
        *((doc_id, "the same few words") for doc_id in range(100, 900)),
    ]
    docs = documents(any_spark, rows)
    pieces = pack_documents(
        docs, vocabulary_path(PACKING_TOKENIZER_FILE), 512
    ).collect()
    assert all(zlib.crc32(piece.token_ids) == piece.ids_crc32 for piece in pieces)
    sizes = validate_and_get_sequence_sizes(pieces, rows, 512)
    assert len(sizes) <= sum(sizes) / 512 + 2


def test_query_has_low_padding_overhead(spark, test_data):
    pieces = packed_pieces(spark, str(test_data / "sf0.01")).collect()
    sizes = validate_and_get_sequence_sizes(
        pieces, read_documents(test_data / "sf0.01"), 2048
    )
    assert sum(sizes) > 0.995 * 2048 * len(sizes)


@pytest.mark.parametrize(("words", "padding"), [(2, 5), (3, 0), (7, 0)])
def test_sequence_is_padded_unless_length_is_power_of_two(spark, words, padding):
    docs = documents(spark, [(5, "cat " * words)])
    pieces_df = pack_documents(docs, vocabulary_path(PACKING_TOKENIZER_FILE), 8)
    expected_ids = [*reference_token_ids(["cat " * words])[0], 1, *[9] * padding]
    assert assemble_sequences(pieces_df, 8, pad_id=9).collect() == [
        (0, words + 1, [5], pack_token_ids(expected_ids))
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*"aJWIZéÉΣß語.,'!<=1 \n\v\x1c\x85\u00a0\u030a\u030c\u0307\u0338\x00😀"]
    fragments += ["'S", "'ll", "The"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(4000)]
    texts += ["a <|endoftext|> b", "<|ENDOFTEXT|>", "x" * 20_000]
    tokenizer = WordTokenizer(read_tokenizer_file(name))
    assert tokenizer.wordwise == (name == PACKING_TOKENIZER_FILE)
    for batch in (texts[:2000], texts[2000:]):
        ids, bounds = tokenizer.encode(pa.array(batch).cast(pa.binary()))
        assert [
            ids[start:end].tolist() for start, end in pairwise(bounds)
        ] == reference_token_ids(batch, name)


def test_subset_sum_is_optimal():
    rng = random.Random(0)
    for _ in range(300):
        length_counts = {
            length: rng.randint(0, 5) for length in rng.sample(range(1, 40), 4)
        }
        capacity = rng.randint(0, 100)
        subtotals = product(
            *(range(0, size * count + 1, size) for size, count in length_counts.items())
        )
        subset = solve_subset_sum(length_counts.items(), capacity)
        assert subset <= Counter(length_counts)
        assert sum(subset.elements()) == max(
            total for total in map(sum, subtotals) if total <= capacity
        )


def test_plan_covers_all_pieces_and_has_bounded_size():
    length_counts = {
        length: random.Random(length).randint(1, 10**9) for length in range(1, 257)
    }
    plan = list(plan_sequences(length_counts, 256))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 256
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == length_counts and len(plan) < 1024


def test_empty_input(spark):
    pieces_df = pack_documents(
        documents(spark, []), vocabulary_path(PACKING_TOKENIZER_FILE)
    )
    assert pieces_df.collect() == assemble_sequences(pieces_df).collect() == []
