from __future__ import annotations

import base64
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from tests.llm.support import (
    documents,
    edge_case_documents,
    sha256,
    read_documents,
    utf8,
)
from tests.support import assert_same_rows
from touchledger.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    decode_documents,
    encode_documents,
)
from touchledger.llm.queries import BYTE_RANKS_FILE, byte_bpe_round_trip
from touchledger.llm.vocabularies import vocabulary_path
from touchledger.plans.literals import literal_table


@pytest.fixture(scope="module")
def rank_file() -> str:
    return Path(os.environ["TOKENIZER_DIR"], BYTE_RANKS_FILE).read_text()


@pytest.fixture(scope="module")
def library_ids(rank_file):
    """Return a reference encoder that packs the IDs from one tiktoken call on the full text."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, rank_file.splitlines())
    }
    reference_tokenizer = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(text: str | None) -> bytes:
        ids = reference_tokenizer.encode_ordinary(text or "")
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


def test_edge_cases_match_tiktoken_and_round_trip(spark, library_ids):
    rows = [*edge_case_documents(), (30, "a <|endoftext|> b")]
    ranks_path = vocabulary_path(BYTE_RANKS_FILE)
    result_df = decode_documents(
        encode_documents(documents(spark, rows), ranks_path), ranks_path
    )
    expected = [
        (doc_id, len(library_ids(text)) // 4, library_ids(text), utf8(text))
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.collect(), expected)


def test_segmentation_preserves_token_ids(rank_file, library_ids):
    codec, rng = ByteBpe(rank_file), random.Random(0)
    fragments = [
        *"aZé語か。,'!1 \n\t\x1c\x85\u00a0\u3000\u0301😀",
        "'s",
        "'ll",
        "the",
        "\n" * 9,
        " " * 9,
    ]
    for _ in range(3000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 25)))
        assert codec.encode(text, rng.randint(1, 6)) == library_ids(text), repr(text)


@pytest.mark.parametrize("unit", ["a", " ", "\n", "語", "a1"])
def test_long_text_without_split_points_round_trips(rank_file, unit):
    codec = ByteBpe(rank_file)
    text = f"x{unit * 1_100_000}y"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_partial_utf8_character_decodes_to_raw_bytes(spark, library_ids):
    df = literal_table(spark, [[library_ids("😀")[:4]], [None]], "token_ids binary")
    partial_row, null_row = decode_documents(
        df, vocabulary_path(BYTE_RANKS_FILE)
    ).collect()
    assert partial_row.decoded == "😀".encode()[:3] and null_row.decoded == b""


def test_empty_input(spark):
    ranks_path = vocabulary_path(BYTE_RANKS_FILE)
    assert (
        decode_documents(
            encode_documents(documents(spark, []), ranks_path), ranks_path
        ).collect()
        == []
    )


def test_query_matches_tiktoken_on_realistic_corpus(spark, test_data, library_ids):
    encoded = [
        (doc_id, library_ids(text), text)
        for doc_id, text in read_documents(test_data / "sf0.01")
    ]
    assert_same_rows(
        byte_bpe_round_trip(spark, str(test_data / "sf0.01")).collect(),
        [
            (doc_id, len(ids) // 4, sha256(ids), sha256(utf8(text)))
            for doc_id, ids, text in encoded
        ],
    )
