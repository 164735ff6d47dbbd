from __future__ import annotations

import random
import re
from collections import Counter
from itertools import compress

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    removed_spans,
    sha256,
    read_documents,
    utf8,
)
from tests.support import assert_same_rows
from touchledger.llm.queries import repeated_bytes
from touchledger.llm.suffix_dedup import (
    ShardingConfig,
    _search_shards,
    _find_shared_segments,
    _split_skewed_anchors,
    remove_repeated_bytes,
    strip_repeated_spans,
)


def brute_force_suffix_dedup(rows, window: int) -> list[tuple]:
    def byte_ngrams(text: bytes) -> list[bytes]:
        return [text[start : start + window] for start in range(len(text) - window + 1)]

    counts = Counter(ngram for _, text in rows for ngram in byte_ngrams(utf8(text)))
    result = []
    for doc_id, text in rows:
        content = utf8(text)
        keep_mask = bytearray([1]) * len(utf8(text))
        for start, ngram in enumerate(byte_ngrams(content)):
            if counts[ngram] > 1:
                keep_mask[start : start + window] = bytes(window)
        spans = removed_spans(keep_mask)
        retained_bytes = bytes(compress(content, keep_mask))
        result.append((doc_id, len(content), keep_mask.count(0), spans, retained_bytes))
    return result


def brute_force_suffix_dedup_with_passages(
    rows, window: int, passage_words: int
) -> list[tuple]:
    def word_ngrams(text: str | None) -> list[bytes]:
        tokens = utf8(text).split()
        return [
            b" ".join(tokens[first : first + passage_words])
            for first in range(len(tokens) - passage_words + 1)
        ]

    counts = Counter(passage for _, text in rows for passage in word_ngrams(text))
    result = []
    for (doc_id, text), (*_, spans, _) in zip(
        rows, brute_force_suffix_dedup(rows, window), strict=True
    ):
        word_offsets = [word.span() for word in re.finditer(rb"\S+", utf8(text))]
        word_keep_mask, keep_mask = bytearray([1]) * len(word_offsets), bytearray(
            [1]
        ) * len(utf8(text))
        for first, passage in enumerate(word_ngrams(text)):
            if counts[passage] > 1:
                word_keep_mask[first : first + passage_words] = bytes(passage_words)
        passage_spans = [
            (word_offsets[first][0], word_offsets[end - 1][1])
            for first, end in removed_spans(word_keep_mask)
        ]
        for start, end in spans + passage_spans:
            keep_mask[start:end] = bytes(end - start)
        result.append(
            (
                doc_id,
                text and bytes(compress(utf8(text), keep_mask)).decode(errors="ignore"),
            )
        )
    return result


def test_edge_case_documents_match_brute_force(spark):
    rows = edge_case_documents()
    result = remove_repeated_bytes(documents(spark, rows))
    assert_same_rows(result.collect(), brute_force_suffix_dedup(rows, 400))


@pytest.mark.parametrize("window", [1, 7, 70])
def test_skewed_anchors_and_spilled_shards_match_brute_force(strained_spark, window):
    rng = random.Random(window)
    phrases = [random_text(seed, rng.randint(1, 25), 40) for seed in range(12)]
    phrases += ["ab" * 60, "é" * 90]
    rows = [
        (
            doc_id,
            "".join(rng.choice(phrases) + chr(200 + doc_id) for _ in range(doc_id % 5)),
        )
        for doc_id in range(120)
    ]
    small_shard_config = ShardingConfig(
        shard_bytes=6000, anchor_segments=3, memory_bytes=4000
    )
    result = remove_repeated_bytes(
        documents(strained_spark, rows), window, small_shard_config
    )
    assert_same_rows(result.collect(), brute_force_suffix_dedup(rows, window))


def test_oversized_shard_stays_within_memory_limit(tmp_path):
    rng, allocated_bytes = random.Random(0), []
    texts = [bytes(rng.choices(b"abcdefgh", k=200)) for _ in range(800)]
    texts[0], texts[-1] = b"<" + texts[0], b"<<<" + texts[0][10:60] + b">"

    def generate_batches():
        for start in range(0, len(texts), 10):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "anchor": n // 3,
                        "digest": b"%04d" % n,
                        "text": texts[n],
                        "copies": 1,
                    }
                    for n in range(start, start + 10)
                ]
            )

    single_shard_config = ShardingConfig(shard_bytes=1 << 30, memory_bytes=20_000)
    result_batches = _search_shards(
        generate_batches(), 40, single_shard_config, str(tmp_path)
    )
    runs = [run for columns in result_batches for run in zip(*columns, strict=True)]
    assert runs == [(b"0000", 11, 21), (b"0799", 3, 13)]
    assert max(allocated_bytes) - allocated_bytes[0] < single_shard_config.memory_bytes
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_skewed_periodic_passage_splits_into_few_segments(spark):
    rows = [
        (n, f"{random_text(n, 30)} {'of the ' * (100 + n % 9)}{random_text(n, 40)}")
        for n in range(200)
    ]
    docs = documents(spark, rows)
    assert _split_skewed_anchors(
        _find_shared_segments(docs, 400), 400, limit=50
    ).count() < 12 * len(rows)
    result = remove_repeated_bytes(docs, sharding=ShardingConfig(anchor_segments=50))
    assert_same_rows(result.collect(), brute_force_suffix_dedup(rows, 400))


def test_window_length_is_exact_and_respects_document_boundaries(spark):
    first, second, third = (
        "".join(random.Random(n).choices("abcdef", k=400)) for n in range(3)
    )
    rows = [
        *[(1, f"1{first}2"), (2, f"3{first}4")],
        *[(3, f"1{second[1:]}2"), (4, f"3{second[1:]}4")],
        *[(5, third[:200]), (6, third[200:]), (7, third)],
        *[(8, "x" * 401), (9, "y" * 400)],
    ]
    result = remove_repeated_bytes(documents(spark, rows).coalesce(1))
    assert dict(result.where("n_removed > 0")["doc_id", "n_removed"].collect()) == {
        1: 400,
        2: 400,
        8: 401,
    }


def test_strips_whole_characters_and_preserves_other_columns(spark):
    # "é" and "è" share a UTF-8 lead byte, so that byte is part of the repeated span.
    rows = [
        (1, "A repeated passage é!"),
        (2, "B repeated passage è?"),
        (3, None),
        (None, "alone"),
    ]
    docs = documents(spark, [*rows, (4, "twice the same"), (4, "twice the same")])
    docs = docs.withColumn("n_chars", lit(-1))
    cleaned_df = strip_repeated_spans(docs, window=10)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [
        (1, "A!", 2),
        (2, "B?", 2),
        (3, None, -1),
        (None, "alone", -1),
        *[(4, "", 0)] * 2,
    ]
    assert_same_rows(
        cleaned_df["doc_id", "text", "n_chars", "spans"].collect(),
        [(*row, "spans") for row in expected],
    )


def test_removes_duplicate_passages_regardless_of_whitespace_and_doc_id(spark):
    first, second, third = (random_text(seed, 55) for seed in (10, 11, 12))
    rows = [
        *edge_case_documents(),
        *[(20, f"é {first}"), (21, first.replace(" ", "\r\n\t") + " 語")],
        *[(None, f"a {second} b"), (None, f"c {second} d")],
        (22, f"{third} and again {third}"),
    ]
    cleaned_df = strip_repeated_spans(documents(spark, rows), passage_words=50)
    expected = brute_force_suffix_dedup_with_passages(rows, 400, 50)
    assert [text for _, text in expected[-5:]] == [
        "é ",
        " 語",
        "a  b",
        "c  d",
        " and again ",
    ]
    assert_same_rows(cleaned_df["doc_id", "text"].collect(), expected)


@pytest.mark.parametrize("words", [1, 6])
def test_overlapping_substrings_and_passages_are_detected_in_original_text(
    strained_spark, words
):
    rng = random.Random(words)
    phrases = [random_text(seed, rng.randint(1, 25), 40) for seed in range(12)]
    phrases += ["a b " * 9, "é" * 90]
    rows = [
        (n, "".join(rng.choice(phrases) + rng.choice(" \n-") for _ in range(n % 5)))
        for n in range(120)
    ]
    docs = documents(strained_spark, rows)
    small_shard_config = ShardingConfig(6000, anchor_segments=8)
    cleaned_df = strip_repeated_spans(docs, 70, small_shard_config, passage_words=words)
    expected = brute_force_suffix_dedup_with_passages(rows, 70, words)
    assert_same_rows(cleaned_df["doc_id", "text"].collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_realistic_corpus(spark, test_data):
    expected = brute_force_suffix_dedup(read_documents(test_data / "sf0.001"), 400)
    assert any(row[2] for row in expected)
    assert_same_rows(
        repeated_bytes(spark, str(test_data / "sf0.001")).collect(),
        [
            (*leading_fields, len(spans), sha256(retained_bytes))
            for *leading_fields, spans, retained_bytes in expected
        ],
    )
