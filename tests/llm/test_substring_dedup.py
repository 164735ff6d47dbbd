from __future__ import annotations

import random
from itertools import compress

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    removed_spans,
    utf8,
)
from tests.support import assert_matches_sql, assert_same_rows
from touchledger.llm.queries import repeated_passages
from touchledger.llm.substring_dedup import remove_repeated_passages
from touchledger.llm.winnowing import winnow
from touchledger.specs import read_relations, build_statement


def brute_force_substring_dedup(rows, window: int) -> list[tuple]:
    def sliding_windows(words: list[bytes]) -> list[bytes]:
        return [
            b" ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]

    min_id_by_passage: dict[bytes, int] = {}
    for doc_id, text in rows:
        for passage in (
            sliding_windows(utf8(text).split()) if doc_id is not None else ()
        ):
            min_id_by_passage[passage] = min(
                doc_id, min_id_by_passage.get(passage, doc_id)
            )
    result = []
    for doc_id, text in rows:
        words = utf8(text).split()
        keep_mask = bytearray([1]) * len(words)
        for start, passage in enumerate(sliding_windows(words)):
            if doc_id is not None and min_id_by_passage[passage] < doc_id:
                keep_mask[start : start + window] = bytes(window)
        spans = removed_spans(keep_mask)
        kept_text = b" ".join(compress(words, keep_mask))
        result.append(
            (doc_id, len(words), keep_mask.count(0), spans, kept_text.decode())
        )
    return result


def test_edge_cases_match_brute_force(spark):
    rows = edge_case_documents()
    result_df = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(result_df.collect(), brute_force_substring_dedup(rows, 50))


@pytest.mark.parametrize(
    ("window", "group_rows"), [(1, 4096), (9, 4096), (9, 40), (14, 25)]
)
def test_small_vocabulary_texts_match_brute_force(strained_spark, window, group_rows):
    rng = random.Random(window)
    rows = [
        (n, random_text(n, rng.randint(0, 60), vocabulary=2 + n % 2))
        for n in range(150)
    ]
    rows += [
        (200 + n, "a b c "[: 2 + 2 * (n % 3)] * rng.randint(3, 40)) for n in range(20)
    ]
    result_df = remove_repeated_passages(
        documents(strained_spark, rows), window, group_rows
    )
    assert_same_rows(result_df.collect(), brute_force_substring_dedup(rows, window))


def test_finds_duplicate_when_source_is_not_first_document_with_anchor(spark):
    shared_text = random_text(1, 46)
    prefix = random_text(2, 2)
    suffix = random_text(3, 2)
    rows = [
        (1, f"{random_text(4, 30)} {shared_text} {random_text(5, 30)}"),
        (2, f"{prefix} {shared_text} {random_text(6, 30)}"),
        (3, f"{random_text(7, 30)} {shared_text} {suffix}"),
        (4, f"{prefix} {shared_text} {suffix}"),
        (5, f"x {prefix}\n{shared_text}\t{suffix} y"),
    ]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert result_df.where("n_removed > 0")[
        "doc_id", "n_removed", "kept_text"
    ].collect() == [(5, 50, "x y")]


def test_identical_windows_have_same_anchors_at_any_offset():
    passage = np.random.default_rng(0).integers(0, 4, 50_000).astype(np.uint8)
    symbols = np.concatenate([passage[:7], passage, passage])
    anchors = winnow(symbols, np.array([0, 7, 50_007, 100_007]), window=40, gram=5)
    first = anchors.select(anchors.text == 1)
    second = anchors.select(anchors.text == 2)
    assert first.windows.sum() == 50_000 - 39 and len(anchors.text) == 2 * len(
        first.text
    )
    assert np.array_equal(first.value, second.value)
    assert np.array_equal(first.place + 50_000, second.place)


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, test_data):
    data_dir = test_data / "sf0.01"
    sql = build_statement("repeated_passages", read_relations())
    assert_matches_sql(repeated_passages(spark, str(data_dir)), data_dir, sql)
