from __future__ import annotations

import random
from os.path import commonprefix

from pyspark.sql.functions import col

from tests.llm.support import documents, edge_case_documents, random_text
from tests.support import assert_same_rows
from touchledger.llm.fingerprints import compare_spans, fingerprint_documents
from touchledger.plans.literals import literal_table


def test_fingerprints_match_iff_texts_match(spark):
    rows = [
        *edge_case_documents(),
        (20, "\x00"),
        (21, "\x00\x00"),
        (22, "ab"),
        (23, "ba"),
    ]
    result = fingerprint_documents(
        documents(spark, rows + rows[::-1]).coalesce(3)
    ).collect()
    assert len(result) == 2 * len(rows)
    assert all(
        row.n_chars == len(row.text or "") and row.key == "key" for row in result
    )
    pairs = {(row.text or "", row.fingerprint) for row in result}
    assert (
        len(pairs) == len({text for text, _ in pairs}) == len({fp for _, fp in pairs})
    )


def test_similarity_is_fraction_covered_by_common_prefix_and_suffix(spark):
    long_text = random_text(1, 40_000)
    edited_text = f"{long_text[:150_000]}#{long_text[150_001:]}"
    rows = [
        ("abcdef", "abcxyz", 3, 0, 0.5),
        ("a😀cdef", "a😀Xdef", 2, 3, 5 / 6),
        ("aaaa", "aa", 2, 0, 0.5),
        ("same", "same", 4, 0, 1.0),
        (None, "", 0, 0, 1.0),
        ("text", None, 0, 0, 0.0),
        (
            long_text,
            edited_text,
            150_000,
            len(long_text) - 150_001,
            1 - 1 / len(long_text),
        ),
    ]
    df = literal_table(spark, [row[:2] for row in rows], "text string, revised string")
    result_df = fingerprint_documents(df, ["revised", "text"])
    revised_comparison = col("comparisons")[0]
    self_comparison = col("comparisons")[1]
    metrics = (
        revised_comparison[name]
        for name in ("common_prefix", "common_suffix", "likeness")
    )
    assert_same_rows(result_df.select("text", "revised", *metrics).collect(), rows)
    assert result_df.where(
        self_comparison["fingerprint"] != col("fingerprint")
    ).isEmpty()


def test_span_equality_and_extensions_match_direct_comparison(spark):
    rng, rows = random.Random(0), []
    for _ in range(600):
        a, b = ("".join(rng.choices("aaaé", k=rng.randint(0, 30))) for _ in "ab")
        i, j, length = (rng.choice([None, *range(-1, 14)]) for _ in range(3))
        expected = None, None, None
        if i is not None and j is not None and 0 <= i <= len(a) and 0 <= j <= len(b):
            lcp_length = len(commonprefix([a[i:], b[j:]]))
            is_equal = length is not None and 0 <= length <= lcp_length
            expected = (
                is_equal,
                lcp_length,
                len(commonprefix([a[:i][::-1], b[:j][::-1]])),
            )
        rows.append((a or None, b, i, j, length, *expected))
    schema = "text string, other_text string, start int, other_start int, length int"
    pairs_df = literal_table(spark, [row[:5] for row in rows], schema)
    assert_same_rows(compare_spans(pairs_df).collect(), rows)


def test_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
