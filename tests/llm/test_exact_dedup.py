from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import documents, edge_case_documents, sha256, utf8
from tests.support import assert_matches_sql, assert_same_rows
from touchledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from touchledger.llm.queries import exact_duplicates
from touchledger.specs import read_relations, build_statement

ROWS = [*edge_case_documents(), (20, "É"), (21, "é"), (199, "Hot")]
ROWS += [(doc_id, "hot") for doc_id in range(100, 200)]


def brute_force_exact_dedup(rows) -> list[tuple]:
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[sha256(utf8(text).lower())].append(doc_id)
    result = []
    for digest, group in ids_by_digest.items():
        group.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        result += [
            (member_id, group[0], len(group), rank == 0, digest)
            for rank, member_id in enumerate(group)
        ]
    return result


@pytest.mark.parametrize("counters", [1, 3, None])
def test_dedup_is_independent_of_broadcast_size(spark, counters):
    docs = documents(spark, ROWS)
    expected = brute_force_exact_dedup(ROWS)
    assert_same_rows(mark_exact_duplicates(docs, counters).collect(), expected)
    deduped_df = drop_exact_duplicates(docs, counters)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        [(row.doc_id, sha256(utf8(row.text).lower())) for row in deduped_df.collect()],
        [(doc_id, digest) for doc_id, _, _, is_kept, digest in expected if is_kept],
    )


def test_heavy_hitters_are_exactly_the_frequent_digests(spark):
    id_col = col("id")
    skewed_key = (
        when(id_col % 3 == 0, -1).when(id_col % 10 == 1, -2).otherwise(id_col % 500)
    )
    digests_df = spark.range(30_000).withColumn(
        "digest", skewed_key.cast("string").cast("binary")
    )
    heavy_hitters = find_heavy_hitters(digests_df, id_col, counters=20).collect()
    assert_same_rows(heavy_hitters, [(b"-1", 29_997, 10_000), (b"-2", 29_981, 2_000)])


def test_misra_gries_respects_size_and_error_bounds():
    values = [int(random.Random(seed).paretovariate(0.7)) for seed in range(5000)]
    summary = misra_gries(
        (values[i : i + 300] for i in range(0, 5000, 300)), counters=9
    )
    assert len(summary) <= 9
    assert all(
        0 <= count - summary[value] <= 500 for value, count in Counter(values).items()
    )


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, test_data):
    data_dir = test_data / "sf0.1"
    sql = build_statement("exact_duplicates", read_relations())
    assert_matches_sql(exact_duplicates(spark, str(data_dir)), data_dir, sql)
