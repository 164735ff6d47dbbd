from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64

from tests.llm.support import (
    documents,
    edge_case_documents,
    random_text,
    read_documents,
    utf8,
)
from tests.support import assert_same_rows
from touchledger.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from touchledger.llm.queries import simhash_groups
from touchledger.llm.simhash import drop_near_duplicates, simhash_components
from touchledger.plans.literals import literal_table


def reference_simhash(text: str | None) -> int:
    words = utf8(text).lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def pairs_within_distance(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in product(fingerprints, fingerprints)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_simhash_dedup(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = groups(
        distinct_fingerprints, pairs_within_distance(distinct_fingerprints, 4)
    )

    def get_min_doc_id(fp: int) -> int | None:
        return min(
            {
                doc_id
                for doc_id, other_fp in doc_fingerprints
                if other_fp in components[fp]
            }
            - {None},
            default=None,
        )

    return [
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    ]


def test_edge_cases_match_brute_force(spark):
    rows = edge_case_documents()
    assert_same_rows(
        simhash_components(documents(spark, rows)).collect(),
        brute_force_simhash_dedup(rows),
    )


def test_query_matches_brute_force_on_realistic_corpus(spark, test_data):
    expected = brute_force_simhash_dedup(read_documents(test_data / "sf0.01"))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(
        simhash_groups(spark, str(test_data / "sf0.01")).collect(), expected
    )


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(0, 1024), (4, 1024), (4, 16), (7, 64)]
)
def test_connected_components_match_all_pairs_search(
    strained_spark, distance, tile_rows
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(30):
        current_fp = rng.getrandbits(64)
        for _ in range(12):
            current_fp ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(3, 8))
            )
            fingerprints.add(current_fp)
    # These fingerprints share most bits, which skews the buckets and forces uneven thresholds.
    fingerprints |= {rng.getrandbits(26) << 20 for _ in range(700)}
    signed_fps = [fp - 2**63 for fp in fingerprints]
    fingerprints_df = literal_table(
        strained_spark, [[fp] for fp in signed_fps], "fingerprint bigint"
    )
    edges = find_hamming_edges(fingerprints_df, distance, tile_rows).collect()
    assert groups(signed_fps, edges) == groups(
        signed_fps, pairs_within_distance(signed_fps, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    fingerprints_df = literal_table(
        spark, [[fp] for fp in range(512)], "fingerprint bigint"
    )
    assert (
        find_hamming_edges(fingerprints_df, 4).count()
        < len(pairs_within_distance(range(512), 4)) / 20
    )


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 40, 5)).cumsum(axis=2)
    thresholds, min_costs = allocate_thresholds(costs)

    def total_cost(point: int, allocation) -> float:
        return sum(
            costs[partition, point, t]
            for partition, t in enumerate(allocation)
            if t >= 0
        )

    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for point, allocation in enumerate(thresholds.T):
        assert tuple(allocation) == min(
            valid_allocations,
            key=lambda candidate, idx=point: total_cost(idx, candidate),
        )
        assert min_costs[point] == pytest.approx(total_cost(point, allocation))


def test_correlated_bits_share_a_partition():
    bit_groups = np.arange(64) % 4
    partitions = group_correlated_bits(
        np.where(bit_groups[:, None] == bit_groups, -0.8, 0.05), 4
    )
    assert sorted(np.concatenate(partitions)) == list(range(64))
    assert all(len(set(bit_groups[partition])) == 1 for partition in partitions)


def test_keeps_one_row_per_cluster(spark):
    text = random_text(1, 3000)
    other_text = random_text(2, 100)
    rows = [
        (5, text + " x"),
        (3, text),
        (3, text),
        (None, text),
        (3, other_text),
        (8, None),
        (9, " "),
    ]
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df["doc_id", "text"].collect(), [(3, text), (3, other_text), (8, None)]
    )


def test_empty_input(spark):
    assert simhash_components(documents(spark, [])).collect() == []
