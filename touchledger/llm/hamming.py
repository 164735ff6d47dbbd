"""Hamming similarity join on 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign them thresholds of at least -1 that sum to
``distance - m + 1``. For any two fingerprints within ``distance``, at least one partition then
differs by no more than its threshold. This holds for any such thresholds, so each fingerprint uses
those with the lowest expected cost. See Qin et al., "GPH: Similarity search in Hamming space"
(2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from touchledger.llm.arrays import lengths_to_bounds, concat_ranges, batch_slices
from touchledger.llm.tasks import (
    Batches,
    map_partitions,
    sum_over_partitions,
    rebatch_by_key,
)
from touchledger.plans.scratch import materialize

BITS = 64
TILE_ROWS = 1024

# Partition widths range from 32 bits down to 16; any narrower and every bucket is oversized.
_PARTITION_COUNTS = (2, 3, 4)
# Histograms are built over slices of a partition, each at most this many bits wide.
_SLICE_BITS = 11
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 50
_ROWS_PER_BATCH = 1 << 20


def _unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    packed_bytes = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(packed_bytes, axis=1, bitorder="little")


def _bits_to_int(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _split_partition(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _SLICE_BITS))


@cache
def _flip_masks(width: int, threshold: int) -> np.ndarray:
    """Return all masks of ``width`` bits with at most ``threshold`` bits set."""
    bit_sets = (
        bits for n in range(threshold + 1) for bits in combinations(range(width), n)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.int64)


def _probe_counts(width: int, distance: int) -> np.ndarray:
    return np.array(
        list(accumulate(math.comb(width, n) for n in range(distance + 1))), float
    )


def group_correlated_bits(
    correlation: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Build equal-sized bit partitions one at a time, greedily adding the most correlated bit."""
    abs_corr = np.abs(correlation) * (1 - np.eye(BITS))
    unassigned = list(range(BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, num_partitions)):
        members: list[int] = []
        for _ in range(width):
            scores = (
                abs_corr[:, members].sum(axis=1)
                if members
                else abs_corr[:, unassigned].max(axis=1)
            )
            members.append(unassigned.pop(int(scores[unassigned].argmax())))
        partitions.append(np.array(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's minimum-cost thresholds that find all matches, and their cost.

    ``costs[p, f, t]`` is the cost of threshold ``t`` in partition ``p`` for fingerprint ``f``.
    Threshold ``t`` uses ``t + 1`` units of a ``distance + 1`` budget, and -1 has zero cost.
    """
    _, num_fingerprints, budget = costs.shape
    padded_costs = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_costs = np.full((num_fingerprints, budget + 1), np.inf)
    min_costs[:, 0] = 0
    choices = []
    for partition_costs in padded_costs:
        options = [
            partition_costs[:, : units + 1] + min_costs[:, units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.column_stack([option.argmin(axis=1) for option in options]))
        min_costs = np.column_stack([option.min(axis=1) for option in options])
    thresholds = np.empty((len(padded_costs), num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, budget)
    for partition_id in reversed(range(len(padded_costs))):
        units = choices[partition_id][np.arange(num_fingerprints), remaining]
        thresholds[partition_id], remaining = units - 1, remaining - units
    return thresholds, min_costs[:, budget]


def _cheapest_partition_count(num_fingerprints: int, distance: int) -> int:
    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        costs = _probe_counts(width, distance) * (
            _PROBE_COST + num_fingerprints / 2**width
        )
        return allocate_thresholds(np.tile(costs, (num_partitions, 1, 1)))[1][0]

    return min(_PARTITION_COUNTS, key=estimate_cost)


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions and statistics on their value distributions.

    ``rings[p][s][v, d]`` is the fraction of all fingerprints whose slice ``s`` of partition ``p``
    differs from the value ``v`` in exactly ``d`` bits.
    """

    distance: int
    population: int
    partitions: list[np.ndarray]
    rings: list[list[np.ndarray]]

    @classmethod
    def measure(cls, df: DataFrame, distance: int) -> PigeonholeIndex:
        """Build the index from fixed-size statistics over the entire ``fingerprint`` column."""
        num_fingerprints = df.count()
        partitions = group_correlated_bits(
            _bit_correlation(df, num_fingerprints),
            _cheapest_partition_count(num_fingerprints, distance),
        )
        slices = [_split_partition(partition) for partition in partitions]
        frequencies = iter(_histograms(df, sum(slices, [])) / max(num_fingerprints, 1))
        histograms = [
            [
                _distance_histograms(next(frequencies), len(bits), distance)
                for bits in partition_slices
            ]
            for partition_slices in slices
        ]
        return cls(distance, num_fingerprints, partitions, histograms)

    def thresholds(self, bits: np.ndarray) -> np.ndarray:
        """Return the probe threshold for each partition and fingerprint."""
        costs = [
            self._candidates(bits, partition_id)
            + _PROBE_COST * _probe_counts(len(partition), self.distance)
            for partition_id, partition in enumerate(self.partitions)
        ]
        return allocate_thresholds(np.stack(costs))[0]

    def _candidates(self, bits: np.ndarray, partition_id: int) -> np.ndarray:
        """Estimate the candidate count for each threshold, assuming the slices are independent."""
        num_distances = self.distance + 1
        probs = np.tile(np.eye(1, num_distances), (len(bits), 1))
        for positions, histograms in zip(
            _split_partition(self.partitions[partition_id]),
            self.rings[partition_id],
            strict=True,
        ):
            slice_probs = histograms[_bits_to_int(bits, positions)]
            probs = np.column_stack(
                [
                    (probs[:, : d + 1] * slice_probs[:, d::-1]).sum(axis=1)
                    for d in range(num_distances)
                ]
            )
        return self.population * probs.cumsum(axis=1)

    def postings(self, fingerprints: np.ndarray) -> Iterator[Sequence]:
        """Yield batches of bucket, fingerprint and a flag: true for probes, false for entries."""
        bits = _unpack_bits(fingerprints)
        for partition_id, thresholds in enumerate(self.thresholds(bits)):
            partition = self.partitions[partition_id]
            entry_buckets = _bits_to_int(bits, partition) | partition_id << 32
            yield entry_buckets, fingerprints, np.zeros(len(entry_buckets), bool)
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                masks = _flip_masks(len(partition), threshold)
                probe_indices = np.flatnonzero(thresholds == threshold)
                for chunk in np.array_split(
                    probe_indices,
                    1 + len(probe_indices) * len(masks) // _ROWS_PER_BATCH,
                ):
                    buckets = (entry_buckets[chunk, None] ^ masks).ravel()
                    yield buckets, fingerprints[chunk].repeat(len(masks)), buckets >= 0


def _bit_correlation(df: DataFrame, num_fingerprints: int) -> np.ndarray:
    def count_cooccurrences(batches: Batches) -> np.ndarray:
        matrices = (
            _unpack_bits(batch["fingerprint"].to_numpy()).astype(float)
            for batch in batches
        )
        return sum((bits.T @ bits for bits in matrices), np.zeros((BITS, BITS)))

    counts = sum_over_partitions(df, count_cooccurrences, BITS * BITS)
    joint_probs = counts.reshape(BITS, BITS) / max(num_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    return covariance / np.outer(stddev, stddev)


def _histograms(df: DataFrame, slices: list[np.ndarray]) -> np.ndarray:
    shape = len(slices), 1 << _SLICE_BITS

    def count_values(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for batch in batches:
            bits = _unpack_bits(batch["fingerprint"].to_numpy())
            counts += [
                np.bincount(_bits_to_int(bits, positions), minlength=shape[1])
                for positions in slices
            ]
        return counts

    return sum_over_partitions(df, count_values, math.prod(shape)).reshape(shape)


def _distance_histograms(
    frequencies: np.ndarray, width: int, distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    histograms = np.outer(frequencies[values], np.eye(1, distance + 1))
    for bit in range(width):
        histograms[:, 1:] += histograms[values ^ (1 << bit), :-1]
    return histograms


def find_hamming_edges(
    df: DataFrame, distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all pairs within ``distance``.

    ``df`` must be materialized and hold distinct ``fingerprint`` values. Tasks reduce their
    verified pairs to a spanning forest, so a dense cluster does not emit an edge for every pair.
    """
    if not 0 <= distance < BITS:
        raise ValueError(f"distance must be from 0 to {BITS - 1}")
    df = df.select("fingerprint")
    index = PigeonholeIndex.measure(df, distance)

    def emit_postings(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            yield from index.postings(batch["fingerprint"].to_numpy())

    def verify_candidates(batches: Batches) -> Iterator[Sequence]:
        for tiles in rebatch_by_key(batches, "tile"):
            yield from _verify_candidate_pairs(tiles, distance)

    postings = map_partitions(
        df, emit_postings, "bucket bigint, fingerprint bigint, probes boolean"
    )
    tiled = (
        _tile_skewed_buckets(postings, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return map_partitions(tiled, verify_candidates, "a bigint, b bigint")


def _tile_skewed_buckets(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Salt each skewed bucket into a grid where every probe-entry pair shares exactly one tile."""
    is_probe = col("probes")
    grids = materialize(
        postings.groupBy("bucket")
        .agg(
            ceil(count_if(is_probe) / tile_rows).alias("rows"),
            ceil(count_if(~is_probe) / tile_rows).alias("columns"),
        )
        .where(greatest("rows", "columns") > 1)
    )
    rows = greatest("rows", lit(1))
    columns = greatest("columns", lit(1))
    salt = pmod(xxhash64("fingerprint"), when(is_probe, rows).otherwise(columns))
    replica_index = explode(
        sequence(lit(0), when(is_probe, columns).otherwise(rows) - 1)
    )
    tile_coords = when(is_probe, array(salt, "across")).otherwise(array("across", salt))
    return (
        postings.join(grids, "bucket", "left")
        .withColumn("across", replica_index)
        .select(xxhash64("bucket", tile_coords).alias("tile"), "fingerprint", "probes")
    )


def _verify_candidate_pairs(tiles: pa.RecordBatch, distance: int) -> Iterator[Sequence]:
    tile = tiles["tile"].to_numpy()
    fingerprint = tiles["fingerprint"].to_numpy()
    is_probe = tiles["probes"].to_numpy(zero_copy_only=False)
    probes = fingerprint[is_probe]
    entries = fingerprint[~is_probe]
    starts = np.searchsorted(tile[~is_probe], tile[is_probe], "left")
    counts = np.searchsorted(tile[~is_probe], tile[is_probe], "right") - starts
    for chunk in batch_slices(lengths_to_bounds(counts), _ROWS_PER_BATCH):
        a = probes[chunk].repeat(counts[chunk])
        b = entries[concat_ranges(starts[chunk], counts[chunk])]
        # Each fingerprint finds all of its matches, so checking one direction is enough.
        is_match = (a < b) & (np.bitwise_count((a ^ b).view(np.uint64)) <= distance)
        yield spanning_forest(a[is_match], b[is_match])


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges linking each node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = root != np.arange(len(nodes))
    return nodes[root[non_root]], nodes[non_root]
