from __future__ import annotations

import random

import numpy as np
import pytest

from touchledger.llm.induced_sort import sorted_suffixes
from touchledger.llm.spill import SpillingArray, SpillingQueue, SpillWorkspace


def fibonacci_word(size: int) -> bytes:
    previous, current = b"a", b"ab"
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


def random_text(seed: int) -> bytes:
    rng = random.Random(seed)
    alphabet = rng.choice([b"ab", b"abc", b"\x00\x01\xfe\xff", bytes(range(256))])
    phrases = [bytes(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(12)]
    return b"".join(rng.choices(phrases, k=rng.randint(1, 60)))


def naive_suffix_and_lcp_arrays(text: bytes) -> tuple[list[int], list[int]]:
    def lcp_length(a: int, b: int) -> int:
        pairs = enumerate(zip(text[a:], text[b:], strict=False))
        return next((i for i, (x, y) in pairs if x != y), len(text) - max(a, b))

    suffix_array = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    return suffix_array, [
        lcp_length(a, b)
        for a, b in zip([len(text), *suffix_array], suffix_array, strict=False)
    ]


def induced_suffix_and_lcp_arrays(
    text: bytes, workspace: SpillWorkspace
) -> tuple[list[int], list[int]]:
    suffix_array, lcp_array = [], []
    for suffixes, lcp_lengths in sorted_suffixes(
        np.frombuffer(text, np.uint8), workspace
    ):
        suffix_array += suffixes.tolist()
        lcp_array += lcp_lengths.tolist()
    return suffix_array, lcp_array


TEXTS = [
    b"",
    b"a",
    b"ab",
    b"ba",
    b"aaaaaaa",
    b"abababab",
    b"mississippi",
    b"zyxwv",
    b"bab",
]
TEXTS += [fibonacci_word(900), *map(random_text, range(25))]


@pytest.mark.parametrize("memory_bytes", [200, 20_000, 1 << 24])
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, memory_bytes):
    for text in TEXTS:
        with SpillWorkspace(str(tmp_path), memory_bytes) as workspace:
            assert induced_suffix_and_lcp_arrays(
                text, workspace
            ) == naive_suffix_and_lcp_arrays(text), text


def test_shard_larger_than_memory_spills_to_disk_and_cleans_up(tmp_path):
    text = b"".join(map(random_text, range(70)))
    with SpillWorkspace(str(tmp_path), 1 << 28) as large_workspace:
        expected = induced_suffix_and_lcp_arrays(text, large_workspace)
    with SpillWorkspace(
        f"file:{tmp_path}/with space", len(text) // 8
    ) as small_workspace:
        assert induced_suffix_and_lcp_arrays(text, small_workspace) == expected
    assert (
        large_workspace.spilled_bytes == 0
        and small_workspace.spilled_bytes > 400 * small_workspace.memory_bytes
    )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_queue_pops_in_key_order_after_spilling(tmp_path):
    keys = np.random.default_rng(0).permutation(20_000)
    with SpillWorkspace(str(tmp_path), 30_000) as workspace:
        queue, popped = SpillingQueue(workspace), []
        for batch in np.array_split(keys, 37):
            queue.push(np.column_stack([np.sort(batch), -np.sort(batch)]))
        while queue.least_key() is not None:
            popped += queue.pop_below(queue.least_key() + 700).tolist()
    assert workspace.spilled_bytes and popped == [[key, -key] for key in range(20_000)]


@pytest.mark.parametrize(("memory_bytes", "spills"), [(1000, True), (1 << 20, False)])
def test_array_preserves_values_with_and_without_spilling(
    tmp_path, memory_bytes, spills
):
    with SpillWorkspace(str(tmp_path), memory_bytes) as workspace:
        array = SpillingArray(workspace, np.int64)
        for batch in np.split(np.arange(5000), [0, 3, 100, 101, 4000, 4000]):
            array.append(batch)
        assert array.finish().tolist() == list(range(5000))
        assert array.finish().tolist() == []
    assert bool(workspace.spilled_bytes) == spills
