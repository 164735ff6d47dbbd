"""Tests for the feed archive: incremental loads, change detection and crash recovery."""

from __future__ import annotations

import os
from datetime import date
from functools import partial

import pytest

from tests.support import make_hit, sale, search, collect_sorted_rows, write_log
from touchledger.functions.times import DAY
from touchledger.jobs import archive
from touchledger.jobs.archive import control_totals, load_archive, read_archive
from touchledger.storage import Location


@pytest.fixture
def load(spark, tmp_path):
    return partial(
        load_archive, spark, str(tmp_path / "in [1]"), str(tmp_path / "archive")
    )


@pytest.fixture
def totals(spark, tmp_path):
    """Return a helper that computes control totals directly from Parquet, like an external reader."""
    return lambda: collect_sorted_rows(
        control_totals(spark.read.parquet(str(tmp_path / "archive/hits")))
    )


def test_files_are_loaded_once_replaced_on_change_and_compacted(tmp_path, load, totals):
    input_dir = tmp_path / "in [1]"
    write_log(input_dir / "b é.tsv", [search("a", 0), sale(5, DAY), make_hit()])
    assert load() == ["b é.tsv"] and load() == []
    os.utime(
        write_log(input_dir / "a,*.tsv", [sale(7, 1), sale(7, 1), make_hit()]), (0, 0)
    )
    write_log(input_dir / "c.tsv", [make_hit(2)])
    assert load() == ["a,*.tsv", "c.tsv"]
    write_log(input_dir / "b é.tsv", [sale(1, 3)])
    (input_dir / "c.tsv").write_text("")
    assert load() == ["b é.tsv", "c.tsv"] and load() == []

    assert totals() == [
        ("a,*.tsv", "2025-01-06", 2, 0, 2, 14, 2),
        ("a,*.tsv", "undated", 1, 0, 0, 0, 3),
        ("b é.tsv", "2025-01-06", 1, 0, 1, 1, 1),
    ]
    assert len(list(tmp_path.glob("archive/hits/*/*.parquet"))) == 2


def test_checksums_detect_changes_regardless_of_size_and_mtime(tmp_path, load, totals):
    input_dir = tmp_path / "in [1]"
    for name in ("corrected", "reordered", "touched"):
        os.utime(write_log(input_dir / name, [sale(1, 0), sale(2, 0)]), (0, 0))
    (input_dir / "empty").write_text("")
    load()
    os.utime(write_log(input_dir / "corrected", [sale(1, 0), sale(8, 0)]), (0, 0))
    os.utime(write_log(input_dir / "reordered", [sale(2, 0), sale(1, 0)]), (0, 0))
    (input_dir / "touched").touch()
    assert load(compare_content=True) == ["corrected", "reordered"]
    assert totals() == [
        ("corrected", date(2025, 1, 6), 2, 0, 2, 9, 2),
        ("reordered", date(2025, 1, 6), 2, 0, 2, 3, 2),
        ("touched", date(2025, 1, 6), 2, 0, 2, 3, 2),
    ]


def test_compaction_skips_large_files(tmp_path, load, monkeypatch):
    monkeypatch.setattr(archive, "SMALL_FILE_BYTES", 0)
    for name in ("a.tsv", "b.tsv"):
        write_log(tmp_path / "in [1]" / name, [make_hit(0)])
        load()
    assert len(list(tmp_path.glob("archive/hits/*/*.parquet"))) == 2


@pytest.mark.parametrize("stopping_at", ["/_commits/", "/_replaced/", "/hits/day="])
def test_interrupted_load_recovers_on_next_run(
    tmp_path, load, totals, monkeypatch, stopping_at
):
    write_log(tmp_path / "in [1]/a.tsv", [make_hit()])
    load()
    write_log(tmp_path / "in [1]/b.tsv", [make_hit()])
    original_move_to = Location.move_to

    def move_or_raise(source: Location, target: Location) -> None:
        if stopping_at in target.path:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_or_raise)
        load()
    load()
    assert totals() == [(name, "undated", 1, 0, 0, 0, 1) for name in ("a.tsv", "b.tsv")]


def test_hit_columns_are_stored_unchanged(spark, tmp_path, load):
    write_log(
        tmp_path / "in [1]/a.tsv", [search("Tent", ip=" padded ", hit_time_gmt="soon")]
    )
    load()
    archive_df = read_archive(spark, str(tmp_path / "archive"))
    assert archive_df["ip", "hit_time_gmt", "keyword"].collect() == [
        (" padded ", "soon", "tent")
    ]


def test_missing_input_raises_file_not_found(load):
    with pytest.raises(FileNotFoundError, match="Input not found"):
        load()
