"""Tests for the report file and table sinks."""

from __future__ import annotations

import re
import shutil
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit, raise_error, when

from tests.support import collect_sorted_rows
from touchledger.operators.report import rank_by_revenue
from touchledger.plans.literals import literal_table
from touchledger.rules import ReportFormat
from touchledger.sinks.files import write_text_files
from touchledger.sinks.reports import (
    list_reports,
    publish_report,
    read_reports,
    write_report,
)
from touchledger.sinks.tables import (
    RETAINED_COMMITS,
    TableSet,
    save_table,
    update_tables,
)
from touchledger.storage import Location

HEADER = b"Search Engine Domain\tSearch Keyword\tRevenue\n"


def make_ranked_df(spark, totals):
    rows = [(domain, keyword, Decimal(revenue)) for domain, keyword, revenue in totals]
    schema = "domain string, keyword string, revenue decimal(20,2)"
    return rank_by_revenue(literal_table(spark, rows, schema))


def list_visible_files(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir() if path.suffix != ".crc")


def test_write_report_produces_expected_bytes(spark, tmp_path):
    totals = [
        ("bing.com", "zune", "250"),
        ("google.com", "ipod", "1290.5"),
        ("yahoo.com", " cd, player\\", "190"),
        ("ask.com", '5" disk', "3"),
        ("ask.com", "a\tb", "2"),
        ("ask.com", "café\nau lait", "0"),
    ]
    write_report(make_ranked_df(spark, totals), str(tmp_path / "report.tab"))
    assert list_visible_files(tmp_path) == ["report.tab"]
    assert (tmp_path / "report.tab").read_bytes() == HEADER + (
        "google.com\tipod\t1290.50\n"
        "bing.com\tzune\t250.00\n"
        "yahoo.com\t cd, player\\\t190.00\n"
        'ask.com\t"5"" disk"\t3.00\n'
        'ask.com\t"a\tb"\t2.00\n'
        'ask.com\t"café\nau lait"\t0.00\n'
    ).encode()


def test_empty_report_contains_only_header(spark, tmp_path):
    report = publish_report(make_ranked_df(spark, []), str(tmp_path))
    assert report.row_count == 0 and Path(report.path).read_bytes() == HEADER
    name_pattern = r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d_SearchKeywordPerformance\.tab"
    assert re.fullmatch(name_pattern, Path(report.path).name)


@pytest.mark.parametrize(
    "layout",
    [ReportFormat(), ReportFormat(".", ("a.b", "c", "d"), ".txt", line_end="\r\n")],
)
def test_report_written_by_multiple_tasks_round_trips(strained_spark, tmp_path, layout):
    special_chars = ["", "\r", "\r\n", "\n\n", '"', '"\n"', "\t", "\\", "."]
    totals = [
        ("e", f"{special_chars[n % 9]}{n}{special_chars[n % 7]}", n % 50)
        for n in range(3000)
    ]
    df = make_ranked_df(strained_spark, totals)
    report = publish_report(df, str(tmp_path), layout)
    assert collect_sorted_rows(
        read_reports(strained_spark, [report.path], layout).drop("file")
    ) == collect_sorted_rows(df)


def test_existing_reports_are_not_overwritten(spark, tmp_path):
    noon_in_paris = datetime(2025, 3, 1, 12, tzinfo=timezone(timedelta(hours=1)))
    first = publish_report(
        make_ranked_df(spark, []), str(tmp_path), run_time=noon_in_paris
    )
    assert first.path.endswith("/2025-03-01_11-00-00_SearchKeywordPerformance.tab")

    df = make_ranked_df(spark, [("e", "k", 1)])
    with pytest.raises(FileExistsError):
        publish_report(df, str(tmp_path), run_time=noon_in_paris)
    later_paths = [publish_report(df, str(tmp_path)).path for _ in range(3)]
    assert list_reports(spark, str(tmp_path)) == [first.path, *later_paths]
    assert Path(first.path).read_bytes() == HEADER


def test_failed_publish_leaves_no_partial_files(spark, tmp_path):
    df = make_ranked_df(spark, [("e", "k", 1)])
    with pytest.raises(Exception, match="out of disk"):
        publish_report(
            df.withColumn("domain", raise_error("out of disk")), str(tmp_path)
        )
    assert list_visible_files(tmp_path) == []


def test_concatenates_part_files_on_filesystem_with_native_concat(spark, tmp_path):
    for name in "abc":
        (tmp_path / name).write_text(name)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    hadoop_conf.set("fs.file.impl.disable.cache", "true")
    try:
        concatenated = Location(spark, str(tmp_path)).concatenate(["b", "c", "a"])
    finally:
        hadoop_conf.unset("fs.file.impl")
        hadoop_conf.unset("fs.file.impl.disable.cache")
    assert Path(concatenated.path).read_text() == "bca"


@pytest.mark.parametrize(
    "setting", [{"delimiter": "ab"}, {"header": ("a",)}, {"suffix": "/x"}]
)
def test_invalid_report_formats_are_rejected(setting):
    with pytest.raises(ValueError):
        ReportFormat(**setting)


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("touchledger.sinks.tables.PARTS_PER_MERGE", 3)
    expected = {}
    for step in range(11):
        updates = {step: step, step // 2: step}
        expected |= updates
        with update_tables(spark, str(tmp_path)) as tables:
            tables.upsert(
                "t", literal_table(spark, list(updates.items()), "k int, v int"), ["k"]
            )
    stored = TableSet(spark, str(tmp_path))
    assert dict(collect_sorted_rows(stored.read("t"))) == expected
    assert len({Path(file).parent for file in stored.read("t").inputFiles()}) == 3
    keys_df = literal_table(spark, [[4], [4], [99]], "k int")
    assert collect_sorted_rows(stored.read("t", matching=keys_df)) == [(4, expected[4])]


@pytest.mark.parametrize(("keys", "rows"), [(500, 200_000), (1250, 4_000_000)])
def test_key_lookup_reads_only_matching_parquet_pages(spark, tmp_path, keys, rows):
    with update_tables(spark, str(tmp_path)) as tables:
        tables.upsert("t", spark.range(rows, numPartitions=2), ["id"])
        matched_df = tables.read("t", matching=spark.range(0, rows, rows // keys))
        assert len(matched_df.collect()) == keys
    plan = matched_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    assert (
        plan.collectLeaves().head().metrics().apply("numOutputRows").value()
        <= keys * 2 * 16
    )


@pytest.mark.parametrize("keys", [0, 501, 3000])
def test_lookup_with_empty_or_large_key_set_returns_only_matches(spark, tmp_path, keys):
    with update_tables(spark, str(tmp_path)) as tables:
        tables.upsert("t", spark.range(2000), ["id"])
        matched_rows = tables.read("t", matching=spark.range(keys)).collect()
    assert sorted(row.id for row in matched_rows) == list(range(min(keys, 2000)))


def test_interrupted_update_leaves_tables_unchanged(spark, tmp_path):
    with update_tables(spark, str(tmp_path)) as tables:
        tables.replace("a", spark.range(2))
    with pytest.raises(KeyboardInterrupt), update_tables(
        spark, str(tmp_path)
    ) as tables:
        tables.append("a", spark.range(5))
        tables.append("b", spark.range(5))
        raise KeyboardInterrupt
    stored = TableSet(spark, str(tmp_path))
    assert stored.read("a").count() == 2 and "b" not in stored


def test_concurrent_updates_fail_on_second_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), update_tables(
        spark, str(tmp_path)
    ) as outer_update:
        outer_update.replace("a", spark.range(1))
        with update_tables(spark, str(tmp_path)) as inner_update:
            inner_update.replace("a", spark.range(2))
    assert TableSet(spark, str(tmp_path)).read("a").count() == 2


def test_rerun_overwrites_partitioned_table(spark, tmp_path):
    days_df = spark.range(4).select(
        date_from_unix_date(col("id").cast("int")).alias("day"), "id"
    )
    save_table(days_df, str(tmp_path), "t", ["day"])
    stored_df = save_table(days_df.where("id > 1"), str(tmp_path), "t", ["day"])
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        days_df.where("id > 1")
    )
    assert (
        sorted(Path(f).parent.name for f in stored_df.inputFiles())[0]
        == "day=1970-01-03"
    )

    parquet_df = spark.read.parquet(str(tmp_path / "t")).select("day", "id")
    assert collect_sorted_rows(parquet_df) == collect_sorted_rows(stored_df)
    plan = parquet_df.where("day = '1970-01-03'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_empty_partitioned_table_is_readable_as_plain_parquet(spark, tmp_path):
    save_table(spark.range(0).withColumn("day", lit(1)), str(tmp_path), "t", ["day"])
    assert spark.read.parquet(str(tmp_path / "t")).columns == ["id", "day"]


def test_part_and_commit_counts_stay_bounded_across_updates(spark, tmp_path):
    for step in range(50):
        df = literal_table(spark, [(step % 3, step)], "k int, v bigint")
        with update_tables(spark, str(tmp_path)) as tables:
            tables.append("log", df)
            tables.accumulate("sums", df, {"v": "sum"})
        assert len(list_visible_files(tmp_path / "_commits")) <= RETAINED_COMMITS
        assert all(
            len(list_visible_files(tmp_path / name)) <= 16 for name in ("log", "sums")
        )
    assert collect_sorted_rows(tables.read("log").select("v")) == [
        (step,) for step in range(50)
    ]
    assert collect_sorted_rows(tables.read("sums")) == [
        (k, sum(range(k, 50, 3))) for k in range(3)
    ]


def test_files_from_previous_application_are_not_deleted(spark, tmp_path):
    with update_tables(spark, str(tmp_path / "first")) as tables:
        tables.replace("a", spark.range(1))
    existing_paths = list(
        shutil.copytree(tmp_path / "first", tmp_path / "copy").rglob("*")
    )
    for _ in range(RETAINED_COMMITS + 1):
        with update_tables(spark, str(tmp_path / "copy")) as tables:
            tables.replace("a", spark.range(2))
    assert all(path.exists() for path in existing_paths)


def test_tasks_write_multiple_text_files_without_overwriting(strained_spark, tmp_path):
    line_no = col("id")
    lines = strained_spark.range(3000).select(
        when(line_no < 5, "small").otherwise("large").alias("file"),
        line_no.alias("line_no"),
        line_no.cast("string").alias("line"),
    )
    targets = {name: f"file:{tmp_path}/{name} é/out.gz" for name in ("small", "large")}
    write_text_files(lines, targets)
    with pytest.raises(Exception, match="FileExistsError"):
        write_text_files(lines.where("line_no < 9"), targets)
    content = [(tmp_path / f"{name} é/out.gz").read_text() for name in targets]
    assert "".join(content).split() == list(map(str, range(3000)))
