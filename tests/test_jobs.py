"""End-to-end tests for the batch jobs and CLI, from input files to published results."""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests.odd_warehouse import ENGINES
from tests.support import (
    START,
    make_hit,
    make_hits_df,
    moment,
    sale,
    search,
    collect_sorted_rows,
    write_log,
)
from touchledger import ARRIVAL_ORDER, ReportFormat, Rules, attributed_purchases
from touchledger.cli import main
from touchledger.functions.times import DAY
from touchledger.jobs import incremental
from touchledger.jobs.reports import (
    daily_run_times,
    report_as_of,
    report_by_rule_set,
    report_each_file,
    report_folder,
)
from touchledger.jobs.restatement import CHANGES, CREDITED_SALES, merge_hits
from touchledger.operators.report import revenue_by_keyword
from touchledger.plans.scratch import create_scratch_folder
from touchledger.sinks.tables import TableSet
from touchledger.sources.feeds import read_feed_records
from touchledger.sources.tables import read_hits

# Interleaved hits from four visitors, three of whom make a purchase.
SAMPLE_HITS = [
    search("Ipod", 0, ip="a"),
    search("Zune", 1, host="www.bing.com", ip="b"),
    make_hit(2, ip="c", referrer="http://search.yahoo.com/search?p=cd+player"),
    search("ipod", 3, ip="d"),
    make_hit(4, ip="b", event_list="12", product_list="Goods;Zune;1;250;"),
    sale(250, 5, ip="b"),
    sale(190, 6, ip="d"),
    sale(290, 7, ip="a"),
]
EXPECTED_REPORT = ["google.com\tipod\t480.00", "bing.com\tzune\t250.00"]


def report_lines(path: str | Path) -> list[str]:
    return Path(path).read_text(encoding="utf-8").splitlines()[1:]


def test_report_folder_attributes_sales_across_files(any_spark, tmp_path):
    write_log(tmp_path / "in/1.tsv", SAMPLE_HITS[:4])
    write_log(tmp_path / "in/2.tsv", SAMPLE_HITS[4:])
    report = report_folder(any_spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert report.row_count == 2 and report_lines(report.path) == EXPECTED_REPORT


def test_jobs_support_non_default_filesystem(strained_spark, tmp_path):
    hadoop_conf = strained_spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.store.link./bucket", tmp_path.as_uri())
    write_log(tmp_path / "in/log.tsv", SAMPLE_HITS)

    report = report_folder(
        strained_spark, "viewfs://store/bucket/in/", "viewfs://store/bucket/out"
    )
    assert report.path.startswith("viewfs://store/bucket/out/")
    records = read_feed_records(strained_spark, "viewfs://store/bucket/in")
    assert collect_sorted_rows(records.select("file_name").distinct()) == [("log.tsv",)]
    report_each_file(strained_spark, "viewfs://store/bucket/in")
    assert [report_lines(path) for path in tmp_path.glob("*/*.tab")] == [
        EXPECTED_REPORT
    ] * 2


def test_writes_separate_report_per_export(any_spark, tmp_path):
    write_log(
        tmp_path / "a 1/log.tsv",
        SAMPLE_HITS,
        ["referrer", "product_list", "ip", "event_list"],
    )
    write_log(
        tmp_path / "b é/log.tsv", [sale(5, 9, ip="a"), search("too late", 8, ip="a")]
    )
    write_log(tmp_path / "c/log.tsv", [])
    for _ in range(2):
        summary = collect_sorted_rows(
            report_each_file(any_spark, str(tmp_path)).summaries
        )
        assert [row[2:] for row in summary] == [(8, 3, 2), (2, 0, 0), (0, 0, 0)]
        assert [Path(row[1]).parent.name for row in summary] == ["a 1", "b é", "c"]
    reports = [report_lines(path) for path in sorted(tmp_path.glob("*/*.tab"))]
    assert reports == [EXPECTED_REPORT] * 2 + [[]] * 4


def test_reads_log_with_same_suffix_as_reports(spark, tmp_path):
    write_log(tmp_path / "march.csv", SAMPLE_HITS)
    for _ in range(2):
        result = report_each_file(
            spark, str(tmp_path), layout=ReportFormat(suffix=".csv")
        )
        assert [row[2:] for row in result.summaries.collect()] == [(8, 3, 2)]


def test_report_jobs_clean_up_intermediate_tables(strained_spark, tmp_path):
    write_log(tmp_path / "in/log.tsv", SAMPLE_HITS)
    scratch_root = create_scratch_folder(strained_spark, "marker").parent
    entries_before = {name for name in scratch_root.names() if "code" not in name}
    report_folder(strained_spark, str(tmp_path / "in"), str(tmp_path / "out"))
    report_as_of(
        make_hits_df(strained_spark, SAMPLE_HITS), [moment(9)], str(tmp_path / "out")
    )
    assert {
        name for name in scratch_root.names() if "code" not in name
    } == entries_before


def test_rejects_multiple_exports_in_one_folder(spark, tmp_path):
    write_log(tmp_path / "1.tsv", [])
    write_log(tmp_path / "2.tsv", [])
    with pytest.raises(ValueError, match="folder of its own"):
        report_each_file(spark, str(tmp_path))


def test_last_daily_run_is_strictly_after_latest_arrival():
    assert daily_run_times(datetime(2025, 3, 2, 5, 59), 1) == [datetime(2025, 3, 2, 6)]
    assert daily_run_times(datetime(2025, 3, 2, 6), 2) == [
        datetime(2025, 3, d, 6) for d in (2, 3)
    ]


def test_late_touch_reattributes_revenue_only_in_later_runs(any_spark, tmp_path):
    log = [
        search("early", 0),
        sale(10, 20),
        search("late", 10, received_at=moment(100)),
    ]
    (first_path,) = report_as_of(
        make_hits_df(any_spark, log), [moment(100)], str(tmp_path)
    )
    original_mtime = Path(first_path).stat().st_mtime_ns
    paths = report_as_of(
        make_hits_df(any_spark, log), [*map(moment, (5, 100, 101))], str(tmp_path)
    )
    assert list(map(report_lines, paths)) == [
        [],
        ["google.com\tearly\t10.00"],
        ["google.com\tlate\t10.00"],
    ]
    assert Path(first_path).stat().st_mtime_ns == original_mtime


def test_supports_custom_rule_sets_and_report_formats(spark, tmp_path):
    rule_sets = {
        "carts": Rules(purchase_event="12"),
        "../units": Rules(revenue_index=2),
    }
    report_format = ReportFormat(",", ("Engine", "Keyword", "Value, net"), ".csv")
    report_by_rule_set(
        make_hits_df(spark, SAMPLE_HITS), rule_sets, str(tmp_path), report_format
    )
    header = 'Engine,Keyword,"Value, net"\n'
    assert {
        path.parent.name: path.read_text() for path in tmp_path.glob("*/*.csv")
    } == {
        "rule_set=carts": header + "bing.com,zune,250.00\n",
        "rule_set=..%2Funits": header + "google.com,ipod,2.00\nbing.com,zune,1.00\n",
    }


def test_incremental_totals_match_batch_after_interruption_and_replay(
    spark, odd_warehouse, tmp_path, monkeypatch
):
    hits = read_hits(spark, odd_warehouse)
    rules = Rules(ENGINES)
    state_dir = str(tmp_path)
    first_load, second_load = (
        hits.where(f"hit_seq < {2**40 + offset}") for offset in (3000, 7000)
    )
    assert incremental.ingest_load(first_load, state_dir, rules)

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(incremental, "add_to_totals", raise_interrupt)
        incremental.ingest_load(hits, state_dir, rules)
    assert incremental.ingest_load(second_load, state_dir, rules)
    assert not incremental.ingest_load(first_load, state_dir, rules)
    assert incremental.ingest_load(hits.exceptAll(second_load), state_dir, rules)

    totals = incremental.read_totals(TableSet(spark, state_dir)).select(
        "domain", "keyword", "revenue"
    )
    assert collect_sorted_rows(totals) == collect_sorted_rows(
        revenue_by_keyword(hits, rules, ARRIVAL_ORDER)
    )


def test_rejects_out_of_order_load(spark, tmp_path):
    hits = make_hits_df(spark, [make_hit(), search("a") | sale(1), sale(10), sale(100)])
    assert all(
        incremental.ingest_load(hits.where(f"hit_seq = {n}"), str(tmp_path))
        for n in (2, 4)
    )
    for skipped in (1, 3):
        with pytest.raises(
            incremental.OutOfOrderError, match=f"from {skipped} to {skipped}"
        ):
            incremental.ingest_load(hits.where(f"hit_seq = {skipped}"), str(tmp_path))
    assert not incremental.ingest_load(hits.where("hit_seq IN (2, 4)"), str(tmp_path))


def test_partial_restatement_matches_batch_result(spark, tmp_path):
    rng = random.Random(4)
    times = [None, -START - 5, 10**11, *(rng.randrange(40 * DAY) for _ in range(60))]
    log = [
        rng.choice([search, sale, sale])(
            str(n + 1), rng.choice(times), ip=str(rng.randrange(12))
        )
        for n in range(300)
    ]
    hits = make_hits_df(spark, log)
    for first_seq, last_seq in ((1, 200), (201, 215), (216, 240), (230, 300)):
        tables = merge_hits(
            hits.where(f"hit_seq BETWEEN {first_seq} AND {last_seq}"), str(tmp_path)
        )
        expected = attributed_purchases(hits.where(f"hit_seq <= {last_seq}"))
        assert collect_sorted_rows(tables.read(CREDITED_SALES)) == collect_sorted_rows(
            expected
        )


def test_merging_late_hits_is_idempotent(spark, tmp_path):
    on_time_hits = [search("old", 0), sale(1, 10), sale(2, 30), sale(3, 30, ip="b")]
    late_hits = [
        search("new", 20),
        search("only", 0, ip="b"),
        sale(4, 5),
        sale(5, 5, ip="c"),
    ]
    hits = make_hits_df(spark, on_time_hits + late_hits)
    merge_hits(hits.where("hit_seq <= 4"), str(tmp_path))

    changes = merge_hits(hits.where("hit_seq > 4"), str(tmp_path)).read(CHANGES)
    assert collect_sorted_rows(
        changes.select("hit_seq", "change_kind", "old_keyword", "keyword")
    ) == [
        (3, "recredited", "old", "new"),
        (4, "newly_credited", None, "only"),
        (7, "late_sale", None, "old"),
    ]
    tables = merge_hits(hits.where("hit_seq > 4"), str(tmp_path))
    assert tables.read(CHANGES).isEmpty()
    assert collect_sorted_rows(tables.read(CREDITED_SALES)) == collect_sorted_rows(
        attributed_purchases(hits)
    )


@pytest.mark.usefixtures("spark")
class TestCommandLine:
    def test_writes_report_next_to_input_file(self, tmp_path, capsys):
        assert main(["report", str(write_log(tmp_path / "log.tsv", SAMPLE_HITS))]) == 0
        assert "8 hits read, 3 sales credited to 2 pairs" in capsys.readouterr().out
        assert [report_lines(path) for path in tmp_path.glob("*.tab")] == [
            EXPECTED_REPORT
        ]

    def test_applies_settings_file(self, tmp_path):
        settings_path = tmp_path / "settings.json"
        settings_path.write_text(
            json.dumps({"engines": {"www.bing.com": "B"}, "suffix": ".txt"})
        )
        log_path = write_log(tmp_path / "log.tsv", SAMPLE_HITS)
        output_dir = tmp_path / "out"
        assert (
            main(
                [
                    "report-folder",
                    str(log_path),
                    str(output_dir),
                    "--settings",
                    str(settings_path),
                ]
            )
            == 0
        )
        assert [report_lines(path) for path in output_dir.glob("*.txt")] == [
            ["B\tzune\t250.00"]
        ]

    def test_prints_errors_for_missing_input_and_unknown_settings(
        self, tmp_path, capsys
    ):
        assert main(["report", str(tmp_path / "nowhere.tsv")]) == 1
        assert "Input not found" in capsys.readouterr().err
        (tmp_path / "settings.json").write_text('{"engine": {}}')
        assert (
            main(
                ["report", str(tmp_path), "--settings", str(tmp_path / "settings.json")]
            )
            == 1
        )
        assert "Unknown settings: engine" in capsys.readouterr().err

    def test_runs_query_by_name(self, spark, odd_warehouse, tmp_path):
        output_path = str(tmp_path / "stats")
        assert (
            main(
                ["query", "attribution_run_stats", odd_warehouse, "--save", output_path]
            )
            == 0
        )
        assert [row.hits_read for row in spark.read.parquet(output_path).collect()] == [
            1500,
            1500,
        ]
