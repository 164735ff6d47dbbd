"""Test streaming jobs against batch results, recreating the job per batch to force a restart."""

from __future__ import annotations

import gc
import itertools
import os
import random
import time
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import GroupedData

from tests.odd_warehouse import ENGINES, generate_edge_case_hits
from tests.support import (
    START,
    make_hit,
    make_hits_df,
    sort_rows,
    moment,
    add_arrival_fields,
    sale,
    search,
    collect_sorted_rows,
    write_log,
)
from touchledger import ARRIVAL_ORDER, Rules, attributed_purchases
from touchledger.operators.report import revenue_by_keyword
from touchledger.sinks.reports import list_reports, read_reports
from touchledger.sources.feeds import watch_feed
from touchledger.sources.tables import HIT_COLUMNS
from touchledger.streaming.base import watch_hits
from touchledger.streaming.carts import AbandonedCartStream
from touchledger.streaming.copies import DeduplicatedHitStream
from touchledger.streaming.credit import (
    EventTimeCreditStream,
    FolderReportStream,
    KeywordRevenueStream,
    LastTouchStream,
)
from touchledger.streaming.frequent import COUNTERS, FrequentKeywordStream
from touchledger.streaming.windows import HourlyEngineTrafficStream, SessionStream

RULES = Rules(ENGINES)
EDGE_CASE_HITS = sorted(
    generate_edge_case_hits(900, seed=5), key=lambda row: row["hit_seq"]
)
EDGE_CASE_BATCHES = [
    EDGE_CASE_HITS[:300],
    EDGE_CASE_HITS[300:301],
    EDGE_CASE_HITS[301:],
]


class StreamHarness:
    """Writes batches of hits to an input folder and runs a streaming job over them."""

    def __init__(self, spark, folder: Path, kind, *settings, **options):
        self.spark, self.inbox = spark, folder / "inbox"
        self.inbox.mkdir()
        self.job = lambda: kind(spark, str(folder / "job"), *settings, **options)
        self.stream = watch_hits(spark, str(self.inbox))
        self.arrivals = itertools.count(1)

    def land(self, hits: list[dict]) -> None:
        hits = [{"hit_seq": next(self.arrivals)} | row for row in hits]
        make_hits_df(self.spark, hits).write.mode("append").parquet(str(self.inbox))

    def run(self, *batches: list[dict]) -> list[tuple]:
        for batch in batches:
            self.land(batch)
            self.job().catch_up(self.stream)
        return collect_sorted_rows(self.job().result())

    def finish(self) -> list[tuple]:
        self.job().finish(self.stream)
        return collect_sorted_rows(self.job().result())

    def crash_after_commit(self, batch: list[dict]) -> None:
        """Fail between the job's commit and Spark's checkpoint commit, so the batch is replayed."""
        job = self.job()
        job.after_batch = lambda: 1 / 0
        self.land(batch)
        with pytest.raises(StreamingQueryException):
            job.catch_up(self.stream)


def test_sales_are_attributed_exactly_once_after_crash(any_spark, tmp_path):
    harness = StreamHarness(any_spark, tmp_path, LastTouchStream, RULES)
    harness.crash_after_commit(EDGE_CASE_BATCHES[0])
    expected = attributed_purchases(
        make_hits_df(any_spark, EDGE_CASE_HITS), RULES, ARRIVAL_ORDER
    )
    assert harness.run(*EDGE_CASE_BATCHES[1:]) == collect_sorted_rows(
        expected.drop("hit_time")
    )


def test_worker_does_not_leak_pandas_frames_for_new_visitors(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    num_visitors = 600
    first_seq = 2**60 + 1
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    original_apply = GroupedData.applyInPandasWithState

    def apply_with_leak_check(grouped_data, func, *settings):
        calls, frame_counts = [], []

        def checked_func(key, pdf_iter, state):
            if len(calls) % 100 == 0:
                gc.collect()
                frame_counts.append(
                    sum(type(obj) is pd.DataFrame for obj in gc.get_objects())
                )
                if frame_counts[-1] - frame_counts[0] > 200:
                    raise MemoryError(f"frames held: {frame_counts}")
            calls.append(key)
            return func(key, pdf_iter, state)

        return original_apply(grouped_data, checked_func, *settings)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", apply_with_leak_check)
    touches = [
        search("nano", 0) | {"ip": f"v{n}", "hit_seq": first_seq + n}
        for n in range(num_visitors)
    ]
    buyers = enumerate(["v2", "stranger"], first_seq + num_visitors)
    sales = [sale(99, 1) | {"ip": ip, "hit_seq": hit_seq} for hit_seq, ip in buyers]
    attributed = StreamHarness(session, tmp_path, LastTouchStream).run(touches, sales)
    assert attributed == [
        (first_seq + num_visitors, "v2", first_seq + 2, "google.com", "nano", 99)
    ]


def test_running_totals_match_batch_report(spark, tmp_path):
    totals = StreamHarness(spark, tmp_path, KeywordRevenueStream, RULES).run(
        [], *EDGE_CASE_BATCHES
    )
    expected = revenue_by_keyword(
        make_hits_df(spark, EDGE_CASE_HITS), RULES, ARRIVAL_ORDER
    )
    assert [(*key, revenue) for *key, _, revenue in totals] == collect_sorted_rows(
        expected
    )


def test_running_query_processes_files_as_they_arrive(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, KeywordRevenueStream)
    (query,) = harness.job().start(harness.stream, processingTime="200 milliseconds")
    try:
        for row in (search("nano", 0), sale(99, 1)):
            harness.land([row])
            query.processAllAvailable()
    finally:
        query.stop()
    assert harness.finish() == [("google.com", "nano", 1, 99)]
    assert any(progress.numInputRows for progress in query.recentProgress)


def test_event_time_attribution_is_correct_after_each_out_of_order_batch(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, EventTimeCreditStream, RULES)
    shuffled = random.Random(0).sample(EDGE_CASE_HITS, len(EDGE_CASE_HITS))
    for end in (300, 600, 900):
        expected = attributed_purchases(make_hits_df(spark, shuffled[:end]), RULES)
        assert harness.run(shuffled[end - 300 : end]) == collect_sorted_rows(
            expected.drop("ip", "hit_time")
        )


def test_deduplication_keeps_first_occurrence_after_crash(spark, tmp_path):
    near_duplicates = [
        make_hit(ip=None),
        make_hit(ip=""),
        make_hit(ip="a,b"),
        make_hit(ip="a", event_list="b"),
    ] * 2
    hits = add_arrival_fields(
        [
            {c: row.get(c) for c in HIT_COLUMNS}
            for row in near_duplicates + EDGE_CASE_HITS * 2
        ]
    )
    first_seq_by_key = {
        tuple(row[c] for c in HIT_COLUMNS): row["hit_seq"] for row in reversed(hits)
    }

    harness = StreamHarness(spark, tmp_path, DeduplicatedHitStream)
    harness.crash_after_commit(hits[:500])
    expected = sort_rows(
        (hit_seq, *values) for values, hit_seq in first_seq_by_key.items()
    )
    assert harness.run(hits[500:1200], hits[1200:]) == expected


def test_publishes_updated_report_when_new_files_arrive(any_spark, tmp_path):
    input_dir = tmp_path / "inbox"
    state_dir = str(tmp_path / "job")
    file_batches = [
        {
            "1.tsv": [
                search("a", 9),
                *[make_hit(9)] * 900,
                search("nano", 8),
                sale(1, 7),
            ]
        },
        {"2.tsv": [sale(99, 0), search("b", 0)], "3.tsv": [sale(5, 0)], "4.tsv": []},
    ]
    for files in file_batches:
        for name, hits in files.items():
            write_log(input_dir / name, hits)
        job = FolderReportStream(any_spark, state_dir)
        job.catch_up(watch_feed(any_spark, str(input_dir)))

    reports = list_reports(any_spark, job.report_folder)
    assert [
        collect_sorted_rows(read_reports(any_spark, [path]).drop("file"))
        for path in reports
    ] == [
        [(1, "google.com", "nano", 1)],
        [(1, "google.com", "nano", 100), (2, "google.com", "b", 5)],
    ]


def backdate(paths, days: float) -> None:
    for path in paths:
        os.utime(path, (time.time() - days * 86_400,) * 2)


def test_hits_in_file_with_old_mtime_are_counted_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, KeywordRevenueStream)
    harness.run([search("nano"), sale(1)])
    processed_files = set(harness.inbox.iterdir())
    harness.land([sale(99)])
    backdate(set(harness.inbox.iterdir()) - processed_files, days=30)
    assert harness.run([]) == harness.finish() == [("google.com", "nano", 2, 100)]


def test_feed_files_are_processed_in_name_order_regardless_of_mtime(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = FolderReportStream(spark, str(tmp_path / "job"))
    write_log(input_dir / "1.tsv", [search("old"), sale(1)])
    job.catch_up(watch_feed(spark, str(input_dir)))
    backdate([write_log(input_dir / "3.tsv", [search("nano")])], days=30)
    backdate([write_log(input_dir / "4.tsv", [sale(99)])], days=31)
    for _ in range(2):
        job.catch_up(watch_feed(spark, str(input_dir)))
    assert collect_sorted_rows(job.result()) == [
        (1, "google.com", "nano", 99),
        (2, "google.com", "old", 1),
    ]

    write_log(input_dir / "2.tsv", [sale(5)])
    with pytest.raises(StreamingQueryException, match="2.tsv arrived after 4.tsv"):
        job.catch_up(watch_feed(spark, str(input_dir)))


def test_finished_job_cannot_be_restarted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, SessionStream)
    harness.land([make_hit(0)])
    assert len(harness.finish()) == 1
    with pytest.raises(RuntimeError, match="is finished"):
        harness.run([make_hit(10**5)])


def test_hourly_windows_close_on_time_and_late_future_or_undated_hits_are_saved(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, HourlyEngineTrafficStream)
    future_hit = search("future", 10**7, received_at=moment(2))
    assert (
        harness.run(
            [search("a", 0), search("A", 1, ip=None), future_hit, search("", 7199)]
        )
        == []
    )
    on_time_hit = search("b", 3599, received_at=moment(7199))
    late_hit = search("c", 3598, received_at=moment(7199))
    closed_windows = [(START, "google.com", 3, 3, 2, 2)]
    assert (
        harness.run([on_time_hit, late_hit, search("undated"), make_hit(7300)])
        == closed_windows
    )

    assert harness.finish() == [
        *closed_windows,
        (START + 3600, "google.com", 1, 0, 0, 1),
    ]
    assert collect_sorted_rows(harness.job().untimely_hits().select("hit_seq")) == [
        (3,),
        (6,),
        (7,),
    ]


def test_out_of_order_hit_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, SessionStream)
    assert (
        harness.run(
            [search("a", 0, ip=""), sale(5, 3600, ip=None), sale(-2, 3600, ip="")]
        )
        == []
    )
    out_of_order_hit = make_hit(1800, ip=" ", received_at=moment(5400))
    harness.land(
        [
            out_of_order_hit,
            make_hit(5401, ip=""),
            make_hit(1, ip="too late", received_at=moment(5401)),
        ]
    )
    assert harness.finish() == [
        ("", START, START + 3600, 4, 1, 5),
        ("", START + 5401, START + 5401, 1, 0, 0),
    ]


def test_abandoned_cart_alerts_wait_for_late_purchases(any_spark, tmp_path):
    def make_cart_hit(time_offset: int, ip: str) -> dict:
        return make_hit(time_offset, ip, event_list="12")

    harness = StreamHarness(any_spark, tmp_path, AbandonedCartStream)
    carts = [
        make_cart_hit(1, "left"),
        make_cart_hit(1, "left"),
        make_cart_hit(1, "saved"),
        make_cart_hit(1, "slow"),
        make_cart_hit(1, ""),
    ]
    assert (
        harness.run(
            [search("tent", 0, ip="left"), *carts, search("x", 7201, ip="other")]
        )
        == []
    )
    purchases = [sale(0, 3601, ip="saved"), sale(9, 3602, ip="slow")]
    next_batch = [row | {"received_at": moment(7201)} for row in purchases] + [
        make_cart_hit(9000, "left")
    ]
    alerts = [
        (3, "left", START + 1, "google.com", "tent"),
        (5, "slow", START + 1, None, None),
    ]
    assert harness.run(next_batch) == alerts

    alerts.append((10, "left", START + 9000, "google.com", "tent"))
    assert harness.finish() == harness.finish() == alerts


def test_frequent_keyword_counts_stay_within_error_bound(spark, tmp_path):
    rng = random.Random(0)
    keywords = sorted(str(int(rng.paretovariate(0.4))) for _ in range(6000))
    harness = StreamHarness(
        spark, tmp_path, FrequentKeywordStream, min_share=0.02, capacity=100
    )
    reported = harness.run(
        *([search(k) for k in keywords[n : n + 2000]] for n in (0, 2000, 4000))
    )

    counts, max_error = Counter(keywords), 6000 / 101
    assert harness.job().tables.read(COUNTERS).count() <= 100 < len(counts)
    assert {k for k, count in counts.items() if count >= 120} <= {
        row[0] for row in reported
    }
    for keyword, touches, total_touches in reported:
        assert total_touches == 6000 and counts[keyword] >= 120 - max_error
        assert counts[keyword] - max_error <= touches <= counts[keyword]
