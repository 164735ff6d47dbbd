"""Tests for last-touch attribution and its physical query plan."""

from __future__ import annotations

import re

import pytest

from tests.support import make_hit, make_hits_df, sale, search, collect_sorted_rows
from touchledger import (
    ARRIVAL_ORDER,
    TIME_ORDER,
    attributed_purchases,
    keyword_performance,
)
from touchledger.operators.attribution import last_touch
from touchledger.operators.report import (
    attribution_run_stats,
    format_report,
    revenue_by_keyword,
)
from touchledger.sources.tables import read_hits

BING = "www.bing.com"

# Scenario name -> (hits in arrival order, expected revenue by keyword under both orderings).
SCENARIOS = {
    "a search earns the next sale": ([search("Ipod", 0), sale(290, 1)], {"ipod": 290}),
    "a sale without a search": ([sale(290, 0, referrer="http://shop.test/?q=x")], {}),
    "a search without a sale": ([search("a", 0)], {}),
    "visitors add up": (
        [
            search("zune", 0),
            search("Zune", 1, ip="b"),
            sale(100, 2),
            sale(150, 3, ip="b"),
        ],
        {"zune": 250},
    ),
    "visitors stay apart": ([search("a", 0, ip="a"), sale(10, 1, ip="b")], {}),
    "the last search wins": (
        [search("a", 0), search("b", 1), sale(199, 2)],
        {"b": 199},
    ),
    "a hit credits itself": ([search("a", 0), search("b", 1) | sale(10, 1)], {"b": 10}),
    "a touch never expires": (
        [search("a", 0), sale(10, 1), sale(20, 10**8)],
        {"a": 30},
    ),
    "only a touch replaces a touch": (
        [search("a", 0), search("", 1), sale(10, 2)],
        {"a": 10},
    ),
    "a refund lowers nothing": ([search("a", 0), sale(10, 1), sale(-10, 2)], {"a": 10}),
    "a repeated sale counts again": (
        [search("a", 0), sale(10, 1), sale(10, 1)],
        {"a": 20},
    ),
    "ties go by arrival": (
        [search("b", 0), search("a", 0), sale(10, 0), search("c", 0)],
        {"a": 10},
    ),
    "blank addresses are one visitor": (
        [search("a", 0, ip=None), sale(10, 1, ip=" ")],
        {"a": 10},
    ),
    "sums are rounded once": ([search("a", 0), *[sale("0.0025", 1)] * 2], {"a": 0.01}),
    "a tiny total stays": ([search("a", 0), sale("0.001", 1)], {"a": 0}),
}


def collect_keyword_revenue(spark, hits, order) -> dict:
    return dict(
        collect_sorted_rows(
            revenue_by_keyword(make_hits_df(spark, hits), order=order).drop("domain")
        )
    )


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_attributes_revenue_in_time_and_arrival_order(spark, scenario):
    hits, expected = SCENARIOS[scenario]
    assert collect_keyword_revenue(spark, hits, TIME_ORDER) == expected
    assert collect_keyword_revenue(spark, hits, ARRIVAL_ORDER) == expected


@pytest.mark.parametrize("touch_time", ["999", None, "soon"])
def test_late_arriving_touch_is_credited_only_in_time_order(spark, touch_time):
    hits = [sale(10, hit_time_gmt="1000"), search("a", hit_time_gmt=touch_time)]
    assert collect_keyword_revenue(spark, hits, TIME_ORDER) == {"a": 10}
    assert collect_keyword_revenue(spark, hits, ARRIVAL_ORDER) == {}


def test_revenue_ties_are_broken_by_engine_then_keyword_code_point(any_spark):
    keywords = ["🎁", "～", "b", "a"]
    hits = [search(k) | sale(5) for k in keywords] + [
        search("z", host=BING) | sale("4.999")
    ]
    assert collect_sorted_rows(
        keyword_performance(make_hits_df(any_spark, hits)).drop("revenue")
    ) == [
        (1, "bing.com", "z"),
        *((n, "google.com", keyword) for n, keyword in enumerate(sorted(keywords), 2)),
    ]


def test_formatted_report_sorts_revenue_numerically(spark):
    hits_df = make_hits_df(spark, [search("a") | sale(9), search("b") | sale("1234.5")])
    report_df = format_report(revenue_by_keyword(hits_df))
    assert report_df.columns == ["Search Engine Domain", "Search Keyword", "Revenue"]
    assert [row.Revenue for row in report_df.collect()] == ["1234.50", "9.00"]


def test_attribution_counters_are_zero_without_sales(spark):
    stats_df = attribution_run_stats(make_hits_df(spark, [make_hit(0), search("a", 1)]))
    assert collect_sorted_rows(stats_df) == [("arrival", 2, 0, 0), ("time", 2, 0, 0)]


def test_plan_has_one_pruned_scan_one_shuffle_and_no_python_udfs(
    spark, test_data, capsys
):
    attributed_purchases(read_hits(spark, str(test_data / "sf0.001"))).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1 and "user_agent" not in plan
    assert plan.count("hashpartitioning") == 1 and "SinglePartition" not in plan
    assert "Python" not in plan and "Join" not in plan


def test_large_input_materializes_and_splits_only_skewed_visitors(
    spark, test_data, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    hits_df = read_hits(session, str(test_data / "sf0.1"))
    last_touch_df = last_touch(hits_df)
    last_touch_df.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning") == 1
    assert re.search(r"hashpartitioning\(ip#\d+, _slice", plan)
    assert plan.count("hits.parquet") == 1 and "user_agent" not in plan
    assert "SinglePartition" not in plan and "Python" not in plan
    materialized_files = [
        file for file in last_touch_df.inputFiles() if "hits.parquet" not in file
    ]
    assert (
        0
        < session.read.schema("ip string").parquet(*materialized_files).count()
        < 0.15 * hits_df.count()
    )
