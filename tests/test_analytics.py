"""Boundary-case tests for each report's business rules."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    START,
    assert_same_rows,
    make_hit,
    make_hits_df,
    moment,
    sale,
    search,
    collect_sorted_rows,
    write_log,
)
from touchledger.analytics import (
    audits,
    behaviour,
    breakdowns,
    credit,
    journeys,
    keywords,
)
from touchledger.analytics.sessions import visitor_sessions
from touchledger.functions.times import DAY, WEEK
from touchledger.sources.feeds import read_feed

BING = "www.bing.com"


@pytest.fixture
def run(spark):
    """Return a helper that applies an operator to hits and collects the selected columns."""

    def run_operator(
        operator, hits: list[dict], columns: str, **options
    ) -> list[tuple]:
        return collect_sorted_rows(
            operator(make_hits_df(spark, hits), **options).select(*columns.split())
        )

    return run_operator


def test_peak_minute_uses_sliding_window_across_hour_boundary(run):
    times_by_ip = {
        "inside": [3541, 3599, 3600],
        "outside": [3540, 3599, 3600],
        "undated": [None] * 3,
    }
    hits = [make_hit(at, ip) for ip, seconds in times_by_ip.items() for at in seconds]
    peaks = run(audits.busy_visitor_audit, hits, "ip peak_minute_hits", min_agents=0)
    assert peaks == [("inside", 3), ("outside", 2), ("undated", 0)]


def test_counts_late_future_and_duplicate_hits(run):
    hits = [
        make_hit(0, received_at=moment(3600)),
        make_hit(1, received_at=moment(3601.5)),
        make_hit(5000, received_at=moment(4999.5)),
        make_hit(0, received_at=moment(DAY)),
    ]
    columns = "received_date hits late_hits future_hits repeated_hits"
    assert run(audits.hit_quality_by_day, hits, columns) == [
        (date(2025, 1, 6), 3, 1, 1, 0),
        (date(2025, 1, 7), 1, 1, 0, 1),
    ]


def test_revenue_alert_requires_more_than_threefold_change(run):
    revenue = [30] * 21 + [90, "90.01", 10, "9.99", 0]
    hits = [
        search("a", day * DAY) | sale(amount, day * DAY)
        for day, amount in enumerate(revenue)
    ]
    alerts = run(audits.engine_revenue_alerts, hits, "sale_date usual alert")
    assert [row[1:] for row in alerts] == [
        (30, a) for a in ("none", "high", "none", "low", "low")
    ]


def test_reconciliation_accounts_for_every_purchase(run):
    hits = [
        sale(1, 0),
        search("a", 1),
        sale(2, 2),
        sale(-4, 3),
        sale("n/a", 4),
        sale(8, 5, ip="b"),
    ]
    assert run(audits.revenue_reconciliation, hits, "outcome revenue") == [
        ("credited", 2),
        ("never_searched", 8),
        ("refund", -4),
        ("searched_later", 1),
        ("zero", 0),
    ]


def test_lookback_window_boundary_is_inclusive(run):
    hits = [search("a", 0), sale(1, DAY), sale(2, DAY + 1), sale(4, 30 * DAY + 1)]
    assert run(credit.lookback_revenue, hits, "lookback_days revenue") == [
        (1, 1),
        (7, 3),
        (30, 3),
    ]


def test_refund_is_attributed_to_last_sale_not_last_search(run):
    hits = [
        search("a", 0),
        sale(-1, 1),
        sale(10, 2),
        search("b", 3),
        sale("-12.005", 4),
    ]
    columns = "keyword gross_revenue refunds refunded net_revenue"
    assert run(credit.net_keyword_revenue, hits, columns) == [
        ("a", 10, 1, 12.01, -2.01)
    ]


def test_duplicate_hit_can_win_tiebreak_and_cause_negative_inflation(run):
    hits = [search("a", 0), search("b", 0), search("a", 0), sale(5, 1), sale(5, 1)]
    columns = "keyword revenue raw_revenue inflation"
    assert run(credit.deduplicated_keyword_revenue, hits, columns) == [
        ("a", 0, 10, 10),
        ("b", 5, 0, -5),
    ]


def test_touch_history_allows_zero_length_validity_periods(run):
    hits = [
        search("a", 0),
        search("a", 5),
        search("b", 9),
        search("a", 9),
        search("undated"),
    ]
    columns = "period_no keyword valid_from valid_to touches"
    assert run(credit.visitor_touch_history, hits, columns) == [
        (1, "a", START, START + 9, 2),
        (2, "b", START + 9, START + 9, 1),
        (3, "a", START + 9, None, 1),
    ]


def test_linear_position_based_and_time_decay_attribution(run):
    hits = [search(keyword, n * WEEK) for n, keyword in enumerate("abbc")]
    hits += [sale(150, 4 * WEEK), search("open", 5 * WEEK)]
    columns = "keyword linear_revenue position_revenue decay_revenue"
    assert_same_rows(
        run(journeys.multi_touch_revenue, hits, columns),
        [("a", 37.5, 60, 10), ("b", 75, 30, 60), ("c", 37.5, 60, 80)],
    )


@pytest.mark.parametrize(
    "operator",
    [
        journeys.multi_touch_revenue,
        behaviour.keyword_funnel,
        credit.deduplicated_keyword_revenue,
    ],
    ids=lambda operator: operator.__name__,
)
def test_feed_file_and_table_give_same_results(strained_spark, tmp_path, operator):
    hits = [
        search("a", 0),
        search("b", 0),
        make_hit(0, event_list="2"),
        search("a", 0),
        sale(6, 0),
    ] * 60
    feed_df = read_feed(strained_spark, str(write_log(tmp_path / "feed.tsv", hits)))
    assert_same_rows(
        collect_sorted_rows(operator(feed_df)),
        collect_sorted_rows(operator(make_hits_df(strained_spark, hits))),
    )


def test_long_engine_path_is_not_truncated(strained_spark):
    hosts = ["www.google.com", "google.com", BING] * 8000
    hits_df = make_hits_df(
        strained_spark, [search("a", n, host) for n, host in enumerate(hosts)]
    )
    expected_path = " > ".join(["google.com", "bing.com"] * 8000)
    assert collect_sorted_rows(journeys.engine_path_revenue(hits_df)) == [
        (expected_path, 16_000, 1, 0, 0)
    ]


def test_funnel_stages_count_only_in_order_and_before_the_next_search(run):
    events_by_keyword = {
        "all at once": ["1,11,12,2"],
        "backwards": ["1", "11", "12", "2"],
        "inherits nothing": ["12", "11", "1"],
        "second try": ["2", "11", "12", "2", "11"],
    }
    hits = []
    for keyword, events in events_by_keyword.items():
        hits += [search(keyword), *(make_hit(event_list=codes) for codes in events)]
    assert run(
        behaviour.keyword_funnel, hits, "keyword viewed carted checked_out purchased"
    ) == [
        ("all at once", 1, 1, 1, 1),
        ("backwards", 1, 0, 0, 0),
        ("inherits nothing", 0, 0, 0, 0),
        ("second try", 1, 1, 1, 0),
    ]


def test_time_to_sale_percentiles_are_not_interpolated(run):
    hits = [search("a", 0), *(sale(1, 10 * n) for n in range(1, 11))]
    columns = "sales median_seconds p90_seconds max_seconds mean_hits"
    assert run(behaviour.time_to_sale, hits, columns) == [(10, 50, 90, 100, 5.5)]


def test_cohort_activity_starts_at_first_search(run):
    sunday_night = 2 * WEEK - 1
    hits = [
        make_hit(0),
        sale(1, WEEK),
        search("a", sunday_night),
        sale(2, sunday_night + 1),
    ]
    assert run(
        behaviour.acquisition_cohorts, hits, "cohort_week week_no buyers revenue"
    ) == [
        (date(2025, 1, 13), 0, 0, 0),
        (date(2025, 1, 13), 1, 1, 2),
    ]


def test_revenue_tiers_change_at_cumulative_share_thresholds(run):
    hits = [
        search(keyword) | sale(amount)
        for keyword, amount in dict(a=80, b=15, c=5).items()
    ]
    assert run(keywords.keyword_revenue_tiers, hits, "cumulative_share tier") == [
        (0.8, "head"),
        (0.95, "middle"),
        (1, "tail"),
    ]


def test_previous_week_rank_includes_keywords_outside_top_n(run):
    orders = [(0, "a", 9), (0, "b", 1), (1, "b", 5), (3, "b", 7)]
    hits = [
        search(k, week * WEEK) | sale(amount, week * WEEK) for week, k, amount in orders
    ]
    columns = "week_start revenue keyword previous_position previous_revenue"
    assert run(breakdowns.top_keywords_by_week, hits, columns, top=1) == [
        (date(2025, 1, 6), 9, "a", None, 0),
        (date(2025, 1, 13), 5, "b", 2, 1),
        (date(2025, 1, 27), 7, "b", None, 0),
    ]


def test_rollup_without_sales_has_no_total_row(run):
    assert run(breakdowns.revenue_rollup, [search("a")], "level") == []


def test_sessions_time_out_after_30_minutes_and_use_first_hit_channel(run):
    referrers = [
        "//google.com/?q=a",
        "//google.com/",
        "shop.test",
        "//SHOP.test/x",
        "//blog.test",
    ]
    hits = []
    for index, referrer in enumerate(referrers):
        start = index * 3601
        hits += [
            make_hit(start, referrer=referrer),
            search("b", start + 1800, page_url="//shop.test"),
        ]
    sessions = run(visitor_sessions, hits, "start_time hits channel keyword")
    assert [session[1:] for session in sessions] == [
        (2, "search", "a"),
        (2, "search_no_keyword", None),
        (2, "direct", None),
        (2, "internal", None),
        (2, "referral", None),
    ]
