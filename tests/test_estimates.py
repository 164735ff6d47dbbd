"""Tests for sketches, sampling, confidence intervals and Markov models against brute-force results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_hits_df,
    sale,
    search,
    query_spec_relation,
    collect_sorted_rows,
)
from touchledger.analytics.products import products_bought_together
from touchledger.models import queries
from touchledger.models.chains import markov_engine_credit
from touchledger.models.estimates import keyword_revenue_intervals
from touchledger.models.spelling import keyword_spelling_groups


@pytest.fixture(params=["realistic", "odd"])
def setting(request, spark, strained_spark, test_data, odd_warehouse):
    """Return a Spark session and a warehouse path."""
    if request.param == "odd":
        return strained_spark, odd_warehouse
    return spark, str(test_data / "sf0.01")


def group_visitor_rows(rows: list[dict], group_key: str) -> list[list[dict]]:
    """Group each visitor's rows into journeys or sessions, in time order."""
    rows = sorted(rows, key=lambda row: (row["ip"], row["place"]))
    return [
        list(group)
        for _, group in groupby(rows, lambda row: (row["ip"], row[group_key]))
    ]


def solve_state_values(transitions: list[tuple]) -> dict:
    """Solve for each state's expected value, given transitions to states or terminal rewards."""
    index = {state: n for n, state in enumerate({state for state, _ in transitions})}
    coefficients = np.zeros((len(index), len(index)))
    constants = np.zeros(len(index))
    for state, outcome in transitions:
        coefficients[index[state], index[state]] += 1
        if isinstance(outcome, str):
            coefficients[index[state], index[outcome]] -= 1
        else:
            constants[index[state]] += float(outcome)
    return dict(
        zip(index, np.linalg.solve(coefficients, constants).tolist(), strict=True)
    )


def test_markov_removal_effects_match_exact_solution(setting):
    journeys = group_visitor_rows(
        query_spec_relation(setting[1], "journey_touches"), "journey_no"
    )
    paths = [
        ["start", *(t["domain"] for t in j), int(j[-1]["sales"] > 0)] for j in journeys
    ]
    transitions = [transition for path in paths for transition in pairwise(path)]

    def compute_conversion_probability(removed_engine: str | None) -> float:
        return solve_state_values(
            [
                (state, 0 if target == removed_engine else target)
                for state, target in transitions
            ]
        )["start"]

    engines = {state for state, _ in transitions} - {"start"}
    effects = {
        engine: 1
        - compute_conversion_probability(engine) / compute_conversion_probability(None)
        for engine in engines
    }
    revenue_per_effect = float(
        sum(journey[-1]["revenue"] for journey in journeys)
    ) / sum(effects.values())
    expected = [
        (engine, effect, effect * revenue_per_effect)
        for engine, effect in effects.items()
    ]
    assert_same_rows(
        queries.markov_engine_credit(*setting).collect(), expected, rel=1e-9
    )


def test_markov_credit_is_empty_without_sales(spark):
    assert markov_engine_credit(make_hits_df(spark, [search("a")])).isEmpty()


def test_keyword_chain_values_match_exact_solution(setting):
    journeys = group_visitor_rows(
        query_spec_relation(setting[1], "journey_touches"), "journey_no"
    )
    paths = [[*(touch["keyword"] for touch in j), j[-1]["revenue"]] for j in journeys]
    transitions = [transition for path in paths for transition in pairwise(path)]
    touch_counts = Counter(keyword for keyword, _ in transitions)
    direct_values = solve_state_values(
        [
            (keyword, 0 if isinstance(target, str) else target)
            for keyword, target in transitions
        ]
    )
    expected = [
        (k, touch_counts[k], direct_values[k], value)
        for k, value in solve_state_values(transitions).items()
    ]
    assert_same_rows(
        queries.keyword_chain_value(*setting).collect(), expected, rel=1e-9
    )


def test_page_conversion_probabilities_match_exact_solution(setting):
    page_by_url = {
        row["url"]: row["page"] or ""
        for row in query_spec_relation(setting[1], "url_parts")
    }
    page_by_hit = {
        h["hit_seq"]: page_by_url[h["page_url"]]
        for h in query_spec_relation(setting[1], "enrich_hits")
    }
    sessions = group_visitor_rows(
        query_spec_relation(setting[1], "session_hits"), "session_no"
    )
    paths = [
        [*(1 if h["revenue"] > 0 else page_by_hit[h["hit_seq"]] for h in s), 0]
        for s in sessions
    ]
    transitions = [
        (page, target) for path in paths for page, target in pairwise(path) if page != 1
    ]
    counts = Counter(page for page, _ in transitions)
    expected = [
        (page, counts[page], probability)
        for page, probability in solve_state_values(transitions).items()
    ]
    assert_same_rows(queries.page_sale_chance(*setting).collect(), expected, rel=1e-9)


def test_approx_visitor_counts_are_within_tolerance(setting):
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_keyword_visitors(*setting))
    }
    exact = query_spec_relation(setting[1], "keyword_conversion")
    assert len(estimates) == len(exact)
    for row in exact:
        touches, visitors = estimates[row["domain"], row["keyword"]]
        assert touches == row["touches"]
        assert visitors == pytest.approx(row["visitors"], rel=0.05)


def test_approx_reach_is_within_tolerance(setting):
    touches = [
        row for row in query_spec_relation(setting[1], "touch_hits") if row["hit_date"]
    ]
    estimates = collect_sorted_rows(queries.approx_engine_reach(*setting))
    assert [row[:2] for row in estimates] == sorted(
        {(t["domain"], t["hit_date"]) for t in touches}
    )
    for domain, day, *reach in estimates:
        touch_ages = [
            ((day - t["hit_date"]).days, t["ip"])
            for t in touches
            if t["domain"] == domain
        ]
        exact = [
            len({ip for age, ip in touch_ages if 0 <= age < window_days})
            for window_days in (1, 7, 28)
        ]
        assert reach == pytest.approx(exact, rel=0.05)


def test_approx_percentiles_are_within_rank_tolerance(setting):
    revenues_by_domain = defaultdict(list)
    for row in query_spec_relation(setting[1], "attributed_purchases"):
        revenues_by_domain[row["domain"]].append(row["revenue"])
    estimates = collect_sorted_rows(queries.approx_sale_value_percentiles(*setting))
    assert len(estimates) == 5 * len(revenues_by_domain)
    for domain, percentile, sales, revenue in estimates:
        ranks = [
            rank
            for rank, v in enumerate(sorted(revenues_by_domain[domain]), 1)
            if v == revenue
        ]
        assert sales == len(revenues_by_domain[domain])
        assert (
            min(abs(rank - sales * percentile / 100) for rank in ranks)
            <= 0.005 * sales + 1
        )


def test_sampling_preserves_per_visitor_totals(setting):
    hit_counts = Counter(
        row["ip"] for row in query_spec_relation(setting[1], "normalize_hits")
    )
    revenue_by_ip = Counter()
    for row in query_spec_relation(setting[1], "credited_sales"):
        revenue_by_ip[row["ip"]] += row["revenue"]
    sample = collect_sorted_rows(queries.sample_visitor_timelines(*setting))
    assert (
        abs(len(sample) - len(hit_counts) / 10) <= 1.2 * math.sqrt(len(hit_counts)) + 1
    )
    assert sample == [
        (ip, hit_counts[ip], float(revenue_by_ip[ip])) for ip, _, _ in sample
    ]


def assert_plausible_range(amounts: list[float], low: float, high: float) -> None:
    rng = np.random.default_rng(0)
    bootstrap_totals = sum(
        amount * rng.poisson(buyers, 20_000)
        for amount, buyers in Counter(amounts).items()
    )
    quantiles = np.quantile(
        bootstrap_totals, [0.01, 0.05, 0.95, 0.99], method="inverted_cdf"
    )
    assert quantiles[0] - 0.01 <= low <= quantiles[1] + 0.01
    assert quantiles[2] - 0.01 <= high <= quantiles[3] + 0.01


def test_revenue_intervals_match_poisson_bootstrap(setting):
    buyer_revenue = defaultdict(Counter)
    for row in query_spec_relation(setting[1], "attributed_purchases"):
        buyer_revenue[row["domain"], row["keyword"]][row["ip"]] += row["revenue"]
    intervals = collect_sorted_rows(queries.keyword_revenue_intervals(*setting))
    assert len(intervals) == len(buyer_revenue)
    for domain, keyword, buyers, revenue, low, high in intervals:
        amounts = list(buyer_revenue[domain, keyword].values())
        assert buyers == len(amounts) and revenue == pytest.approx(
            sum(amounts), abs=0.0051
        )
        assert_plausible_range(amounts, low, high)


def test_revenue_interval_is_deterministic_with_many_buyers(spark, strained_spark):
    amounts = [1 + n % 40 for n in range(5000)]
    hits = [
        search("tent") | sale(amount, ip=str(n)) for n, amount in enumerate(amounts)
    ]
    baseline = collect_sorted_rows(keyword_revenue_intervals(make_hits_df(spark, hits)))
    assert baseline == collect_sorted_rows(
        keyword_revenue_intervals(make_hits_df(strained_spark, hits))
    )
    assert_plausible_range(amounts, *baseline[0][-2:])


def test_spelling_groups_link_single_edits_transitively(spark):
    long_text = "pasted text " * 300
    groups = [
        ["kettle", "kettle", "ketle", "metle", "mettle", "mettles"],
        ["🎁gift", "🎁🎁gift", "🎂gift"],
        [long_text + "a", long_text + "b"],
        ["tent"],
        ["tents"],
        ["tnets"],
    ]
    hits = make_hits_df(
        spark, [search(keyword) | sale(1) for group in groups for keyword in group]
    )
    expected = {
        (k, group[0], len(set(group)), len(group)) for group in groups for k in group
    }
    assert set(collect_sorted_rows(keyword_spelling_groups(hits))) == expected


def test_large_basket_produces_all_product_pairs(spark):
    large_order = sale(1) | {
        "product_list": ",".join(f"G;{n};1;1;" for n in range(600))
    }
    pairs = products_bought_together(
        make_hits_df(spark, [large_order, large_order, sale(1, product="7")])
    )
    assert collect_sorted_rows(pairs.groupBy("baskets", "lift").count()) == [
        (2, 1, 599),
        (2, 1.5, 599 * 299),
    ]
