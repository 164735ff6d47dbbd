"""Markov chain models of visitor transitions between engines, keywords and pages."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit, struct, when

from touchledger.analytics.journeys import (
    is_converting_touch,
    lag_in_journey,
    touch_timeline,
)
from touchledger.analytics.sessions import is_session_boundary
from touchledger.functions import urls
from touchledger.functions.commerce import ratio
from touchledger.operators.attribution import TIME_ORDER, VISITOR_KEY
from touchledger.operators.hits import filter_valid_time_hits, is_sale, with_revenue
from touchledger.plans.literals import literal_table
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import Timeline, following
from touchledger.plans.walks import compute_expected_rewards
from touchledger.rules import DEFAULT_RULES, Rules


def markov_engine_credit(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attribute revenue to engines in proportion to their removal effect on conversions.

    Spark aggregates journeys into transition counts between engines. The result size depends on
    the number of engines rather than log volume, so the chain is solved exactly as a small matrix.
    """
    transitions = (
        touch_timeline(hits, rules)
        .scan(source=lag_in_journey("domain"))
        .rows.groupBy("source", "domain")
        .agg(
            count("*").alias("touches"),
            count_if(is_converting_touch()).alias("wins"),
            F.sum("revenue").alias("revenue"),
        )
        .collect()
    )
    revenue = float(sum(row.revenue for row in transitions))
    effects = _compute_removal_effects(transitions) if revenue else {}
    total_effect = sum(effects.values())
    rows = [
        (engine, effect, revenue * effect / total_effect)
        for engine, effect in effects.items()
    ]
    schema = "domain string, removal_effect double, revenue double"
    return literal_table(hits.sparkSession, rows, schema)


def _compute_removal_effects(transitions: list) -> dict[str, float]:
    """Return each engine's removal effect: the fraction of conversions whose path includes it."""
    index = {
        engine: i
        for i, engine in enumerate(sorted({row.domain for row in transitions}))
    }
    num_engines = len(index)
    counts = np.zeros((num_engines + 1, num_engines))
    conversions = np.zeros(num_engines)
    for row in transitions:
        counts[index.get(row.source, num_engines), index[row.domain]] = row.touches
        conversions[index[row.domain]] += row.wins
    touches = counts.sum(axis=0)
    start_probs = counts[num_engines] / counts[num_engines].sum()
    expected_visits = np.linalg.inv(
        np.eye(num_engines) - counts[:num_engines] / touches[:, None]
    )
    conversion_probs = expected_visits @ (conversions / touches)
    reach_probs = start_probs @ expected_visits / expected_visits.diagonal()
    effects = np.clip(
        reach_probs * conversion_probs / (start_probs @ conversion_probs), 0.0, 1.0
    )
    return dict(zip(index, effects.tolist(), strict=True))


def keyword_chain_value(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each keyword's expected revenue per search, with and without subsequent searches."""
    transitions = materialize(
        touch_timeline(hits, rules)
        .scan(next=following(col("keyword")))
        .rows.groupBy(
            col("keyword").alias("state"),
            when(~is_converting_touch(), col("next")).alias("next"),
        )
        .agg(count("*").alias("count"), F.sum("revenue").alias("reward"))
    )
    keywords = transitions.groupBy("state").agg(
        F.sum("count").alias("touches"),
        ratio(F.sum("reward"), F.sum("count")).alias("direct_value"),
    )
    return keywords.join(compute_expected_rewards(transitions), "state").select(
        col("state").alias("keyword"),
        "touches",
        "direct_value",
        col("value").alias("chain_value"),
    )


def compute_page_conversion_probability(
    hits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the probability that a session on each page converts before it ends."""
    hit_time = col("hit_time")
    next_hit = col("after")
    page_views = with_revenue(filter_valid_time_hits(hits), rules).select(
        "ip",
        *TIME_ORDER,
        urls.strip_query_and_fragment("page_url").alias("state"),
        is_sale().alias("is_sale"),
    )
    same_session = ~is_session_boundary(hit_time, next_hit["hit_time"])
    transitions = materialize(
        Timeline.of(page_views, VISITOR_KEY, TIME_ORDER)
        .scan(after=following(struct("hit_time", "state", "is_sale")))
        .rows.where(~col("is_sale"))
        .groupBy(
            "state",
            when(same_session & ~next_hit["is_sale"], next_hit["state"]).alias("next"),
        )
        .agg(
            count("*").alias("count"),
            count_if(same_session & next_hit["is_sale"]).alias("reward"),
        )
    )
    pages = transitions.groupBy("state").agg(F.sum("count").alias("steps"))
    return pages.join(compute_expected_rewards(transitions), "state").select(
        col("state").alias("page"),
        "steps",
        least("value", lit(1.0)).alias("sale_chance"),
    )
