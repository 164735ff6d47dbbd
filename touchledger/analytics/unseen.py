"""Search demand missing from the keyword report: hidden keywords and site search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from touchledger.analytics.sessions import is_session_boundary
from touchledger.functions import urls
from touchledger.functions.commerce import round_to_cents, ratio, total
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    VISITOR_KEY,
)
from touchledger.operators.hits import (
    filter_valid_time_hits,
    is_sale,
    is_touch,
    search_touches,
    with_engine,
    with_pair,
    with_revenue,
    with_visitor_and_time,
)
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import Timeline, following, latest, previous
from touchledger.rules import DEFAULT_RULES, Rules

# Fallback query parameter for site search, tried after the configured keyword parameters.
SITE_SEARCH_PARAM = "k"


def _aggregate_by_landing_page(hits: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate touches and revenue by engine, landing page and keyword (null if hidden)."""
    is_engine_referral = col("engine").isNotNull()
    parsed_df = with_revenue(
        with_pair(with_engine(with_visitor_and_time(hits), rules), rules), rules
    )
    page = urls.strip_query_and_fragment("page_url").alias("page")
    entry = struct(col("engine").alias("domain"), "keyword", page)
    events_df = filter_without_pushdown(
        parsed_df, is_engine_referral | is_sale()
    ).select(
        "ip",
        *TIME_ORDER,
        "keyword",
        "revenue",
        when(is_engine_referral, entry).alias("entry"),
    )
    return (
        Timeline.of(events_df, VISITOR_KEY, TIME_ORDER)
        .scan(owner=latest(col("entry")))
        .rows.where(col("owner").isNotNull())
        .groupBy("owner.domain", "owner.page", "owner.keyword")
        .agg(
            count_if(is_touch()).alias("touches"),
            total("revenue", is_sale()).alias("revenue"),
        )
    )


def hidden_keyword_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return known revenue and estimated hidden-keyword revenue per engine and keyword.

    Here each sale is attributed to the visitor's latest search engine referral, with or without a
    keyword. Revenue from referrals without one is allocated across the engine's keywords in
    proportion to their touches on the same landing page, falling back to touches on all pages.
    If the engine never provides a keyword, the revenue is assigned to the keyword ``''``.
    """
    landing_stats_df = materialize(_aggregate_by_landing_page(hits, rules))
    page_totals_df = materialize_lookup(
        landing_stats_df.groupBy("domain", "page").agg(
            F.sum("touches").alias("on_page"),
            total("revenue", ~is_touch()).alias("hidden"),
        )
    )
    engine_totals_df = materialize_lookup(
        page_totals_df.groupBy("domain").agg(
            F.sum("on_page").alias("on_engine"),
            total("hidden", col("on_page") == 0).alias("unplaced"),
        )
    )
    known_revenue = col("known_revenue")
    estimated_revenue = col("estimated_revenue")
    page_revenue_per_touch = ratio(col("hidden"), col("on_page"))
    engine_revenue_per_touch = ratio(col("unplaced"), col("on_engine"))
    allocated_df = (
        landing_stats_df.where(is_touch())
        .join(page_totals_df, ["domain", "page"])
        .join(engine_totals_df, "domain")
        .groupBy(*ENGINE_KEYWORD_KEY)
        .agg(
            F.sum("revenue").alias("known_revenue"),
            F.sum(
                col("touches") * (page_revenue_per_touch + engine_revenue_per_touch)
            ).alias("estimated_revenue"),
        )
    )
    unallocated_df = engine_totals_df.where(col("on_engine") == 0).select(
        "domain", lit(""), lit(0), col("unplaced").cast("double")
    )
    return allocated_df.union(unallocated_df).where(
        (known_revenue > 0) | (estimated_revenue > 0)
    )


def site_search_terms(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate searches, exits, sales and revenue by site search term.

    Each sale is attributed to the latest site search in its session. A term with revenue but no
    ``engine_touches`` converts despite getting no search engine traffic.
    """
    hit_time = col("hit_time")
    is_search = col("term").isNotNull()
    params = (*rules.keyword_params, SITE_SEARCH_PARAM)
    encoded_term = when(
        col("page_url").contains("?"), urls.encoded_keyword("page_url", params)
    )
    page_views_df = (
        with_revenue(filter_valid_time_hits(hits), rules)
        .withColumn("term", encoded_term)
        .select("ip", *TIME_ORDER, urls.keyword(col("term")).alias("term"), "revenue")
    )
    # The first hit of a session also resets attribution, to a null term unless it is a search.
    resets_attribution = is_search | is_session_boundary(col("before"), hit_time)
    term_stats_df = (
        Timeline.of(page_views_df, VISITOR_KEY, TIME_ORDER)
        .scan(before=previous(hit_time), after=following(hit_time))
        .scan(owner=latest(when(resets_attribution, struct("term"))))
        .rows.where(col("owner.term").isNotNull())
        .groupBy("owner.term")
        .agg(
            count_if(is_search).alias("searches"),
            count_if(is_search & is_session_boundary(hit_time, col("after"))).alias(
                "exits"
            ),
            count_if(is_sale()).alias("sales"),
            round_to_cents(total("revenue", is_sale())).alias("revenue"),
        )
    )
    engine_touches_df = (
        search_touches(hits, rules)
        .groupBy("keyword")
        .count()
        .toDF("term", "engine_touches")
    )
    return term_stats_df.join(engine_touches_df, "term", "left").fillna(
        0, "engine_touches"
    )
