"""Sessionize each visitor's hits with valid timestamps, using a 30-minute inactivity timeout.

Hits in the same fixed 30-minute bucket always belong to one session. Hits are therefore
pre-aggregated to one row per visitor and time bucket (the ``slot`` column), mostly before any
shuffle, and sessions are built from those rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    struct,
    when,
)

from touchledger.functions import urls
from touchledger.functions.commerce import round_to_cents, total
from touchledger.functions.times import utc_date, week_start
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    VISITOR_KEY,
    credited_sales,
    sale_totals,
)
from touchledger.operators.hits import (
    filter_valid_time_hits,
    is_touch,
    with_engine,
    with_pair,
    with_revenue,
)
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.timeline import Timeline, previous, running_count
from touchledger.rules import DEFAULT_RULES, Rules

# Maximum gap, in seconds, between consecutive hits in one session.
SESSION_GAP = 1800


def is_session_boundary(earlier_time: Column, later_time: Column) -> Column:
    """Check whether two consecutive hits are in different sessions, or either time is null."""
    return coalesce(later_time - earlier_time > SESSION_GAP, lit(True))


def get_site_hosts(hits: DataFrame) -> DataFrame:
    """Return the site's own hosts, extracted from the URLs of viewed pages."""
    # Removing the path first leaves only a few distinct strings to parse.
    origins_df = hits.select(urls.origin("page_url").alias("origin")).distinct()
    hosts_df = origins_df.select(urls.host("origin").alias("host")).distinct()
    return materialize_lookup(
        filter_without_pushdown(hosts_df, col("host").isNotNull())
    )


def _time_bucket() -> Column:
    return floor(col("hit_time") / SESSION_GAP).alias("slot")


def _aggregate_time_buckets(hits: DataFrame, rules: Rules) -> DataFrame:
    return (
        with_revenue(filter_valid_time_hits(hits), rules)
        .groupBy("ip", _time_bucket())
        .agg(
            F.min(struct(*TIME_ORDER, "referrer")).alias("entry"),
            F.max("hit_time").alias("end_time"),
            count("*").alias("hits"),
            *sale_totals(),
        )
    )


def _merge_buckets_into_sessions(
    buckets_df: DataFrame, site_hosts_df: DataFrame, rules: Rules, *sum_cols: str
) -> DataFrame:
    """Merge time buckets into sessions, sum ``sum_cols`` and assign each session a channel."""
    sessionized = (
        Timeline.of(buckets_df, VISITOR_KEY, ["slot"])
        .scan(end_before=previous(col("end_time")))
        .scan(
            visit_no=running_count(
                is_session_boundary(col("end_before"), col("entry.hit_time"))
            )
        )
    )
    channel = (
        when(is_touch(), "search")
        .when(col("engine").isNotNull(), "search_no_keyword")
        .when(col("host").isNull(), "direct")
        .when(col("is_own"), "internal")
        .otherwise("referral")
    )
    return (
        sessionized.rows.groupBy("ip", "visit_no")
        .agg(
            F.min("entry").alias("entry"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
        .withColumns(
            {"start_time": col("entry.hit_time"), "referrer": col("entry.referrer")}
        )
        .transform(with_engine, rules)
        .transform(with_pair, rules)
        .join(site_hosts_df.withColumn("is_own", lit(True)), "host", "left")
        .withColumn("channel", channel)
    )


def visitor_sessions(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per session, with its revenue and its first hit's channel and search."""
    return _merge_buckets_into_sessions(
        _aggregate_time_buckets(hits, rules),
        get_site_hosts(hits),
        rules,
        "hits",
        "revenue",
    ).select(
        "ip",
        "start_time",
        "end_time",
        "hits",
        "revenue",
        "channel",
        *ENGINE_KEYWORD_KEY,
    )


def channel_revenue_by_week(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate sessions, total revenue and search-attributed revenue by week and channel."""
    sales_df = credited_sales(hits, rules)
    credited_df = sales_df.groupBy("ip", _time_bucket()).agg(
        F.sum("revenue").alias("credited")
    )
    buckets_df = _aggregate_time_buckets(hits, rules).join(
        credited_df, ["ip", "slot"], "left"
    )
    return (
        _merge_buckets_into_sessions(
            buckets_df,
            get_site_hosts(hits),
            rules,
            "hits",
            "sales",
            "revenue",
            "credited",
        )
        .groupBy(week_start(utc_date(col("start_time"))).alias("week_start"), "channel")
        .agg(
            count("*").alias("sessions"),
            count_distinct("ip").alias("visitors"),
            count_if(col("hits") == 1).alias("bounces"),
            count_if(col("sales") > 0).alias("buying_sessions"),
            round_to_cents(total("revenue")).alias("revenue"),
            round_to_cents(total("credited")).alias("search_credited_revenue"),
        )
    )
