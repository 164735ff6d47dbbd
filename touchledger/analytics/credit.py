"""Variants of last-touch attribution that show how sensitive the report is to each rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from touchledger.functions.commerce import round_to_cents, total
from touchledger.functions.text import strip_or_empty
from touchledger.functions.times import DAY, is_dated
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    VISITOR_KEY,
    credit_sales,
    latest_touch,
    filter_relevant_hits,
    extract_attribution_events,
)
from touchledger.operators.hits import (
    drop_blank_visitors,
    fingerprint,
    is_sale,
    is_touch,
    search_touches,
)
from touchledger.operators.report import (
    rank_by_revenue,
    sales_and_revenue,
    credit_sales_by_ordering,
)
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import (
    Timeline,
    following,
    latest,
    overall,
    previous,
    running_count,
)
from touchledger.rules import DEFAULT_RULES, Rules


def first_touch_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attribute sales to each visitor's first search, showing which keywords acquire customers."""
    sort_key = struct(*TIME_ORDER)
    return (
        Timeline.of(extract_attribution_events(hits, rules), VISITOR_KEY, TIME_ORDER)
        .scan(
            first=overall(
                F.min,
                when(is_touch(), struct(sort_key.alias("place"), *ENGINE_KEYWORD_KEY)),
            )
        )
        .rows.where(is_sale() & (sort_key >= col("first.place")))
        .groupBy("first.domain", "first.keyword")
        .agg(count_distinct("ip").alias("buyers"), *sales_and_revenue())
    )


def lookback_revenue(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute revenue per engine and keyword for each lookback window in ``days``.

    Both sale and touch need valid timestamps. Sales outside the window are not reattributed.
    """
    sale_time = col("hit_time")
    touch_time = col("touch_time")
    return (
        credit_sales(extract_attribution_events(hits, rules), touch_time="hit_time")
        .where(is_dated(sale_time) & is_dated(touch_time))
        .withColumn("lookback_days", explode(lit(list(days))))
        .where(sale_time - touch_time <= col("lookback_days").cast("bigint") * DAY)
        .groupBy("lookback_days", *ENGINE_KEYWORD_KEY)
        .agg(*sales_and_revenue())
    )


def net_keyword_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduct each refund from the engine and keyword of the visitor's latest attributed sale."""
    revenue = col("revenue")
    events = filter_relevant_hits(hits, rules, is_touch() | (revenue != 0))
    transactions = (
        Timeline.of(events, VISITOR_KEY, TIME_ORDER)
        .scan(touch=latest_touch(*ENGINE_KEYWORD_KEY))
        .where(revenue != 0)
        .scan(earner=latest(when(is_sale(), col("touch"))))
    )
    return (
        transactions.rows.where(col("earner").isNotNull())
        .groupBy("earner.domain", "earner.keyword")
        .agg(
            round_to_cents(total(revenue, is_sale())).alias("gross_revenue"),
            count_if(revenue < 0).alias("refunds"),
            round_to_cents(total(-revenue, revenue < 0)).alias("refunded"),
            round_to_cents(F.sum(revenue)).alias("net_revenue"),
        )
    )


def keyword_revenue_by_device(
    hits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the revenue report with IP and user agent as the visitor key, excluding blank IPs.

    This avoids attributing one person's sales to another's searches when they share a proxy.
    """
    device_key = ["ip", "user_agent"]
    events = extract_attribution_events(
        drop_blank_visitors(hits),
        rules,
        strip_or_empty("user_agent").alias("user_agent"),
    )
    return rank_by_revenue(
        credit_sales(events, visitor=device_key)
        .groupBy(*ENGINE_KEYWORD_KEY)
        .agg(count_distinct(*device_key).alias("devices"), *sales_and_revenue())
    )


def attribution_order_gap(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare revenue per engine and keyword under event-time order and arrival order.

    Differences come from late-arriving hits and hits with invalid timestamps.
    """
    is_time_order = col("ordering") == "time"
    return (
        credit_sales_by_ordering(hits, rules)
        .groupBy(*ENGINE_KEYWORD_KEY)
        .agg(
            round_to_cents(total("revenue", is_time_order)).alias("time_revenue"),
            round_to_cents(total("revenue", ~is_time_order)).alias("arrival_revenue"),
        )
        .withColumn("gap", col("arrival_revenue") - col("time_revenue"))
    )


def deduplicated_keyword_revenue(
    hits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare raw and deduplicated revenue (first occurrences only) per engine and keyword."""
    events = materialize(
        extract_attribution_events(
            hits.withColumn("copy", fingerprint()), rules, "copy"
        )
    )
    dedup_key = [name for name in events.columns if name != "hit_seq"]
    deduplicated_events = events.groupBy(*dedup_key).agg(
        F.min("hit_seq").alias("hit_seq")
    )
    combined_events = events.withColumn("is_raw", lit(True)).unionByName(
        deduplicated_events.withColumn("is_raw", lit(False))
    )
    return (
        credit_sales(combined_events.drop("copy"), visitor=["is_raw", "ip"])
        .groupBy(*ENGINE_KEYWORD_KEY)
        .agg(
            round_to_cents(total("revenue", ~col("is_raw"))).alias("revenue"),
            round_to_cents(total("revenue", col("is_raw"))).alias("raw_revenue"),
        )
        .withColumn("inflation", col("raw_revenue") - col("revenue"))
    )


def visitor_touch_history(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 history of each visitor's engine and keyword for point-in-time lookups.

    Consecutive touches with the same engine and keyword form one period; touches with invalid
    timestamps are ignored. ``valid_to`` is exclusive, and null for the current period.
    """
    touches = filter_without_pushdown(
        search_touches(hits, rules), is_dated(col("hit_time"))
    )
    engine_keyword = struct(*ENGINE_KEYWORD_KEY)
    next_period = col("next_period")
    periods = (
        Timeline.of(touches, VISITOR_KEY, TIME_ORDER)
        .scan(
            before=previous(engine_keyword),
            touch_no=running_count(),
            count=overall(F.sum, lit(1)),
        )
        .where(~engine_keyword.eqNullSafe(col("before")))
        .scan(
            period_no=running_count(),
            next_period=following(struct("hit_time", "touch_no")),
        )
    )
    end_touch_no = coalesce(next_period["touch_no"], col("count") + 1)
    return periods.rows.select(
        "ip",
        "period_no",
        *ENGINE_KEYWORD_KEY,
        col("hit_time").alias("valid_from"),
        next_period["hit_time"].alias("valid_to"),
        (end_touch_no - col("touch_no")).alias("touches"),
    )
