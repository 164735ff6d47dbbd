"""Post-search visitor behaviour: conversion funnels, time to sale and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, greatest, struct, when

from touchledger.functions.commerce import round_to_cents, has_event, ratio, total
from touchledger.functions.times import is_dated, utc_date, week_start
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    VISITOR_KEY,
    credit_sales,
    latest_touch,
    filter_relevant_hits,
)
from touchledger.operators.hits import (
    filter_valid_time_hits,
    is_sale,
    is_touch,
    parse_hits,
    with_revenue,
    with_touch,
)
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import (
    Timeline,
    latest,
    overall,
    running_count,
    running_sum,
)
from touchledger.rules import (
    CART_EVENT,
    CHECKOUT_EVENT,
    DEFAULT_RULES,
    PRODUCT_VIEW_EVENT,
    Rules,
)


def keyword_funnel(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count touches that reach product view, cart, checkout and purchase, per engine and keyword.

    Stages must occur in that order and before the visitor's next touch; one hit can complete
    several. For each stage, every hit carries the sort key of the latest product view that led
    through all stages up to it. A touch reaches the stage if that view is at or after the touch.
    """
    stages = {
        "viewed": PRODUCT_VIEW_EVENT,
        "carted": CART_EVENT,
        "checked_out": CHECKOUT_EVENT,
        "purchased": rules.purchase_event,
    }
    flagged_hits = parse_hits(hits, rules).withColumns(
        {stage: has_event(col("event_list"), code) for stage, code in stages.items()}
    )
    events = filter_without_pushdown(flagged_hits, is_touch() | greatest(*stages))
    sort_key = struct(*TIME_ORDER)
    funnel_progress = (
        Timeline.of(
            events.select("ip", *TIME_ORDER, *ENGINE_KEYWORD_KEY, *stages),
            VISITOR_KEY,
            TIME_ORDER,
        )
        .scan(
            touch=latest_touch(sort_key.alias("place"), *ENGINE_KEYWORD_KEY),
            viewed_from=latest(when(col("viewed"), sort_key)),
        )
        .scan(carted_from=latest(when(col("carted"), col("viewed_from"))))
        .scan(checked_out_from=latest(when(col("checked_out"), col("carted_from"))))
        .rows.withColumn(
            "purchased_from", when(col("purchased"), col("checked_out_from"))
        )
    )
    reached_exprs = [
        F.max(col(f"{s}_from") >= col("touch.place")).alias(s) for s in stages
    ]
    return (
        funnel_progress.where(col("touch").isNotNull())
        .groupBy("ip", "touch.place.hit_seq", "touch.domain", "touch.keyword")
        .agg(*reached_exprs)
        .groupBy(*ENGINE_KEYWORD_KEY)
        .agg(count("*").alias("touches"), *(count_if(s).alias(s) for s in stages))
    )


def time_to_sale(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Summarize the seconds and hits between a touch and each of its attributed sales, per engine.

    Hits with invalid timestamps are ignored. Exact nearest-rank percentiles are computed from a
    running count over the distinct delays, so no single task holds all of an engine's sales.
    """
    touch = col("touch")
    parsed_hits = with_revenue(with_touch(filter_valid_time_hits(hits), rules), rules)
    is_search = col("domain").isNotNull()
    delays = (
        Timeline.of(
            parsed_hits.select("ip", *TIME_ORDER, "domain", "revenue"),
            VISITOR_KEY,
            TIME_ORDER,
        )
        .scan(hit_no=running_count())
        .where(is_search | is_sale())
        .scan(touch=latest(when(is_search, struct("domain", "hit_time", "hit_no"))))
        .rows.where(is_sale() & touch.isNotNull())
        .groupBy("touch.domain", (col("hit_time") - touch["hit_time"]).alias("delay"))
        .agg(
            count("*").alias("sales"),
            F.sum(col("hit_no") - touch["hit_no"]).alias("hits"),
        )
    )
    ranked = Timeline.of(delays, ["domain"], ["delay"]).scan(
        rank=running_sum(col("sales")), all_sales=overall(F.sum, col("sales"))
    )

    def delay_percentile(percent: int) -> Column:
        return F.min(
            when(col("rank") * 100 >= col("all_sales") * percent, col("delay"))
        )

    return ranked.rows.groupBy("domain").agg(
        F.sum("sales").alias("sales"),
        delay_percentile(50).alias("median_seconds"),
        delay_percentile(90).alias("p90_seconds"),
        F.max("delay").alias("max_seconds"),
        ratio(F.sum("hits"), F.sum("sales")).alias("mean_hits"),
    )


def acquisition_cohorts(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by first-touch week and engine.

    Only hits with a valid timestamp and a non-blank IP count, from the visitor's first touch on.
    """
    week = week_start(utc_date(col("hit_time"))).alias("week")
    is_valid_hit = is_dated(col("hit_time")) & (col("ip") != "")
    events = materialize(
        filter_relevant_hits(hits, rules, is_valid_hit & (is_touch() | is_sale()))
    )
    visitor_cohorts = (
        events.where(is_touch())
        .groupBy("ip")
        .agg(F.min(struct(*TIME_ORDER, week, "domain")).alias("first"))
        .select("ip", col("first.week").alias("cohort_week"), "first.domain")
    )
    # Attributed sales are exactly those at or after the visitor's first touch.
    weekly_revenue = (
        credit_sales(events).groupBy("ip", week).agg(F.sum("revenue").alias("revenue"))
    )
    cohort_key = ["cohort_week", "domain"]
    # There is one row per visitor and week, so the join keys are not skewed.
    cohort_activity = (
        filter_valid_time_hits(hits)
        .select("ip", week)
        .distinct()
        .join(weekly_revenue, ["ip", "week"], "left")
        .join(visitor_cohorts, "ip")
        .where(col("week") >= col("cohort_week"))
        .groupBy(
            *cohort_key,
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            count("*").alias("active_visitors"),
            count("revenue").alias("buyers"),
            round_to_cents(total("revenue")).alias("revenue"),
        )
    )
    # Every member is active in week 0, so the cohort size is the maximum weekly active count.
    cohort_size = F.max("active_visitors").over(Window.partitionBy(*cohort_key))
    return cohort_activity.select(
        *cohort_key,
        "week_no",
        cohort_size.alias("cohort_visitors"),
        "active_visitors",
        "buyers",
        "revenue",
    )
