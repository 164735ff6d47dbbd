"""Data quality, reconciliation and anomaly checks for the hit log and the revenue report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from touchledger.analytics.sessions import get_site_hosts
from touchledger.functions import commerce
from touchledger.functions.commerce import (
    MONEY_TYPE,
    round_to_cents,
    zero_money,
    ratio,
    total,
)
from touchledger.functions.text import strip_or_empty, strip
from touchledger.functions.times import HOUR, arrival_delay, is_dated, is_late, utc_date
from touchledger.operators.attribution import (
    TIME_ORDER,
    VISITOR_KEY,
    credited_sales,
    filter_relevant_hits,
    extract_attribution_events,
)
from touchledger.operators.hits import (
    filter_valid_time_hits,
    fingerprint,
    has_query,
    is_sale,
    is_touch,
    with_engine,
    with_keyword,
    with_revenue,
    with_visitor_and_time,
)
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import Timeline, overall, running_count
from touchledger.rules import DEFAULT_RULES, Rules

# An engine's baseline is its median revenue over HISTORY_DAYS; MIN_HISTORY_DAYS must have hits.
HISTORY_DAYS = 28
MIN_HISTORY_DAYS = 21

_MINUTE = 60


def _received_date() -> Column:
    return col("received_at").cast("date")


def hit_quality_by_day(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the data quality issues that affect attributed revenue, per received date."""

    def has_invalid_amount(item: Column) -> Column:
        return (strip(item) != "") & commerce.item_amount(
            item, rules.revenue_index
        ).isNull()

    hit_time, received_at, is_purchase = map(
        col, ("hit_time", "received_at", "is_purchase")
    )
    hit_checks = {
        "undated_hits": ~is_dated(hit_time),
        "blank_ip_hits": col("ip") == "",
        "late_hits": is_late(hit_time, received_at),
        "future_hits": arrival_delay(hit_time, received_at) < 0,
    }
    has_invalid_item = exists(commerce.items("product_list"), has_invalid_amount)
    purchase_checks = {
        "zero_purchases": is_purchase & (col("revenue") == 0),
        "bad_amount_purchases": is_purchase & has_invalid_item,
    }
    count_exprs = [
        count_if(cond).alias(name)
        for name, cond in (hit_checks | purchase_checks).items()
    ]
    issue_counts = (
        with_revenue(with_visitor_and_time(hits), rules)
        .groupBy(_received_date().alias("received_date"))
        .agg(count("*").alias("hits"), *count_exprs)
    )
    # Count only the first occurrence of each hit; all remaining hits are duplicates.
    unique_counts = (
        hits.groupBy(fingerprint())
        .agg(min_by(_received_date(), "hit_seq").alias("received_date"))
        .groupBy("received_date")
        .agg(count("*").alias("firsts"))
    )
    duplicate_count = col("hits") - coalesce("firsts", lit(0))
    return issue_counts.join(unique_counts, "received_date", "left").select(
        "received_date",
        "hits",
        *hit_checks,
        duplicate_count.alias("repeated_hits"),
        *purchase_checks,
    )


def revenue_reconciliation(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate all purchases by received date and outcome (credited, or the exclusion reason)."""
    revenue = col("revenue")
    is_purchase = col("is_purchase")
    events = filter_relevant_hits(
        hits,
        rules,
        is_touch() | is_purchase,
        is_purchase,
        _received_date().alias("received_date"),
    )
    outcome = (
        when(revenue < 0, "refund")
        .when(revenue == 0, "zero")
        .when(col("touches_so_far") > 0, "credited")
        .when(col("ever_searched"), "searched_later")
        .otherwise("never_searched")
    )
    return (
        Timeline.of(events, VISITOR_KEY, TIME_ORDER)
        .scan(
            touches_so_far=running_count(is_touch()),
            ever_searched=overall(F.max, is_touch()),
        )
        .rows.where(is_purchase)
        .groupBy("received_date", outcome.alias("outcome"))
        .agg(count("*").alias("purchases"), F.sum(revenue).alias("revenue"))
    )


def _peak_hits_per_minute(hits: DataFrame) -> DataFrame:
    """Return each visitor's peak hit count in any 60-second window, ignoring invalid timestamps.

    Hits are pre-aggregated per second and partitioned by visitor and hour (at most 3,659 rows).
    The first 59 seconds of each hour are also included in the previous hour's partition.
    """
    hit_time = col("hit_time")
    hour_buckets = sequence(
        floor((hit_time - _MINUTE + 1) / HOUR), floor(hit_time / HOUR)
    )
    minute_window = (
        Window.partitionBy("ip", "hour").orderBy(hit_time).rangeBetween(0, _MINUTE - 1)
    )
    return (
        filter_valid_time_hits(hits)
        .groupBy("ip", "hit_time")
        .count()
        .withColumn("hour", explode(hour_buckets))
        .withColumn("minute_hits", F.sum("count").over(minute_window))
        .groupBy("ip")
        .agg(F.max("minute_hits").alias("peak_minute_hits"))
    )


def credit_by_visitor(hits: DataFrame, rules: Rules) -> DataFrame:
    """Return ``touches`` and unrounded ``credited_revenue`` per visitor with a touch or a sale."""
    is_credited = is_sale() & (col("touches") > 0)
    return (
        Timeline.of(extract_attribution_events(hits, rules), VISITOR_KEY, TIME_ORDER)
        .scan(touches=running_count(is_touch()))
        .rows.groupBy("ip")
        .agg(
            F.max("touches").alias("touches"),
            total("revenue", is_credited).alias("credited_revenue"),
        )
    )


def busy_visitor_audit(
    hits: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_agents: int = 5,
    min_peak: int = 15,
) -> DataFrame:
    """Return IP addresses with many user agents or bursts of hits, and their attributed revenue."""
    ip_stats = (
        hits.groupBy(
            strip_or_empty("ip").alias("ip"),
            strip_or_empty("user_agent").alias("agent"),
        )
        .count()
        .groupBy("ip")
        .agg(F.sum("count").alias("hits"), count_if(col("agent") != "").alias("agents"))
    )
    return (
        ip_stats.join(_peak_hits_per_minute(hits), "ip", "left")
        .where((col("agents") >= min_agents) | (col("peak_minute_hits") >= min_peak))
        .join(credit_by_visitor(hits, rules), "ip", "left")
        .fillna(0)
        .withColumn("credited_revenue", round_to_cents("credited_revenue"))
    )


def unlisted_engine_hosts(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return external hosts that send keyword traffic but are missing from the engine list."""
    is_unlisted = col("host").isNotNull() & col("engine").isNull()
    has_keyword = col("keyword").isNotNull()
    return (
        filter_without_pushdown(with_engine(hits, rules), is_unlisted)
        .transform(with_keyword, rules, has_query())
        .groupBy(
            "host", "keyword", when(has_keyword, strip_or_empty("ip")).alias("searcher")
        )
        .count()
        .groupBy("host")
        .agg(
            F.sum("count").alias("hits"),
            F.sum(when(has_keyword, col("count"))).alias("keyword_hits"),
            count_distinct("keyword").alias("keywords"),
            count_distinct("searcher").alias("visitors"),
        )
        .where(col("keyword_hits") > 0)
        .join(get_site_hosts(hits), "host", "left_anti")
        .withColumn("keyword_share", ratio(col("keyword_hits"), col("hits")))
    )


def engine_revenue_alerts(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, factor: int = 3
) -> DataFrame:
    """Flag days when an engine's revenue is over ``factor`` times above or below its baseline.

    Days with hits but no sales count as zero revenue; days without any hits are excluded.
    """
    revenue = col("revenue")
    baseline = col("usual")
    history = col("history")
    daily_revenue = materialize(
        credited_sales(hits, rules)
        .groupBy("domain", utc_date(col("hit_time")).alias("sale_date"))
        .agg(F.sum(revenue).cast(MONEY_TYPE).alias("revenue"))
    )
    # The collected list and each engine's window partition stay small: one entry per date.
    hit_dates = with_visitor_and_time(hits).select("hit_date").distinct()
    observed_dates = hit_dates.agg(collect_list("hit_date")).scalar()
    history_window = (
        Window.partitionBy("domain")
        .orderBy(unix_date("sale_date"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    median_index = (size(history) - 1) / 2
    alert = (
        when(revenue > baseline * factor, "high")
        .when(revenue * factor < baseline, "low")
        .otherwise("none")
    )
    return (
        daily_revenue.select("domain")
        .distinct()
        .select("domain", observed_dates.alias("dates"))
        .select("domain", explode("dates").alias("sale_date"))
        .join(daily_revenue, ["domain", "sale_date"], "left")
        .withColumn("revenue", coalesce(revenue, zero_money()))
        .withColumn("history", sort_array(collect_list(revenue).over(history_window)))
        .where(size(history) >= MIN_HISTORY_DAYS)
        .withColumn(
            "usual", (history[floor(median_index)] + history[ceil(median_index)]) / 2
        )
        .select("domain", "sale_date", "revenue", "usual", alert.alias("alert"))
    )
