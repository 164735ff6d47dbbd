"""Traffic and sales metrics for keywords and landing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)

from touchledger.functions import urls
from touchledger.functions.commerce import round_to_cents, ratio
from touchledger.functions.text import word_bigrams, words
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    credited_sales,
    compute_keyword_outcomes,
    touch_outcomes,
    extract_attribution_events,
)
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import Timeline, overall, running_count, running_sum
from touchledger.rules import DEFAULT_RULES, Rules

# Tier thresholds: exclusive upper bounds on the revenue percentage of all higher-ranked keywords.
HEAD_PERCENT = 80
MIDDLE_PERCENT = 95


def keyword_conversion(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute conversion metrics per engine and keyword, including those with no sales."""
    touch_count = count("*")
    conversion_count = count_if(col("sales") > 0)
    return (
        touch_outcomes(extract_attribution_events(hits, rules))
        .groupBy(*ENGINE_KEYWORD_KEY)
        .agg(
            touch_count.alias("touches"),
            count_distinct("ip").alias("visitors"),
            conversion_count.alias("converting_touches"),
            F.sum("sales").alias("sales"),
            round_to_cents(F.sum("revenue")).alias("revenue"),
            ratio(conversion_count, touch_count).alias("conversion_rate"),
            ratio(F.sum("revenue"), touch_count).alias("revenue_per_touch"),
        )
    )


def landing_page_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate search traffic and attributed revenue by landing page and engine."""
    events = extract_attribution_events(
        hits, rules, urls.strip_query_and_fragment("page_url").alias("landing_page")
    )
    return (
        touch_outcomes(events, "landing_page")
        .groupBy("landing_page", "domain")
        .agg(
            count("*").alias("touches"),
            count_distinct("keyword").alias("keywords"),
            F.sum("sales").alias("sales"),
            round_to_cents(F.sum("revenue")).alias("revenue"),
        )
    )


def keyword_term_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate keywords by unigram and bigram. Each term receives a sale's full revenue."""
    tokens = col("tokens")
    return (
        compute_keyword_outcomes(extract_attribution_events(hits, rules))
        .withColumn("tokens", words("keyword"))
        .withColumn("term", explode(array_union(tokens, word_bigrams(tokens))))
        .groupBy("term", when(col("term").contains(" "), 2).otherwise(1).alias("words"))
        .agg(
            count("*").alias("keywords"),
            F.sum("touches").alias("touches"),
            F.sum("sales").alias("sales"),
            round_to_cents(F.sum("revenue")).alias("revenue"),
        )
    )


def keyword_revenue_tiers(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Classify keywords as head, middle or tail by cumulative revenue across all engines."""
    revenue = col("revenue")
    running_total = col("so_far")
    grand_total = col("everything")
    # All keywords share a constant partition key, which Timeline splits like any skewed key.
    keyword_totals = materialize(
        credited_sales(hits, rules)
        .groupBy("keyword")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumns({"list": lit(0), "descending": -revenue})
    )
    ranked = Timeline.of(keyword_totals, ["list"], ["descending", "keyword"]).scan(
        position=running_count(),
        so_far=running_sum(revenue),
        everything=overall(F.sum, revenue),
    )
    preceding_revenue_x100 = (running_total - revenue) * 100
    tier = (
        when(preceding_revenue_x100 < grand_total * HEAD_PERCENT, "head")
        .when(preceding_revenue_x100 < grand_total * MIDDLE_PERCENT, "middle")
        .otherwise("tail")
    )
    return ranked.rows.select(
        "keyword",
        "position",
        round_to_cents(revenue).alias("revenue"),
        ratio(running_total, grand_total).alias("cumulative_share"),
        tier.alias("tier"),
    )
