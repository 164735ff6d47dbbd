"""Low-cost approximations with known error: sketches, visitor sampling and bootstrap intervals."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    element_at,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pandas_udf,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from touchledger.analytics.audits import credit_by_visitor
from touchledger.functions.commerce import MONEY_TYPE, round_to_cents
from touchledger.functions.text import strip_or_empty
from touchledger.operators.attribution import ENGINE_KEYWORD_KEY, credited_sales
from touchledger.operators.hits import search_touches
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import Timeline, overall, running_count
from touchledger.rules import DEFAULT_RULES, Rules

# HyperLogLog with 2^14 registers has a standard error of 0.8%, and is near exact on small sets.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 10_000

_BOOTSTRAP_RESAMPLES = 1000
_BUYERS_PER_SHARD = 2000


def _visitor_sketch() -> Column:
    # HLL sketches ignore empty strings, so hash the IP to count a blank one as a visitor.
    return hll_sketch_agg(xxhash64("ip"), _SKETCH_BITS)


def approx_keyword_visitors(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count touches and estimate distinct visitors per engine and keyword without shuffling IPs."""
    return (
        search_touches(hits, rules)
        .groupBy(*ENGINE_KEYWORD_KEY)
        .agg(
            count("*").alias("touches"),
            hll_sketch_estimate(_visitor_sketch()).alias("visitors"),
        )
    )


def daily_visitor_sketches(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of visitors (at most 17 kB) per engine and day."""
    touches = search_touches(hits, rules, "hit_date")
    return (
        filter_without_pushdown(touches, col("hit_date").isNotNull())
        .groupBy("domain", "hit_date")
        .agg(_visitor_sketch().alias("sketch"))
    )


def estimate_engine_reach(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Merge daily sketches to estimate distinct visitors per engine over trailing windows."""
    age = col("age")

    def estimate_visitors(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"visitors_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy("domain", date_add("hit_date", age).alias("hit_date"))
        .agg(F.min(age).alias("age"), *map(estimate_visitors, window_days))
        .where(age == 0)
        .drop("age")
    )


def approx_sale_value_percentiles(
    hits: DataFrame,
    rules: Rules = DEFAULT_RULES,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order value percentiles per engine, as actual sale values within 0.01% in rank."""
    percentile_values = percentile_approx(
        col("revenue").cast("double"),
        [p / 100 for p in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        credited_sales(hits, rules)
        .groupBy("domain")
        .agg(count("*").alias("sales"), percentile_values.alias("revenue"))
        .withColumn("percentile", lit(list(percentiles)))
        .select("domain", "sales", inline(arrays_zip("percentile", "revenue")))
        .select("domain", "percentile", "sales", "revenue")
    )


def sample_visitors(hits: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample a fraction of visitors, keeping all their hits so attribution stays correct.

    Sampling hashes the IP with the seed, so reruns and longer logs select the same visitors.
    """
    normalized_hash = xxhash64(strip_or_empty("ip"), lit(seed)) / 2.0**64 + 0.5
    return hits.where(normalized_hash < fraction)


def compute_visitor_totals(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each visitor's ``hits`` count and exact ``credited_revenue``."""
    hit_counts = hits.groupBy(strip_or_empty("ip").alias("ip")).agg(
        count("*").alias("hits")
    )
    return hit_counts.join(
        credit_by_visitor(hits, rules).drop("touches"), "ip", "left"
    ).fillna(0)


def _with_bootstrap_sums(shards: DataFrame) -> DataFrame:
    """Compute ``sums``: each shard's Poisson(1)-weighted total for every bootstrap resample.

    The RNG is seeded from the shard key, so task retries are deterministic.
    """

    @pandas_udf("array<double>")
    def compute_weighted_sums(amounts: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            np.random.default_rng(abs(seed)).poisson(
                size=(_BOOTSTRAP_RESAMPLES, len(shard))
            )
            @ shard
            for shard, seed in zip(amounts, seeds, strict=True)
        )

    return shards.select(
        *ENGINE_KEYWORD_KEY,
        compute_weighted_sums("amounts", xxhash64(*ENGINE_KEYWORD_KEY, "shard")).alias(
            "sums"
        ),
    )


def keyword_revenue_intervals(
    hits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a 95% confidence interval for revenue per engine and keyword.

    Runs a Poisson bootstrap over buyers in bounded-size shards, then adds up the partial sums.
    Most keys have a single buyer and skip resampling, since the Poisson(1) quantiles are 0 and 3.
    """
    buyers = col("buyers")
    revenue = col("revenue")
    buyer_revenue = materialize(
        credited_sales(hits, rules)
        .groupBy(*ENGINE_KEYWORD_KEY, "ip")
        .agg(F.sum(revenue).alias("revenue"))
    )
    shards = (
        Timeline.of(buyer_revenue, ENGINE_KEYWORD_KEY, ["ip"])
        .scan(buyer_no=running_count(), buyers=overall(F.sum, lit(1)))
        .rows.where(buyers > 1)
        .groupBy(
            *ENGINE_KEYWORD_KEY,
            buyers,
            ceil(col("buyer_no") / _BUYERS_PER_SHARD).alias("shard"),
        )
        .agg(sort_array(collect_list(revenue.cast("double"))).alias("amounts"))
    )
    multi_shard_sums = (
        _with_bootstrap_sums(shards.where(buyers > _BUYERS_PER_SHARD))
        .select(*ENGINE_KEYWORD_KEY, posexplode("sums").alias("resample", "sum"))
        .groupBy(*ENGINE_KEYWORD_KEY, "resample")
        .agg(F.sum(col("sum").cast(MONEY_TYPE)).cast("double").alias("sum"))
        .groupBy(*ENGINE_KEYWORD_KEY)
        .agg(collect_list("sum").alias("sums"))
    )
    tail_index = _BOOTSTRAP_RESAMPLES // 40
    intervals = (
        _with_bootstrap_sums(shards.where(buyers <= _BUYERS_PER_SHARD))
        .unionByName(multi_shard_sums)
        .withColumn("sums", sort_array("sums"))
        .withColumns(
            {
                "low": element_at("sums", tail_index),
                "high": element_at("sums", -tail_index),
            }
        )
        .drop("sums")
    )
    totals = buyer_revenue.groupBy(*ENGINE_KEYWORD_KEY).agg(
        count("*").alias("buyers"), F.sum(revenue).alias("revenue")
    )
    return totals.join(intervals, list(ENGINE_KEYWORD_KEY), "left").withColumns(
        {
            "revenue": round_to_cents(revenue),
            "low": round_to_cents(coalesce(col("low").cast(MONEY_TYPE), lit(0))),
            "high": round_to_cents(coalesce(col("high").cast(MONEY_TYPE), revenue * 3)),
        }
    )
