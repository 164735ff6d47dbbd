"""Attributed revenue by rollup level, day, week and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    get,
    grouping,
    lit,
    struct,
    unix_date,
    upper,
    when,
)

from touchledger.functions.commerce import round_to_cents, zero_money, ratio
from touchledger.functions.text import strip_or_empty
from touchledger.functions.times import is_dated, utc_date, week_start
from touchledger.operators.attribution import ENGINE_KEYWORD_KEY, credited_sales
from touchledger.operators.report import sum_by_engine_keyword
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.numbering import with_position
from touchledger.plans.scratch import materialize
from touchledger.rules import DEFAULT_RULES, Rules


def with_sale_date(sales: DataFrame) -> DataFrame:
    """Filter to sales with a valid timestamp and add ``sale_date``."""
    hit_time = col("hit_time")
    return sales.where(is_dated(hit_time)).withColumn("sale_date", utc_date(hit_time))


def revenue_rollup(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up sales, buyers, revenue and share of parent revenue by keyword, engine and total."""
    depth = col("depth")
    rollup = materialize(
        credited_sales(hits, rules)
        .rollup(*ENGINE_KEYWORD_KEY)
        .agg(
            (2 - grouping("domain") - grouping("keyword")).alias("depth"),
            count("*").alias("sales"),
            count_distinct("ip").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # One row per engine, plus a grand total row with a null domain.
    parent_totals = materialize_lookup(
        rollup.where(depth < 2).select(
            col("domain").alias("parent"), col("revenue").alias("parent_revenue")
        )
    )
    parent_key = when(depth == 2, col("domain"))
    return rollup.join(parent_totals, parent_key.eqNullSafe(col("parent"))).select(
        get(lit(["total", "engine", "keyword"]), depth).alias("level"),
        *(coalesce(name, lit("")).alias(name) for name in ENGINE_KEYWORD_KEY),
        "sales",
        "buyers",
        round_to_cents("revenue").alias("revenue"),
        ratio(col("revenue"), col("parent_revenue")).alias("share"),
    )


def daily_keyword_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute daily, trailing seven-day and cumulative revenue per engine and keyword."""
    # Window partitions stay small: each engine and keyword has at most one row per day.
    date_window = Window.partitionBy(*ENGINE_KEYWORD_KEY).orderBy(
        unix_date("sale_date")
    )
    return (
        with_sale_date(credited_sales(hits, rules))
        .groupBy("sale_date", *ENGINE_KEYWORD_KEY)
        .agg(count("*").alias("sales"), F.sum("revenue").alias("exact"))
        .withColumns(
            {
                "revenue": round_to_cents("exact"),
                "revenue_7d": round_to_cents(
                    F.sum("exact").over(date_window.rangeBetween(-6, 0))
                ),
                "revenue_to_date": round_to_cents(F.sum("exact").over(date_window)),
            }
        )
        .drop("exact")
    )


def top_keywords_by_week(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, top: int = 10
) -> DataFrame:
    """Return each engine's top keywords per week, with their previous week's rank and revenue."""
    sales = with_sale_date(credited_sales(hits, rules))
    weekly_revenue = sum_by_engine_keyword(
        sales.withColumn("week_start", week_start("sale_date")), "week_start"
    )
    # Rank all keywords, because the previous week's rank is reported even outside the top N.
    ranked = with_position(
        weekly_revenue, [desc("revenue"), "keyword"], ["week_start", "domain"]
    )
    previous_week = ranked.select(
        date_add("week_start", 7).alias("week_start"),
        *ENGINE_KEYWORD_KEY,
        col("position").alias("previous_position"),
        col("revenue").alias("previous_revenue"),
    )
    return (
        ranked.where(col("position") <= top)
        .join(previous_week, ["week_start", *ENGINE_KEYWORD_KEY], "left")
        .withColumn(
            "previous_revenue",
            coalesce("previous_revenue", round_to_cents(zero_money())),
        )
    )


def geo_engine_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each engine's revenue, revenue share and top keyword by country and region of sale."""
    geo_columns = {"country": "geo_country", "region": "geo_region"}
    geo_codes = [
        upper(strip_or_empty(source)).alias(name)
        for name, source in geo_columns.items()
    ]
    revenue = col("revenue")
    engine_totals = (
        credited_sales(hits, rules, *geo_codes)
        .groupBy(*geo_columns, *ENGINE_KEYWORD_KEY)
        .agg(count("*").alias("sales"), F.sum(revenue).alias("revenue"))
        .groupBy(*geo_columns, "domain")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum(revenue).alias("revenue"),
            F.min(struct(-revenue, "keyword"))["keyword"].alias("top_keyword"),
        )
    )
    share = ratio(revenue, F.sum(revenue).over(Window.partitionBy(*geo_columns)))
    return engine_totals.select(
        *geo_columns,
        "domain",
        "sales",
        round_to_cents(revenue).alias("revenue"),
        share.alias("share"),
        "top_keyword",
    )
