"""Product recommendations based on a visitor's search keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from touchledger.analytics.products import paid_products
from touchledger.functions.text import words
from touchledger.models.holdout import received_before_holdout
from touchledger.operators.attribution import credited_sales
from touchledger.operators.hits import is_sale
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import materialize
from touchledger.rules import DEFAULT_RULES, Rules

# Pseudocount of sale pairs with different products, so rare words don't score highly by chance.
_PRIOR_PAIRS = 20


def _rank_top_products(sales_counts: DataFrame, key: str, size: int) -> DataFrame:
    """Collect the top products per ``key`` in order. Spark applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(desc("sales"), "product"))
    ranked_products = sort_array(collect_list(struct("place", "product")))["product"]
    top_products = sales_counts.withColumn("place", rank).where(col("place") <= size)
    return top_products.groupBy(key).agg(ranked_products.alias(f"by_{key}"))


def _explode_distinct_words() -> Column:
    return explode(array_distinct(words("keyword"))).alias("word")


def suggest_products(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, size: int = 5
) -> DataFrame:
    """Recommend ``size`` ranked products for each keyword with attributed product sales.

    A keyword's own best sellers rank first. Most keywords have too few sales to fill the list, so
    it falls back to the best sellers of the keyword's most predictive word (the one whose buyers
    most often choose the same product), and then to the global best sellers.
    """
    sold_products = when(is_sale(), paid_products(rules)).alias("products")
    keyword_product_sales = materialize(
        credited_sales(hits, rules, sold_products)
        .select("keyword", explode("products").alias("product"))
        .groupBy("keyword", "product")
        .agg(count("*").alias("sales"))
    )
    sales = col("sales").cast("double")
    total_sales = F.sum("sales").cast("double")
    word_product_sales = materialize(
        keyword_product_sales.select(_explode_distinct_words(), "product", "sales")
        .groupBy("word", "product")
        .agg(F.sum("sales").alias("sales"))
    )
    agreement = F.sum(sales * (sales - 1)) / (
        total_sales * (total_sales - 1) + _PRIOR_PAIRS
    )
    word_lookup = materialize_lookup(
        word_product_sales.groupBy("word")
        .agg(agreement.alias("agreement"))
        .join(_rank_top_products(word_product_sales, "word", size), "word")
    )
    global_best_sellers = (
        keyword_product_sales.groupBy("product")
        .agg(F.sum("sales").alias("sales"))
        .orderBy(desc("sales"), "product")
        .take(size)
    )
    word_fallback = F.max(struct("agreement", "word", "by_word"))["by_word"]
    global_fallback = lit([row.product for row in global_best_sellers]).cast(
        "array<string>"
    )
    products = F.slice(
        array_distinct(concat("by_keyword", word_fallback, global_fallback)), 1, size
    )
    return (
        _rank_top_products(keyword_product_sales, "keyword", size)
        .select("*", _explode_distinct_words())
        .join(word_lookup, "word")
        .groupBy("keyword", "by_keyword")
        .agg(products.alias("products"))
        .select("keyword", posexplode("products").alias("position", "product"))
        .withColumn("position", col("position") + 1)
    )


def keyword_product_suggestions(
    hits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build recommendations, holding out the last two weeks for evaluation."""
    return suggest_products(hits.where(received_before_holdout(hits)), rules)
