"""Product sales by keyword and market basket analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from touchledger.functions import commerce
from touchledger.operators.attribution import ENGINE_KEYWORD_KEY, credited_sales
from touchledger.operators.hits import (
    filter_purchases,
    is_sale,
    with_line_items,
    with_revenue,
)
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import materialize
from touchledger.plans.sizing import get_shuffle_parallelism
from touchledger.rules import DEFAULT_RULES, Rules

# Split baskets into chunks of this many products to bound the number of pairs generated per row
# and distribute very large baskets across tasks.
_CHUNK_SIZE = 256


def paid_products(rules: Rules) -> Column:
    """Return the sorted, distinct, non-empty names of a hit's products with a positive amount."""

    def product_name_if_paid(item: Column) -> Column:
        fields = commerce.item_columns(item, rules.revenue_index)
        return when(fields["amount"] > 0, fields["product"]).otherwise("")

    names = transform(commerce.items("product_list"), product_name_if_paid)
    return sort_array(array_distinct(array_remove(names, "")))


def keyword_product_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate product sales per engine and keyword, excluding items with unparseable amounts."""
    sold_products = when(is_sale(), col("product_list")).alias("product_list")
    items = with_line_items(credited_sales(hits, rules, sold_products), rules)
    return (
        filter_without_pushdown(items, col("amount").isNotNull())
        .groupBy(*ENGINE_KEYWORD_KEY, "category", "product")
        .agg(
            count_distinct("hit_seq").alias("sales"),
            F.sum(coalesce("quantity", lit(0))).alias("units"),
            F.sum("amount").alias("revenue"),
        )
    )


def _count_product_pairs(baskets: DataFrame) -> DataFrame:
    """Count product pairs in sorted baskets, generating only pairs that actually co-occur."""
    basket_size = size("basket")
    chunk_pairs = (
        baskets.where(basket_size > 1)
        .withColumn("a", explode(sequence(lit(1), basket_size, lit(_CHUNK_SIZE))))
        .withColumn("b", explode(sequence("a", basket_size, lit(_CHUNK_SIZE))))
        .select(
            *(F.slice("basket", start, _CHUNK_SIZE).alias(start) for start in "ab"),
            "baskets",
        )
    )
    return (
        chunk_pairs.repartition(get_shuffle_parallelism(baskets.sparkSession))
        .withColumn("product_a", explode("a"))
        .withColumn("product_b", explode("b"))
        .where(col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def products_bought_together(
    hits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return pairs of products paid for in the same sale, with their basket counts and lift."""
    purchases = with_revenue(filter_purchases(hits, rules), rules)
    is_nonempty_sale = is_sale() & (size("basket") > 0)
    # Pre-aggregate identical baskets so that each distinct basket is exploded only once.
    baskets = materialize(
        filter_without_pushdown(
            purchases.withColumn("basket", paid_products(rules)), is_nonempty_sale
        )
        .groupBy("basket")
        .agg(count("*").alias("baskets"))
    )
    product_counts = materialize_lookup(
        baskets.select(explode("basket").alias("product"), "baskets")
        .groupBy("product")
        .agg(F.sum("baskets").alias("baskets"))
    )
    total_baskets = baskets.agg(F.sum("baskets")).scalar()
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    lift = col("baskets").cast("double") * total_baskets / lift_denominator
    return (
        _count_product_pairs(baskets)
        .join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets",
            "baskets_a",
            "baskets_b",
            lift.alias("lift"),
        )
    )
