"""Detection of invalid and outlier amounts in purchased line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchledger.functions.commerce import round_to_cents
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    VISITOR_KEY,
    latest_touch,
    filter_relevant_hits,
)
from touchledger.operators.hits import is_touch, with_line_items
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import materialize
from touchledger.plans.timeline import Timeline, overall, running_sum
from touchledger.rules import DEFAULT_RULES, Rules

# Minimum number of priced line items required to compute a product's median price.
MIN_PRICES = 3
# An amount is an outlier if it differs from the expected amount by more than this factor.
MAX_DEVIATION_FACTOR = 2


def median_unit_prices(items: DataFrame) -> DataFrame:
    """Return each product's exact median unit ``price``, using the lower median for even counts."""
    count = col("count")
    cumulative_count = col("through")
    total_count = col("priced")
    unit_price = round_to_cents(col("amount") / col("quantity")).alias("price")
    price_counts = items.where(col("amount") > 0).groupBy("product", unit_price).count()
    is_median = (2 * (cumulative_count - count) < total_count) & (
        2 * cumulative_count >= total_count
    )
    return (
        Timeline.of(price_counts, ["product"], ["price"])
        .scan(through=running_sum(count), priced=overall(F.sum, count))
        .rows.where(is_median & (total_count >= MIN_PRICES))
        .select("product", "price")
    )


def sale_amount_audit(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return purchased items with an unparseable amount or a price far from the product's median.

    Each row includes the ``expected`` amount and the engine and keyword whose revenue it affects.
    Refunds, and items without a product name or a positive quantity, are skipped.
    """
    amount = col("amount")
    expected = col("expected")
    is_purchase = col("is_purchase")
    purchased_products = when(is_purchase, col("product_list")).alias("product_list")
    events = filter_relevant_hits(
        hits, rules, is_touch() | is_purchase, purchased_products
    )
    purchases = (
        Timeline.of(events, VISITOR_KEY, TIME_ORDER)
        .scan(touch=latest_touch(*ENGINE_KEYWORD_KEY))
        .rows.select("hit_seq", "product_list", "touch.*")
    )
    is_auditable = (col("product") != "") & (col("quantity") > 0)
    items = materialize(
        filter_without_pushdown(with_line_items(purchases, rules), is_auditable)
    )
    reason = (
        when(amount.isNull(), "unreadable")
        .when((amount >= 0) & (amount * MAX_DEVIATION_FACTOR < expected), "low")
        .when(amount > expected * MAX_DEVIATION_FACTOR, "high")
    )
    return (
        items.join(materialize_lookup(median_unit_prices(items)), "product", "left")
        .withColumn("expected", col("quantity") * col("price"))
        .select(
            "hit_seq",
            "position",
            "product",
            reason.alias("reason"),
            amount,
            expected,
            *ENGINE_KEYWORD_KEY,
        )
        .where(col("reason").isNotNull())
    )
