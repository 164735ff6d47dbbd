"""The keyword report: attributed revenue per engine and keyword, in descending order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, explode, lit

from touchledger.functions.commerce import round_to_cents
from touchledger.operators.attribution import (
    ARRIVAL_ORDER,
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    credit_sales,
    extract_attribution_events,
)
from touchledger.plans.numbering import with_position
from touchledger.plans.scratch import materialize
from touchledger.rules import DEFAULT_FORMAT, DEFAULT_RULES, ReportFormat, Rules

ORDERINGS = {"time": TIME_ORDER, "arrival": ARRIVAL_ORDER}


def sales_and_revenue() -> list[Column]:
    """Return aggregates over attributed sales: the count and total revenue, rounded to cents."""
    return [
        count("*").alias("sales"),
        round_to_cents(F.sum("revenue")).alias("revenue"),
    ]


def sum_by_engine_keyword(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Sum attributed revenue per engine and keyword, rounding to cents only after summing."""
    return sales.groupBy(*group_cols, *ENGINE_KEYWORD_KEY).agg(
        round_to_cents(F.sum("revenue")).alias("revenue")
    )


def rank_by_revenue(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Add a 1-based ``position`` by revenue descending, breaking ties by engine, then keyword."""
    ranked = with_position(totals, [desc("revenue"), *ENGINE_KEYWORD_KEY], group_cols)
    return ranked.select(
        *group_cols, *(name for name in ranked.columns if name not in group_cols)
    )


def report_values() -> list[Column]:
    """Return the three report columns as strings, with two decimals and no thousands separator."""
    return [
        *map(col, ENGINE_KEYWORD_KEY),
        col("revenue").cast("decimal(38,2)").cast("string"),
    ]


def revenue_by_keyword(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return unsorted revenue totals for every engine and keyword with an attributed sale."""
    return sum_by_engine_keyword(
        credit_sales(extract_attribution_events(hits, rules), order)
    )


def keyword_performance(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Rank engines and keywords by revenue using last-touch attribution."""
    return rank_by_revenue(revenue_by_keyword(hits, rules, order))


def sort_by_revenue(totals: DataFrame) -> DataFrame:
    """Sort totals in report order, for callers that depend on row order."""
    return totals.orderBy(desc("revenue"), *ENGINE_KEYWORD_KEY)


def format_report(
    totals: DataFrame, report_format: ReportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Sort totals, cast them to strings and rename the columns to the report headers."""
    return sort_by_revenue(totals).select(*report_values()).toDF(*report_format.header)


def credit_sales_by_ordering(
    hits: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the sales attributed in event-time and arrival order, labeled by ``ordering``."""
    events = materialize(extract_attribution_events(hits, rules))
    by_time, by_arrival = (
        credit_sales(events, order).withColumn("ordering", lit(name))
        for name, order in ORDERINGS.items()
    )
    return by_time.unionByName(by_arrival)


def attribution_run_stats(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count hits read, sales credited and engine-keyword pairs credited under each ordering."""
    credited_counts = (
        credit_sales_by_ordering(hits, rules)
        .groupBy("ordering")
        .agg(
            count("*").alias("sales_credited"),
            count_distinct(*ENGINE_KEYWORD_KEY).alias("pairs_credited"),
        )
    )
    hit_counts = hits.agg(count("*").alias("hits_read")).select(
        explode(lit(list(ORDERINGS))).alias("ordering"), "hits_read"
    )
    return hit_counts.join(credited_counts, "ordering", "left").fillna(0)
