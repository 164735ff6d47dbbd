"""Predefined queries for each step from raw hits to the keyword report.

Every function takes a session and a warehouse directory, and returns monetary values as doubles.
The underlying operators document their results in more detail and accept any DataFrame of hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators import attribution, hits, report
from touchledger.sources.tables import (
    run_on_warehouse,
    read_hits,
    read_rules,
    cast_decimals_to_double,
)


def normalize_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned attribution input fields with parsed time and date."""
    return hits.normalize_hits(read_hits(spark, data_dir))


def cast_hit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's raw timestamp and its numeric value."""
    return hits.cast_hit_time(read_hits(spark, data_dir))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referrer host of each hit."""
    return hits.referrer_hosts(read_hits(spark, data_dir))


def classify_search_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's referrer host and the matching search engine, if any."""
    return run_on_warehouse(hits.classify_search_engine, spark, data_dir)


def referrer_query_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded query parameters of every referrer."""
    return hits.referrer_query_params(read_hits(spark, data_dir))


def search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword of every referrer that has one, regardless of host."""
    return hits.search_keywords(read_hits(spark, data_dir))


def search_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits referred by a configured search engine with a keyword."""
    return run_on_warehouse(hits.search_touches, spark, data_dir)


def filter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase hits, unchanged."""
    return hits.filter_purchases(read_hits(spark, data_dir))


def product_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every product list into line items."""
    return cast_decimals_to_double(hits.product_line_items(read_hits(spark, data_dir)))


def hit_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's purchase flag and revenue."""
    return cast_decimals_to_double(hits.hit_revenue(read_hits(spark, data_dir)))


def enrich_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every hit with its numeric timestamp and its own engine, keyword and revenue."""
    return run_on_warehouse(hits.enrich_hits, spark, data_dir)


def last_touch_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit with the visitor's latest touch in event-time order."""
    return run_on_warehouse(attribution.last_touch, spark, data_dir)


def last_touch_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hit with the visitor's latest touch in arrival order."""
    return run_on_warehouse(
        attribution.last_touch, spark, data_dir, order=attribution.ARRIVAL_ORDER
    )


def attributed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every attributed sale with the touch it is credited to."""
    return run_on_warehouse(attribution.attributed_purchases, spark, data_dir)


def attribution_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits read, sales credited and engine-keyword pairs credited under each ordering."""
    return run_on_warehouse(report.attribution_run_stats, spark, data_dir)


def revenue_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed revenue per engine and keyword."""
    return run_on_warehouse(report.revenue_by_keyword, spark, data_dir)


def sort_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attributed revenue per engine and keyword, sorted by revenue descending."""
    return report.sort_by_revenue(revenue_by_keyword(spark, data_dir))


def keyword_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword report: engines and keywords ranked by attributed revenue."""
    return run_on_warehouse(report.keyword_performance, spark, data_dir)


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyword report as string columns named after the report headers."""
    totals = report.revenue_by_keyword(
        read_hits(spark, data_dir), read_rules(spark, data_dir)
    )
    return report.format_report(totals)
