"""Predefined queries for the exact reports.

Every function takes a Spark session and a warehouse directory, and returns monetary columns as
doubles. See the underlying operator for details of the result; it accepts any DataFrame of hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.analytics import (
    audits,
    behaviour,
    breakdowns,
    credit,
    journeys,
    keywords,
    prices,
    products,
    sessions,
    unseen,
)
from touchledger.sinks.tables import save_table
from touchledger.sources.tables import run_on_warehouse, read_hits


def first_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to each buyer's first search."""
    return run_on_warehouse(credit.first_touch_revenue, spark, data_dir)


def lookback_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attributed revenue for lookback windows of 1, 7 and 30 days."""
    return run_on_warehouse(credit.lookback_revenue, spark, data_dir)


def net_keyword_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue, deducting refunds from the keywords credited with the sales."""
    return run_on_warehouse(credit.net_keyword_revenue, spark, data_dir)


def keyword_revenue_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword revenue with IP address and browser as the visitor key."""
    return run_on_warehouse(credit.keyword_revenue_by_device, spark, data_dir)


def attribution_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue attributed in event-time order and in log order."""
    return run_on_warehouse(credit.attribution_order_gap, spark, data_dir)


def deduplicated_keyword_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue after deduplicating resent hits, and how much they inflated it."""
    return run_on_warehouse(credit.deduplicated_keyword_revenue, spark, data_dir)


def visitor_touch_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each visitor's search attribution history under ``output`` and read it back."""
    history_df = run_on_warehouse(credit.visitor_touch_history, spark, data_dir)
    return save_table(history_df, output, "visitor_touch_history")


def search_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each visitor's searches into journeys that end in a sale or remain open."""
    return run_on_warehouse(journeys.search_journeys, spark, data_dir)


def multi_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate revenue across a journey's searches under three attribution models."""
    return run_on_warehouse(journeys.multi_touch_revenue, spark, data_dir)


def assisted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report last-touch and assisted conversions for each keyword."""
    return run_on_warehouse(journeys.assisted_revenue, spark, data_dir)


def engine_path_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales performance for each sequence of search engines."""
    return run_on_warehouse(journeys.engine_path_revenue, spark, data_dir)


def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report search query refinements and their revenue."""
    return run_on_warehouse(journeys.search_refinements, spark, data_dir)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with their channel, entry keyword and revenue."""
    return run_on_warehouse(sessions.visitor_sessions, spark, data_dir)


def channel_revenue_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search, direct and referral sessions by week."""
    return run_on_warehouse(sessions.channel_revenue_by_week, spark, data_dir)


def keyword_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel from search through product view, cart, checkout and purchase."""
    return run_on_warehouse(behaviour.keyword_funnel, spark, data_dir)


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the seconds and hits between a search and its sale, per engine."""
    return run_on_warehouse(behaviour.time_to_sale, spark, data_dir)


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitor retention and spend by acquisition engine and week."""
    return run_on_warehouse(behaviour.acquisition_cohorts, spark, data_dir)


def keyword_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each keyword's traffic with its sales."""
    return run_on_warehouse(keywords.keyword_conversion, spark, data_dir)


def landing_page_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search revenue by landing page."""
    return run_on_warehouse(keywords.landing_page_revenue, spark, data_dir)


def keyword_term_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and revenue by keyword unigram and bigram."""
    return run_on_warehouse(keywords.keyword_term_revenue, spark, data_dir)


def keyword_revenue_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify keywords as head, middle or tail by cumulative revenue."""
    return run_on_warehouse(keywords.keyword_revenue_tiers, spark, data_dir)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and buyers per keyword, per engine and overall."""
    return run_on_warehouse(breakdowns.revenue_rollup, spark, data_dir)


def daily_keyword_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily, weekly and running revenue to date partitions in ``output`` and read it back."""
    daily_df = run_on_warehouse(breakdowns.daily_keyword_revenue, spark, data_dir)
    return save_table(
        daily_df, output, "daily_keyword_revenue", partition_by=["sale_date"]
    )


def top_keywords_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's top ten keywords per week, with a week-over-week comparison."""
    return run_on_warehouse(breakdowns.top_keywords_by_week, spark, data_dir)


def geo_engine_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each engine's revenue, share and top keyword per region."""
    return run_on_warehouse(breakdowns.geo_engine_revenue, spark, data_dir)


def keyword_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product sales by engine and keyword."""
    return run_on_warehouse(products.keyword_product_revenue, spark, data_dir)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same order, with their lift."""
    return products.products_bought_together(read_hits(spark, data_dir))


def hit_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the log by date received."""
    return audits.hit_quality_by_day(read_hits(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchases by date received, split into attributed and unattributed by reason."""
    return run_on_warehouse(audits.revenue_reconciliation, spark, data_dir)


def busy_visitor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IP addresses that look like proxies or bots, and their revenue."""
    return run_on_warehouse(audits.busy_visitor_audit, spark, data_dir)


def unlisted_engine_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that send keyword traffic but are missing from the engine list."""
    return run_on_warehouse(audits.unlisted_engine_hosts, spark, data_dir)


def engine_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each engine's daily revenue with its baseline."""
    return run_on_warehouse(audits.engine_revenue_alerts, spark, data_dir)


def sale_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchased items whose amount is unparseable or a price outlier."""
    return run_on_warehouse(prices.sale_amount_audit, spark, data_dir)


def hidden_keyword_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate revenue from searches with a hidden keyword across the likely keywords."""
    return run_on_warehouse(unseen.hidden_keyword_revenue, spark, data_dir)


def site_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report site search terms with their exits and sales."""
    return run_on_warehouse(unseen.site_search_terms, spark, data_dir)
