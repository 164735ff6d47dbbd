"""Query entry points for the estimates and models.

Each function takes a Spark session and a warehouse directory, and returns monetary values as
doubles. For details of the output, see the underlying operator, which accepts any hits DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.models import (
    categories,
    chains,
    estimates,
    forecast,
    propensity,
    robots,
    segments,
    spelling,
    suggestions,
    topics,
)
from touchledger.sinks.tables import save_table
from touchledger.sources.tables import (
    run_on_warehouse,
    read_hits,
    read_rules,
    cast_decimals_to_double,
)


def markov_engine_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue to engines by their Markov chain removal effects."""
    return run_on_warehouse(chains.markov_engine_credit, spark, data_dir)


def keyword_chain_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected revenue of a search, including likely follow-up searches."""
    return run_on_warehouse(chains.keyword_chain_value, spark, data_dir)


def page_sale_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor on each page goes on to convert."""
    return chains.compute_page_conversion_probability(read_hits(spark, data_dir))


def keyword_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keywords with their misspellings."""
    return run_on_warehouse(spelling.keyword_spelling_groups, spark, data_dir)


def approx_keyword_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per engine and keyword."""
    return run_on_warehouse(estimates.approx_keyword_visitors, spark, data_dir)


def approx_engine_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate reach over 1, 7 and 28 days from daily sketches saved under ``output``."""
    sketches = run_on_warehouse(estimates.daily_visitor_sketches, spark, data_dir)
    return estimates.estimate_engine_reach(
        save_table(sketches, output, "daily_visitor_sketches")
    )


def approx_sale_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per engine."""
    return run_on_warehouse(estimates.approx_sale_value_percentiles, spark, data_dir)


def sample_visitor_timelines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save all hits for a 10% visitor sample under ``output`` and return per-visitor totals."""
    sampled_hits = estimates.sample_visitors(read_hits(spark, data_dir))
    saved_hits = save_table(sampled_hits, output, "sampled_hits")
    return cast_decimals_to_double(
        estimates.compute_visitor_totals(saved_hits, read_rules(spark, data_dir))
    )


def keyword_revenue_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for revenue per engine and keyword."""
    return run_on_warehouse(estimates.keyword_revenue_intervals, spark, data_dir)


def touch_sale_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the conversion probability of each search in the last two weeks."""
    return run_on_warehouse(propensity.touch_sale_propensity, spark, data_dir)


def keyword_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product category for each keyword first seen in the last two weeks."""
    return run_on_warehouse(categories.keyword_category_model, spark, data_dir)


def keyword_product_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products for each keyword with attributed sales."""
    return run_on_warehouse(suggestions.keyword_product_suggestions, spark, data_dir)


def engine_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast and actual sales and revenue per engine for the last two weeks."""
    return run_on_warehouse(forecast.engine_sales_forecast, spark, data_dir)


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into five segments by browsing, search and spending activity."""
    return run_on_warehouse(segments.visitor_segments, spark, data_dir)


def keyword_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and revenue by keyword topic."""
    return run_on_warehouse(topics.keyword_topics, spark, data_dir)


def keyword_topic_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each keyword."""
    return run_on_warehouse(topics.assign_topics, spark, data_dir)


def robot_filtered_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's traffic and revenue with and without robot traffic."""
    return run_on_warehouse(robots.robot_filtered_revenue, spark, data_dir)
