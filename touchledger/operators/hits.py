"""Row-level parsing of hits: visitor, timestamp, search referrer and revenue.

Nothing here shuffles, so every operator also works on a streaming DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    octet_length,
    posexplode,
    sha2,
    substring_index,
    try_element_at,
    unhex,
    when,
)

from touchledger.functions import commerce, urls
from touchledger.functions.text import strip_or_empty, strip
from touchledger.functions.times import is_dated, parse_epoch, utc_date
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.joins import materialize_lookup
from touchledger.rules import DEFAULT_RULES, Rules
from touchledger.sources.tables import HIT_COLUMNS


def has_query() -> Column:
    """Match raw hits whose referrer may contain a keyword. This cheaply rules out most hits."""
    return col("referrer").contains("?")


def is_touch() -> Column:
    """Match parsed hits referred by a configured search engine with a keyword."""
    return col("keyword").isNotNull()


def is_sale() -> Column:
    """Match parsed hits that are purchases with positive revenue."""
    return col("revenue") > 0


def fingerprint() -> Column:
    """Hash a raw hit with SHA-256 for deduplication. Null and ``''`` hash differently."""
    lengths = [
        coalesce(octet_length(name), lit(-1)).cast("string") for name in HIT_COLUMNS
    ]
    return unhex(sha2(concat_ws(",", *lengths, *HIT_COLUMNS), 256))


def with_visitor_and_time(hits: DataFrame) -> DataFrame:
    """Clean ``ip``, so that all blank addresses are one visitor; add ``hit_time``, ``hit_date``."""
    return hits.withColumns(
        {"ip": strip_or_empty("ip"), "hit_time": parse_epoch(col("hit_time_gmt"))}
    ).withColumn("hit_date", utc_date(col("hit_time")))


def drop_blank_visitors(hits: DataFrame) -> DataFrame:
    """Drop hits without an IP address, which would otherwise all count as one visitor."""
    return hits.where(strip_or_empty("ip") != "")


def filter_valid_time_hits(hits: DataFrame) -> DataFrame:
    """Apply :func:`with_visitor_and_time` and keep the hits with a valid timestamp."""
    return filter_without_pushdown(
        with_visitor_and_time(hits), is_dated(col("hit_time"))
    )


def _look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    map_literal = from_json(lit(json.dumps(dict(mapping))), "map<string,string>")
    return try_element_at(map_literal, key)


def with_engine(hits: DataFrame, rules: Rules) -> DataFrame:
    """Add the referrer's ``host`` and look up its ``engine`` by exact match."""
    hits = hits.withColumn("host", urls.host("referrer"))
    if isinstance(rules.engines, DataFrame):
        engines = rules.engines.select("host", col("domain").alias("engine"))
        return hits.join(materialize_lookup(engines), "host", "left")
    return hits.withColumn("engine", _look_up(col("host"), rules.engines))


def with_keyword(hits: DataFrame, rules: Rules, only_if: Column) -> DataFrame:
    """Add the referrer's ``keyword``, extracting it only for hits matching ``only_if``."""
    encoded = when(only_if, urls.encoded_keyword("referrer", rules.keyword_params))
    # Decoding references its input several times, so project the encoded value first.
    return hits.withColumn("keyword", encoded).withColumn(
        "keyword", urls.keyword(col("keyword"))
    )


def with_pair(classified: DataFrame, rules: Rules) -> DataFrame:
    """Add ``domain`` and ``keyword`` to :func:`with_engine` output; both null for non-touches."""
    parsed = with_keyword(classified, rules, col("engine").isNotNull())
    return parsed.withColumn("domain", when(is_touch(), col("engine")))


def with_touch(hits: DataFrame, rules: Rules) -> DataFrame:
    """Add ``domain`` and ``keyword``, parsing as few hosts as possible.

    Referrers without a query string cannot be touches, and most others start with a common origin
    of a configured host. Only the rest need the full regex, the most expensive step of a report.
    """
    if isinstance(rules.engines, DataFrame):
        return with_pair(with_engine(hits, rules), rules).drop("host", "engine")
    engine_by_origin = {
        o: engine
        for host, engine in rules.engines.items()
        for o in urls.common_origins(host)
    }
    engine = coalesce(
        _look_up(substring_index("referrer", "/", 3), engine_by_origin),
        _look_up(urls.host_or_empty("referrer"), {**rules.engines, "": None}),
    )
    return with_pair(hits.withColumn("engine", when(has_query(), engine)), rules).drop(
        "engine"
    )


def with_revenue(hits: DataFrame, rules: Rules) -> DataFrame:
    """Add ``is_purchase`` and ``revenue``, which is 0 unless the hit is a purchase."""
    revenue = when(
        col("is_purchase"),
        commerce.sum_item_amounts("product_list", rules.revenue_index),
    )
    return hits.withColumn(
        "is_purchase", commerce.has_event(col("event_list"), rules.purchase_event)
    ).withColumn("revenue", coalesce(revenue, commerce.zero_money()))


def parse_hits(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add visitor, time, touch and revenue columns. Spark prunes any the caller does not select."""
    return with_revenue(with_touch(with_visitor_and_time(hits), rules), rules)


def with_line_items(df: DataFrame, rules: Rules) -> DataFrame:
    """Explode ``product_list`` into one row per non-blank item.

    Adds ``position``, which also counts blank items, and the item's four fields.
    """
    return (
        df.select(
            "*", posexplode(commerce.items("product_list")).alias("position", "item")
        )
        .where(strip("item") != "")
        .withColumns(commerce.item_columns(col("item"), rules.revenue_index))
        .drop("item", "product_list")
    )


def normalize_hits(hits: DataFrame) -> DataFrame:
    """Return the attribution input fields, trimmed and non-null, with parsed time and date."""
    trimmed_cols = [
        strip_or_empty(name).alias(name)
        for name in ("referrer", "event_list", "product_list")
    ]
    return with_visitor_and_time(hits).select(
        "hit_seq", "ip", *trimmed_cols, "hit_time", "hit_date"
    )


def cast_hit_time(hits: DataFrame) -> DataFrame:
    """Return each hit's raw timestamp and its numeric value, which is null if unparseable."""
    return with_visitor_and_time(hits).select("hit_seq", "hit_time_gmt", "hit_time")


def referrer_hosts(hits: DataFrame) -> DataFrame:
    """Return the referrer host of each hit."""
    return hits.select("hit_seq", urls.host("referrer").alias("host"))


def classify_search_engine(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each hit's referrer host and the matching search engine, if any."""
    return with_engine(hits, rules).select(
        "hit_seq", "host", col("engine").alias("domain")
    )


def referrer_query_params(hits: DataFrame) -> DataFrame:
    """Return one decoded row per referrer parameter with a value, including repeated names."""
    param = col("piece")
    return hits.select(
        "hit_seq",
        posexplode(urls.split_query_params("referrer")).alias("position", "piece"),
    ).select(
        "hit_seq",
        "position",
        urls.decode_param_name(param).alias("name"),
        urls.decode_param_value(param).alias("value"),
    )


def search_keywords(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the keyword and its parameter for each referrer that has one, regardless of host."""
    parsed = with_keyword(hits.where(has_query()), rules, lit(True))
    param = urls.keyword_param("referrer", rules.keyword_params).alias("param")
    return filter_without_pushdown(parsed, col("keyword").isNotNull()).select(
        "hit_seq", param, "keyword"
    )


def search_touches(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, *keep: Column | str
) -> DataFrame:
    """Return hits referred by a configured engine with a keyword, plus any ``keep`` columns."""
    candidates = with_touch(hits.where(has_query()), rules)
    touches = with_visitor_and_time(filter_without_pushdown(candidates, is_touch()))
    return touches.select("hit_seq", "ip", "hit_time", "domain", "keyword", *keep)


def filter_purchases(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the purchase hits, unchanged."""
    return hits.where(commerce.has_event(col("event_list"), rules.purchase_event))


def product_line_items(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return line items for all hits, purchase or not. Invalid quantities and amounts are null."""
    return with_line_items(hits.select("hit_seq", "product_list"), rules)


def hit_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each hit's purchase flag and, for purchases, the sum of its line totals."""
    return with_revenue(hits, rules).select("hit_seq", "is_purchase", "revenue")


def enrich_hits(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Enrich every hit with its numeric timestamp and its own engine, keyword and revenue."""
    text_columns = [name for name in HIT_COLUMNS if name != "hit_time_gmt"]
    return parse_hits(hits, rules).select(
        "hit_seq", "hit_time", *text_columns, "domain", "keyword", "revenue"
    )
