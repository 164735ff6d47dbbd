"""Last-touch attribution: each sale is credited in full to the visitor's most recent search.

A touch never expires, can be credited with multiple sales and is superseded only by a later touch.
A hit that is both a touch and a sale is attributed to itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from touchledger.functions.commerce import has_event, total
from touchledger.operators.hits import (
    has_query,
    is_sale,
    is_touch,
    parse_hits,
    with_touch,
    with_visitor_and_time,
)
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.timeline import WindowMeasure, Timeline, latest
from touchledger.rules import DEFAULT_RULES, Rules

# Event-time order: null timestamps sort first, and ties are broken by arrival order.
TIME_ORDER = ("hit_time", "hit_seq")
# Arrival order, for logs with missing or unreliable timestamps.
ARRIVAL_ORDER = ("hit_seq",)

VISITOR_KEY = ("ip",)
ENGINE_KEYWORD_KEY = ("domain", "keyword")
EVENT_COLUMNS = ("hit_seq", "ip", "hit_time", "domain", "keyword", "revenue")
SALE_COLUMNS = (
    "hit_seq",
    "ip",
    "hit_time",
    "touch_seq",
    "domain",
    "keyword",
    "revenue",
)


def filter_relevant_hits(
    hits: DataFrame, rules: Rules, condition: Column, *keep: Column | str
) -> DataFrame:
    """Return the touches and purchases matching ``condition``, as ``EVENT_COLUMNS`` plus ``keep``.

    Most hits are neither, and are dropped before any parsing or shuffle.
    """
    candidates = hits.where(
        has_query() | has_event(col("event_list"), rules.purchase_event)
    )
    return filter_without_pushdown(parse_hits(candidates, rules), condition).select(
        *EVENT_COLUMNS, *keep
    )


def extract_attribution_events(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, *keep: Column | str
) -> DataFrame:
    """Return the *events*: touches and sales, the only hits that affect attribution."""
    return filter_relevant_hits(hits, rules, is_touch() | is_sale(), *keep)


def latest_touch(*fields: Column | str) -> WindowMeasure:
    """Build a measure that forward-fills the latest touch's ``fields`` as a struct."""
    return latest(when(is_touch(), struct(*fields)))


def credit_sales(
    events: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    visitor: Sequence[str] = VISITOR_KEY,
    **touch_columns: str,
) -> DataFrame:
    """Return each sale with its latest touch's engine and keyword, dropping unattributed sales.

    ``touch_columns`` maps output names to additional columns of the touch, as in
    ``touch_seq="hit_seq"``. All other columns come from the sale.
    """
    touch = col("touch")
    aliased_cols = [col(source).alias(name) for name, source in touch_columns.items()]
    filled = (
        Timeline.of(events, visitor, order)
        .scan(touch=latest_touch(*ENGINE_KEYWORD_KEY, *aliased_cols))
        .rows
    )
    return (
        filled.where(is_sale() & touch.isNotNull())
        .withColumns(
            {name: touch[name] for name in (*ENGINE_KEYWORD_KEY, *touch_columns)}
        )
        .drop("touch")
    )


@dataclass(frozen=True)
class AttributionVariant:
    """An attribution scenario, defined by each row's touch (a nullable struct) and revenue."""

    touch: Column
    revenue: Column

    @classmethod
    def of_events(
        cls, condition: Column, fields: Sequence[str] = ENGINE_KEYWORD_KEY
    ) -> AttributionVariant:
        """Build a variant that considers only the events matching ``condition``."""
        touch = when(condition & is_touch(), struct(*fields))
        return cls(touch, when(condition, col("revenue")))


def credit_sales_by_variant(
    df: DataFrame,
    variants: Mapping[str, AttributionVariant],
    label_col: str,
    *keep: str,
) -> DataFrame:
    """Attribute sales in event-time order for several named variants, using a single shuffle.

    Returns the variant name in ``label_col``, the touch fields, the revenue and the sale's
    ``keep`` columns.
    """
    touches = {
        f"touch{i}": latest(variant.touch)
        for i, variant in enumerate(variants.values())
    }
    outcomes = [
        struct(
            lit(name).alias(label_col),
            col(touch).alias("touch"),
            v.revenue.alias("revenue"),
        )
        for (name, v), touch in zip(variants.items(), touches, strict=True)
    ]
    return (
        Timeline.of(df, VISITOR_KEY, TIME_ORDER)
        .scan(**touches)
        .rows.where(reduce(or_, (variant.revenue > 0 for variant in variants.values())))
        .select(inline(array(*outcomes)), *keep)
        .where(is_sale() & col("touch").isNotNull())
        .select(label_col, "touch.*", "revenue", *keep)
    )


def credited_sales(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, *keep: Column | str
) -> DataFrame:
    """Extract events from raw hits and apply :func:`credit_sales` in event-time order."""
    return credit_sales(extract_attribution_events(hits, rules, *keep))


def attributed_purchases(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return every attributed sale with the touch it is credited to."""
    sales = credit_sales(
        extract_attribution_events(hits, rules), order, touch_seq="hit_seq"
    )
    return sales.select(*SALE_COLUMNS)


def last_touch(
    hits: DataFrame, rules: Rules = DEFAULT_RULES, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return every hit with the visitor's latest touch as of that hit, or nulls if none exists."""
    hit_cols = ["hit_seq", "ip", *(name for name in order if name != "hit_seq")]
    parsed = with_touch(with_visitor_and_time(hits), rules).select(
        *hit_cols, *ENGINE_KEYWORD_KEY
    )
    touch = latest_touch(col("hit_seq").alias("touch_seq"), *ENGINE_KEYWORD_KEY)
    return (
        Timeline.of(parsed, VISITOR_KEY, order)
        .scan(touch=touch)
        .rows.select(*hit_cols, "touch.*")
    )


def _attribute_events(events: DataFrame, *fields: str) -> DataFrame:
    """Add the latest touch's ``fields`` as ``touch``, dropping events before the first touch."""
    filled = (
        Timeline.of(events, VISITOR_KEY, TIME_ORDER)
        .scan(touch=latest_touch(*fields))
        .rows
    )
    return filled.where(col("touch").isNotNull())


def sale_totals() -> list[Column]:
    """Return aggregates over parsed hits: the ``sales`` count and unrounded ``revenue``."""
    return [
        count_if(is_sale()).alias("sales"),
        total("revenue", is_sale()).alias("revenue"),
    ]


def touch_outcomes(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per touch with its attributed ``sales`` and ``revenue``, which may be 0.

    ``extra_cols`` lists additional columns to keep from the touch's hit.
    """
    fields = ["hit_seq", "hit_time", *ENGINE_KEYWORD_KEY, *extra_cols]
    attributed = _attribute_events(events, *fields).select("ip", "touch.*", "revenue")
    return attributed.groupBy("ip", *fields).agg(*sale_totals())


def compute_keyword_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate ``touches``, ``sales`` and ``revenue`` per keyword across all engines."""
    return (
        _attribute_events(events, "keyword")
        .groupBy(col("touch.keyword").alias("keyword"))
        .agg(count_if(is_touch()).alias("touches"), *sale_totals())
    )
