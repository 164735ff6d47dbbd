"""Journeys: sequences of touches that end at a converting touch or the visitor's last touch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from touchledger.functions.commerce import round_to_cents, total
from touchledger.functions.times import WEEK, is_dated
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    VISITOR_KEY,
    touch_outcomes,
    extract_attribution_events,
)
from touchledger.operators.hits import drop_blank_visitors
from touchledger.plans.timeline import (
    WindowMeasure,
    Timeline,
    overall,
    previous,
    running_count,
)
from touchledger.rules import DEFAULT_RULES, Rules

JOURNEY_KEY = ("ip", "journey_no")

# Weight given to each of the first and last touches in the position-based model.
ENDPOINT_WEIGHT = 0.4
# Half-life of a touch's weight in the time-decay model, in seconds before the last touch.
HALF_LIFE = WEEK
# Maximum gap in seconds for a search to count as a refinement of the previous one.
REFINEMENT_WINDOW = 1800

_PATH_SEPARATOR = " > "
_TOUCHES_PER_CHUNK = 10_000


def is_converting_touch() -> Column:
    """Check whether a touch has an attributed sale, ending its journey. Requires touch outcomes."""
    return col("sales") > 0


def touch_timeline(hits: DataFrame, rules: Rules) -> Timeline:
    """Return each visitor's touches in time order, with attributed ``sales`` and ``revenue``."""
    return Timeline.of(
        touch_outcomes(extract_attribution_events(hits, rules)), VISITOR_KEY, TIME_ORDER
    )


def lag_in_journey(column_name: str) -> WindowMeasure:
    """Return a column's value from the journey's previous touch, or null on its first touch."""
    return previous(when(~is_converting_touch(), col(column_name)))


def journey_touches(
    hits: DataFrame, rules: Rules, **measures: WindowMeasure
) -> DataFrame:
    """Return all touches with ``journey_no`` and ``touch_no``, both 1-based per visitor."""
    touches = touch_timeline(hits, rules).scan(
        touch_no=running_count(),
        journey_no=running_count(is_converting_touch()),
        **measures,
    )
    return touches.rows.withColumn(
        "journey_no", col("journey_no") + (~is_converting_touch()).cast("int")
    )


def _converted_journeys(
    hits: DataFrame, rules: Rules, **measures: WindowMeasure
) -> Timeline:
    """Return touches of converted journeys, keyed by journey, each with the ``closing`` touch."""
    closing_touch = when(
        is_converting_touch(),
        struct("touch_no", "hit_time", *ENGINE_KEYWORD_KEY, "revenue"),
    )
    return (
        Timeline.of(journey_touches(hits, rules), JOURNEY_KEY, ["touch_no"])
        .scan(closing=overall(F.max, closing_touch), **measures)
        .where(col("closing").isNotNull())
    )


def search_journeys(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per journey, with its first and last touch, sales and revenue."""
    return (
        journey_touches(hits, rules)
        .groupBy(*JOURNEY_KEY)
        .agg(
            min_by("hit_seq", "touch_no").alias("first_touch_seq"),
            max_by("hit_seq", "touch_no").alias("last_touch_seq"),
            count("*").alias("touches"),
            F.sum("sales").alias("sales"),
            F.sum("revenue").alias("revenue"),
        )
    )


def multi_touch_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Attribute journey revenue to touches using linear, position-based and time-decay models.

    Time decay falls back to equal weights if any touch in the journey has an invalid timestamp.
    """
    touch_age = col("closing.hit_time") - col("hit_time")
    decay_weight = when(col("all_dated"), F.pow(0.5, touch_age / HALF_LIFE)).otherwise(
        1.0
    )
    touches = _converted_journeys(
        hits,
        rules,
        size=overall(F.sum, lit(1)),
        all_dated=overall(F.min, is_dated(col("hit_time"))),
    ).scan(weights=overall(F.sum, decay_weight))

    touch_count = col("size")
    is_first_touch = col("closing.touch_no") - col("touch_no") == touch_count - 1
    position_weight = (
        when(touch_count <= 2, 1 / touch_count)
        .when(is_first_touch | is_converting_touch(), ENDPOINT_WEIGHT)
        .otherwise((1 - 2 * ENDPOINT_WEIGHT) / (touch_count - 2))
    )
    revenue = col("closing.revenue").cast("double")
    return touches.rows.groupBy(*ENGINE_KEYWORD_KEY).agg(
        F.sum(revenue / touch_count).alias("linear_revenue"),
        F.sum(revenue * position_weight).alias("position_revenue"),
        F.sum(revenue * decay_weight / col("weights")).alias("decay_revenue"),
    )


def assisted_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate last-touch and assisted conversions and their revenue per engine and keyword."""
    closes_journey = col("closes")
    matches_closing_touch = struct(*ENGINE_KEYWORD_KEY) == struct(
        "closing.domain", "closing.keyword"
    )
    return (
        _converted_journeys(hits, rules)
        .rows.select(
            *JOURNEY_KEY,
            *ENGINE_KEYWORD_KEY,
            matches_closing_touch.alias("closes"),
            "closing.revenue",
        )
        .distinct()
        .groupBy(*ENGINE_KEYWORD_KEY)
        .agg(
            count_if(closes_journey).alias("closed_journeys"),
            round_to_cents(total("revenue", closes_journey)).alias("closed_revenue"),
            count_if(~closes_journey).alias("assisted_journeys"),
            round_to_cents(total("revenue", ~closes_journey)).alias("assisted_revenue"),
        )
    )


def _concat_paths(segments: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Concatenate each group's path segments in touch order and sum their metrics."""
    segment = when(col("stops") > 0, struct("touch_no", "path"))
    return segments.groupBy(*group_columns).agg(
        F.min("touch_no").alias("touch_no"),
        array_join(sort_array(collect_list(segment))["path"], _PATH_SEPARATOR).alias(
            "path"
        ),
        *(F.sum(name).alias(name) for name in ("stops", "sales", "revenue")),
    )


def engine_path_revenue(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate journeys, conversions and revenue by engine path, collapsing consecutive repeats.

    Bot journeys can be very long, so paths are first built in bounded chunks. Only the final
    path string has to fit in one row.
    """
    is_engine_change = ~col("domain").eqNullSafe(col("from_domain"))
    touches = journey_touches(
        hits, rules, from_domain=lag_in_journey("domain")
    ).withColumns({"path": col("domain"), "stops": is_engine_change.cast("int")})
    chunk_id = floor(col("touch_no") / _TOUCHES_PER_CHUNK).alias("stretch")
    journeys = _concat_paths(
        _concat_paths(touches, *JOURNEY_KEY, chunk_id), *JOURNEY_KEY
    )
    return journeys.groupBy("path").agg(
        F.max("stops").alias("stops"),
        count("*").alias("journeys"),
        count_if(is_converting_touch()).alias("converted"),
        round_to_cents(F.sum("revenue")).alias("revenue"),
    )


def search_refinements(hits: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate keyword changes made within 30 minutes, with the refined search's revenue."""
    outcomes = touch_outcomes(
        extract_attribution_events(drop_blank_visitors(hits), rules)
    )
    touches = Timeline.of(
        outcomes.where(is_dated(col("hit_time"))), VISITOR_KEY, TIME_ORDER
    )
    prev_touch = col("before")
    return (
        touches.scan(before=previous(struct("hit_time", *ENGINE_KEYWORD_KEY)))
        .rows.where(col("hit_time") - prev_touch["hit_time"] <= REFINEMENT_WINDOW)
        .where(col("keyword") != prev_touch["keyword"])
        .groupBy(
            prev_touch["keyword"].alias("from_keyword"),
            col("keyword").alias("to_keyword"),
        )
        .agg(
            count("*").alias("refinements"),
            count_distinct("ip").alias("visitors"),
            count_if(col("domain") != prev_touch["domain"]).alias("engine_switches"),
            round_to_cents(F.sum("revenue")).alias("revenue"),
        )
    )
