"""Maintain a table of sales credited in event-time order, restating it however late hits arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    floor,
    last,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from touchledger.functions.times import DAY, is_dated
from touchledger.operators.attribution import (
    EVENT_COLUMNS,
    ENGINE_KEYWORD_KEY,
    SALE_COLUMNS,
    TIME_ORDER,
    VISITOR_KEY,
    extract_attribution_events,
)
from touchledger.operators.hits import is_sale, is_touch
from touchledger.plans.scratch import materialize, scratch_scope
from touchledger.plans.timeline import Timeline, latest, previous
from touchledger.rules import DEFAULT_RULES, Rules
from touchledger.sinks.tables import TableSet, TableTransaction, update_tables

EVENTS = "events"
ACTIVE_DAYS = "active_days"
LAST_SEEN = "last_seen"
CREDITED_SALES = "credited_sales"
CHANGES = "changes"

# Roughly this fraction of a batch's visitors, those with the oldest events, are looked up by key.
_LATE_VISITOR_FRACTION = 0.05


def merge_events(events: DataFrame, tables: TableTransaction) -> None:
    """Merge touches and sales of any age into the stored events, and restate the affected sales.

    Only the visitor days that ``events`` can affect are reread. A single pass over them finds each
    sale's touch with and without the new events, and only the sales where the two differ are
    written. Duplicates of stored events are ignored.
    """
    is_new = col("is_new")
    touch = col("touch")
    old_touch = col("old_touch")
    all_events = events.withColumns(
        {"day": _day_bucket(col("hit_time")), "is_new": lit(True)}
    )
    new_days = materialize(
        all_events.groupBy("ip", "day").agg(F.max(is_touch()).alias("has_touch"))
    )
    visitors = materialize(
        events.groupBy("ip").agg(
            F.min(_hit_time_or_min()).alias("first"),
            F.max(_hit_time_or_min()).alias("last"),
            min_by(~is_touch(), struct(*TIME_ORDER)).alias("buys_first"),
        )
    )
    if EVENTS in tables:
        lookup_visitors = _visitors_needing_history(visitors, tables.read(LAST_SEEN))
        stored_days = tables.read(ACTIVE_DAYS, matching=lookup_visitors)
        history = tables.read(EVENTS, matching=_days_to_restate(new_days, stored_days))
        all_events = all_events.unionByName(history.withColumn("is_new", lit(False)))

    row_touch = when(
        is_touch(), struct(col("hit_seq").alias("touch_seq"), *ENGINE_KEYWORD_KEY)
    )
    affected = materialize(
        Timeline.of(all_events, VISITOR_KEY, [*TIME_ORDER, "is_new"])
        .scan(
            touch=latest(row_touch),
            old_touch=latest(when(~is_new, row_touch)),
            seq_before=previous(col("hit_seq")),
        )
        .rows.where(~col("hit_seq").eqNullSafe(col("seq_before")))
        .where(is_new | (is_sale() & ~touch.eqNullSafe(old_touch)))
    )
    new_events = affected.where(is_new).select(*EVENT_COLUMNS, "day")
    tables.append(EVENTS, new_events, ["ip", "day"])
    tables.append(ACTIVE_DAYS, new_days, VISITOR_KEY)
    tables.append(LAST_SEEN, visitors.select("ip", "last"), order="last")
    tables.replace(
        CHANGES, _build_change_log(affected.where(is_sale() & touch.isNotNull()))
    )
    tables.upsert(
        CREDITED_SALES, tables.read(CHANGES).select(*SALE_COLUMNS), ["hit_seq"]
    )


def _hit_time_or_min() -> Column:
    return coalesce("hit_time", lit(-(2**63)))


def _visitors_needing_history(visitors: DataFrame, last_seen: DataFrame) -> DataFrame:
    """Return the visitors whose stored events may be needed for attribution.

    Most visitors start the batch with a search that is later than all their stored events, and so
    need no history. Only the recent rows of ``last_seen`` are read to check this.
    """
    (cutoff,) = visitors.agg(percentile_approx("first", _LATE_VISITOR_FRACTION)).first()
    latest_stored = (
        last_seen.where(col("last") >= cutoff).groupBy("ip").agg(F.max("last"))
    )
    may_overlap = (col("first") < cutoff) | (col("first") <= col("stored"))
    joined = visitors.join(latest_stored.toDF("ip", "stored"), "ip", "left")
    return joined.where(col("buys_first") | may_overlap)


def _day_bucket(hit_time: Column) -> Column:
    """Return a time-ordered day bucket. Undated times share three, so there are under 50,000."""
    undated_bucket = when(hit_time > 0, 1 << 20).when(hit_time <= 0, -1).otherwise(-2)
    return (
        when(is_dated(hit_time), floor(hit_time / DAY))
        .otherwise(undated_bucket)
        .cast("int")
    )


def _days_to_restate(new_days: DataFrame, stored_days: DataFrame) -> DataFrame:
    """Return each visitor's stored days around new events, up to a stored touch on either side.

    The preceding touch determines the previous attribution. Nothing changes past the next touch.
    """
    days = (
        stored_days.withColumn("is_new", lit(False))
        .unionByName(
            new_days.withColumns({"has_touch": lit(None), "is_new": lit(True)})
        )
        .groupBy("ip", "day")
        .agg(F.max("has_touch").alias("has_touch"), F.max("is_new").alias("is_new"))
    )
    boundary_is_new = when(col("is_new") | col("has_touch"), col("is_new"))

    def nearest_boundary_is_new(order: Column) -> Column:
        window = (
            Window.partitionBy("ip")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(boundary_is_new, ignorenulls=True).over(window)

    is_preceding_touch = col("has_touch") & nearest_boundary_is_new(desc("day"))
    is_needed = col("is_new") | nearest_boundary_is_new(asc("day")) | is_preceding_touch
    flagged_days = days.withColumn("needed", is_needed).where(
        col("has_touch").isNotNull()
    )
    return flagged_days.where("needed").select("ip", "day")


def _build_change_log(sales: DataFrame) -> DataFrame:
    old_touch = when(~col("is_new"), col("old_touch"))
    change_kind = (
        when(col("is_new"), "late_sale")
        .when(old_touch.isNull(), "newly_credited")
        .otherwise("recredited")
    )
    return sales.select(
        "hit_seq",
        "ip",
        "hit_time",
        "touch.*",
        "revenue",
        change_kind.alias("change_kind"),
        *(old_touch[name].alias(f"old_{name}") for name in ENGINE_KEYWORD_KEY),
    )


def merge_hits(hits: DataFrame, folder: str, rules: Rules = DEFAULT_RULES) -> TableSet:
    """Incrementally update the ``credited_sales`` table in a folder with new hits.

    The first call creates it. The ``changes`` table is the latest call's change log: sales that
    arrived with these hits (``late_sale``), previously had no touch (``newly_credited``) or were
    reattributed to another touch (``recredited``). Merging the same hits again is idempotent.
    """
    spark = hits.sparkSession
    with scratch_scope(spark), update_tables(spark, folder) as tables:
        merge_events(materialize(extract_attribution_events(hits, rules)), tables)
    return tables
