"""Incremental arrival-order attribution for a log delivered in loads, without reprocessing hits.

The only state a load needs is the last touch of each visitor whose first event in that load is a
purchase rather than a search. The streaming jobs run the same steps once per micro-batch.
"""

from __future__ import annotations

import logging
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when

from touchledger.functions.commerce import round_to_cents
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    VISITOR_KEY,
    credit_sales,
    extract_attribution_events,
)
from touchledger.operators.hits import is_touch
from touchledger.plans.scratch import materialize, scratch_scope
from touchledger.rules import DEFAULT_RULES, Rules
from touchledger.sinks.tables import TableSet, TableTransaction, update_tables

log = logging.getLogger(__name__)

LAST_TOUCHES = "last_touches"
TOTALS = "totals"
_LOADS = "loads"


class OutOfOrderError(ValueError):
    """Hits arrived after later ones were credited, so arrival-order attribution cannot use them."""


def credit_load(events: DataFrame, earlier_touches: DataFrame | None) -> DataFrame:
    """Credit a load's sales to touches from the same load or from earlier loads."""
    all_events = events.withColumn("is_new", lit(True))
    if earlier_touches is not None:
        history = earlier_touches.withColumn("is_new", lit(False))
        all_events = all_events.unionByName(history, allowMissingColumns=True)
    sales = credit_sales(all_events, ["is_new", "hit_seq"], touch_seq="hit_seq")
    return sales.select("hit_seq", "ip", "touch_seq", *ENGINE_KEYWORD_KEY, "revenue")


def add_to_totals(sales: DataFrame, tables: TableTransaction) -> None:
    """Add credited sales to the running totals without reading the stored values."""
    increments = sales.groupBy(*ENGINE_KEYWORD_KEY).agg(
        count("*").alias("sales"),
        F.sum("revenue").alias("revenue"),
        F.max("hit_seq").alias("last_sale_seq"),
    )
    tables.accumulate(
        TOTALS, increments, {"sales": "sum", "revenue": "sum", "last_sale_seq": "max"}
    )


def read_totals(tables: TableSet) -> DataFrame:
    """Read the running totals. Revenue is stored exactly and rounded to cents only on read."""
    return tables.read(TOTALS).withColumn("revenue", round_to_cents("revenue"))


def ingest_load(
    load: DataFrame, state_folder: str, rules: Rules = DEFAULT_RULES
) -> bool:
    """Merge one load of hits into the saved state, and return whether the state changed.

    Loads must arrive in ``hit_seq`` order. Each load's range is committed with the tables, and hits
    in committed ranges are ignored, so retries are idempotent whether the earlier run succeeded or
    failed. A load that was skipped in favour of a later one raises :class:`OutOfOrderError`.
    """
    spark = load.sparkSession
    state = TableSet(spark, state_folder)
    ingested_ranges = state.notes.get(_LOADS, [])
    is_new = col("hit_seq") > ingested_ranges[-1][1] if ingested_ranges else lit(True)
    old_seq = when(~is_new, col("hit_seq"))
    new_seq = when(is_new, col("hit_seq"))
    min_old, max_old, min_new, max_new = load.agg(
        F.min(old_seq), F.max(old_seq), F.min(new_seq), F.max(new_seq)
    ).first()
    if min_old is not None:
        _require_already_ingested(load, min_old, max_old, ingested_ranges)
    if max_new is None and TOTALS in state:
        log.info("The load has no new hits")
        return False

    with scratch_scope(spark), update_tables(spark, state_folder) as tables:
        events = extract_attribution_events(load.where(is_new), rules).drop("hit_time")
        _merge_load(materialize(events), tables)
        tables.notes[_LOADS] = (
            ingested_ranges
            if max_new is None
            else [*ingested_ranges, [min_new, max_new]]
        )
    log.info("Took the hits up to %s", max_new)
    return True


def _require_already_ingested(
    load: DataFrame, min_seq: int, max_seq: int, ingested_ranges: list[list[int]]
) -> None:
    """Raise if any hit from ``min_seq`` to ``max_seq`` falls in a gap in the ingested ranges."""
    for (_, prev_end), (next_start, _) in pairwise(
        [[None, min_seq - 1], *ingested_ranges]
    ):
        gap_start = max(prev_end + 1, min_seq)
        gap_end = min(next_start - 1, max_seq)
        if (
            gap_start <= gap_end
            and not load.where(col("hit_seq").between(gap_start, gap_end)).isEmpty()
        ):
            raise OutOfOrderError(
                f"The hits from {gap_start} to {gap_end} were never taken, but later ones were. "
                "Give the loads in order to a new state folder."
            )


def _merge_load(events: DataFrame, tables: TableTransaction) -> None:
    earlier_touches = None
    if LAST_TOUCHES in tables:
        first_events = events.groupBy("ip").agg(
            min_by(is_touch(), "hit_seq").alias("is_touch")
        )
        earlier_touches = tables.read(
            LAST_TOUCHES, matching=first_events.where("NOT is_touch")
        )
    add_to_totals(credit_load(events, earlier_touches), tables)

    last_touch = F.max(struct("hit_seq", *ENGINE_KEYWORD_KEY)).alias("touch")
    touches = (
        events.where(is_touch()).groupBy("ip").agg(last_touch).select("ip", "touch.*")
    )
    tables.upsert(LAST_TOUCHES, touches, VISITOR_KEY)
