"""Streaming alerts for abandoned carts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct

from touchledger.functions.commerce import has_event
from touchledger.functions.times import HOUR, MAX_DELAY, epoch_seconds
from touchledger.operators.attribution import (
    ENGINE_KEYWORD_KEY,
    TIME_ORDER,
    VISITOR_KEY,
    latest_touch,
)
from touchledger.operators.hits import is_touch, parse_hits
from touchledger.plans.filters import filter_without_pushdown
from touchledger.plans.joins import materialize_lookup
from touchledger.plans.scratch import materialize, scratch_scope
from touchledger.plans.timeline import Timeline, following
from touchledger.rules import CART_EVENT
from touchledger.sinks.tables import TableTransaction, update_tables
from touchledger.streaming.base import TableStreamJob
from touchledger.streaming.windows import select_timely

# A cart is abandoned if no cart hit or purchase follows within this many seconds.
ABANDONMENT_TIMEOUT = HOUR

ALERTS = "alerts"
RECENT_HITS = "recent_hits"
FINALIZED_TOUCHES = "settled_touches"


class AbandonedCartStream(TableStreamJob):
    """Emits one alert per abandoned cart, attributed to the search that referred the visitor.

    The stream must be ordered by arrival time, and only on-time hits with a known IP are used.
    A hit is *finalized* once the stream has advanced far enough that no hit from the following
    hour can still arrive. The state holds the pending hits (about two hours of data) and each
    visitor's latest finalized touch.
    """

    def prepare(self, hits: DataFrame) -> DataFrame:
        is_purchase = col("is_purchase")
        parsed = parse_hits(select_timely(hits), self.rules).withColumn(
            "is_cart", has_event(col("event_list"), CART_EVENT) & ~is_purchase
        )
        is_relevant = (col("ip") != "") & (is_touch() | col("is_cart") | is_purchase)
        return filter_without_pushdown(parsed, is_relevant).select(
            "ip",
            *TIME_ORDER,
            *ENGINE_KEYWORD_KEY,
            "is_cart",
            "is_purchase",
            "received_at",
        )

    def merge(self, batch: DataFrame, transaction: TableTransaction) -> None:
        hits = (
            batch.unionByName(transaction.read(RECENT_HITS))
            if RECENT_HITS in transaction
            else batch
        )
        (max_received_at,) = hits.agg(
            floor(epoch_seconds(F.max("received_at")))
        ).first()
        self._settle(
            hits,
            col("hit_time")
            < int(max_received_at or 0) - MAX_DELAY - ABANDONMENT_TIMEOUT,
            transaction,
        )

    def release(self, hits: DataFrame) -> None:
        """Finalize all pending carts, treating the end of the stream as inactivity."""
        with scratch_scope(self.spark), update_tables(
            self.spark, self.folder.path
        ) as transaction:
            if RECENT_HITS in transaction:
                self._settle(transaction.read(RECENT_HITS), lit(True), transaction)

    def result(self) -> DataFrame:
        return self.tables.read(ALERTS)

    def _settle(
        self, hits: DataFrame, is_finalized: Column, transaction: TableTransaction
    ) -> None:
        alerts = find_abandoned_carts(hits).where(is_finalized)
        if FINALIZED_TOUCHES in transaction:
            # Finalized touches precede all these hits, so only unattributed alerts need the lookup.
            alerts = materialize(alerts)
            unattributed_alerts = alerts.where(~is_touch()).drop(*ENGINE_KEYWORD_KEY)
            stored_touches = transaction.read(
                FINALIZED_TOUCHES, matching=unattributed_alerts
            ).select("ip", *ENGINE_KEYWORD_KEY)
            enriched_alerts = unattributed_alerts.join(
                materialize_lookup(stored_touches), "ip", "left"
            )
            alerts = alerts.where(is_touch()).unionByName(enriched_alerts)
        transaction.append(ALERTS, alerts)

        last_touch = F.max(struct(*TIME_ORDER, *ENGINE_KEYWORD_KEY)).alias("touch")
        touches = hits.where(is_finalized & is_touch()).groupBy("ip").agg(last_touch)
        transaction.upsert(
            FINALIZED_TOUCHES, touches.select("ip", "touch.*"), VISITOR_KEY
        )
        transaction.replace(RECENT_HITS, hits.where(~is_finalized))


def find_abandoned_carts(hits: DataFrame) -> DataFrame:
    """Return cart hits with no later cart hit or purchase in ``hits`` within the timeout."""
    timeline = (
        Timeline.of(hits, VISITOR_KEY, TIME_ORDER)
        .scan(touch=latest_touch(*ENGINE_KEYWORD_KEY))
        .where(col("is_cart") | col("is_purchase"))
        .scan(next_time=following(col("hit_time")))
    )
    gap_seconds = col("next_time") - col("hit_time")
    is_abandoned = col("is_cart") & (
        gap_seconds.isNull() | (gap_seconds > ABANDONMENT_TIMEOUT)
    )
    return timeline.rows.where(is_abandoned).select(
        "hit_seq", "ip", "hit_time", "touch.*"
    )
