"""Streaming last-touch attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from touchledger.jobs.incremental import (
    OutOfOrderError,
    add_to_totals,
    credit_load,
    read_totals,
)
from touchledger.jobs.restatement import CREDITED_SALES, merge_events
from touchledger.operators.attribution import (
    ARRIVAL_ORDER,
    ENGINE_KEYWORD_KEY,
    extract_attribution_events,
)
from touchledger.operators.report import rank_by_revenue
from touchledger.rules import DEFAULT_FORMAT, DEFAULT_RULES, ReportFormat, Rules
from touchledger.sinks.reports import publish_report
from touchledger.sinks.tables import TableTransaction
from touchledger.sources.feeds import FILE_ORDER, with_arrival_order
from touchledger.streaming.base import ROCKSDB_STATE_CONFIG, TableStreamJob
from touchledger.streaming.memory import with_earlier_touches

_CREDITED_THROUGH = "credited_through"


class ArrivalCreditStream(TableStreamJob):
    """A job that attributes each sale once, on arrival, to the last touch received before it.

    Attribution is never restated, so a batch that arrives out of order fails the job with
    :class:`OutOfOrderError`.
    """

    query_settings = ROCKSDB_STATE_CONFIG
    # High-water mark column, which must strictly increase from one batch to the next.
    progress = "hit_seq"

    def prepare(self, hits: DataFrame) -> DataFrame:
        events = extract_attribution_events(hits, self.rules).drop("hit_time")
        return with_earlier_touches(events, ARRIVAL_ORDER)

    def credit(self, batch: DataFrame, transaction: TableTransaction) -> DataFrame:
        """Check and advance the high-water mark, then return the batch's attributed sales."""
        events = batch.where("NOT is_earlier")
        batch_min, batch_max = events.agg(
            F.min(self.progress), F.max(self.progress)
        ).first()
        if batch_min is not None:
            high_water_mark = transaction.notes.get(_CREDITED_THROUGH)
            if high_water_mark is not None and batch_min <= high_water_mark:
                raise OutOfOrderError(
                    f"{batch_min} arrived after {high_water_mark} had been credited"
                )
            transaction.notes[_CREDITED_THROUGH] = batch_max
        return credit_load(events, batch.where("is_earlier"))


class LastTouchStream(ArrivalCreditStream):
    """Appends each sale and its attributed touch to a table."""

    def merge(self, batch: DataFrame, transaction: TableTransaction) -> None:
        transaction.append(CREDITED_SALES, self.credit(batch, transaction))

    def result(self) -> DataFrame:
        return self.tables.read(CREDITED_SALES)


class KeywordRevenueStream(ArrivalCreditStream):
    """Maintains running totals per engine and keyword."""

    def merge(self, batch: DataFrame, transaction: TableTransaction) -> None:
        add_to_totals(self.credit(batch, transaction), transaction)

    def result(self) -> DataFrame:
        return read_totals(self.tables).select(*ENGINE_KEYWORD_KEY, "sales", "revenue")


class FolderReportStream(KeywordRevenueStream):
    """Publishes a refreshed report whenever feed files land. Expects input from ``watch_feed``."""

    progress = "hit_seq.file_name"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        report_folder: str | None = None,
        layout: ReportFormat = DEFAULT_FORMAT,
    ):
        super().__init__(spark, folder, rules)
        self.report_folder = report_folder or (self.folder / "reports").path
        self.layout = layout

    def prepare(self, hits: DataFrame) -> DataFrame:
        events = extract_attribution_events(
            hits.withColumn("hit_seq", lit(0)), self.rules, *FILE_ORDER
        )
        return with_earlier_touches(events.drop("hit_seq", "hit_time"), FILE_ORDER)

    def read_batch(self, batch: DataFrame) -> DataFrame:
        # Line numbers can only be assigned in a batch DataFrame, not a streaming one.
        return super().read_batch(with_arrival_order(batch))

    def after_batch(self) -> None:
        publish_report(self.result(), self.report_folder, self.layout)

    def result(self) -> DataFrame:
        return rank_by_revenue(super().result().drop("sales"))


class EventTimeCreditStream(TableStreamJob):
    """Attributes sales in event-time order, restating affected sales when a touch arrives late."""

    def prepare(self, hits: DataFrame) -> DataFrame:
        return extract_attribution_events(hits, self.rules)

    def merge(self, batch: DataFrame, transaction: TableTransaction) -> None:
        merge_events(batch, transaction)

    def result(self) -> DataFrame:
        return self.tables.read(CREDITED_SALES).select(
            "hit_seq", "touch_seq", *ENGINE_KEYWORD_KEY, "revenue"
        )
