"""Base classes for streaming jobs: job directory, triggers and exactly-once batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchledger.plans.scratch import materialize, scratch_scope
from touchledger.rules import DEFAULT_RULES, Rules
from touchledger.session import settings_applied
from touchledger.sinks.tables import TableSet, TableTransaction, update_tables
from touchledger.sources.files import file_stream
from touchledger.sources.tables import HIT_TABLE_SCHEMA
from touchledger.storage import Location

_LAST_BATCH = "last_batch"

# Use RocksDB for state that grows with the input, to keep it on disk rather than on the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def watch_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Stream hits from the Parquet files that land under ``folder``."""
    reader = (
        file_stream(spark).schema(HIT_TABLE_SCHEMA).option("recursiveFileLookup", True)
    )
    return reader.parquet(Location(spark, folder).require().pattern)


class StreamJob(ABC):
    """A streaming job over hits. A new instance resumes from the checkpoints in its directory."""

    # Spark session config applied only to this job's queries.
    query_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.rules = rules

    @abstractmethod
    def writers(self, hits: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, with no checkpoint location or trigger set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, hits: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the job; ``trigger`` is forwarded to ``DataStreamWriter.trigger``."""
        if (self.folder / "_ended").exists():
            raise RuntimeError(
                f"The job in {self.folder.path} is finished; use a new folder"
            )
        return self._start(hits, **trigger)

    def catch_up(self, hits: DataFrame) -> None:
        """Process all available input, then stop."""
        _await_all(self.start(hits, availableNow=True))

    def finish(self, hits: DataFrame) -> None:
        """Process the remaining input, mark the stream as ended and flush pending results.

        This method is idempotent, but the job cannot be restarted afterwards.
        """
        end_marker = self.folder / "_ended"
        flush_marker = self.folder / "_released"
        if not end_marker.exists():
            self.catch_up(hits)
            end_marker.write_text("")
        if not flush_marker.exists():
            self.release(hits)
            flush_marker.write_text("")

    def release(self, hits: DataFrame) -> None:
        """Flush results that are still waiting for later hits. May run twice if interrupted."""
        return None

    def _drain(self, hits: DataFrame) -> None:
        _await_all(self._start(hits, availableNow=True))

    def _start(self, hits: DataFrame, **trigger) -> list[StreamingQuery]:
        # A query captures the session config when it starts.
        with settings_applied(self.spark, self.query_settings):
            return [
                (writer.trigger(**trigger) if trigger else writer)
                .option(
                    "checkpointLocation", (self.folder / f"_checkpoints/{name}").path
                )
                .start()
                for name, writer in self.writers(hits).items()
            ]


def _await_all(queries: list[StreamingQuery]) -> None:
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


class TableStreamJob(StreamJob):
    """A job that stores its state and output in tables, updated in one commit per micro-batch.

    Each batch uses regular DataFrame operations, which can distribute one visitor's hits across
    tasks. A stateful function keyed by visitor would process them all in a single task.
    """

    output_mode = "append"

    @abstractmethod
    def prepare(self, hits: DataFrame) -> DataFrame:
        """Apply the streaming transformations that reduce hits to the input of :meth:`merge`."""

    @abstractmethod
    def merge(self, batch: DataFrame, transaction: TableTransaction) -> None:
        """Apply one prepared batch to the tables."""

    def read_batch(self, batch: DataFrame) -> DataFrame:
        """Materialize a batch so that :meth:`merge` can reuse it without recomputation."""
        return materialize(batch, self.spark)

    def after_batch(self) -> None:
        """Run post-commit actions. May run twice for the same batch after a restart."""
        return None

    @property
    def tables(self) -> TableSet:
        return TableSet(self.spark, self.folder.path)

    def writers(self, hits: DataFrame) -> dict[str, DataStreamWriter]:
        writer = self.prepare(hits).writeStream.outputMode(self.output_mode)
        return {"tables": writer.foreachBatch(self._take_batch)}

    def _take_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Consume the batch even if it was already merged, so that Spark's state store advances.
            materialized_batch = self.read_batch(batch)
            if batch_id > self.tables.notes.get(_LAST_BATCH, -1):
                with update_tables(self.spark, self.folder.path) as transaction:
                    self.merge(materialized_batch, transaction)
                    transaction.notes[_LAST_BATCH] = batch_id
            self.after_batch()
