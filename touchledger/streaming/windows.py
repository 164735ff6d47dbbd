"""Event-time window aggregations over a stream ordered by arrival time.

Only *on-time* hits are aggregated: those received within an hour after their event time. This
bounds how far out of order they can be, so a watermark delay of just over an hour drops none of
them, and a hit with a skewed clock cannot advance the watermark.
"""

from __future__ import annotations

import json
from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    session_window,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from touchledger.analytics.sessions import SESSION_GAP
from touchledger.functions.commerce import total
from touchledger.functions.text import strip_or_empty
from touchledger.functions.times import MAX_DELAY, is_timely, parse_epoch
from touchledger.operators.hits import (
    is_sale,
    is_touch,
    parse_hits,
    with_engine,
    with_pair,
)
from touchledger.plans.filters import filter_without_pushdown
from touchledger.streaming.base import StreamJob

# An on-time hit at the maximum valid event time.
_SENTINEL_TIMESTAMPS = {
    "hit_time_gmt": "4102444799",
    "received_at": "2099-12-31T23:59:59",
}


def select_timely(hits: DataFrame, timely: bool = True) -> DataFrame:
    """Add ``hit_time`` to raw hits and keep the on-time ones, or the rest if ``timely=False``."""
    hits_with_time = hits.withColumn("hit_time", parse_epoch(col("hit_time_gmt")))
    return filter_without_pushdown(
        hits_with_time, is_timely(col("hit_time"), col("received_at")) == timely
    )


class WindowStreamJob(StreamJob):
    """Appends each window to the ``output`` table once no on-time hit can change it."""

    @abstractmethod
    def aggregate(self, hits: DataFrame) -> DataFrame:
        """Aggregate on-time hits into windows over their watermarked ``event_time``."""

    def writers(self, hits: DataFrame) -> dict[str, DataStreamWriter]:
        sentinel_dir = self.folder / "end_signal"
        sentinel_dir.make_folder()
        sentinel_stream = self.spark.readStream.schema(hits.schema).json(
            sentinel_dir.pattern
        )
        timely_hits = (
            select_timely(hits.unionByName(sentinel_stream))
            .withColumn("event_time", timestamp_seconds("hit_time"))
            .withWatermark("event_time", f"{MAX_DELAY + 1} seconds")
        )
        return {"output": self.to_table(self.aggregate(timely_hits), "output")}

    def to_table(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option(
            "path", (self.folder / name).path
        )

    def release(self, hits: DataFrame) -> None:
        """Close all open windows by advancing the watermark with a far-future sentinel hit.

        The sentinel must follow all real hits, which would otherwise be dropped as late. Its own
        window never closes, so it does not appear in the output.
        """
        sentinel_file = self.folder / "end_signal/tick.json"
        if not sentinel_file.exists():
            sentinel_file.write_text(json.dumps(_SENTINEL_TIMESTAMPS))
        self._drain(hits)

    def result(self) -> DataFrame:
        return self.spark.read.parquet((self.folder / "output").pattern)


class HourlyEngineTrafficStream(WindowStreamJob):
    """Computes exact hourly counts of hits, touches, keywords and visitors per engine.

    Hits that are late, early or lack a valid timestamp are routed unchanged to a side table.
    """

    def aggregate(self, hits: DataFrame) -> DataFrame:
        engine_hits = filter_without_pushdown(
            with_engine(hits, self.rules), col("engine").isNotNull()
        )
        # Streaming does not support distinct counts, and a set per hour would be unbounded. Use two
        # stages instead: count hits per member (a visitor or a keyword), then count the members.
        member = explode(
            create_map(lit(True), strip_or_empty("ip"), lit(False), "keyword")
        )
        member_counts = (
            with_pair(engine_hits, self.rules)
            .select("event_time", "engine", member.alias("is_visitor", "member"))
            .groupBy(window("event_time", "1 hour"), "engine", "is_visitor", "member")
            .count()
        )
        is_visitor = col("is_visitor")
        is_keyword = ~is_visitor & col("member").isNotNull()
        return (
            member_counts.groupBy("window", "engine")
            .agg(
                F.sum(when(is_visitor, col("count")).otherwise(0)).alias("hits"),
                F.sum(when(is_keyword, col("count")).otherwise(0)).alias("touches"),
                count_if(is_keyword).alias("keywords"),
                count_if(is_visitor).alias("visitors"),
            )
            .withColumn("window", unix_seconds("window.start"))
            .withColumnsRenamed({"window": "hour_start", "engine": "domain"})
        )

    def writers(self, hits: DataFrame) -> dict[str, DataStreamWriter]:
        untimely = select_timely(hits, timely=False).drop("hit_time")
        return super().writers(hits) | {"untimely": self.to_table(untimely, "untimely")}

    def untimely_hits(self) -> DataFrame:
        """Return the hits that were routed to the side table."""
        return self.spark.read.parquet((self.folder / "untimely").pattern)


class SessionStream(WindowStreamJob):
    """Builds sessions with touch counts and revenue. An out-of-order hit can merge two sessions."""

    # Merge sessions within each partition before a high-volume visitor is shuffled to one task.
    query_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }

    def aggregate(self, hits: DataFrame) -> DataFrame:
        return (
            parse_hits(hits, self.rules)
            .groupBy("ip", session_window("event_time", f"{SESSION_GAP} seconds"))
            .agg(
                F.min("hit_time").alias("start_time"),
                F.max("hit_time").alias("end_time"),
                count("*").alias("hits"),
                count_if(is_touch()).alias("touches"),
                total("revenue", is_sale()).alias("revenue"),
            )
            .drop("session_window")
        )
