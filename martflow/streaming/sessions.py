"""Visitor sessions kept from the running clickstream.

A session is written once, when the watermark has passed its last event by the
allowed gap, and never changes after that.  Sessions are numbered when the store is
read, since a visitor's earlier sessions may close in any order within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.core import norm_type, whole_seconds_between
from martflow.operators.journeys import visitor_key


def session_stream(stream: DataFrame, gap_minutes: int = 30, lateness: str = "48 hours") -> DataFrame:
    """Closed sessions per visitor from a stream of tracking events.

    A session goes on while the next event comes at most ``gap_minutes`` after the last
    one.  Repeats of an event id count once; rows without an id are no repeats.
    """
    rows = stream.select("event_id", norm_type().alias("event_type"), visitor_key().alias("visitor_key"), "occurred_at")
    rows = rows.filter(F.col("visitor_key").isNotNull()).withWatermark("occurred_at", lateness)
    named = rows.filter(F.col("event_id").isNotNull()).dropDuplicatesWithinWatermark(["event_id"])
    events = named.unionByName(rows.filter(F.col("event_id").isNull()))
    window = F.session_window("occurred_at", f"{gap_minutes} minutes")
    return (
        events.groupBy("visitor_key", window)
        .agg(
            F.min("occurred_at").alias("session_start"),
            F.max("occurred_at").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("event_type").isin("page_view", "product_view")).alias("page_views"),
            F.bool_or(F.col("event_type") == "purchase").alias("has_purchase"),
        )
        .drop("session_window")
    )


def run_sessions(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, **options) -> None:
    """Append closed sessions to ``out``; ``options`` are those of ``session_stream``."""
    (
        session_stream(stream, **options)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
        .awaitTermination()
    )


def numbered_sessions(closed: DataFrame) -> DataFrame:
    """Stored sessions with their number per visitor and their length, like ``sessionize``."""
    by_time = Window.partitionBy("visitor_key").orderBy("session_start")
    return closed.select(
        "visitor_key",
        F.row_number().over(by_time).alias("session_index"),
        "session_start",
        "session_end",
        "events",
        "page_views",
        "has_purchase",
        whole_seconds_between("session_end", "session_start").alias("duration_seconds"),
    )
