"""Closed per-minute counts and redelivery removal within a watermark on message time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payload import message_time, with_message


def closed_minute_stream(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Per-minute counts emitted once a watermark on message time closes them.

    Rows later than ``delay`` behind the greatest message time seen are
    dropped by the watermark; copies of a record are removed within it.
    """
    parsed = with_message(stream).where(F.col("good"))
    timed = parsed.select(
        "topic", "partition", "offset", message_time(F.col("timestamp")).alias("mt")
    ).where(F.col("mt").isNotNull())
    deduped = timed.withWatermark("mt", delay).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    counted = deduped.groupBy(F.window("mt", "1 minute")).agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "count",
    )


def redelivery_free_stream(stream: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """Messages with redeliveries removed, remembering identities within a watermark.

    A message's identity is its topic, sender id, message timestamp and
    content; a re-sent message repeats all four. The state for an identity
    is dropped once the watermark on message time passes it by ``delay``.
    """
    parsed = with_message(stream).where(F.col("good"))
    timed = parsed.withColumn("message_time", message_time(F.col("timestamp"))).where(
        F.col("message_time").isNotNull()
    )
    return (
        timed.withWatermark("message_time", delay)
        .dropDuplicatesWithinWatermark(["topic", "id", "timestamp", "msg"])
        .select("topic", "partition", "offset", "id", "msg", "timestamp", "message_time", "arrival_ts")
    )
