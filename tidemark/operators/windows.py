"""Micro-batches and sliding windows on arrival time.

A streaming app with a 10-second batch interval sees each record in the
batch whose slice holds its arrival time, and a 60-second window sliding
with the batch reports it in six consecutive batches. Arrival time stands in
for processing time, so the result is reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefmt import BATCH_MS, WINDOW_MS, arrival_ms, batch_time_ms, floor_div
from tidemark.operators.records import distinct_records, messages

SLIDES = WINDOW_MS // BATCH_MS
"""Number of windows that hold each record: 60 s / 10 s = 6."""


def assign_batches(log: DataFrame) -> DataFrame:
    """The 10-second batch of each record, as the batch end time in epoch ms."""
    return distinct_records(log, batch_time_ms(F.col("arrival_ts")).alias("batch_time_ms"))


def sliding_window(log: DataFrame) -> DataFrame:
    """Each record once per 60-second window (sliding by 10 s) that holds it."""
    rows = distinct_records(log, floor_div(arrival_ms(F.col("arrival_ts")), BATCH_MS).alias("slice"))
    k = F.explode(F.sequence(F.lit(1), F.lit(SLIDES)).cast("array<bigint>"))
    out = rows.select("topic", "partition", "offset", "slice", k.alias("k"))
    end = (F.col("slice") + F.col("k")) * BATCH_MS
    return out.select(
        "topic", "partition", "offset",
        (end - WINDOW_MS).alias("window_start_ms"), end.alias("window_end_ms"),
    )


def slice_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Counts per 10-second arrival slice and ``keys``; rows need ``arrival_ts``."""
    sliced = rows.withColumn("slice", floor_div(arrival_ms(F.col("arrival_ts")), BATCH_MS))
    return sliced.groupBy("slice", *keys).agg(F.count(F.lit(1)).alias("count"))


def windows_from_slices(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum per-slice counts into the six sliding windows that cover each slice.

    Counting per slice first and expanding the (much smaller) slice counts
    six times keeps the expansion off the record stream.
    """
    k = F.explode(F.sequence(F.lit(1), F.lit(SLIDES)).cast("array<bigint>")).alias("k")
    wide = counts.select("slice", *keys, "count", k)
    wide = wide.withColumn("batch_time_ms", (F.col("slice") + F.col("k")) * BATCH_MS)
    return wide.groupBy(*keys[:-1], "batch_time_ms", keys[-1]).agg(
        F.sum("count").alias("count")
    ) if keys else wide.groupBy("batch_time_ms").agg(F.sum("count").alias("count"))


def windowed_counts(log: DataFrame) -> DataFrame:
    """Per batch time and raw timestamp string: messages in the last 60 s.

    Bad payloads are left out; the timestamp string is grouped as is (null
    is a group). Summed over batch times the counts are six times the
    messages counted, since the window slides by the batch.
    """
    good = messages(log, "timestamp", "arrival_ts").where(F.col("good"))
    counts = slice_counts(good, ["timestamp"])
    return windows_from_slices(counts, ["timestamp"]).select("batch_time_ms", "timestamp", "count")


def windowed_counts_by_topic(log: DataFrame) -> DataFrame:
    """The same counts for each topic by itself, to tell a hot topic apart."""
    good = messages(log, "timestamp", "arrival_ts").where(F.col("good"))
    counts = windows_from_slices(slice_counts(good, ["topic", "timestamp"]), ["topic", "timestamp"])
    return counts.select("batch_time_ms", "topic", "timestamp", "count")


def batch_offset_ranges(log: DataFrame) -> DataFrame:
    """The [from, until) offsets each 10-second batch took from each partition."""
    rows = assign_batches(log)
    agg = rows.groupBy("batch_time_ms", "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.select(
        "batch_time_ms", "topic", "partition", "from_offset", "until_offset",
        (F.col("until_offset") - F.col("from_offset")).alias("size"), "records",
    )
