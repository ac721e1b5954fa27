"""Ordered operators that stay parallel when one partition or key is hot.

"The previous record of a partition", "the running maximum of a topic" or
"the sessions of a key" are naturally windows partitioned by that partition,
topic or key. When one key holds a third of the log, such a window runs in
a single task. Here every ordered pass is cut into chunks of the ordering
value (offset ranges or time buckets): the window runs per (key, chunk),
and a small per-chunk summary, one row per chunk, carries the state across
chunk borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timefmt import bucket_index, floor_div
from tidemark.operators.records import distinct_records, timed_messages

OFFSET_CHUNK = 1 << 20
"""Offsets per chunk of an ordered pass over a partition (about a million)."""

TIME_CHUNK_US = 60 * 1_000_000
"""Width of a time chunk of an ordered pass over a topic or key: one minute."""


def chunked_previous(df: DataFrame, keys: list[str], order: list[str], chunk: Column,
                     carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row.

    Rows are ordered by ``order`` within ``keys``; ``chunk`` must be
    non-decreasing in that order. Inside a chunk the previous row comes from
    a window per (keys, chunk); the first row of a chunk takes the last row
    of the nearest earlier non-empty chunk from a per-chunk summary.
    """
    rows = df.withColumn("_chunk", chunk)
    inner = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    for c in carry:
        rows = rows.withColumn(f"prev_{c}", F.lag(c).over(inner))
    rows = rows.withColumn("_first", F.row_number().over(inner) == 1)
    last_row = F.max_by(F.struct(*carry), F.struct(*order)).alias("_last")
    summary = rows.groupBy(*keys, "_chunk").agg(last_row)
    across = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.select(*keys, "_chunk", F.lag("_last").over(across).alias("_before"))
    out = rows.join(summary, [*keys, "_chunk"], "left")
    for c in carry:
        out = out.withColumn(
            f"prev_{c}", F.when(F.col("_first"), F.col("_before")[c]).otherwise(F.col(f"prev_{c}"))
        )
    return out.drop("_chunk", "_first", "_before")


def log_offset_gaps(log: DataFrame) -> DataFrame:
    """Holes between consecutive stored offsets of each partition."""
    offs = log.select("topic", "partition", "offset").distinct()
    prev = chunked_previous(
        offs, ["topic", "partition"], ["offset"], floor_div(F.col("offset"), OFFSET_CHUNK), ["offset"]
    )
    return prev.where(F.col("offset") > F.col("prev_offset") + 1).select(
        "topic", "partition",
        F.col("prev_offset").alias("after_offset"),
        F.col("offset").alias("next_offset"),
        (F.col("offset") - F.col("prev_offset") - 1).alias("missing"),
    )


def arrival_order_violations(log: DataFrame) -> DataFrame:
    """Records that arrived before the record at the next lower offset."""
    rows = distinct_records(log, "arrival_ts")
    prev = chunked_previous(
        rows, ["topic", "partition"], ["offset"], floor_div(F.col("offset"), OFFSET_CHUNK), ["arrival_ts"]
    )
    return prev.where(F.col("arrival_ts") < F.col("prev_arrival_ts")).select(
        "topic", "partition", "offset", "arrival_ts", "prev_arrival_ts"
    )


def watermark_late_records(log: DataFrame, delay_us: int = 10 * 60 * 1_000_000,
                           chunk_us: int = TIME_CHUNK_US) -> DataFrame:
    """Records a watermark of ``delay`` on message time would reject.

    Per topic, records are taken in arrival order (ties by partition and
    offset); a record's watermark is the greatest message time seen strictly
    before it minus the delay. The running maximum is computed per
    (topic, arrival chunk) and the maxima of earlier chunks are added from a
    per-chunk prefix maximum.
    """
    rows = timed_messages(log, "arrival_ts").withColumn("_chunk", bucket_index(F.col("arrival_ts"), chunk_us))
    order = ["arrival_ts", "partition", "offset"]
    inner = Window.partitionBy("topic", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.max("mt").over(inner))
    summary = rows.groupBy("topic", "_chunk").agg(F.max("mt").alias("_cmax"))
    across = Window.partitionBy("topic").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("topic", "_chunk", F.max("_cmax").over(across).alias("_before"))
    out = rows.join(summary, ["topic", "_chunk"], "left")
    seen = F.greatest(F.col("_in"), F.col("_before"))
    watermark = F.timestamp_micros(F.unix_micros(seen) - F.lit(delay_us))
    out = out.withColumn("watermark", watermark)
    return out.where(F.col("mt") < F.col("watermark")).select(
        "topic", "partition", "offset", F.col("mt").alias("message_time"), "watermark"
    )


def key_sessions(log: DataFrame, gap_us: int = 30 * 60 * 1_000_000,
                 chunk_us: int = TIME_CHUNK_US) -> DataFrame:
    """Activity sessions per (topic, key) on message time, split by silence.

    A session ends when the next message of the key comes more than the gap
    later. Local sessions are found per (topic, key, time chunk); only the
    first and the last local session of a chunk can join sessions of other
    chunks, so just those are chained in a second, per-key pass over at most
    two rows per chunk.
    """
    rows = timed_messages(log.where(F.col("key").isNotNull()), "key").withColumn(
        "_chunk", bucket_index(F.col("mt"), chunk_us)
    )
    k = ["topic", "key"]
    inner = Window.partitionBy(*k, "_chunk").orderBy("mt")
    rows = rows.withColumn("_prev", F.lag("mt").over(inner))
    gap = F.unix_micros("mt") - F.unix_micros("_prev")
    rows = rows.withColumn("_new", F.when(F.col("_prev").isNull() | (gap > gap_us), 1).otherwise(0))
    rows = rows.withColumn("_local", F.sum("_new").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    local = rows.groupBy(*k, "_chunk", "_local").agg(
        F.min("mt").alias("s"), F.max("mt").alias("e"), F.count(F.lit(1)).alias("n")
    )
    per_chunk = Window.partitionBy(*k, "_chunk")
    local = local.withColumn("_nloc", F.max("_local").over(per_chunk))
    edge = (F.col("_local") == 1) | (F.col("_local") == F.col("_nloc"))
    interior = local.where(~edge).select(*k, F.col("s").alias("session_start"),
                                         F.col("e").alias("session_end"), F.col("n").alias("records"))
    edges = local.where(edge)
    chain = Window.partitionBy(*k).orderBy("s")
    edges = edges.withColumn("_pe", F.lag("e").over(chain))
    egap = F.unix_micros("s") - F.unix_micros("_pe")
    edges = edges.withColumn("_start", F.when(F.col("_pe").isNull() | (egap > gap_us), 1).otherwise(0))
    edges = edges.withColumn("_sid", F.sum("_start").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edges.groupBy(*k, "_sid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("n").alias("records")
    ).drop("_sid")
    return interior.unionByName(merged)
