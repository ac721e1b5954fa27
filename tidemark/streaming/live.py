"""Live minute counts of any message stream, published after every batch.

The stream itself keeps no state. Offsets read and running totals lie in tables beside the output, in blocks of
offsets and of time: a batch rewrites the blocks it adds to, and closed windows cost nothing more. A late
record adds to its own minute and windows, whose new totals are published again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.payload import message_minute, with_message
from tidemark.operators.records import RECORD_KEY
from tidemark.operators.windows import slice_counts, windows_from_slices
from tidemark.streaming.block_table import BlockTable, add_counts
from tidemark.streaming.output_topic import OutputTopic
from tidemark.streaming.seen_offsets import SeenOffsets
from tidemark.workdir import path_exists, read_text, write_text


@contextmanager
def new_records(batch: DataFrame, seen: SeenOffsets, batch_id: int) -> Iterator[DataFrame]:
    """The batch's records that no earlier batch had, each once, with their message time; only bad payloads keep their bytes.

    They count as seen once the block is left without an error.
    """
    value = F.when(~F.col("good"), F.col("value")).alias("value")
    read = with_message(batch).select(*RECORD_KEY, "arrival_ts", "timestamp", "good", value).distinct().persist()
    fresh = seen.unseen(read, batch_id).persist()
    try:
        yield fresh
        seen.add(fresh, batch_id)
    finally:
        fresh.unpersist()
        read.unpersist()


def minute_changes(records: DataFrame, *keys: str) -> DataFrame:
    """Messages per minute and ``keys``, in blocks of a day."""
    minute = message_minute(F.col("timestamp")).alias("minute")
    counts = records.where("good").select(*keys, minute).where("minute is not null").groupBy(*keys, "minute").count()
    return counts.withColumn("block", F.unix_date(F.substring("minute", 1, 10).cast("date")).cast("long"))


def start(stream: DataFrame, work: str, process: Callable[[DataFrame, int], None], available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{work}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def publish_live(stream: DataFrame, work: str, available_now: bool = False) -> StreamingQuery:
    """Start counting ``stream``, which has the log's columns, from a broker or from files.

    After each batch ``work`` gets, in this order: bad payloads with their coordinates (``quarantine``), the counts
    of every window of 60 seconds that the batch changed, as text per batch time (``text``), the new total of each
    changed minute (``out_topic``) and the range of new offsets per partition (``ranges``).
    A batch cut short runs again from the checkpoint and replaces what it had written.
    """
    spark = stream.sparkSession
    topic, seen = OutputTopic(spark, f"{work}/out_topic", owner="topic"), SeenOffsets(spark, f"{work}/seen")
    minutes = BlockTable(spark, f"{work}/minute_totals", "block long, topic string, minute string, count long")
    windows = BlockTable(spark, f"{work}/window_totals", "block long, batch_time_ms long, timestamp string, count long")
    # Most of the writing is making folders, not rows. Without a number, Spark would join small partitions into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def changed(totals: BlockTable, changes: DataFrame, batch_id: int, keys: list[str], unit: list[str]) -> DataFrame:
        """Add ``changes`` to the totals; returns the new totals of every ``unit`` they touch."""
        blocks = totals.update(changes, batch_id, add_counts(*keys))
        return totals.read(batch_id + 1, blocks).join(changes.select(*unit).distinct(), unit, "left_semi")

    def publish(batch: DataFrame, batch_id: int) -> None:
        place = f"batch_id={batch_id}"
        with new_records(batch, seen, batch_id) as records:
            records.where("not good").select(*RECORD_KEY, "value").write.mode("overwrite").parquet(f"{work}/quarantine/{place}")
            counts = windows_from_slices(slice_counts(records.where("good"), ["timestamp"]), ["timestamp"])
            counts = counts.withColumn("block", F.expr("batch_time_ms div 3600000"))
            line = F.format_string("(%s,%d)", F.coalesce("timestamp", F.lit("null")), F.col("count"))
            changed(windows, counts, batch_id, ["batch_time_ms", "timestamp"], ["batch_time_ms"]).select(
                "batch_time_ms", line.alias("value")).repartition(tasks, "batch_time_ms").write.mode(
                "overwrite").partitionBy("batch_time_ms").text(f"{work}/text/{place}")
            keys = ["topic", "minute"]
            topic.publish(changed(minutes, minute_changes(records, "topic"), batch_id, keys, keys), batch_id)
            records.groupBy("topic", "partition").agg(
                F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")).write.mode(
                "overwrite").parquet(f"{work}/ranges/{place}")

    return start(stream, work, publish, available_now)


class MinuteCounts:
    """A running count of messages per minute of message time, over all topics of a stream.

    Bad payloads and records without a message time are left out. Late records count in their own minute.
    """

    def __init__(self, stream: DataFrame, work: str):
        self.stream, self.work = stream, work
        self.totals = BlockTable(stream.sparkSession, f"{work}/minute_totals", "block long, minute string, count long")
        self.done = f"{work}/batches_done"

    def start(self, available_now: bool = False) -> StreamingQuery:
        """Go on from the checkpoint in the work folder, or begin."""
        spark = self.stream.sparkSession
        seen = SeenOffsets(spark, f"{self.work}/seen")

        def count(batch: DataFrame, batch_id: int) -> None:
            with new_records(batch, seen, batch_id) as records:
                self.totals.update(minute_changes(records), batch_id, add_counts("minute"))
            write_text(spark, self.done, str(batch_id + 1))

        return start(self.stream, self.work, count, available_now)

    def read(self) -> DataFrame:
        """The counts after the last finished batch."""
        spark = self.stream.sparkSession
        batches = int(read_text(spark, self.done) or 0) if path_exists(spark, self.done) else 0
        return self.totals.read(batches).select("minute", "count")
