"""User transforms that look back over many batches, under the resumable pipeline.

A batch changes only the sliding windows that its messages fall into. The messages of those windows, from
this batch and earlier ones, are handed to the transform again, and what it returns replaces
the windows' earlier rows. Messages are kept in stored blocks and not in the checkpoint, so a transform may
use any aggregate, and neither a restart, a new checkpoint nor a late message changes the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tidemark.functions.payload import MESSAGE_SCHEMA
from tidemark.functions.timefmt import BATCH_MS, WINDOW_MS, arrival_ms, floor_div
from tidemark.streaming.block_table import BlockTable

WindowTransform = Callable[[DataFrame], DataFrame]
"""Messages, one row for each window that holds them, with its end ``batch_time_ms`` -> rows that keep ``batch_time_ms``."""

MESSAGES = f"block long, group_id string, topic string, partition int, offset long, arrival_ts timestamp, {MESSAGE_SCHEMA}"
_HOUR_MS = 3_600_000


def retained_columns(msgs: DataFrame) -> DataFrame:
    """What is kept of each message; the batch transform of a pipeline that publishes to a :class:`WindowedOutput`."""
    return msgs.select("group_id", "topic", "partition", "offset", "arrival_ts", "id", "msg", "timestamp")


class WindowedOutput:
    """Results of ``transform`` for every window, under ``path``. ``publish`` is the pipeline's publisher."""

    def __init__(self, spark: SparkSession, path: str, transform: WindowTransform, window_ms: int = WINDOW_MS, slide_ms: int = BATCH_MS):
        self.transform = transform
        self.window_ms = window_ms
        self.slide_ms = slide_ms
        # A window's messages lie in two neighbouring blocks, and a block is rewritten only while it fills.
        self.messages = BlockTable(spark, f"{path}/messages", MESSAGES)
        result = transform(self._in_windows(self.messages.read(0))).schema
        self.columns = result.names
        self.results = BlockTable(spark, f"{path}/results", StructType([
            *result, StructField("block", LongType()), StructField("present", BooleanType())]))

    def _in_windows(self, messages: DataFrame) -> DataFrame:
        k = F.sequence(F.lit(1), F.lit(self.window_ms // self.slide_ms)).cast("array<bigint>")
        ends = F.transform(k, lambda i: (floor_div(arrival_ms(F.col("arrival_ts")), self.slide_ms) + i) * self.slide_ms)
        return messages.drop("block").withColumn("batch_time_ms", F.explode(ends))

    def publish(self, messages: DataFrame, commits: int) -> None:
        """Work out anew every window that the batch's messages change."""
        fresh = messages.withColumn("block", floor_div(arrival_ms(F.col("arrival_ts")), self.window_ms))
        blocks = self.messages.update(fresh, commits, lambda old, new: old.unionByName(new.select(old.columns)))
        near = {block + step for block in blocks for step in (-1, 0, 1)}
        changed = self._in_windows(messages).select("batch_time_ms").distinct()
        rows = self.transform(self._in_windows(self.messages.read(commits + 1, near)).join(changed, "batch_time_ms", "left_semi"))
        # A window without rows is kept as an absent one, which replaces rows it had before.
        found = changed.join(rows.withColumn("present", F.lit(True)), "batch_time_ms", "left").withColumn(
            "block", floor_div(F.col("batch_time_ms"), _HOUR_MS))
        self.results.update(found, commits, lambda old, new: old.join(
            changed, "batch_time_ms", "left_anti").unionByName(new.select(old.columns)))

    def read(self, commits: int) -> DataFrame:
        """The transform's rows of all windows after ``commits`` commits."""
        return self.results.read(commits).where("present").select(self.columns)
