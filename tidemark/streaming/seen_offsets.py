"""The offsets that a stream has read, kept as one bit each, so that a record counts once.

A copy of a record may come in any later batch. A bitmap covers 32,768 offsets of a partition; stored and
compressed, a stretch without gaps takes a few bytes. A batch reads and rewrites only the bitmaps near its own offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.streaming.block_table import BlockTable

#: Bitmaps of one partition in a block, and blocks over which the partitions are spread.
BITMAPS, SPREAD = 64, 16
_BITMAP_KEY = ["block", "topic", "partition", "bucket"]


class SeenOffsets:
    """``commits`` is the number of batches before the one at hand, as for :class:`BlockTable`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BlockTable(spark, path, "block long, topic string, partition int, bucket long, bits binary")

    @staticmethod
    def _placed(records: DataFrame) -> DataFrame:
        """``records`` with the bitmap that holds each one's offset."""
        spread = F.pmod(F.xxhash64("topic", "partition"), F.lit(SPREAD))
        placed = records.withColumn("bucket", F.bitmap_bucket_number("offset"))
        return placed.withColumn("block", F.floor(F.col("bucket") / BITMAPS) * SPREAD + spread)

    def unseen(self, records: DataFrame, commits: int) -> DataFrame:
        """The records that no earlier batch had; copies within the batch stay."""
        placed = self._placed(records)
        blocks = [row.block for row in placed.select("block").distinct().collect()]
        place = F.bitmap_bit_position("offset")
        byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        known = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
        return placed.join(self.table.read(commits, blocks), _BITMAP_KEY, "left").where(~known).select(records.columns)

    def add(self, records: DataFrame, commits: int) -> None:
        """Remember the records of a batch; a batch that runs again replaces what it had added."""
        bits = F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")
        self.table.update(self._placed(records).groupBy(_BITMAP_KEY).agg(bits), commits, lambda old, new: old.unionByName(
            new).groupBy(_BITMAP_KEY).agg(F.bitmap_or_agg("bits").alias("bits")))
