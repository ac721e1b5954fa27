"""A table that a stream keeps up to date, batch by batch, without reading all of it.

Rows belong to blocks, such as days. A batch rewrites only the blocks it touches, as a new version, so its cost
depends on them and not on how many batches came before. Versions are numbered by the ledger's commits:
what batch n + 1 writes counts once the ledger has its commit, and until then version n stays readable.

    data/version=N/at=BLOCK/   the block's rows after commit N
    heads/slot=0, slot=1       for each block its newest version, after the last two commits
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.workdir import path_exists, remove_own_dir

Merge = Callable[[DataFrame, DataFrame], DataFrame]
"""Old rows of the touched blocks and the batch's rows -> the blocks' new rows."""

_HEADS = "block long, version long, commits long"


class BlockTable:
    """Rows with a ``block`` column, a number. The list of blocks is held by the driver, so blocks stand for stretches of time."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = spark.createDataFrame([], schema).schema
        self._written: set[str] = set()
        self._retired: tuple[int, list[str]] = (0, [])

    def _heads(self, commits: int) -> tuple[dict[int, int], int]:
        """Block -> version after ``commits`` commits, and the slot that says so (1 if there is none)."""
        found: tuple[dict[int, int], int, int] = ({}, 1, -1)
        for slot in (0, 1):
            path = f"{self.path}/heads/slot={slot}"
            if path_exists(self.spark, f"{path}/_SUCCESS"):
                rows = self.spark.read.schema(_HEADS).parquet(path).collect()
                made = rows[0].commits if rows else -1
                if found[2] < made <= commits:
                    found = ({row.block: row.version for row in rows}, slot, made)
        return found[:2]

    def _block_path(self, block: int, version: int) -> str:
        return f"{self.path}/data/version={version}/at={block}"

    def _rows(self, heads: dict[int, int], blocks: Iterable[int]) -> DataFrame:
        paths = [self._block_path(block, heads[block]) for block in sorted(set(blocks)) if block in heads]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def read(self, commits: int, blocks: Iterable[int] | None = None) -> DataFrame:
        """The rows after ``commits`` commits, of all blocks or of some."""
        heads, _ = self._heads(commits)
        return self._rows(heads, heads if blocks is None else blocks)

    def update(self, changes: DataFrame, commits: int, merge: Merge) -> list[int]:
        """Write the next version of the blocks that ``changes`` has rows of, and return those blocks.

        ``commits`` is the number of commits before the batch; a batch that runs again gives the same
        number and replaces what it wrote.
        """
        heads, slot = self._heads(commits)
        blocks = [row.block for row in changes.select("block").distinct().collect()]
        if not blocks:
            return []
        version = commits + 1
        rows = merge(self._rows(heads, blocks), changes).select(self.schema.names)
        (rows.withColumn("at", F.col("block")).repartition("block").write.mode("overwrite")
         .partitionBy("at").parquet(f"{self.path}/data/version={version}"))
        new = heads | dict.fromkeys(blocks, version)
        self.spark.createDataFrame([(block, at, version) for block, at in new.items()], _HEADS).coalesce(1).write.mode(
            "overwrite").parquet(f"{self.path}/heads/slot={1 - slot}")
        self._drop_retired(commits, [self._block_path(block, heads[block]) for block in blocks if block in heads])
        self._written |= {self._block_path(block, version) for block in blocks}
        return blocks

    def _drop_retired(self, commits: int, replaced: list[str]) -> None:
        """Delete what this object wrote and neither of the last two commits needs."""
        since, paths = self._retired
        if since <= commits:
            for path in self._written.intersection(paths):
                remove_own_dir(self.spark, path)
                self._written.discard(path)
            self._retired = (commits + 1, replaced)


def add_counts(*keys: str) -> Merge:
    """Merge by adding up ``count`` for equal keys."""
    return lambda old, new: old.unionByName(new).groupBy("block", *keys).agg(F.sum("count").alias("count"))
