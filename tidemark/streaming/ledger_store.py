"""A Parquet ledger of committed offset ranges with idempotent writes.

Layout under ``root``:

* ``ranges/group_id=G/run_id=R/`` - bulk-merged commit rows.
* ``commits/commit=N/`` - one file per micro-batch commit, with the ranges of all groups,
  replaced as a whole when the batch commits again.
* ``latest/slot=0`` and ``slot=1`` - the last range of every partition, after the last two writes, so
  that start positions take two small reads however long the history is.
* ``snapshots/v=N/`` - rewritten ledgers (purges), older ones stay readable.

Readers reduce everything to one row per (group, run, batch, topic,
partition) with :func:`tidemark.operators.ledger.ledger_ranges`, so a
retried commit never shows twice. One writer per ledger is assumed.

Every write first raises the number in ``latest/writes``. A crash before the matching slot is
complete leaves that number without a slot; the next reader then works the slot out from the history.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ledger import LEDGER_COLUMNS, PARTITION_KEY, ledger_ranges
from tidemark.sources.tables import COMMIT_SCHEMA
from tidemark.workdir import path_exists, read_text, remove_own_dir, write_text

_BATCH = ["group_id", "run_id", "batch_id"]
_LATEST = ("group_id string, topic string, partition int, run_id int, batch_id long, from_offset long, until_offset long, "
           "committed_at timestamp, commits long, write long")


class LedgerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ranges_path = f"{self.root}/ranges"
        self.commits_path = f"{self.root}/commits"
        self.latest_path = f"{self.root}/latest"

    def _read(self, path: str) -> DataFrame | None:
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(COMMIT_SCHEMA).parquet(path).select(*LEDGER_COLUMNS)

    def raw(self) -> DataFrame:
        """Every stored commit row, before reduction."""
        parts = [df for df in (self._read(self.ranges_path), self._read(self.commits_path)) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], COMMIT_SCHEMA).select(*LEDGER_COLUMNS)
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df)
        return out

    def read(self) -> DataFrame:
        """The ledger: one row per (group, run, batch, topic, partition)."""
        return ledger_ranges(self.raw()).select(*LEDGER_COLUMNS)

    # -- the last range of every partition ------------------------------------

    def _writes(self) -> int:
        path = f"{self.latest_path}/writes"
        return int(read_text(self.spark, path) or 0) if path_exists(self.spark, path) else 0

    def _write_slot(self, latest: DataFrame, write: int, commits: int) -> None:
        columns = [field.split()[0] for field in _LATEST.split(", ")]
        latest = latest.withColumns({"commits": F.lit(commits).cast("long"), "write": F.lit(write).cast("long")})
        latest.select(columns).coalesce(1).write.mode("overwrite").parquet(f"{self.latest_path}/slot={write % 2}")

    def _commits_in_history(self) -> int:
        if not path_exists(self.spark, self.commits_path):
            return 0
        found = self.spark.read.schema(f"{COMMIT_SCHEMA}, commit long").parquet(self.commits_path).agg(F.max("commit")).first()[0]
        return found or 0

    def latest(self) -> DataFrame:
        """The last range of every partition, with the number of ``commits`` so far in each row."""
        write = self._writes()
        path = f"{self.latest_path}/slot={write % 2}"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            slot = self.spark.read.schema(_LATEST).parquet(path)
            first = slot.select("write").first()
            if first and first.write == write:
                return slot
        last = self._last(self.raw())
        if last.isEmpty():
            return self.spark.createDataFrame([], _LATEST)
        self._write_slot(last, write, self._commits_in_history())
        return self.spark.read.schema(_LATEST).parquet(path)

    @staticmethod
    def _last(rows: DataFrame) -> DataFrame:
        last = F.max(F.struct("run_id", "batch_id", "committed_at", "until_offset", "from_offset")).alias("l")
        return rows.groupBy(*PARTITION_KEY).agg(last).select(*PARTITION_KEY, "l.*")

    def commits(self) -> int:
        """How many micro-batches have been committed."""
        first = self.latest().select("commits").first()
        return first.commits if first else 0

    # -- writing ----------------------------------------------------------------

    def upsert(self, rows: DataFrame) -> None:
        """Merge commit rows; of a batch's attempts the one committed last stays, whichever came first.

        Only the (group, run) partitions touched by ``rows`` are rewritten:
        the merged partitions are staged first, because Spark cannot
        overwrite files it is reading.
        """
        incoming = ledger_ranges(rows.select(*LEDGER_COLUMNS)).select(*LEDGER_COLUMNS)
        merged = incoming
        old = self._read(self.ranges_path)
        if old is not None:
            touched = incoming.select("group_id", "run_id").distinct()
            kept = old.join(touched, ["group_id", "run_id"], "left_semi")
            merged = ledger_ranges(kept.unionByName(incoming)).select(*LEDGER_COLUMNS)
        stage = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        merged.write.mode("overwrite").parquet(stage)
        staged = self.spark.read.parquet(stage)
        (staged.repartition("group_id", "run_id", "topic").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("group_id", "run_id").parquet(self.ranges_path))
        remove_own_dir(self.spark, stage)
        self._note_write()

    def _note_write(self) -> int:
        """Make the slots out of date. Bulk writes leave the new one to the next reader."""
        write = self._writes() + 1
        write_text(self.spark, f"{self.latest_path}/writes", str(write))
        return write

    def append(self, rows: DataFrame) -> None:
        """Append rows as they are (seed ranges of new partitions)."""
        (rows.select(*LEDGER_COLUMNS).write.mode("append")
         .partitionBy("group_id", "run_id").parquet(self.ranges_path))
        self._note_write()

    def commit_batch(self, ranges: DataFrame, commits: int | None = None) -> None:
        """Write one micro-batch's ranges as the commit after the first ``commits``, all there are by default.

        A batch that commits again gives the number it gave before, and replaces its earlier attempt.
        """
        before = self.latest()
        first = before.select("commits").first()
        known = first.commits if first else 0
        number = (known if commits is None else commits) + 1
        path = f"{self.commits_path}/commit={number}"
        write = self._note_write()
        ranges.select(*LEDGER_COLUMNS).coalesce(1).write.mode("overwrite").parquet(path)
        if number > known:
            made = self.spark.read.schema(COMMIT_SCHEMA).parquet(path)
            columns = [*PARTITION_KEY, "run_id", "batch_id", "committed_at", "until_offset", "from_offset"]
            self._write_slot(self._last(before.select(columns).union(made.select(columns))), write, number)

    def committed_batches(self) -> DataFrame:
        """(group_id, run_id, batch_id) of every committed batch."""
        return self.raw().where(F.col("batch_id") >= 0).select(*_BATCH).distinct()

    def write_snapshot(self, rows: DataFrame, name: str) -> str:
        """Write a rewritten ledger to its own folder; older data stays readable."""
        path = f"{self.root}/snapshots/{name}"
        rows.write.mode("overwrite").parquet(path)
        return path
