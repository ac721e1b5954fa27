"""The resumable micro-batch pipeline: output first, ledger last.

Each consumer group reads its configured partitions as a stream, starting
at the end of its last committed range (never at the range's size). For
every micro-batch ``foreachBatch``:

1. saves the positions it starts from, drops copies of records and records
   before those positions, and sets aside bad payloads, with their
   coordinates, in the quarantine table;
2. applies the user's transform to the batch's parsed messages and
   overwrites that batch's output folder;
3. publishes what the batch changed;
4. commits one range per configured partition to the ledger, only after all
   output is written.

A batch that fails part-way is re-run by Spark under the same batch id from
the checkpoint, and overwrites what the failed attempt left, so output is
neither lost nor duplicated. Output is numbered by the ledger's commits, and readers
take only what the ledger has committed. Counts are stored per batch and summed on read,
so results do not depend on how the stream is cut into batches.

A checkpoint holds its own identity: the groups' run ids and the positions its batches
start from. A new checkpoint over the same output and ledger is therefore a new run that
goes on after the last commit, and repeats nothing. The source delivers each partition in the
order of offsets from batch to batch, as a broker does; within a batch any order
will do, and files present at the start make one batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tidemark.functions.payload import MESSAGE_SCHEMA
from tidemark.operators.joins import bounded_broadcast
from tidemark.operators.ledger import (
    PARTITION_KEY,
    configured_partitions,
    register_topics,
    seed_rows,
)
from tidemark.operators.records import RECORD_KEY, with_status
from tidemark.sources.tables import LOG_COLUMNS, LOG_SCHEMA
from tidemark.streaming.ledger_store import LedgerStore
from tidemark.workdir import path_exists

BatchTransform = Callable[[DataFrame], DataFrame]
"""User logic: parsed messages of one batch -> rows to write (keep group_id)."""

Publisher = Callable[[DataFrame, int], None]
"""Called with the batch's output rows and the number of commits before the batch."""


class BadPayloadError(ValueError):
    """A payload is not one JSON object, and the pipeline was told to stop at such a one."""


class ResumablePipeline:
    """Run a per-batch transform over each group's log with exactly-once output.

    ``source`` is any stream with the log's columns: files, or a broker's topics.
    ``work_dir`` holds the per-batch output, the quarantine and, unless another folder
    is given, the ``checkpoint``; ``ledger`` is the offset ledger to resume from and
    commit to. The transform gets the batch's good messages with columns
    ``group_id``, the log columns, ``id``, ``msg`` and ``timestamp``. ``bad_payloads`` is
    "quarantine", or "fail": then the first bad payload stops the run with a
    :class:`BadPayloadError`, and its batch writes and commits nothing.
    """

    def __init__(self, spark: SparkSession, source: DataFrame, ledger: LedgerStore,
                 subscriptions: DataFrame, topic_config: DataFrame, work_dir: str,
                 transform: BatchTransform, publish: Publisher | None = None, bad_payloads: str = "quarantine",
                 after_output: Callable[[int], None] | None = None, checkpoint: str | None = None):
        if bad_payloads not in ("quarantine", "fail"):
            raise ValueError(f"bad_payloads is 'quarantine' or 'fail', not {bad_payloads!r}")
        self.spark = spark
        self.source = source
        self.ledger = ledger
        self.subscriptions = subscriptions
        self.topic_config = topic_config
        self.work_dir = work_dir.rstrip("/")
        self.transform = transform
        self.publish = publish
        self.bad_payloads = bad_payloads
        self.after_output = after_output
        self.checkpoint = (checkpoint or f"{self.work_dir}/checkpoint").rstrip("/")
        self.output_path = f"{self.work_dir}/output"
        self.quarantine_path = f"{self.work_dir}/quarantine"
        self.runs_path = f"{self.checkpoint}/run/ids"
        self.start_path = f"{self.checkpoint}/run/start_positions"
        self.batch_starts = f"{self.checkpoint}/run/batch_starts"

    # -- start-up -----------------------------------------------------------

    def register(self) -> None:
        """Seed (0, 0) ranges for configured partitions the ledger lacks."""
        seeds = register_topics(self.ledger.latest(), self.subscriptions, self.topic_config)
        if seeds.limit(1).count():
            self.ledger.append(seed_rows(seeds))

    def run_ids(self) -> DataFrame:
        """Each group's run id: fixed when the checkpoint is first created."""
        if not path_exists(self.spark, f"{self.runs_path}/_SUCCESS"):
            groups = configured_partitions(self.subscriptions, self.topic_config).select("group_id").distinct()
            last = self.ledger.latest().groupBy("group_id").agg(F.max("run_id").alias("r"))
            runs = groups.join(last, "group_id", "left").select(
                "group_id", (F.coalesce(F.col("r"), F.lit(-1)) + 1).cast("int").alias("run_id")
            )
            runs.write.mode("overwrite").parquet(self.runs_path)
        return self.spark.read.parquet(self.runs_path)

    def positions(self) -> DataFrame:
        """Start offset per group and configured partition: end of last range."""
        parts = configured_partitions(self.subscriptions, self.topic_config)
        last = self.ledger.latest().select(*PARTITION_KEY, F.col("until_offset").alias("next_offset"))
        return parts.join(last, PARTITION_KEY, "left").select(
            *PARTITION_KEY, F.coalesce(F.col("next_offset"), F.lit(0)).cast("bigint").alias("next_offset"),
            F.lit(self.ledger.commits()).cast("bigint").alias("commits"),
        )

    def start_positions(self) -> DataFrame:
        """Positions fixed when the checkpoint is first created.

        The stream joins against this stored table, so the filter stays the
        same in every micro-batch and after a restart.
        """
        if not path_exists(self.spark, f"{self.start_path}/_SUCCESS"):
            self.positions().write.mode("overwrite").parquet(self.start_path)
        return self.spark.read.parquet(self.start_path)

    # -- per batch ----------------------------------------------------------

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        starts = self._batch_start(batch_id)
        first = starts.select("commits").first()
        commits = first.commits if first else 0
        fresh = batch.join(bounded_broadcast(starts), PARTITION_KEY).where(F.col("offset") >= F.col("next_offset"))
        # Kept with its fields, so that a payload is parsed once, however often the batch is read.
        rows = with_status(fresh.select(batch.columns).distinct()).drop("text", "good").persist()
        try:
            bad = rows.where("status != 'ok'").select(*RECORD_KEY, F.col("status").alias("reason"), "value")
            if self.bad_payloads == "fail":
                self._stop_at_bad(bad)
            place = f"commit={commits + 1}"
            bad.write.mode("overwrite").parquet(f"{self.quarantine_path}/{place}")
            msgs = rows.where("status = 'ok'").drop("status")
            out = self.transform(msgs).join(bounded_broadcast(self.run_ids()), "group_id")
            out.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{self.output_path}/{place}")
            if self.publish is not None:
                self.publish(self.spark.read.schema(self._output_schema()).parquet(f"{self.output_path}/{place}"), commits)
            if self.after_output is not None:
                self.after_output(batch_id)
            self._commit(rows, starts, batch_id, commits)
        finally:
            rows.unpersist()

    @staticmethod
    def _stop_at_bad(bad: DataFrame) -> None:
        first = bad.orderBy("topic", "partition", "offset").select("topic", "partition", "offset", "reason").first()
        if first:
            raise BadPayloadError(f"{first.topic}, partition {first.partition}, offset {first.offset}: {first.reason}")

    def _batch_start(self, batch_id: int) -> DataFrame:
        """Positions before the batch, saved first, so a re-run takes and commits the same ranges.

        A copy of a record that comes in a later batch lies before them and is not counted again.
        """
        path = f"{self.batch_starts}/{batch_id}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            self.positions().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _commit(self, rows: DataFrame, pos: DataFrame, batch_id: int, commits: int) -> None:
        """One range per configured partition; idle partitions get an empty one."""
        seen = rows.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("top"))
        now = F.current_timestamp()
        ranges = (
            pos.join(seen, PARTITION_KEY, "left")
            .join(self.run_ids(), "group_id")
            .select(
                "group_id", "run_id", F.lit(batch_id).cast("bigint").alias("batch_id"),
                now.alias("batch_time"), "topic", "partition",
                F.col("next_offset").alias("from_offset"),
                F.greatest(F.col("next_offset"), F.coalesce(F.col("top"), F.col("next_offset"))).alias("until_offset"),
                now.alias("committed_at"),
            )
        )
        self.ledger.commit_batch(ranges, commits)

    # -- run ------------------------------------------------------------------

    def stream(self) -> DataFrame:
        """The log of every group's configured partitions from its start offset."""
        pos = bounded_broadcast(self.start_positions())
        joined = self.source.join(pos, ["topic", "partition"])
        return joined.where(F.col("offset") >= F.col("next_offset")).select("group_id", *LOG_COLUMNS)

    def run(self, available_now: bool = True):
        """Register, then process all available input (or keep running)."""
        self.register()
        self.run_ids()
        writer = (self.stream().writeStream.foreachBatch(self._process)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def _output_schema(self) -> StructType:
        fields = f"group_id string, {LOG_SCHEMA}, {MESSAGE_SCHEMA}"
        columns = self.transform(self.spark.createDataFrame([], fields)).schema
        return StructType([*columns, StructField("run_id", IntegerType()), StructField("batch_id", LongType())])

    def committed_output(self) -> DataFrame:
        """Output rows of all batches that the ledger has committed."""
        schema = self._output_schema()
        if not path_exists(self.spark, self.output_path):
            return self.spark.createDataFrame([], schema)
        out = self.spark.read.schema(StructType([*schema, StructField("commit", LongType())])).parquet(self.output_path)
        return out.where(F.col("commit") <= self.ledger.commits()).drop("commit")
