"""Jobs that write: the streaming apps, ledger maintenance and migrations.

Each function takes ``(spark, data_dir)``, runs the job into a fresh work
folder under the session's shared checkpoint folder, and returns the job's
result read back from what it wrote. Running a job again into the same
folder replaces what it wrote before and never duplicates it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.payload import message_minute
from tidemark.operators import ledger as led
from tidemark.operators import store as st
from tidemark.operators.joins import bounded_broadcast
from tidemark.operators.records import split_quarantine
from tidemark.operators.recovery import position_rows
from tidemark.operators.windows import slice_counts, windows_from_slices
from tidemark.sources.broker import broker_starts, broker_stream, find_broker
from tidemark.sources.tables import Tables, read_log_stream, table_path
from tidemark.streaming.block_table import BlockTable, add_counts
from tidemark.streaming.counts import closed_minute_stream, redelivery_free_stream
from tidemark.streaming.ledger_store import LedgerStore
from tidemark.streaming.live import MinuteCounts, publish_live
from tidemark.streaming.output_topic import OutputTopic
from tidemark.streaming.pipeline import BatchTransform, ResumablePipeline
from tidemark.streaming.windowed import WindowedOutput, WindowTransform, retained_columns
from tidemark.workdir import new_work_dir, path_exists

_log = logging.getLogger(__name__)


def _ledger_from_commits(spark: SparkSession, t: Tables, work: str) -> LedgerStore:
    """The ledger of a work folder, filled from past commits when it is new."""
    store = LedgerStore(spark, f"{work}/ledger")
    if not path_exists(spark, f"{store.ranges_path}/_SUCCESS"):
        store.upsert(t.offset_commits)
    return store


def _pipeline(spark: SparkSession, data_dir: str, transform: BatchTransform, work: str,
              source: DataFrame | None = None, **kw) -> ResumablePipeline:
    """The pipeline over a data set's groups; ``source`` replaces its log as the stream to read."""
    t = Tables(spark, data_dir)
    store = _ledger_from_commits(spark, t, work)
    source = _log_stream(spark, data_dir) if source is None else source
    return ResumablePipeline(spark, source, store, t.subscriptions, t.topic_config, work, transform, **kw)


# -- the streaming apps -----------------------------------------------------

def timestamp_slice_counts(msgs: DataFrame) -> DataFrame:
    """Batch transform: messages per group, 10 s arrival slice and timestamp."""
    return slice_counts(msgs, ["group_id", "timestamp"])


def minute_counts(msgs: DataFrame) -> DataFrame:
    """Batch transform: messages per group and minute of message time."""
    rows = msgs.select("group_id", message_minute(F.col("timestamp")).alias("minute"))
    return rows.where(F.col("minute").isNotNull()).groupBy("group_id", "minute").agg(
        F.count(F.lit(1)).alias("count")
    )


def window_counts(slices: DataFrame) -> DataFrame:
    """Counts per group, batch time and timestamp from slice counts."""
    return windows_from_slices(slices, ["group_id", "timestamp"]).select("group_id", "batch_time_ms", "timestamp", "count")


def run_windowed_count_job(spark: SparkSession, data_dir: str, work: str, **kw) -> DataFrame:
    """Resume each group, count per timestamp over sliding 60 s windows, commit.

    Writes one text folder per group and batch time with lines
    ``(timestamp,count)``, like the streaming app's batch outputs. A batch
    writes the folders of all windows it changed before its offsets are committed. Running
    totals lie in blocks of an hour, so a batch reads only the hours it adds to.
    """
    totals = BlockTable(spark, f"{work}/window_totals", "block long, group_id string, batch_time_ms long, timestamp string, count long")
    # Most of the writing is making folders, not rows. Without a number, Spark would join small partitions into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write_text(slices: DataFrame, commits: int) -> None:
        changes = window_counts(slices).withColumn("block", F.expr("batch_time_ms div 3600000"))
        blocks = totals.update(changes, commits, add_counts("group_id", "batch_time_ms", "timestamp"))
        touched = changes.select("group_id", "batch_time_ms").distinct()
        line = F.format_string("(%s,%d)", F.coalesce(F.col("timestamp"), F.lit("null")), F.col("count"))
        (totals.read(commits + 1, blocks).join(touched, ["group_id", "batch_time_ms"], "left_semi")
         .select("group_id", "batch_time_ms", line.alias("value"))
         .repartition(tasks, "group_id", "batch_time_ms").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("group_id", "batch_time_ms").text(f"{work}/text"))

    pipe = _pipeline(spark, data_dir, timestamp_slice_counts, work, publish=write_text, **kw)
    pipe.run()
    return totals.read(pipe.ledger.commits()).drop("block")


def windowed_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_windowed_count_job(spark, data_dir, new_work_dir(spark, "windowed-count"))


def run_minute_count_publish_job(spark: SparkSession, data_dir: str, work: str, **kw) -> DataFrame:
    """Resume each group, count per minute and publish the new total of each changed minute, then commit."""
    topic = OutputTopic(spark, f"{work}/out_topic")
    totals = BlockTable(spark, f"{work}/minute_totals", "block long, group_id string, minute string, count long")

    def publish(counts: DataFrame, commits: int) -> None:
        day = F.datediff(F.substring("minute", 1, 10).cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
        changes = counts.select(day.alias("block"), "group_id", "minute", "count")
        blocks = totals.update(changes, commits, add_counts("group_id", "minute"))
        changed = totals.read(commits + 1, blocks).join(changes.select("group_id", "minute"), ["group_id", "minute"], "left_semi")
        topic.publish(changed, commits + 1)

    _pipeline(spark, data_dir, minute_counts, work, publish=publish, **kw).run()
    return topic.read()


def minute_count_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_minute_count_publish_job(spark, data_dir, new_work_dir(spark, "minute-publish"))


def run_broker_minute_count(spark: SparkSession, servers: str, held: DataFrame, data_dir: str, work: str, **kw) -> DataFrame:
    """Publish minute counts from a live broker, going on from each group's committed positions.

    ``held`` lists the records the broker still has (topic, partition, offset). Positions it can't serve are logged
    before anything is read; a group ahead of a partition's end is set back to it in the ledger. Offsets
    are committed there after each batch's output. Raises
    :class:`~tidemark.sources.broker.BrokerUnavailableError` if no broker answers.
    """
    find_broker(servers)
    t = Tables(spark, data_dir)
    ledger = _ledger_from_commits(spark, t, work)
    starts = broker_starts(held, ledger.latest().drop("commits", "write"), t.subscriptions, t.topic_config)
    starts.write.mode("overwrite").parquet(f"{work}/starts")
    starts = spark.read.parquet(f"{work}/starts")
    for state, n in starts.where("state in ('expired', 'ahead')").groupBy("state").count().collect():
        _log.warning("%d positions are %s; see %s/starts", n, state, work)
    ahead = starts.where("state = 'ahead'").withColumnRenamed("start_offset", "new_offset")
    if not ahead.isEmpty():
        ledger.append(position_rows(ahead, ledger.latest()))
    return run_minute_count_publish_job(spark, data_dir, work, source=broker_stream(spark, servers, starts), **kw)


def broker_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each group would start on a broker that holds the log's records, and what waits there."""
    t = Tables(spark, data_dir)
    path = f"{new_work_dir(spark, 'broker-start')}/starts"
    broker_starts(t.log_records, t.offset_commits, t.subscriptions, t.topic_config).write.parquet(path)
    return spark.read.parquet(path)


def message_counts_by_sender(msgs: DataFrame) -> DataFrame:
    """Example user transform: messages and payload bytes per group, topic and id."""
    return msgs.groupBy("group_id", "topic", "id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.length("value")).alias("bytes"),
    )


def run_custom_batch_transform(spark: SparkSession, data_dir: str, transform: BatchTransform,
                               work: str, **kw) -> DataFrame:
    """Run any user transform under the pipeline; return its committed output."""
    pipe = _pipeline(spark, data_dir, transform, work, **kw)
    pipe.run()
    return pipe.committed_output()


def custom_batch_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_custom_batch_transform(
        spark, data_dir, message_counts_by_sender, new_work_dir(spark, "custom-transform")
    )
    return out.groupBy("group_id", "topic", "id").agg(
        F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes")
    )


def senders_per_topic(windowed: DataFrame) -> DataFrame:
    """Example window transform: messages and distinct senders of each topic in every window."""
    return windowed.where(F.col("id").isNotNull()).groupBy("topic", "batch_time_ms").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("senders"))


def run_stream_transform(spark: SparkSession, source: DataFrame, partitions: DataFrame, transform: WindowTransform,
                         work: str, **kw) -> DataFrame:
    """Run ``transform`` over the sliding windows of a message stream, from its first record.

    ``partitions`` gives the ``partition_num`` of every topic to read. Each batch's messages and results are
    written before its offset ranges are committed. Call it again on the same ``work`` folder to
    go on, with the old checkpoint or a new one.
    """
    readers = partitions.select(F.lit("stream").alias("group_id"), "topic", F.lit(None).cast("timestamp").alias("ended_at"))
    windows = WindowedOutput(spark, f"{work}/windows", transform)
    pipe = ResumablePipeline(spark, source, LedgerStore(spark, f"{work}/ledger"), readers, partitions, work,
                             retained_columns, publish=windows.publish, **kw)
    pipe.run()
    return windows.read(pipe.ledger.commits())


def stream_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many senders each topic heard from in the last 60 seconds, per batch time.

    The job stops halfway through every partition and goes on with a new checkpoint.
    """
    work = new_work_dir(spark, "stream-transform")
    log = Tables(spark, data_dir).log_records
    log.groupBy("topic", "partition").agg(F.expr("min(offset) + (max(offset) - min(offset)) div 2").alias("middle")).write.parquet(f"{work}/middles")
    middles = spark.read.parquet(f"{work}/middles")
    partitions = middles.groupBy("topic").agg((F.max("partition") + 1).alias("partition_num"))
    stream = _log_stream(spark, data_dir)
    half = stream.join(bounded_broadcast(middles), ["topic", "partition"]).where("offset < middle").drop("middle")
    run_stream_transform(spark, half, partitions, senders_per_topic, work, checkpoint=f"{work}/first")
    return run_stream_transform(spark, stream, partitions, senders_per_topic, work, checkpoint=f"{work}/second")


# -- streaming counts --------------------------------------------------------

def _log_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return read_log_stream(spark, table_path(data_dir, "log_records"), max_files)


def live_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each topic's minute counts live, batch by batch; returns the last record of every minute."""
    work = new_work_dir(spark, "live-publish")
    publish_live(_log_stream(spark, data_dir), work, available_now=True).awaitTermination()
    return OutputTopic(spark, f"{work}/out_topic", owner="topic").read()


def run_stream_minute_counts(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Messages per minute, counted batch by batch; a restart from the work folder neither repeats nor loses counts."""
    counts = MinuteCounts(_log_stream(spark, data_dir), work)
    counts.start(available_now=True).awaitTermination()
    return counts.read()


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_stream_minute_counts(spark, data_dir, new_work_dir(spark, "stream-minutes"))


def stream_minute_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed per-minute windows appended to a Parquet table as the watermark passes."""
    work = new_work_dir(spark, "stream-minutes-wm")
    out = f"{work}/closed_minutes"
    query = (closed_minute_stream(_log_stream(spark, data_dir)).writeStream.outputMode("append")
             .format("parquet").option("path", out).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_dedupe_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with redeliveries removed while the watermark remembers them."""
    work = new_work_dir(spark, "stream-dedupe")
    out = f"{work}/messages"
    query = (redelivery_free_stream(_log_stream(spark, data_dir)).writeStream.outputMode("append")
             .format("parquet").option("path", out).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


# -- ledger maintenance --------------------------------------------------------

def commit_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every commit attempt into a ledger; one row per batch partition."""
    t = Tables(spark, data_dir)
    store = LedgerStore(spark, f"{new_work_dir(spark, 'ledger-upsert')}/ledger")
    store.upsert(t.offset_commits)
    return store.read()


def register_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed ranges for never-committed configured partitions, appended to the ledger."""
    t = Tables(spark, data_dir)
    store = _ledger_from_commits(spark, t, new_work_dir(spark, "register"))
    seeds = led.register_topics(store.raw(), t.subscriptions, t.topic_config)
    staged = f"{store.root}/_seeds"
    seeds.write.mode("overwrite").parquet(staged)
    seeds = spark.read.parquet(staged)
    store.append(led.seed_rows(seeds))
    return seeds


def purge_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger without retired topics as a new snapshot; keep the old one.

    The committed (group, run, batch) list is written beside it, so output
    of batches whose only ranges were purged stays visible to readers.
    """
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "purge")
    store = LedgerStore(spark, f"{work}/ledger")
    store.append(t.offset_commits)
    kept = led.purge_offsets(store.raw(), t.subscriptions, t.topic_config)
    path = store.write_snapshot(kept, "purged")
    led.committed_batches(store.raw()).write.mode("overwrite").parquet(f"{path}_batches")
    return spark.read.parquet(path).select(*led.LEDGER_COLUMNS)


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compacted intervals and the committed batch list; return the intervals."""
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "compaction")
    led.ledger_compaction(t.offset_commits).write.mode("overwrite").parquet(f"{work}/intervals")
    led.committed_batches(t.offset_commits).write.mode("overwrite").parquet(f"{work}/batches")
    return spark.read.parquet(f"{work}/intervals").select(
        "group_id", "topic", "partition", "from_offset", "until_offset", "ranges"
    )


def starting_offsets_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register seeds, then give each group its Kafka ``startingOffsets`` JSON."""
    t = Tables(spark, data_dir)
    store = _ledger_from_commits(spark, t, new_work_dir(spark, "starting-offsets"))
    seeds = led.register_topics(store.raw(), t.subscriptions, t.topic_config)
    store.append(led.seed_rows(seeds))
    pos = led.resume_positions(store.raw(), t.subscriptions, t.topic_config)
    return led.starting_offsets_json(pos)


def store_to_ledger_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad store records and merge the newest valid ranges into a ledger."""
    work = new_work_dir(spark, "store-import")
    return import_store(Tables(spark, data_dir).offset_store, LedgerStore(spark, f"{work}/ledger"), f"{work}/quarantine")


def import_store(store: DataFrame, ledger: LedgerStore, quarantine: str) -> DataFrame:
    """Merge the newest valid range of each group and partition into ``ledger``; bad records go to ``quarantine``.

    Imported ranges stand before a group's own runs (run -1), committed at the time of their
    snapshot, so importing again adds nothing and an older dump replaces nothing.
    """
    st.store_quarantine(store).write.mode("overwrite").parquet(quarantine)
    ledger.upsert(st.store_to_ledger_import(store).select(
        "group_id", F.lit(-1).alias("run_id"), F.lit(0).cast("bigint").alias("batch_id"),
        F.col("snapshot_at").alias("batch_time"), "topic", "partition", "from_offset", "until_offset",
        F.col("snapshot_at").alias("committed_at")))
    return ledger.read().where("run_id = -1").select(
        "group_id", "topic", "partition", "from_offset", "until_offset", F.col("committed_at").alias("snapshot_at"))


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bad payloads to their own table and good records on unchanged."""
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "quarantine")
    good, bad = split_quarantine(t.log_records)
    bad.dropDuplicates(["topic", "partition", "offset"]).write.mode("overwrite").parquet(f"{work}/quarantine")
    good.write.mode("overwrite").parquet(f"{work}/good")
    return spark.read.parquet(f"{work}/quarantine").select("topic", "partition", "offset", "reason", "value")
