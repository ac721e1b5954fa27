"""Jobs that put a consumer group, its output or its offset store right again.

Each function of ``(spark, data_dir)`` works in a fresh folder under the session's shared
checkpoint folder. The ``run_`` functions take the folder, so a job can run again on what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import recovery, store
from tidemark.operators.ledger import PARTITION_KEY, register_topics, seed_rows
from tidemark.sources.tables import Tables
from tidemark.streaming.ledger_store import LedgerStore
from tidemark.streaming.output_topic import OutputTopic, minute_record
from tidemark.workdir import new_work_dir, path_exists


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so later steps see what this one saw."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_strict_count(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Count each group's records per timestamp up to its first batch with a bad payload.

    Counts go to ``counts``; the ledger then gets, per partition, the range that ends before
    the first record of the failed batch or a later one.
    """
    t = Tables(spark, data_dir)
    groups, records = recovery.batches_before_failure(t.log_records, t.subscriptions, t.topic_config)
    open_ = F.coalesce(F.col("batch_time_ms") >= F.col("failed_batch_ms"), F.lit(False))
    records.where(~open_).groupBy("group_id", "timestamp").agg(F.count("*").alias("count")).write.mode("overwrite").parquet(f"{work}/counts")
    now = F.current_timestamp()
    ranges = records.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"),
        F.coalesce(F.min(F.when(open_, F.col("offset"))), F.max("offset") + 1).alias("until_offset"))
    LedgerStore(spark, f"{work}/ledger").upsert(ranges.select(
        "*", F.lit(0).alias("run_id"), F.lit(0).cast("bigint").alias("batch_id"), now.alias("batch_time"), now.alias("committed_at")))
    return _stored(groups, f"{work}/groups")


def strict_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's first count, stopped by the first bad payload, which is named."""
    return run_strict_count(spark, data_dir, new_work_dir(spark, "strict-count"))


def run_rewind(spark: SparkSession, data_dir: str, work: str, moment: str) -> DataFrame:
    """Set every group back to ``moment``, a time with its zone; the ledger keeps all earlier rows."""
    t = Tables(spark, data_dir)
    ledger = LedgerStore(spark, f"{work}/ledger")
    if not path_exists(spark, ledger.root):
        ledger.append(t.offset_commits)
    positions = _stored(recovery.rewind_positions(
        t.log_records, ledger.raw(), t.subscriptions, t.topic_config, F.lit(moment).cast("timestamp")), f"{work}/positions")
    ledger.append(_stored(recovery.position_rows(positions, ledger.raw()), f"{work}/position_rows"))
    return positions


def rewind_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewind all groups to 2026-03-02 03:00 UTC."""
    return run_rewind(spark, data_dir, new_work_dir(spark, "rewind"), "2026-03-02T03:00:00Z")


def run_adopt_partitions(spark: SparkSession, data_dir: str, work: str, topic_config: DataFrame | None = None) -> DataFrame:
    """Take partitions beyond the configured count into every group that reads their topic.

    Seeds them in the ledger, publishes the minutes they add to and then commits their
    ranges. The raised catalogue is written to ``topic_config`` in ``work``; with that one as
    argument, nothing is left to adopt.
    """
    t = Tables(spark, data_dir)
    config = t.topic_config if topic_config is None else topic_config
    ledger, topic = LedgerStore(spark, f"{work}/ledger"), OutputTopic(spark, f"{work}/out_topic")
    new = _stored(recovery.unconfigured_partitions(t.log_records, config), f"{work}/new_partitions")
    grown = _stored(recovery.grown_config(config, new), f"{work}/topic_config")
    seeds = register_topics(ledger.raw(), t.subscriptions, grown).join(new, ["topic", "partition"], "left_semi")
    seeds = _stored(seeds, f"{work}/seeds")
    ledger.append(seed_rows(seeds))
    minutes = _stored(recovery.adopted_minutes(t.log_records, t.subscriptions, config), f"{work}/minutes")
    topic.publish(minutes, 0)
    now = F.current_timestamp()
    ledger.commit_batch(seeds.select(*PARTITION_KEY, "run_id").join(new, ["topic", "partition"]).select(
        "*", F.lit(0).cast("bigint").alias("batch_id"), now.alias("batch_time"), now.alias("committed_at")))
    return minutes.select("group_id", F.col("minute").alias("key"), minute_record(F.col("minute"), F.col("count")).alias("value"), "added")


def adopt_partitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute records that change once groups read the partitions their topics have gained."""
    return run_adopt_partitions(spark, data_dir, new_work_dir(spark, "adopt-partitions"))


def run_minute_count_repair(spark: SparkSession, data_dir: str, work: str) -> DataFrame:
    """Replace the wrong records in each group's output topic under ``work``; right ones stay untouched.

    Where there is no topic yet, it is first filled with what past runs published by the ledger.
    """
    t = Tables(spark, data_dir)
    minutes = _stored(recovery.minute_deliveries(t.log_records, t.offset_commits, t.subscriptions, t.topic_config), f"{work}/minutes")
    topic = OutputTopic(spark, f"{work}/out_topic")
    if not path_exists(spark, topic.path):
        topic.publish(minutes.where("published > 0").select("group_id", "minute", F.col("published").alias("count")), 0)
    last = topic.batches().agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    right = minutes.where("correct > 0").select(
        "*", F.col("minute").alias("key"), minute_record(F.col("minute"), F.col("correct")).alias("right"))
    wrong = right.join(topic.read(), ["group_id", "key"], "left").where(~F.col("value").eqNullSafe(F.col("right")))
    wrong = _stored(wrong.drop("value"), f"{work}/wrong/{last}")
    topic.publish(wrong.select("group_id", "minute", F.col("correct").alias("count")), last + 1)
    return wrong.select("group_id", "key", F.col("right").alias("value"), "published", "lost", "repeated")


def minute_count_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected records of all minutes that past runs counted wrongly."""
    return run_minute_count_repair(spark, data_dir, new_work_dir(spark, "minute-repair"))


def store_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the offset store to create, update or delete; the new state is written as a snapshot."""
    t = Tables(spark, data_dir)
    wanted = store.wanted_nodes(t.offset_commits, t.subscriptions, t.topic_config)
    actions, snapshot = store.sync_store(t.offset_store, wanted)
    work = new_work_dir(spark, "store-sync")
    snapshot.write.parquet(f"{work}/offset_store")
    return _stored(actions, f"{work}/actions")


def topic_partition_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group's partitions as JSON records, written for other consumers and read back."""
    t = Tables(spark, data_dir)
    path = f"{new_work_dir(spark, 'partition-records')}/records"
    written = store.partition_records(t.subscriptions, t.topic_config).select("group_id", "record")
    return store.read_partition_records(_stored(written, path)).select(*PARTITION_KEY, "record")
