"""The offset ledger: every committed range, and the questions asked of it.

A commit row says that consumer group ``group_id``, in run ``run_id``
(a new checkpoint), batch ``batch_id``, consumed the half-open range
``[from_offset, until_offset)`` of one topic partition. ``batch_id = -1``
marks the ``(0, 0)`` seed written when a partition is registered. The
ledger keeps the whole history, so "the latest range" is a query, and every
question is answered for all groups and partitions at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH_KEY = ["group_id", "run_id", "batch_id", "topic", "partition"]
PARTITION_KEY = ["group_id", "topic", "partition"]
LEDGER_COLUMNS = [
    "group_id", "run_id", "batch_id", "batch_time", "topic", "partition",
    "from_offset", "until_offset", "committed_at",
]


def ledger_ranges(commits: DataFrame, seeds: bool = True) -> DataFrame:
    """One row per (group, run, batch, topic, partition): the winning attempt.

    Repeated commits and retries collapse to the attempt with the greatest
    ``committed_at`` (null lowest), then the greatest ``until_offset``, then
    the greatest ``from_offset``. A plain aggregate, so Spark combines
    partial maxima on the map side.
    """
    best = F.max(F.struct("committed_at", "until_offset", "from_offset", "batch_time")).alias("b")
    out = commits.groupBy(*BATCH_KEY).agg(best).select(
        "group_id", "run_id", "batch_id", "b.batch_time", "topic", "partition",
        "b.from_offset", "b.until_offset", "b.committed_at",
    )
    return out if seeds else out.where(F.col("batch_id") != -1)


def latest_ranges(commits: DataFrame) -> DataFrame:
    """The last committed range per (group, topic, partition).

    Last means the greatest (run_id, batch_id), ties by the later
    ``committed_at`` (null lowest), then the greater ``until_offset``; the
    last write wins even if it is lower, and a seed only wins when alone.
    """
    last = F.max(F.struct("run_id", "batch_id", "committed_at", "until_offset", "from_offset")).alias("l")
    return commits.groupBy(*PARTITION_KEY).agg(last).select(
        *PARTITION_KEY, "l.run_id", "l.batch_id", "l.from_offset", "l.until_offset"
    )


def active_topics(subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Distinct (group_id, topic) with an open subscription to a catalogued topic."""
    open_subs = subscriptions.where(F.col("ended_at").isNull()).select("group_id", "topic").distinct()
    return open_subs.join(topic_config.select("topic", "partition_num"), "topic").select(
        "group_id", "topic", "partition_num"
    )


def configured_partitions(subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Every (group_id, topic, partition) a group is configured to read.

    Partitions run from 0 to ``partition_num - 1`` of the catalogue; the
    result is bounded by the catalogue, not by the log.
    """
    ids = F.when(F.col("partition_num") > 0, F.sequence(F.lit(0), F.col("partition_num") - 1))
    return active_topics(subscriptions, topic_config).select(
        "group_id", "topic", F.explode(ids).alias("partition")
    )


def resume_positions(commits: DataFrame, subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Next offset to read per configured partition: end of the last range, else 0."""
    parts = configured_partitions(subscriptions, topic_config)
    last = latest_ranges(commits).select(*PARTITION_KEY, "until_offset")
    return parts.join(last, PARTITION_KEY, "left").select(
        *PARTITION_KEY, F.coalesce(F.col("until_offset"), F.lit(0)).cast("bigint").alias("next_offset")
    )


def register_topics(commits: DataFrame, subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """(0, 0) seed ranges for configured partitions never committed.

    The seed carries the group's greatest run_id (0 for a new group) and
    ``batch_id = -1``, so any real commit of the same run wins over it.
    Registering again after appending these rows yields nothing.
    """
    parts = configured_partitions(subscriptions, topic_config)
    fresh = parts.join(commits.select(*PARTITION_KEY).distinct(), PARTITION_KEY, "left_anti")
    runs = commits.groupBy("group_id").agg(F.max("run_id").alias("max_run"))
    return fresh.join(runs, "group_id", "left").select(
        *PARTITION_KEY,
        F.coalesce(F.col("max_run"), F.lit(0)).cast("int").alias("run_id"),
        F.lit(-1).cast("bigint").alias("batch_id"),
        F.lit(0).cast("bigint").alias("from_offset"),
        F.lit(0).cast("bigint").alias("until_offset"),
    )


def seed_rows(seeds: DataFrame, batch_time: Column | None = None) -> DataFrame:
    """Seed ranges in the ledger's column layout, ready to append."""
    now = batch_time if batch_time is not None else F.current_timestamp()
    return seeds.select(
        "group_id", "run_id", "batch_id", now.alias("batch_time"), "topic", "partition",
        "from_offset", "until_offset", now.alias("committed_at"),
    )


def describe_topics(commits: DataFrame, subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Per subscribed (group, topic): open?, offsets known?, partitions held."""
    subs = subscriptions.groupBy("group_id", "topic").agg(
        F.max(F.col("ended_at").isNull()).alias("active")
    )
    held = commits.groupBy("group_id", "topic").agg(
        F.count_distinct("partition").alias("ledger_partitions")
    )
    conf = topic_config.select("topic", F.col("partition_num").alias("configured_partitions"))
    out = subs.join(held, ["group_id", "topic"], "left").join(conf, "topic", "left")
    return out.select(
        "group_id", "topic", "active",
        F.col("ledger_partitions").isNotNull().alias("known"),
        F.coalesce(F.col("ledger_partitions"), F.lit(0)).alias("ledger_partitions"),
        "configured_partitions",
    )


def purge_offsets(commits: DataFrame, subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Commit rows of topics a group still reads; whole retired topics go.

    A (group, topic) is retired when the group has no open subscription to
    it or the topic left the catalogue. Rows are kept unchanged, repeats
    included.
    """
    live = active_topics(subscriptions, topic_config).select("group_id", "topic")
    return commits.join(live, ["group_id", "topic"], "left_semi")


def committed_batches(commits: DataFrame) -> DataFrame:
    """The list of committed (group, run, batch), kept beside rewritten ledgers."""
    return commits.where(F.col("batch_id") >= 0).select("group_id", "run_id", "batch_id").distinct()


def offset_range_record(partition: Column, topic: Column, until: Column, start: Column) -> Column:
    """'{"partition":P,"topic":"T","untilOffset":U,"fromOffset":F}' in this order."""
    return F.to_json(F.struct(
        partition.alias("partition"), topic.alias("topic"),
        until.alias("untilOffset"), start.alias("fromOffset"),
    ))


def topic_record(topic: Column, partition_num: Column) -> Column:
    """'{"topic":"T","partitionNum":N}' in this order."""
    return F.to_json(F.struct(topic.alias("topic"), partition_num.alias("partitionNum")))


def export_offsets(commits: DataFrame) -> DataFrame:
    """Each group's latest range per partition as the offset store's JSON record."""
    last = latest_ranges(commits)
    return last.select(
        *PARTITION_KEY,
        offset_range_record(F.col("partition"), F.col("topic"), F.col("until_offset"), F.col("from_offset")).alias("record"),
    )


def export_topic_metadata(subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """The store's topic record for each topic a group is configured to read."""
    return active_topics(subscriptions, topic_config).select(
        "group_id", "topic", topic_record(F.col("topic"), F.col("partition_num")).alias("record")
    )


def ledger_compaction(commits: DataFrame) -> DataFrame:
    """Merge each partition's committed ranges into maximal disjoint intervals.

    Ranges that overlap or touch merge transitively; empty ranges and seeds
    are left out. The window runs per (group, topic, partition) over that
    partition's commits, which number one per batch, not per record.
    """
    ranges = ledger_ranges(commits, seeds=False).where(F.col("until_offset") > F.col("from_offset"))
    w = Window.partitionBy(*PARTITION_KEY).orderBy("from_offset", "until_offset", "run_id", "batch_id")
    reach = F.max("until_offset").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("reach", reach).withColumn(
        "new", F.when(F.col("reach").isNull() | (F.col("from_offset") > F.col("reach")), 1).otherwise(0)
    )
    grouped = starts.withColumn("interval", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*PARTITION_KEY, "interval").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.count(F.lit(1)).alias("ranges"),
    ).drop("interval")


def batch_sizes(commits: DataFrame) -> DataFrame:
    """Size (offsets) and batch time of each committed batch, seeds left out."""
    ranges = ledger_ranges(commits, seeds=False)
    return ranges.groupBy("group_id", "run_id", "batch_id").agg(
        F.sum(F.col("until_offset") - F.col("from_offset")).alias("size"),
        F.min("batch_time").alias("batch_time"),
    )


def batch_size_profile(commits: DataFrame) -> DataFrame:
    """Per group and run: batches, offsets, largest and first batch, time span."""
    sizes = batch_sizes(commits)
    return sizes.groupBy("group_id", "run_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("size").alias("offsets"),
        F.max("size").alias("max_batch"),
        F.min_by("size", "batch_id").alias("first_batch"),
        F.min("batch_time").alias("first_batch_time"),
        F.max("batch_time").alias("last_batch_time"),
    )


def catchup_batches(commits: DataFrame, factor: int = 10) -> DataFrame:
    """Batches more than ``factor`` times the lower median batch of their run."""
    sizes = batch_sizes(commits)
    med = sizes.groupBy("group_id", "run_id").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY size)").cast("bigint").alias("run_median")
    )
    return sizes.join(med, ["group_id", "run_id"]).where(
        F.col("size") > F.lit(factor) * F.greatest(F.col("run_median"), F.lit(1))
    ).select("group_id", "run_id", "batch_id", "size", "run_median")


def commit_latency(commits: DataFrame) -> DataFrame:
    """Per group and run: commits written and their delay after batch time."""
    ranges = ledger_ranges(commits, seeds=False).where(F.col("committed_at").isNotNull())
    lat = (F.unix_micros("committed_at") - F.unix_micros("batch_time")) / F.lit(1_000_000.0)
    return ranges.withColumn("lat", lat).groupBy("group_id", "run_id").agg(
        F.count(F.lit(1)).alias("commits"),
        F.avg("lat").alias("mean_latency_s"),
        F.max("lat").alias("max_latency_s"),
    )


def starting_offsets_json(positions: DataFrame) -> DataFrame:
    """Per group, '{"topic": {"partition": offset, ...}, ...}' for resuming.

    This is the shape of the Kafka source's ``startingOffsets`` option.
    """
    per_topic = positions.groupBy("group_id", "topic").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col("partition").cast("string"), F.col("next_offset")
        ))).alias("parts")
    )
    per_group = per_topic.groupBy("group_id").agg(
        F.map_from_entries(F.collect_list(F.struct("topic", "parts"))).alias("m")
    )
    return per_group.select("group_id", F.to_json("m").alias("starting_offsets"))
