"""What to do after something went wrong: stop at bad payloads, rewind, adopt partitions, repair counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.payload import message_minute
from tidemark.functions.timefmt import batch_time_ms
from tidemark.operators.audit import record_coverage
from tidemark.operators.joins import bounded_broadcast
from tidemark.operators.ledger import PARTITION_KEY, active_topics, configured_partitions, latest_ranges, ledger_ranges
from tidemark.operators.records import RECORD_KEY, messages


def batches_before_failure(log: DataFrame, subscriptions: DataFrame, topic_config: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What a first run of each group counts if a bad payload stops it.

    Returns a row per group (``counted`` records, ``failed_batch_ms`` and the coordinates of
    the first bad payload there) and the input, each record with ``batch_time_ms`` and ``failed_batch_ms``.
    """
    parts = configured_partitions(subscriptions, topic_config)
    records = messages(log, "timestamp", batch_time_ms(F.col("arrival_ts")).alias("batch_time_ms"))
    records = records.join(bounded_broadcast(parts), ["topic", "partition"])
    bad = F.when(~F.col("good"), F.struct(*RECORD_KEY))
    batches = records.groupBy("group_id", "batch_time_ms").agg(F.count("*").alias("n"), F.min(bad).alias("bad"))
    first = batches.where("bad is not null").groupBy("group_id").agg(
        F.min(F.struct("batch_time_ms", "bad")).alias("first")).select(
        "group_id", F.col("first.batch_time_ms").alias("failed_batch_ms"), "first.bad")
    before = F.col("failed_batch_ms").isNull() | (F.col("batch_time_ms") < F.col("failed_batch_ms"))
    counted = batches.select("group_id", "batch_time_ms", "n").join(first, "group_id", "left").where(before).groupBy(
        "group_id").agg(F.sum("n").alias("counted"))
    groups = parts.select("group_id").distinct().join(counted, "group_id", "left").join(first, "group_id", "left").select(
        "group_id", F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"), "failed_batch_ms", "bad.*")
    return groups, records.join(F.broadcast(first.select("group_id", "failed_batch_ms")), "group_id", "left")


def rewind_positions(log: DataFrame, commits: DataFrame, subscriptions: DataFrame, topic_config: DataFrame,
                     moment: Column) -> DataFrame:
    """Old and new position per group and configured partition, and how many records the new one leaves to read.

    The new position is the least offset that arrived at or after ``moment``, or else the partition's end.
    """
    since = F.min(F.when(F.col("arrival_ts") >= moment, F.col("offset")))
    new = log.groupBy("topic", "partition").agg(F.coalesce(since, F.max("offset") + 1).alias("new_offset"))
    parts = configured_partitions(subscriptions, topic_config)
    read = parts.select("topic", "partition").distinct().join(new, ["topic", "partition"])
    left = (log.select(*RECORD_KEY).join(bounded_broadcast(read), ["topic", "partition"]).where("offset >= new_offset")
            .select(*RECORD_KEY).distinct().groupBy("topic", "partition").agg(F.count("*").alias("records")))
    old = latest_ranges(commits).select(*PARTITION_KEY, F.col("until_offset").alias("old_offset"))
    out = parts.join(old, PARTITION_KEY, "left").join(new, ["topic", "partition"], "left").join(left, ["topic", "partition"], "left")
    return out.select(*PARTITION_KEY, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("old_offset", "new_offset", "records")))


def position_rows(positions: DataFrame, commits: DataFrame) -> DataFrame:
    """Ledger rows that make each group's next start resume at ``new_offset``: empty ranges of a run of their own."""
    runs = commits.groupBy("group_id").agg(F.max("run_id").alias("last_run"))
    now, at = F.current_timestamp(), F.col("new_offset")
    return positions.join(runs, "group_id", "left").select(
        "group_id", (F.coalesce("last_run", F.lit(-1)) + 1).cast("int").alias("run_id"), F.lit(-1).cast("bigint").alias("batch_id"),
        now.alias("batch_time"), "topic", "partition", at.alias("from_offset"), at.alias("until_offset"), now.alias("committed_at"))


def unconfigured_partitions(log: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Partitions with records at or above their topic's configured count, with the range of offsets they hold."""
    held = log.groupBy("topic", "partition").agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
    return held.join(topic_config.select("topic", "partition_num"), "topic").where("partition >= partition_num").drop("partition_num")


def grown_config(topic_config: DataFrame, new: DataFrame) -> DataFrame:
    """The catalogue with partition counts raised to cover the partitions in ``new``."""
    top = new.groupBy("topic").agg((F.max("partition") + 1).alias("needed"))
    return topic_config.join(top, "topic", "left").withColumn("partition_num", F.greatest("partition_num", "needed")).select(
        *topic_config.columns)


def adopted_minutes(log: DataFrame, subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Per group, the minutes that its topics' unconfigured partitions add to: full ``count`` and ``added``."""
    rows = messages(log, message_minute(F.col("timestamp")).alias("minute")).where("good and minute is not null")
    topics = rows.join(bounded_broadcast(topic_config.select("topic", "partition_num")), "topic").groupBy("topic", "minute").agg(
        F.count("*").alias("count"), F.count_if(F.col("partition") >= F.col("partition_num")).alias("added"))
    groups = active_topics(subscriptions, topic_config).select("group_id", "topic")
    return topics.join(groups, "topic").groupBy("group_id", "minute").agg(
        F.sum("count").alias("count"), F.sum("added").alias("added")).where("added > 0")


def minute_deliveries(log: DataFrame, commits: DataFrame, subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Per group and minute: messages ``published`` by past runs, the ``correct`` number, ``lost`` and ``repeated`` ones.

    A message was published once for each committed range that holds it. It is due if it was
    published or lies before the end of its partition's last range.
    """
    parts = configured_partitions(subscriptions, topic_config)
    rows = messages(log, message_minute(F.col("timestamp")).alias("minute")).where("good and minute is not null")
    points = rows.join(bounded_broadcast(parts), ["topic", "partition"]).select(*PARTITION_KEY, "offset", "minute")
    ranges = ledger_ranges(commits, seeds=False).join(parts, PARTITION_KEY, "left_semi")
    covered = record_coverage(points, ranges.select(*PARTITION_KEY, "from_offset", "until_offset"), PARTITION_KEY, carry=("minute",))
    ends = latest_ranges(ranges).select(*PARTITION_KEY, "until_offset")
    times = F.col("coverage")
    due = (times > 0) | F.coalesce(F.col("offset") < F.col("until_offset"), F.lit(False))
    return covered.join(bounded_broadcast(ends), PARTITION_KEY, "left").groupBy("group_id", "minute").agg(
        F.sum(times).cast("bigint").alias("published"), F.count_if(due).alias("correct"),
        F.count_if(due & (times == 0)).alias("lost")).withColumn("repeated", F.expr("published - correct + lost"))
