"""Counting and profiling operators over the log.

All counts take each (topic, partition, offset) once. Aggregations use
built-in aggregate functions, so Spark combines partial results on the map
side before any shuffle and a hot key costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.payload import message_minute, with_message
from tidemark.functions.timefmt import floor_div, utc_minute
from tidemark.operators.records import distinct_records, messages, timed_messages

QUANTILE_ACCURACY = 10_000
"""percentile_approx accuracy: rank error at most n / 10000."""

DISTINCT_LG_K = 14
"""Binary logarithm of the buckets of a full sketch of distinct ids; its relative standard error is below 1 %."""


def count_by_timestamp(log: DataFrame) -> DataFrame:
    """Messages per raw timestamp string across all topics (null is a group)."""
    good = messages(log, "timestamp").where(F.col("good"))
    return good.groupBy("timestamp").agg(F.count(F.lit(1)).alias("count"))


def _minute_rows(log: DataFrame, *cols: Column) -> DataFrame:
    parsed = with_message(log).where(F.col("good"))
    parsed = parsed.withColumn("minute", message_minute(F.col("timestamp")))
    return distinct_records(parsed.where(F.col("minute").isNotNull()), "minute", *cols)


def count_per_minute(log: DataFrame) -> DataFrame:
    """Messages per minute of message time ('yyyy-MM-dd HH:mm'), all topics."""
    return _minute_rows(log).groupBy("minute").agg(F.count(F.lit(1)).alias("count"))


def per_topic_minute_volume(log: DataFrame) -> DataFrame:
    """Records, payload bytes and null payloads per topic and arrival minute."""
    rows = distinct_records(
        log,
        utc_minute(F.col("arrival_ts")).alias("minute"),
        F.length("value").alias("len"),
    )
    return rows.groupBy("topic", "minute").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.col("len"), F.lit(0)).cast("bigint")).alias("bytes"),
        F.sum(F.col("len").isNull().cast("bigint")).alias("null_values"),
    )


def _minute_index(ts_col: str) -> F.Column:
    return floor_div(F.unix_micros(F.col(ts_col)), 60_000_000)


def _minute_string(idx: F.Column) -> F.Column:
    return utc_minute(F.timestamp_micros(idx * 60_000_000))


def silent_minutes(log: DataFrame) -> DataFrame:
    """Arrival minutes with no record, between a topic's first and last minute."""
    present = log.select("topic", _minute_index("arrival_ts").alias("m")).distinct()
    spans = present.groupBy("topic").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    spine = spans.select("topic", F.explode(F.sequence("lo", "hi")).alias("m"))
    return spine.join(present, ["topic", "m"], "left_anti").select(
        "topic", _minute_string(F.col("m")).alias("minute")
    )


def approx_distinct_ids_per_minute(log: DataFrame) -> DataFrame:
    """Exact records and estimated distinct ids per topic and message minute.

    A sketch holds only the ids it has seen until they are many, so memory does not grow with the number of minutes.
    """
    # Sketches leave out empty strings, but not their hashes.
    sender = F.when(F.col("id").isNotNull(), F.xxhash64("id")).alias("sender")
    return _minute_rows(log, sender).groupBy("topic", "minute").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("sender", F.lit(DISTINCT_LG_K))).alias("approx_ids"),
    )


def _lateness(log: DataFrame) -> DataFrame:
    rows = timed_messages(log, "arrival_ts")
    late = (F.unix_micros("arrival_ts") - F.unix_micros("mt")) / F.lit(1_000_000.0)
    return rows.select("topic", late.alias("lateness"))


def late_message_report(log: DataFrame) -> DataFrame:
    """Per topic: messages with a time, late ones, early ones, worst lateness."""
    return _lateness(log).groupBy("topic").agg(
        F.count(F.lit(1)).alias("with_time"),
        F.sum((F.col("lateness") > 60).cast("bigint")).alias("late_1m"),
        F.sum((F.col("lateness") > 600).cast("bigint")).alias("late_10m"),
        F.sum((F.col("lateness") < -60).cast("bigint")).alias("early_1m"),
        F.max("lateness").alias("max_lateness_s"),
    )


def lateness_quantiles(log: DataFrame) -> DataFrame:
    """Approximate median, 95th and 99th percentile of lateness per topic."""
    q = F.percentile_approx("lateness", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = _lateness(log).groupBy("topic").agg(
        F.count(F.lit(1)).alias("with_time"), q.alias("q")
    )
    return agg.select(
        "topic", "with_time",
        F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s"),
    )


def message_size_quantiles(log: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payload bytes per topic."""
    rows = distinct_records(log.where(F.col("value").isNotNull()), F.length("value").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
    return agg.select(
        "topic", "values",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def partition_records(log: DataFrame) -> DataFrame:
    """Distinct records per topic and partition, with first and last arrival."""
    return (
        distinct_records(log, "arrival_ts")
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
    )


def partition_skew(log: DataFrame) -> DataFrame:
    """Per topic, records of the fullest partition against the mean partition."""
    per = partition_records(log)
    agg = per.groupBy("topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("records").alias("records"),
        F.max("records").alias("max_partition_records"),
    )
    return agg.withColumn(
        "skew", F.col("max_partition_records") / (F.col("records") / F.col("partitions"))
    )


def key_counts(log: DataFrame) -> DataFrame:
    """Records per topic and key (null key included) and the topic total."""
    per_key = distinct_records(log, "key").groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records")
    )
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("topic_records"))
    return per_key.join(totals, "topic")


def hot_keys_top_k(log: DataFrame, k: int = 10, fan_out: int = 64) -> DataFrame:
    """The k keys with the most records per topic, and their traffic share.

    Ranking every key of a topic in one window would put a whole topic's key
    set into one task, so each topic's keys are first cut into ``fan_out``
    hash groups, the top k of each group kept, and only those ranked per
    topic.
    """
    counts = key_counts(log).where(F.col("key").isNotNull())
    order = [F.col("records").desc(), F.col("key").asc()]
    sub = Window.partitionBy("topic", "bucket").orderBy(*order)
    local = (
        counts.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(fan_out)))
        .withColumn("r", F.row_number().over(sub))
        .where(F.col("r") <= k)
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("topic_records")).alias("share"),
    )


def approx_heavy_keys(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``min_share`` of their topic's records.

    Counts come from one aggregation with map-side combining, so they are
    exact; null keys count in the topic total but are never reported.
    """
    counts = key_counts(log)
    return counts.where(
        F.col("key").isNotNull() & (F.col("records") >= F.lit(min_share) * F.col("topic_records"))
    ).select("topic", "key", F.col("records").alias("approx_records"))


def key_partition_consistency(log: DataFrame) -> DataFrame:
    """Keys of a topic found in two or more partitions."""
    per = (
        distinct_records(log.where(F.col("key").isNotNull()), "key")
        .groupBy("topic", "key", "partition")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    agg = per.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("n").alias("records")
    )
    return agg.where(F.col("partitions") >= 2)


def unread_partitions(log: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Partitions with records at or beyond the topic's configured count."""
    per = partition_records(log)
    conf = topic_config.select("topic", "partition_num")
    return (
        per.join(conf, "topic")
        .where(F.col("partition") >= F.col("partition_num"))
        .select("topic", "partition", "records", "first_arrival", "last_arrival")
    )


def partition_count_drift(log: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Topics whose log holds partitions beyond the configured count."""
    seen = log.select("topic", "partition").distinct().groupBy("topic").agg(
        F.count(F.lit(1)).alias("log_partitions"), F.max("partition").alias("highest_partition")
    )
    conf = topic_config.select("topic", F.col("partition_num").alias("configured_partitions"))
    both = conf.join(seen, "topic", "full")
    drift = F.col("highest_partition").isNotNull() & (
        F.col("configured_partitions").isNull()
        | (F.col("highest_partition") >= F.col("configured_partitions"))
    )
    return both.select(
        "topic",
        "configured_partitions",
        F.coalesce(F.col("log_partitions"), F.lit(0)).alias("log_partitions"),
        "highest_partition",
        drift.alias("drift"),
    )


def volume_anomaly_minutes(log: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Arrival minutes whose volume falls far below or above the topic's norm.

    Each topic's per-minute record counts, silent minutes included as 0
    between its first and last minute, give a robust norm: the median and
    the median absolute deviation (MAD, floored at 1 and at 10% of the
    median). A minute is flagged 'low' or 'high' when it lies more than
    ``threshold`` scaled MADs from the median. The floors keep the norm of a
    topic with few minutes wide, so every topic is judged.
    """
    per = (
        distinct_records(log, _minute_index("arrival_ts").alias("m"))
        .groupBy("topic", "m")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    spans = per.groupBy("topic").agg(F.min("m").alias("lo"), F.max("m").alias("hi"))
    spine = spans.select("topic", F.explode(F.sequence("lo", "hi")).alias("m"))
    full = spine.join(per, ["topic", "m"], "left").fillna(0, ["records"])
    med = full.groupBy("topic").agg(
        F.percentile_approx("records", 0.5, QUANTILE_ACCURACY).alias("median"),
    )
    dev = full.join(med, "topic").withColumn("absdev", F.abs(F.col("records") - F.col("median")))
    mad = dev.groupBy("topic").agg(F.percentile_approx("absdev", 0.5, QUANTILE_ACCURACY).alias("mad"))
    scale = F.greatest(F.col("mad") * 1.4826, F.lit(1.0), F.col("median") * 0.1)
    judged = (
        dev.join(mad, "topic")
        .withColumn("low_bound", F.col("median") - F.lit(threshold) * scale)
        .withColumn("high_bound", F.col("median") + F.lit(threshold) * scale)
    )
    kind = (
        F.when(F.col("records") < F.col("low_bound"), F.lit("low"))
        .when(F.col("records") > F.col("high_bound"), F.lit("high"))
    )
    return judged.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "topic",
        _minute_string(F.col("m")).alias("minute"),
        F.col("records").cast("bigint").alias("records"),
        F.col("median").cast("bigint").alias("expected"),
        "low_bound",
        "high_bound",
        "kind",
    )

