"""Delivery audits: reconcile the log with the ledger and with the cadence.

The heavy step, counting for every log record how many committed ranges
cover it, is an interval-stabbing join. It is computed without pairing a
record with every range of its partition: range ends become +1/-1 events,
a running sum over the events (one per range end, not per record) gives a
step function of coverage, and each record picks up the step that holds
it in a window per (partition, offset chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timefmt import floor_div
from tidemark.operators.joins import bounded_broadcast
from tidemark.operators.ledger import (
    PARTITION_KEY,
    configured_partitions,
    latest_ranges,
    ledger_compaction,
    ledger_ranges,
)
from tidemark.operators.records import timed_messages
from tidemark.operators.sequence import OFFSET_CHUNK

#: Empty windows written out at a time.
_CHUNK = 10_000


def record_coverage(points: DataFrame, ranges: DataFrame, keys: list[str],
                    chunk: int = OFFSET_CHUNK, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add ``coverage``: how many ranges [from_offset, until_offset) hold each offset.

    ``points`` has ``keys`` and ``offset`` (distinct) and the columns ``carry``, which stay;
    ``ranges`` has ``keys``, ``from_offset`` and ``until_offset``.
    """
    unb = Window.unboundedPreceding
    ends = F.explode(F.array(
        F.struct(F.col("from_offset").alias("pos"), F.lit(1).alias("d")),
        F.struct(F.col("until_offset").alias("pos"), F.lit(-1).alias("d")),
    )).alias("e")
    ev = ranges.select(*keys, ends).select(*keys, "e.pos", "e.d")
    ev = ev.groupBy(*keys, "pos").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(*keys).orderBy("pos")
    steps = ev.select(
        *keys, "pos",
        F.sum("d").over(w.rowsBetween(unb, 0)).alias("cov"),
        F.lead("pos").over(w).alias("next"),
    )
    span = points.groupBy(*keys).agg(F.min("offset").alias("lo_b"), F.max("offset").alias("hi_b"))
    st = steps.join(span, keys).select(
        *keys, "cov",
        F.greatest("pos", "lo_b").alias("lo"),
        F.least(F.coalesce(F.col("next"), F.col("hi_b") + 1), F.col("hi_b") + 1).alias("hi"),
    ).where(F.col("lo") < F.col("hi"))
    # A step is marked where it starts and at every chunk start it spans,
    # so each chunk's window sees the coverage in force at its start.
    first_c = floor_div(F.col("lo"), chunk) + 1
    last_c = floor_div(F.col("hi") - 1, chunk)
    inner_starts = F.when(
        first_c <= last_c, F.transform(F.sequence(first_c, last_c), lambda c: c * chunk)
    ).otherwise(F.array().cast("array<bigint>"))
    at = F.explode(F.concat(F.array(F.col("lo")), inner_starts)).alias("pos")
    marks = st.select(*keys, "cov", at).select(
        *keys, floor_div(F.col("pos"), chunk).alias("c"), "pos", "cov", F.lit(0).alias("is_pt"),
        *(F.lit(None).cast(points.schema[c].dataType).alias(c) for c in carry),
    )
    pts = points.select(
        *keys, floor_div(F.col("offset"), chunk).alias("c"), F.col("offset").alias("pos"),
        F.lit(None).cast("bigint").alias("cov"), F.lit(1).alias("is_pt"), *carry,
    )
    w2 = Window.partitionBy(*keys, "c").orderBy("pos", "is_pt").rowsBetween(unb, 0)
    both = marks.withColumn("cov", F.col("cov").cast("bigint")).unionByName(pts)
    res = both.withColumn("cov_at", F.last("cov", ignorenulls=True).over(w2)).where(F.col("is_pt") == 1)
    return res.select(*keys, F.col("pos").alias("offset"), F.coalesce("cov_at", F.lit(0)).alias("coverage"), *carry)


def _group_records(log: DataFrame, parts: DataFrame) -> DataFrame:
    """Distinct log offsets of each group's configured partitions."""
    offs = log.select("topic", "partition", "offset").distinct()
    return offs.join(bounded_broadcast(parts), ["topic", "partition"]).select(*PARTITION_KEY, "offset")


def _covered(log, commits, subscriptions, topic_config) -> tuple[DataFrame, DataFrame]:
    parts = configured_partitions(subscriptions, topic_config)
    pts = _group_records(log, parts)
    ranges = ledger_ranges(commits, seeds=False).select(*PARTITION_KEY, "from_offset", "until_offset")
    ranges = ranges.join(parts, PARTITION_KEY, "left_semi")
    return record_coverage(pts, ranges, PARTITION_KEY), parts


def delivery_reconciliation(log, commits, subscriptions, topic_config) -> DataFrame:
    """Per configured partition: records consumed never, once, or more than once."""
    cov, parts = _covered(log, commits, subscriptions, topic_config)
    agg = cov.groupBy(*PARTITION_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum((F.col("coverage") == 0).cast("bigint")).alias("not_covered"),
        F.sum((F.col("coverage") == 1).cast("bigint")).alias("covered_once"),
        F.sum((F.col("coverage") >= 2).cast("bigint")).alias("covered_more"),
    )
    out = parts.join(agg, PARTITION_KEY, "left")
    return out.select(*PARTITION_KEY, *[
        F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
        for c in ("records", "not_covered", "covered_once", "covered_more")
    ])


def replayed_records(log, commits, subscriptions, topic_config) -> DataFrame:
    """Log records a group consumed two or more times."""
    cov, _ = _covered(log, commits, subscriptions, topic_config)
    return cov.where(F.col("coverage") >= 2).select(*PARTITION_KEY, "offset", F.col("coverage").alias("times"))


def lost_records(log, commits, subscriptions, topic_config) -> DataFrame:
    """Log records below a group's position that no committed range covers."""
    cov, _ = _covered(log, commits, subscriptions, topic_config)
    nxt = latest_ranges(commits).select(*PARTITION_KEY, F.col("until_offset").alias("next_offset"))
    out = cov.where(F.col("coverage") == 0).join(bounded_broadcast(nxt), PARTITION_KEY, "left")
    return out.where(F.col("offset") < F.coalesce(F.col("next_offset"), F.lit(0))).select(*PARTITION_KEY, "offset")


def consumer_lag(log, commits, subscriptions, topic_config) -> DataFrame:
    """How far each configured partition's committed position trails the log end."""
    parts = configured_partitions(subscriptions, topic_config)
    last = latest_ranges(commits).select(*PARTITION_KEY, F.col("until_offset").alias("next_offset"))
    pos = parts.join(last, PARTITION_KEY, "left").withColumn(
        "next_offset", F.coalesce(F.col("next_offset"), F.lit(0)).cast("bigint")
    )
    offs = log.select("topic", "partition", "offset").distinct()
    ends = offs.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    pending = (
        offs.join(bounded_broadcast(pos.select(*PARTITION_KEY, "next_offset")), ["topic", "partition"])
        .where(F.col("offset") >= F.col("next_offset"))
        .groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("pending_records"))
    )
    out = pos.join(ends, ["topic", "partition"], "left").join(pending, PARTITION_KEY, "left")
    return out.select(
        *PARTITION_KEY, "next_offset", "end_offset",
        (F.col("end_offset") - F.col("next_offset")).alias("lag"),
        F.coalesce(F.col("pending_records"), F.lit(0)).alias("pending_records"),
    )


def contiguous_committed_prefix(log, commits, subscriptions, topic_config) -> DataFrame:
    """How far each configured partition is covered without a break from its start."""
    parts = configured_partitions(subscriptions, topic_config)
    pts = _group_records(log, parts)
    starts = pts.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("start_offset"))
    merged = ledger_compaction(commits).select(*PARTITION_KEY, "from_offset", "until_offset")
    hit = starts.join(merged, PARTITION_KEY).where(
        (F.col("from_offset") <= F.col("start_offset")) & (F.col("start_offset") < F.col("until_offset"))
    ).select(*PARTITION_KEY, F.col("until_offset").alias("reach"))
    bounds = starts.join(hit, PARTITION_KEY, "left").select(
        *PARTITION_KEY, "start_offset",
        F.coalesce(F.col("reach"), F.col("start_offset")).alias("covered_until"),
    )
    counted = (
        pts.join(bounded_broadcast(bounds), PARTITION_KEY)
        .where(F.col("offset") < F.col("covered_until"))
        .groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("covered_records"))
    )
    out = bounds.join(counted, PARTITION_KEY, "left")
    return out.select(
        *PARTITION_KEY, "start_offset", "covered_until",
        F.coalesce(F.col("covered_records"), F.lit(0)).alias("covered_records"),
    )


def reference_resume_error(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Replay caused by resuming at the last range's size instead of its end."""
    last = latest_ranges(commits).select(
        *PARTITION_KEY, "from_offset", "until_offset",
        F.col("until_offset").alias("correct_next"),
        (F.col("until_offset") - F.col("from_offset")).alias("reference_next"),
    )
    offs = log.select("topic", "partition", "offset").distinct()
    hits = (
        offs.join(bounded_broadcast(last.select(*PARTITION_KEY, "reference_next", "correct_next")),
                  ["topic", "partition"])
        .where((F.col("offset") >= F.col("reference_next")) & (F.col("offset") < F.col("correct_next")))
        .groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("replayed_records"))
    )
    out = last.join(hits, PARTITION_KEY, "left")
    return out.select(
        *PARTITION_KEY, "from_offset", "until_offset", "correct_next", "reference_next",
        F.coalesce(F.col("replayed_records"), F.lit(0)).alias("replayed_records"),
    )


def catchup_plan(log, commits, subscriptions, topic_config, max_offsets: int = 1000) -> DataFrame:
    """Batches of at most ``max_offsets`` offsets that work off each backlog."""
    parts = configured_partitions(subscriptions, topic_config)
    last = latest_ranges(commits).select(*PARTITION_KEY, F.col("until_offset").alias("next_offset"))
    pts = _group_records(log, parts)
    span = pts.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("lo"), (F.max("offset") + 1).alias("end")
    )
    plan = span.join(last, PARTITION_KEY, "left").select(
        *PARTITION_KEY, "end",
        F.greatest(F.coalesce(F.col("next_offset"), F.lit(0)), F.col("lo")).alias("start"),
    ).where(F.col("start") < F.col("end"))
    n = floor_div(F.col("end") - F.col("start") + (max_offsets - 1), max_offsets)
    batches = plan.select(
        *PARTITION_KEY, "start", "end", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)).alias("k")
    )
    batches = batches.select(
        *PARTITION_KEY, F.col("k").cast("int").alias("batch_no"),
        (F.col("start") + F.col("k") * max_offsets).alias("from_offset"),
        F.least(F.col("start") + (F.col("k") + 1) * max_offsets, F.col("end")).alias("until_offset"),
        "start",
    )
    counted = (
        pts.join(bounded_broadcast(plan.select(*PARTITION_KEY, "start")), PARTITION_KEY)
        .where(F.col("offset") >= F.col("start"))
        .select(*PARTITION_KEY, floor_div(F.col("offset") - F.col("start"), max_offsets).cast("int").alias("batch_no"))
        .groupBy(*PARTITION_KEY, "batch_no").agg(F.count(F.lit(1)).alias("records"))
    )
    out = batches.join(counted, [*PARTITION_KEY, "batch_no"], "left")
    return out.select(
        *PARTITION_KEY, "batch_no", "from_offset", "until_offset",
        F.coalesce(F.col("records"), F.lit(0)).alias("records"),
    )


def audit_offset_continuity(commits: DataFrame) -> DataFrame:
    """Committed ranges that do not start where the previous one ended."""
    rows = ledger_ranges(commits)
    w = Window.partitionBy(*PARTITION_KEY).orderBy("run_id", "batch_id")
    rows = rows.withColumn("prev_until", F.lag("until_offset").over(w))
    bad = rows.where(F.col("prev_until").isNotNull() & (F.col("from_offset") != F.col("prev_until")))
    return bad.select(
        *PARTITION_KEY, "run_id", "batch_id", "prev_until", "from_offset",
        F.when(F.col("from_offset") > F.col("prev_until"), F.lit("gap")).otherwise(F.lit("overlap")).alias("kind"),
        F.abs(F.col("from_offset") - F.col("prev_until")).alias("size"),
    )


def restart_boundaries(commits: DataFrame) -> DataFrame:
    """At each restart, where each partition resumed against where it stopped."""
    rows = ledger_ranges(commits, seeds=False)
    runs = rows.groupBy(*PARTITION_KEY, "run_id").agg(
        F.min_by("from_offset", "batch_id").alias("first_from"),
        F.max_by("until_offset", "batch_id").alias("last_until"),
    )
    w = Window.partitionBy(*PARTITION_KEY).orderBy("run_id")
    runs = runs.withColumn("prev_until", F.lag("last_until").over(w))
    out = runs.where(F.col("prev_until").isNotNull())
    kind = (
        F.when(F.col("first_from") == F.col("prev_until"), F.lit("contiguous"))
        .when(F.col("first_from") > F.col("prev_until"), F.lit("gap"))
        .otherwise(F.lit("overlap"))
    )
    return out.select(
        *PARTITION_KEY, "run_id", "prev_until", "first_from", kind.alias("kind"),
        F.abs(F.col("first_from") - F.col("prev_until")).alias("size"),
    )


def audit_minute_counts(log: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Interior windows of fixed-cadence senders showing loss or duplication.

    Per topic with a cadence and per sender id, windows of
    W = max(60 s, cadence) start at epoch multiples of W. Every window
    strictly between the sender's first and last one is audited, empty ones
    included: ``expected`` is W / cadence, ``lost`` the shortfall of distinct
    timestamps, ``duplicated`` the records beyond them.
    """
    cad = topic_config.where(F.col("cadence_ms").isNotNull()).select(
        "topic", "cadence_ms", F.greatest(F.lit(60_000), F.col("cadence_ms")).cast("bigint").alias("w_ms")
    )
    logs = log.join(bounded_broadcast(cad.select("topic")), "topic", "left_semi")
    rows = timed_messages(logs).where(F.col("id").isNotNull()).join(bounded_broadcast(cad), "topic")
    rows = rows.withColumn(
        "win", F.call_function("div", F.unix_micros("mt") - F.pmod(F.unix_micros("mt"), F.col("w_ms") * 1000),
                               F.col("w_ms") * 1000)
    )
    per = rows.groupBy("topic", "id", "win", "w_ms", "cadence_ms").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_distinct("timestamp").alias("distinct_messages"),
    )
    # Windows between two that hold messages are empty. A far-off date leaves a very long gap, so it's cut into
    # chunks first and never held as one array.
    by_time = Window.partitionBy("topic", "id").orderBy("win")
    per = per.withColumns({"before": F.lag("win").over(by_time), "after": F.lead("win").over(by_time)})
    chunks = per.where(F.col("after") - F.col("win") >= 2).select(
        "topic", "id", "w_ms", "cadence_ms", F.col("after"),
        F.explode(F.sequence(F.col("win") + 1, F.col("after") - 1, F.lit(_CHUNK))).alias("chunk"))
    empty = chunks.select("topic", "id", "w_ms", "cadence_ms", F.explode(F.sequence(
        F.col("chunk"), F.least(F.col("chunk") + _CHUNK, F.col("after")) - 1)).alias("win"),
        F.lit(0).cast("long").alias("count"), F.lit(0).cast("long").alias("distinct_messages"))
    full = per.where(F.col("before").isNotNull() & F.col("after").isNotNull()).select(empty.columns).union(empty)
    expected = F.call_function("div", F.col("w_ms"), F.col("cadence_ms").cast("bigint"))
    full = full.withColumn("expected", expected)
    full = full.withColumn("lost", F.greatest(F.lit(0), F.col("expected") - F.col("distinct_messages")))
    full = full.withColumn("duplicated", F.col("count") - F.col("distinct_messages"))
    return full.where((F.col("lost") > 0) | (F.col("duplicated") > 0)).select(
        "topic", "id",
        F.timestamp_micros(F.col("win") * F.col("w_ms") * 1000).alias("window_start"),
        F.col("count").cast("bigint").alias("count"),
        F.col("distinct_messages").cast("bigint").alias("distinct_messages"),
        F.col("expected").cast("bigint").alias("expected"),
        F.col("lost").cast("bigint").alias("lost"),
        F.col("duplicated").cast("bigint").alias("duplicated"),
    )

