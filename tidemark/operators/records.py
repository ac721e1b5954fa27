"""Record-level operators: replays, copies, decoding, parsing, validation.

Every operator counts each (topic, partition, offset) once. Exported copies
of one record are exact copies, so derived columns are computed first and
only the narrow projection is shuffled to drop the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast
from tidemark.functions.payload import (
    decode_utf8,
    has_invalid_utf8,
    message_time,
    payload_status,
    with_message,
)

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(df: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per (topic, partition, offset), keeping only ``cols`` besides.

    Projecting before dropping copies keeps the shuffle narrow; copies of a
    record share all columns, so which copy survives does not matter.
    """
    keep = [F.col(c) if isinstance(c, str) else c for c in cols]
    # Copies agree in every column, so a distinct over the projection is the
    # same as one row per coordinate; it plans as a hash aggregate with
    # map-side combining rather than a sort of the whole log.
    return df.select(*[F.col(c) for c in RECORD_KEY], *keep).distinct()


def messages(log: DataFrame, *cols: str | Column) -> DataFrame:
    """Distinct records with ``good`` and ``cols``, message fields included.

    The shuffle that drops copies carries all of ``cols``, so a report names
    only what it needs; message texts run to several KB.
    """
    return distinct_records(with_message(log), "good", *cols)


def timed_messages(log: DataFrame, *cols: str | Column) -> DataFrame:
    """Good messages that carry a valid message time ``mt`` (UTC instant)."""
    parsed = with_message(log).where(F.col("good"))
    parsed = parsed.withColumn("mt", message_time(F.col("timestamp"))).where(F.col("mt").isNotNull())
    return distinct_records(parsed, "id", "timestamp", "mt", *cols)


def drop_replays(log: DataFrame) -> DataFrame:
    """Keep one row per topic, partition and offset, with all columns.

    Redelivered copies of a record (the same coordinates exported twice)
    collapse to one; messages re-sent at a new offset are other records.
    """
    return log.distinct()


def duplicate_log_rows(log: DataFrame) -> DataFrame:
    """Coordinates stored in two or more rows, with how many copies exist."""
    return (
        log.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dedupe_messages(log: DataFrame) -> DataFrame:
    """Byte-identical payloads written at two or more offsets of one topic.

    Records are first grouped by a 64-bit hash and the length of the value,
    which needs only a narrow shuffle; the exact grouping by value bytes then
    runs on the records whose hash group holds two or more records, so hash
    collisions cannot merge different payloads.
    """
    base = log.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(
        *RECORD_KEY, "value", "arrival_ts",
        F.xxhash64("value").alias("vh"), F.length("value").alias("vlen"),
    )
    narrow = base.select(*RECORD_KEY, "vh", "vlen").distinct()
    candidates = (
        narrow.groupBy("topic", "vh", "vlen")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select("topic", "vh", "vlen")
    )
    picked = base.join(bounded_broadcast(candidates), ["topic", "vh", "vlen"], "left_semi")
    return (
        picked.distinct()
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("partition").alias("partitions"),
            F.min("arrival_ts").alias("first_arrival"),
        )
        .where(F.col("copies") >= 2)
    )


def decode_values(log: DataFrame) -> DataFrame:
    """Key and value bytes as text, invalid UTF-8 replaced, with a flag."""
    return distinct_records(
        log,
        decode_utf8(F.col("key")).alias("key_text"),
        decode_utf8(F.col("value")).alias("value_text"),
        has_invalid_utf8(F.col("value")).alias("invalid_utf8"),
    )


def parse_messages(log: DataFrame) -> DataFrame:
    """id, msg and timestamp of each payload, and whether it is one JSON object."""
    return messages(log, "id", "msg", "timestamp").select(*RECORD_KEY, "good", "id", "msg", "timestamp")


def with_status(log: DataFrame) -> DataFrame:
    """Add ``status`` ('ok', 'null', 'empty', 'not_json', 'not_object')."""
    parsed = with_message(log)
    return parsed.withColumn(
        "status", payload_status(F.col("value"), F.col("text"), F.col("good"))
    )


def quarantine_bad_payloads(log: DataFrame) -> DataFrame:
    """Records whose payload is not a message, with the reason and raw bytes."""
    bad = with_status(log).where(F.col("status") != "ok")
    return distinct_records(bad, F.col("status").alias("reason"), "value")


def split_quarantine(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good records unchanged, quarantined records with a reason)."""
    status = with_status(log)
    good = status.where(F.col("status") == "ok").select(*log.columns)
    bad = status.where(F.col("status") != "ok").select(
        *RECORD_KEY, F.col("status").alias("reason"), "value"
    )
    return good, bad


def payload_validation_summary(log: DataFrame) -> DataFrame:
    """Records per topic and payload status, with how many held invalid UTF-8."""
    rows = distinct_records(
        with_status(log), "status", has_invalid_utf8(F.col("value")).alias("bad_utf8")
    )
    return rows.groupBy("topic", "status").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("bad_utf8").cast("bigint")).alias("invalid_utf8"),
    )


def timestamp_form(ts: Column) -> Column:
    """'seconds', 'millis', 'missing' or 'other' for a timestamp string."""
    valid = message_time(ts).isNotNull()
    return (
        F.when(ts.isNull(), F.lit("missing"))
        .when(valid & (F.length(ts) == 19), F.lit("seconds"))
        .when(valid & (F.length(ts) == 23), F.lit("millis"))
        .otherwise(F.lit("other"))
    )


def timestamp_format_report(log: DataFrame) -> DataFrame:
    """Records per topic and timestamp form, over good payloads."""
    parsed = with_message(log).where(F.col("good"))
    rows = distinct_records(parsed, timestamp_form(F.col("timestamp")).alias("form"))
    return rows.groupBy("topic", "form").agg(F.count(F.lit(1)).alias("records"))


def key_payload_mismatch(log: DataFrame) -> DataFrame:
    """Records whose decoded key differs from the id inside their payload."""
    parsed = with_message(log.where(F.col("key").isNotNull())).where(
        F.col("good") & F.col("id").isNotNull()
    )
    parsed = parsed.withColumn("key_text", decode_utf8(F.col("key")))
    return distinct_records(parsed.where(F.col("key_text") != F.col("id")), "key_text", "id")
