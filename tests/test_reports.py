"""Reports compared with plain-Python statements of their definitions."""

import datetime as dt
import json

import brute
import pytest
from pyspark.sql import functions as F

from tidemark.operators import counts
from tidemark.operators.audit import audit_minute_counts
from tidemark.plans import reports
from tidemark.sources.tables import LOG_SCHEMA


def _log(data_dir):
    return brute.load(data_dir, "log_records")


def _ledger(data_dir):
    return (brute.load(data_dir, "offset_commits"), brute.load(data_dir, "subscriptions"),
            brute.load(data_dir, "topic_config"))


def _us(t):
    return brute.micros(t)


def test_count_per_minute(spark, data_dir):
    got = {r.minute: r["count"] for r in reports.count_per_minute(spark, data_dir).collect()}
    assert got == brute.count_per_minute(_log(data_dir))


def test_count_by_timestamp(spark, data_dir):
    got = {r.timestamp: r["count"] for r in reports.count_by_timestamp(spark, data_dir).collect()}
    assert got == brute.count_by_timestamp(_log(data_dir))


def test_windowed_counts(spark, data_dir):
    df = reports.windowed_counts(spark, data_dir)
    got = {(r.batch_time_ms, r.timestamp): r["count"] for r in df.collect()}
    want = brute.windowed_counts(_log(data_dir))
    assert got == want
    assert sum(got.values()) == 6 * sum(brute.count_by_timestamp(_log(data_dir)).values())


def test_windowed_counts_by_topic(spark, data_dir):
    got = {(r.topic, r.batch_time_ms, r.timestamp): r["count"] for r in reports.windowed_counts_by_topic(spark, data_dir).collect()}
    log = _log(data_dir)
    topics = {r["topic"] for r in log}
    want = {(topic, *key): n for topic in topics
            for key, n in brute.windowed_counts([r for r in log if r["topic"] == topic]).items()}
    assert got == want


def test_parse_messages(spark, data_dir):
    got = {(r.topic, r.partition, r.offset): (r.good, r.id, r.msg, r.timestamp)
           for r in reports.parse_messages(spark, data_dir).collect()}
    want = {(r["topic"], r["partition"], r["offset"]): brute.parse(r["value"])
            for r in brute.distinct_records(_log(data_dir))}
    assert got == want


def test_payload_validation_summary(spark, data_dir):
    import collections
    want = collections.Counter()
    for r in brute.distinct_records(_log(data_dir)):
        want[(r["topic"], brute.status(r["value"]))] += 1
    got = {(r.topic, r.status): r.records for r in reports.payload_validation_summary(spark, data_dir).collect()}
    assert got == dict(want)


def test_log_offset_gaps(spark, data_dir):
    got = {(r.topic, r.partition, r.after_offset): (r.next_offset, r.missing)
           for r in reports.log_offset_gaps(spark, data_dir).collect()}
    assert got == brute.log_offset_gaps(_log(data_dir))


def test_arrival_order_violations(spark, data_dir):
    df = reports.arrival_order_violations(spark, data_dir).select(
        "topic", "partition", "offset", F.unix_micros("arrival_ts").alias("a"), F.unix_micros("prev_arrival_ts").alias("p"))
    got = {(r.topic, r.partition, r.offset): (r.a, r.p) for r in df.collect()}
    want = {k: (_us(a), _us(p)) for k, (a, p) in brute.arrival_order_violations(_log(data_dir)).items()}
    assert got == want


def test_key_sessions(spark, data_dir):
    df = reports.key_sessions(spark, data_dir).select(
        "topic", "key", F.unix_micros("session_start").alias("s"), F.unix_micros("session_end").alias("e"), "records")
    got = {(r.topic, bytes(r.key), r.s): (r.e, r.records) for r in df.collect()}
    want = {(t, k, _us(s)): (_us(e), n) for (t, k, s), (e, n) in brute.key_sessions(_log(data_dir)).items()}
    assert got == want


def test_watermark_late_records(spark, data_dir):
    df = reports.watermark_late_records(spark, data_dir).select(
        "topic", "partition", "offset", F.unix_micros("message_time").alias("m"), F.unix_micros("watermark").alias("w"))
    got = {(r.topic, r.partition, r.offset): (r.m, r.w) for r in df.collect()}
    want = {k: (_us(m), _us(w)) for k, (m, w) in brute.watermark_late_records(_log(data_dir)).items()}
    assert got == want


def test_delivery_reconciliation(spark, data_dir):
    want, cover = brute.delivery_reconciliation(_log(data_dir), *_ledger(data_dir))
    got = {(r.group_id, r.topic, r.partition): (r.records, r.not_covered, r.covered_once, r.covered_more)
           for r in reports.delivery_reconciliation(spark, data_dir).collect()}
    assert got == want
    replayed = {(r.group_id, r.topic, r.partition, r.offset): r.times
                for r in reports.replayed_records(spark, data_dir).collect()}
    assert replayed == {k: n for k, n in cover.items() if n >= 2}


def test_contiguous_committed_prefix(spark, data_dir):
    got = {(r.group_id, r.topic, r.partition): (r.start_offset, r.covered_until, r.covered_records)
           for r in reports.contiguous_committed_prefix(spark, data_dir).collect()}
    assert got == brute.contiguous_committed_prefix(_log(data_dir), *_ledger(data_dir))


def test_audit_minute_counts(spark, data_dir):
    df = reports.audit_minute_counts(spark, data_dir).select(
        "topic", "id", F.unix_micros("window_start").alias("w"), "count", "distinct_messages", "expected", "lost", "duplicated")
    got = {(r.topic, r.id, r.w): (r["count"], r.distinct_messages, r.expected, r.lost, r.duplicated) for r in df.collect()}
    assert got == brute.audit_minute_counts(_log(data_dir), brute.load(data_dir, "topic_config"))


def test_latest_offsets(spark, data_dir):
    commits = brute.load(data_dir, "offset_commits")
    got = {(r.group_id, r.topic, r.partition): (r.run_id, r.batch_id, r.from_offset, r.until_offset)
           for r in reports.latest_offsets(spark, data_dir).collect()}
    want = {k: (c["run_id"], c["batch_id"], c["from_offset"], c["until_offset"])
            for k, c in brute.latest(commits).items()}
    assert got == want


def test_minute_strings_do_not_depend_on_session_zone(spark, data_dir):
    rows = reports.per_topic_minute_volume(spark, data_dir).select("minute").limit(5).collect()
    for r in rows:
        dt.datetime.strptime(r.minute, "%Y-%m-%d %H:%M")
    log = _log(data_dir)
    minutes = {brute.distinct_records(log)[0]["arrival_ts"].strftime("%Y-%m-%d %H:%M")}
    got = {r.minute for r in reports.per_topic_minute_volume(spark, data_dir).collect()}
    assert minutes <= got


@pytest.mark.parametrize("name", ["hot_keys_top_k", "approx_heavy_keys", "partition_skew"])
def test_key_profiles_run(spark, data_dir, name):
    assert getattr(reports, name)(spark, data_dir).count() >= 0


def test_ledger_compaction(spark, data_dir):
    from tidemark.plans import jobs
    got = {(r.group_id, r.topic, r.partition, r.from_offset): (r.until_offset, r.ranges)
           for r in jobs.ledger_compaction(spark, data_dir).collect()}
    assert got == brute.ledger_compaction(brute.load(data_dir, "offset_commits"))


def test_catchup_plan(spark, data_dir):
    got = {(r.group_id, r.topic, r.partition, r.batch_no): (r.from_offset, r.until_offset, r.records)
           for r in reports.catchup_plan(spark, data_dir).collect()}
    assert got == brute.catchup_plan(_log(data_dir), *_ledger(data_dir))


def test_a_message_from_a_far_off_year_does_not_stop_the_audit(spark):
    # Made-up messages of one sender, one a minute, the last dated wrongly.
    times = ["2026-03-02 00:00:00", "2026-03-02 00:01:00", "2026-03-02 00:03:00", "9999-12-31 23:59:00"]
    log = spark.createDataFrame([("t", 0, i, bytearray(f'{{"id":"a","timestamp":"{at}"}}'.encode())) for i, at in enumerate(times)],
                                "topic string, partition int, offset long, value binary")
    config = spark.createDataFrame([("t", 60_000)], "topic string, cadence_ms int")
    found = audit_minute_counts(log, config)
    start = F.date_format(F.from_utc_timestamp(F.to_utc_timestamp("window_start", F.current_timezone()), "UTC"), "yyyy-MM-dd HH:mm")
    assert {tuple(r) for r in found.select(start, "count", "lost").where("window_start < '2026-03-03'").limit(2).collect()} == {
        ("2026-03-02 00:02", 0, 1), ("2026-03-02 00:04", 0, 1)}


def test_distinct_ids_need_no_fixed_space_per_minute(spark):
    # Messages made up for the test: a busy minute, one with empty and missing ids, and one of copies.
    ids = [(0, f"s{i % 3000}") for i in range(6000)] + [(1, ""), (1, None), (1, "a")] + [(2, None)]
    rows = [("t", 0, n, None, json.dumps({"id": i, "msg": "", "timestamp": f"2026-01-01 00:0{minute}:00"}).encode(), None, 0)
            for n, (minute, i) in enumerate(ids)]
    found = counts.approx_distinct_ids_per_minute(spark.createDataFrame(rows + rows[-4:], LOG_SCHEMA))
    busy, odd, none = sorted(found.collect(), key=lambda row: row.minute)
    assert busy.records == 6000 and abs(busy.approx_ids - 3000) <= 150
    assert (odd.records, odd.approx_ids, none.records, none.approx_ids) == (3, 2, 1, 0)
    plan = found._jdf.queryExecution().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
