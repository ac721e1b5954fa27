"""Counting any message stream live, and stopping at bad payloads."""

import collections
import json
import tempfile

import brute
import pytest
from pyspark.sql import functions as F

from tidemark.plans.jobs import minute_counts
from tidemark.sources.tables import Tables, read_log_stream
from tidemark.streaming.ledger_store import LedgerStore
from tidemark.streaming.live import MinuteCounts, publish_live
from tidemark.streaming.output_topic import OutputTopic
from tidemark.streaming.pipeline import ResumablePipeline
from tidemark.streaming.seen_offsets import SeenOffsets


def test_live_counts_survive_copies_in_later_batches_and_a_restart(spark, data_root):
    data_dir, work = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="live-tests-")
    log = Tables(spark, data_dir).log_records.where("arrival_ts < timestamp '2026-03-02T00:20:00Z'")
    log.where("offset % 2 = 0").coalesce(1).write.mode("append").parquet(f"{work}/log")
    for _ in range(2):
        publish_live(read_log_stream(spark, f"{work}/log"), f"{work}/job", available_now=True).awaitTermination()
        log.coalesce(1).write.mode("append").parquet(f"{work}/log")
    count, bad = collections.Counter(), set()
    for r in brute.distinct_records([row.asDict() for row in log.collect()]):
        good, _, _, timestamp = brute.parse(r["value"])
        if time := brute.message_time(timestamp):
            count[r["topic"], time.strftime("%Y-%m-%d %H:%M")] += 1
        if not good:
            bad.add((r["topic"], r["partition"], r["offset"]))
    topic = OutputTopic(spark, f"{work}/job/out_topic", owner="topic")
    got = {(r.topic, r.key): json.loads(r.value) for r in topic.read().collect()}
    assert got == {(t, m): {"timestamp": m, "count": n} for (t, m), n in count.items()}
    assert topic.batches().select("batch_id").distinct().count() == 2
    assert {tuple(r) for r in spark.read.parquet(f"{work}/job/quarantine").select("topic", "partition", "offset").collect()} == bad


def test_a_bad_payload_stops_a_strict_pipeline_before_it_writes(spark, data_root):
    t, work = Tables(spark, f"{data_root}/sf0.001"), tempfile.mkdtemp(prefix="strict-tests-")
    ledger = LedgerStore(spark, f"{work}/ledger")
    pipe = ResumablePipeline(spark, read_log_stream(spark, f"{data_root}/sf0.001/log_records.parquet"), ledger, t.subscriptions,
                             t.topic_config, work, minute_counts, bad_payloads="fail")
    with pytest.raises(Exception, match=r"BadPayloadError: .*partition \d+, offset \d+"):
        pipe.run()
    assert pipe.committed_output().collect() == []
    assert ledger.raw().where(F.col("batch_id") >= 0).collect() == []


def test_offsets_are_remembered_one_by_one(spark):
    seen = SeenOffsets(spark, tempfile.mkdtemp(prefix="seen-tests-"))
    edges = [0, 1, 7, 8, 9, 32767, 32768, 32769, 65536, 2**21, 2**21 + 1, 2**33, 2**33 + 5]
    first = [("a", 0, o) for o in edges[::2]] + [("b", 1, 8), ("a", 1, 1)]
    second = [(topic, part, o) for topic, part in (("a", 0), ("b", 1), ("a", 1)) for o in edges]
    rows = "topic string, partition int, offset long"
    seen.add(spark.createDataFrame(first, rows), 0)
    batch = spark.createDataFrame(second, rows)
    for _ in range(2):  # a batch that runs again finds what it found before
        assert {tuple(r) for r in seen.unseen(batch, 1).collect()} == set(second) - set(first)
        seen.add(batch, 1)
    assert seen.unseen(batch, 2).collect() == []
    assert {tuple(r) for r in seen.unseen(batch, 0).collect()} == set(second)
    assert seen.unseen(batch.limit(0), 2).collect() == []


def test_a_batch_reads_only_the_blocks_it_touches(spark):
    path = tempfile.mkdtemp(prefix="seen-tests-")
    seen = SeenOffsets(spark, path)
    for n in range(4):  # each batch lies in a block of its own
        batch = spark.range(n * 2**22 + 1, n * 2**22 + 30_001).selectExpr("'a' topic", "0 partition", "id offset")
        assert seen.unseen(batch, n).count() == 30_000
        seen.add(batch, n)
    assert seen.table.read(4).count() == 4


def test_minute_counts_go_on_after_a_restart(spark, data_root):
    work = tempfile.mkdtemp(prefix="minutes-tests-")
    log = Tables(spark, f"{data_root}/sf0.001").log_records
    expected = collections.Counter()
    for r in brute.distinct_records([row.asDict() for row in log.collect()]):
        if time := brute.message_time(brute.parse(r["value"])[3]):
            expected[time.strftime("%Y-%m-%d %H:%M")] += 1
    log.where("offset % 3 = 0").coalesce(1).write.mode("append").parquet(f"{work}/log")
    for _ in range(2):
        counts = MinuteCounts(read_log_stream(spark, f"{work}/log"), f"{work}/job")
        counts.start(available_now=True).awaitTermination()
        log.coalesce(1).write.mode("append").parquet(f"{work}/log")
    assert {r.minute: r["count"] for r in counts.read().collect()} == expected
