"""Starting on a message broker from committed positions. No broker is needed: its part is played by tables."""

import json
import tempfile

import brute
import pytest

from tidemark.plans import jobs
from tidemark.sources.broker import BrokerUnavailableError, broker_options, broker_starts
from tidemark.sources.tables import Tables


def test_starts_follow_what_the_broker_holds(spark, data_dir):
    held, last = {}, {}
    for r in brute.load(data_dir, "log_records"):
        held.setdefault((r["topic"], r["partition"]), set()).add(r["offset"])
    for r in brute.load(data_dir, "offset_commits"):
        at = (r["run_id"], r["batch_id"], r["committed_at"] is not None, r["committed_at"] and r["committed_at"].timestamp() or 0, r["until_offset"])
        key = (r["group_id"], r["topic"], r["partition"])
        last[key] = max(last.get(key, at), at)
    counts = {r["topic"]: r["partition_num"] for r in brute.load(data_dir, "topic_config")}
    want = set()
    for group, topic in {(r["group_id"], r["topic"]) for r in brute.load(data_dir, "subscriptions") if r["ended_at"] is None}:
        for part in range(counts.get(topic, 0)):
            offsets = held.get((topic, part), set())
            begin, end = min(offsets, default=None), max(offsets, default=0) + 1
            position = last.get((group, topic, part), (0,))[-1]
            if begin is None:
                state, start = "empty", position
            elif position == 0:
                state, start = "new", begin
            elif position < begin:
                state, start = "expired", begin
            else:
                state, start = ("ahead", end) if position > end else ("ready", position)
            want.add((group, topic, part, position, state, start, sum(offset >= start for offset in offsets)))
    got = jobs.broker_start_job(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {tuple(row) for row in got} == want


def test_source_options_name_every_partition(spark):
    # Two made-up groups that read one topic; partition 1 holds no records.
    held = spark.sql("select 't' topic, 0 `partition`, explode(sequence(5L, 9L)) offset")
    commits = spark.sql("""select group_id, 0 run_id, 0L batch_id, timestamp'2026-03-02' batch_time, 't' topic, 0 `partition`, 0L from_offset,
                           until_offset, timestamp'2026-03-02' committed_at from values ('a', 7L), ('b', 99L) v(group_id, until_offset)""")
    readers = spark.sql("select group_id, 't' topic, timestamp(null) ended_at from values ('a'), ('b'), ('b') v(group_id)")
    starts = broker_starts(held, commits, readers, spark.sql("select 't' topic, 2 partition_num"))
    assert {(r.group_id, r.partition, r.state, r.start_offset, r.waiting) for r in starts.collect()} == {
        ("a", 0, "ready", 7, 3), ("b", 0, "ahead", 10, 0), ("a", 1, "empty", 0, 0), ("b", 1, "empty", 0, 0)}
    options = broker_options("broker:9092", starts)
    assert json.loads(options["assign"]) == {"t": [0, 1]}
    assert json.loads(options["startingOffsets"]) == {"t": {"0": 7, "1": -2}}


def test_a_missing_broker_is_named(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    with pytest.raises(BrokerUnavailableError, match="127.0.0.1:1 "):
        jobs.run_broker_minute_count(spark, "127.0.0.1:1", Tables(spark, data_dir).log_records, data_dir, tempfile.mkdtemp(prefix="tidemark-broker-"))
