"""Recovery jobs against plain-Python statements of what they return."""

import collections
import json
import os
import tempfile

import brute
import pytest
from pyspark.sql import functions as F

from tidemark.operators import ledger
from tidemark.plans import recovery
from tidemark.sources.tables import Tables
from tidemark.streaming.ledger_store import LedgerStore
from tidemark.streaming.output_topic import OutputTopic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    if not os.path.isdir(f"{data_root}/{request.param}"):
        pytest.skip(f"no data set {request.param}")
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    names = ("log_records", "offset_commits", "subscriptions", "topic_config", "offset_store")
    log, *rest = (brute.load(folder, name) for name in names)
    return brute.distinct_records(log), *rest


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="recovery-tests-")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def minute(record):
    time = brute.message_time(brute.parse(record["value"])[3])
    return time and time.strftime("%Y-%m-%d %H:%M")


def value(minute, count):
    return json.dumps({"timestamp": minute, "count": count}, separators=(",", ":"))


def by_partition(log):
    held = collections.defaultdict(list)
    for r in log:
        held[r["topic"], r["partition"]].append(r)
    return held


def test_strict_count_stops_at_the_first_bad_payload(spark, folder, tables, work):
    log, _, subs, config, _ = tables
    held, expected = by_partition(log), []
    parts = brute.configured(subs, config)
    for group in {g for g, *_ in parts}:
        batches = collections.defaultdict(list)
        for g, t, p in parts:
            for r in held[t, p] if g == group else ():
                batches[(brute.micros(r["arrival_ts"]) // 10_000_000 + 1) * 10_000].append(r)
        counted, failed = 0, (None, None, None, None)
        for batch, found in sorted(batches.items()):
            bad = [(r["topic"], r["partition"], r["offset"]) for r in found if not brute.parse(r["value"])[0]]
            if bad:
                failed = (batch, *min(bad))
                break
            counted += len(found)
        expected.append((group, counted, *failed))
    assert rows(recovery.run_strict_count(spark, folder, work)) == sorted(expected, key=repr)
    counts = spark.read.parquet(f"{work}/counts").groupBy("group_id").agg(F.sum("count")).collect()
    assert {g: n for g, n in counts} == {g: n for g, n, *_ in expected if n}


def test_rewound_groups_resume_at_the_moment(spark, folder, tables, work):
    log, commits, subs, config, _ = tables
    held, last = by_partition(log), brute.latest(commits)
    moment = brute.dt.datetime(2026, 3, 2, 3, tzinfo=brute.UTC)
    expected = []
    for g, t, p in brute.configured(subs, config):
        offsets = [r["offset"] for r in held[t, p]]
        since = [r["offset"] for r in held[t, p] if brute.micros(r["arrival_ts"]) >= brute.micros(moment)]
        new = min(since) if since else max(offsets, default=-1) + 1
        old = last[g, t, p]["until_offset"] if (g, t, p) in last else 0
        expected.append((g, t, p, old, new, sum(o >= new for o in offsets)))
    assert rows(recovery.run_rewind(spark, folder, work, "2026-03-02T03:00:00Z")) == sorted(expected, key=repr)
    t, kept = Tables(spark, folder), LedgerStore(spark, f"{work}/ledger").raw()
    assert rows(ledger.resume_positions(kept, t.subscriptions, t.topic_config)) == sorted(
        [(g, t, p, new) for g, t, p, _, new, _ in expected], key=repr)
    assert kept.count() == len(commits) + len(expected)


def test_adopted_partitions_are_counted_once(spark, folder, tables, work):
    log, _, subs, config, _ = tables
    size = {c["topic"]: c["partition_num"] for c in config}
    topics = {(s["group_id"], s["topic"]) for s in subs if s["ended_at"] is None and s["topic"] in size}
    count, added = collections.Counter(), collections.Counter()
    for r in log:
        for group, topic in topics:
            if topic == r["topic"] and (m := minute(r)):
                count[group, m] += 1
                added[group, m] += r["partition"] >= size[topic]
    expected = [(g, m, value(m, count[g, m]), n) for (g, m), n in added.items() if n]
    assert rows(recovery.run_adopt_partitions(spark, folder, work)) == sorted(expected, key=repr)
    grown = spark.read.parquet(f"{work}/topic_config")
    assert recovery.run_adopt_partitions(spark, folder, f"{work}/again", grown).collect() == []


def test_repair_replaces_wrong_minutes_only(spark, folder, tables, work):
    log, commits, subs, config, _ = tables
    by_place = {(r["topic"], r["partition"], r["offset"]): minute(r) for r in log}
    _, cover = brute.delivery_reconciliation(log, commits, subs, config)
    last = brute.latest(brute.ledger_rows(commits, seeds=False))
    sums = collections.defaultdict(lambda: [0, 0, 0])
    for (g, t, p, offset), times in cover.items():
        if m := by_place[t, p, offset]:
            due = times > 0 or (g, t, p) in last and offset < last[g, t, p]["until_offset"]
            sums[g, m] = [a + b for a, b in zip(sums[g, m], (times, due, due and not times), strict=True)]
    expected = [(g, m, value(m, right), published, lost, published - right + lost)
                for (g, m), (published, right, lost) in sums.items() if published != right]
    assert rows(recovery.run_minute_count_repair(spark, folder, work)) == sorted(expected, key=repr)
    topic = OutputTopic(spark, f"{work}/out_topic").read()
    assert rows(topic) == sorted([(g, m, value(m, right)) for (g, m), (_, right, _) in sums.items() if right], key=repr)
    assert recovery.run_minute_count_repair(spark, folder, work).collect() == []
