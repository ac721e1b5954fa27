"""Where groups stand in the log, against plain-Python statements of the same questions."""

import json
from collections import Counter

import brute
import pytest

from tidemark.plans import jobs, reports


@pytest.fixture(scope="module")
def tables(data_root):
    def load(data_dir):
        return {name: brute.load(data_dir, name) for name in ("log_records", "offset_commits", "subscriptions", "topic_config")}
    return load


def _positions(t):
    """Group, topic and partition -> the next offset to read."""
    last = brute.latest(t["offset_commits"])
    return {key: last[key]["until_offset"] if key in last else 0 for key in brute.configured(t["subscriptions"], t["topic_config"])}


def test_consumer_lag(spark, data_dir, tables):
    t, held = tables(data_dir), {}
    for r in t["log_records"]:
        held.setdefault((r["topic"], r["partition"]), set()).add(r["offset"])
    want = set()
    for (group, topic, part), position in _positions(t).items():
        offsets = held.get((topic, part), set())
        end = max(offsets) + 1 if offsets else None
        want.add((group, topic, part, position, end, end and end - position, sum(offset >= position for offset in offsets)))
    got = reports.consumer_lag(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_starting_offsets(spark, data_dir, tables):
    want = {}
    for (group, topic, part), position in _positions(tables(data_dir)).items():
        want.setdefault(group, {}).setdefault(topic, {})[str(part)] = position
    got = jobs.starting_offsets_json(spark, data_dir).collect()
    assert len(got) == len(want)
    assert {r.group_id: json.loads(r.starting_offsets) for r in got} == want


def test_purged_ledger_keeps_all_rows_of_topics_still_read(spark, data_dir, tables):
    t = tables(data_dir)
    known = {r["topic"] for r in t["topic_config"]}
    read = {(r["group_id"], r["topic"]) for r in t["subscriptions"] if r["ended_at"] is None and r["topic"] in known}
    row = lambda r: (r["group_id"], r["run_id"], r["batch_id"], r["topic"], r["partition"], r["from_offset"], r["until_offset"])
    want = Counter(row(r) for r in t["offset_commits"] if (r["group_id"], r["topic"]) in read)
    assert 0 < sum(want.values()) < len(t["offset_commits"])
    assert Counter(map(row, jobs.purge_offsets(spark, data_dir).collect())) == want
