"""Ledger reports against their DuckDB statements, and store import checks."""

import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from tidemark.operators.ledger_sql import LEDGER_SQL
from tidemark.sql import ORACLE_SQL
from tidemark.operators import ledger
from tidemark.plans import jobs, reports
from tidemark.streaming.ledger_store import LedgerStore

TABLES = ["log_records", "offset_commits", "offset_store", "topic_config", "subscriptions"]


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    return sorted(tuple(None if v is None else (v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v) for v in r)
                  for r in rows)


@pytest.mark.parametrize("name", ["latest_offsets", "resume_positions", "audit_offset_continuity", "export_offsets",
                                  "duplicate_log_rows", "log_offset_gaps"])
def test_report_matches_sql(spark, data_dir, name):
    df = getattr(reports, name)(spark, data_dir)
    got = [tuple(r) for r in df.collect()]
    want = _duck(data_dir, ORACLE_SQL[name])
    assert _norm(got) == _norm(want)


def test_commit_ledger_upsert_is_idempotent(spark, data_dir):
    cols = ["group_id", "run_id", "batch_id", "topic", "partition", "from_offset", "until_offset"]
    first = jobs.commit_ledger_upsert(spark, data_dir)
    got = sorted(tuple(r) for r in first.select(*cols).collect())
    want = _duck(data_dir, "SELECT group_id, run_id, batch_id, topic, \"partition\", from_offset, until_offset FROM ("
                 + LEDGER_SQL["commit_ledger_upsert"] + ")")
    assert got == sorted(want)
    keys = first.groupBy("group_id", "run_id", "batch_id", "topic", "partition").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_register_topics_twice_yields_nothing(spark, data_dir):
    t = reports._t(spark, data_dir)
    seeds = ledger.register_topics(t.offset_commits, t.subscriptions, t.topic_config)
    grown = t.offset_commits.unionByName(ledger.seed_rows(seeds))
    assert ledger.register_topics(grown, t.subscriptions, t.topic_config).count() == 0


def test_store_to_ledger_import_runs_twice_without_change(spark, data_dir):
    once = sorted(tuple(r) for r in jobs.store_to_ledger_import(spark, data_dir).collect())
    again = sorted(tuple(r) for r in jobs.store_to_ledger_import(spark, data_dir).collect())
    assert once == again
    keys = [(g, t, p) for g, t, p, *_ in once]
    assert len(keys) == len(set(keys))


def test_latest_ranges_take_bounded_reads_and_survive_a_crash_between_two_writes(spark):
    # Made-up commits of one group.
    store = LedgerStore(spark, tempfile.mkdtemp(prefix="tidemark-latest-"))
    row = "select 'g' group_id, {run} run_id, {batch}L batch_id, current_timestamp() batch_time, 't' topic, {part} `partition`, {begin}L from_offset, {end}L until_offset, current_timestamp() committed_at"
    commit = lambda **at: spark.sql(row.format(**at))
    ends = lambda: {(r.partition, r.until_offset, r.commits) for r in store.latest().collect()}
    assert ends() == set() and store.commits() == 0
    store.upsert(commit(run=0, batch=0, part=0, begin=0, end=5))
    for n in range(12):
        store.commit_batch(commit(run=1, batch=n, part=n % 2, begin=n, end=100 + n))
    assert ends() == {(0, 110, 12), (1, 111, 12)}
    assert len(store.latest().inputFiles()) == 1
    # A batch that commits again replaces its first attempt.
    store.commit_batch(commit(run=1, batch=11, part=1, begin=11, end=120), commits=11)
    assert ends() == {(0, 110, 12), (1, 120, 12)} and store.raw().count() == 13
    # A crash after a commit's rows and before its snapshot: the rows count.
    store._note_write()
    commit(run=1, batch=12, part=0, begin=110, end=130).write.parquet(f"{store.commits_path}/commit=13")
    assert ends() == {(0, 130, 13), (1, 120, 13)}
