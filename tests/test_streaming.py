"""The resumable pipeline: restarts neither lose nor repeat output."""

import shutil
import tempfile
from pathlib import Path

import brute
import pytest
from pyspark.sql import functions as F

from tidemark.plans import jobs, reports
from tidemark.sources.tables import LOG_COLUMNS, LOG_SCHEMA, read_log_stream
from tidemark.streaming.ledger_store import LedgerStore
from tidemark.streaming.pipeline import ResumablePipeline


class InjectedCrash(RuntimeError):
    pass


def _split_log(spark, data_dir, parts=3):
    """Write the log as several files so the stream sees several batches."""
    folder = tempfile.mkdtemp(prefix="tidemark-log-")
    log = spark.read.parquet(f"{data_dir}/log_records.parquet")
    for i in range(parts):
        (log.where(F.pmod(F.col("offset"), F.lit(parts)) == i).select(*LOG_COLUMNS)
         .coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{i}"))
    import glob
    import os
    os.makedirs(f"{folder}/log")
    for i in range(parts):
        src = glob.glob(f"{folder}/tmp{i}/*.parquet")[0]
        shutil.copy(src, f"{folder}/log/part-{i}.parquet")
    for table in ("offset_commits", "subscriptions", "topic_config", "offset_store"):
        shutil.copytree(f"{data_dir}/{table}.parquet", f"{folder}/{table}.parquet") if os.path.isdir(
            f"{data_dir}/{table}.parquet") else shutil.copy(f"{data_dir}/{table}.parquet", f"{folder}/{table}.parquet")
    os.rename(f"{folder}/log", f"{folder}/log_records.parquet")
    return folder


def test_minute_publish_survives_a_crash_between_output_and_commit(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    split = _split_log(spark, data_dir)
    clean = sorted(tuple(r) for r in jobs.minute_count_publish_job(spark, split).collect())
    work = tempfile.mkdtemp(prefix="tidemark-crash-")
    crashed = {"done": False}

    def crash_once(batch_id):
        if batch_id == 0 and not crashed["done"]:
            crashed["done"] = True
            raise InjectedCrash("stop after output, before commit")

    with pytest.raises(Exception):
        jobs.run_minute_count_publish_job(spark, split, work, after_output=crash_once)
    assert crashed["done"]
    resumed = sorted(tuple(r) for r in jobs.run_minute_count_publish_job(spark, split, work).collect())
    assert resumed == clean
    again = sorted(tuple(r) for r in jobs.run_minute_count_publish_job(spark, split, work).collect())
    assert again == clean


def test_stream_counts_equal_batch_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    split = _split_log(spark, data_dir)
    stream = {r.minute: r["count"] for r in jobs.stream_minute_counts(spark, split).collect()}
    batch = {r.minute: r["count"] for r in reports.count_per_minute(spark, data_dir).collect()}
    assert stream == batch


def test_windowed_count_job_counts_resumed_records(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = jobs.windowed_count_job(spark, data_dir)
    rows = reports.scan_from_offsets(spark, data_dir)
    good = reports.parse_messages(spark, data_dir).where("good")
    n = rows.select("group_id", "topic", "partition", "offset").distinct().join(
        good.select("topic", "partition", "offset"), ["topic", "partition", "offset"]).count()
    assert got.agg(F.sum("count")).first()[0] == 6 * n


def test_text_folders_are_written_by_many_tasks(spark, data_root):
    work = Path(tempfile.mkdtemp(prefix="tidemark-text-"))
    got = jobs.run_windowed_count_job(spark, f"{data_root}/sf0.001", str(work))
    files = list(work.glob("text/group_id=*/batch_time_ms=*/part-*"))
    assert len({file.parent for file in files}) == len(files) == got.select("group_id", "batch_time_ms").distinct().count()
    assert len({file.name.split("-")[1] for file in files}) > 4


def test_a_log_exported_twice_counts_once(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    twice = _split_log(spark, data_dir)
    log = spark.read.parquet(f"{data_dir}/log_records.parquet").select(*LOG_COLUMNS)
    log.coalesce(1).write.mode("append").parquet(f"{twice}/log_records.parquet")
    once = sorted(tuple(r) for r in jobs.minute_count_publish_job(spark, data_dir).collect())
    assert once and sorted(tuple(r) for r in jobs.minute_count_publish_job(spark, twice).collect()) == once
    # The second run starts where the first one's ledger ends, so nothing is left to count.
    work = tempfile.mkdtemp(prefix="tidemark-twice-")
    jobs.run_minute_count_publish_job(spark, twice, work)
    assert sorted(tuple(r) for r in jobs.run_minute_count_publish_job(spark, twice, work).collect()) == once


def _jobs():
    return {
        "windows": jobs.run_windowed_count_job,
        "minutes": jobs.run_minute_count_publish_job,
        "senders": lambda *args, **kw: jobs.run_custom_batch_transform(*args[:2], jobs.message_counts_by_sender, *args[2:], **kw).groupBy(
            "group_id", "topic", "id").agg(F.sum("messages"), F.sum("bytes")),
    }


@pytest.mark.parametrize("name", ["windows", "minutes", "senders"])
def test_a_new_checkpoint_goes_on_after_the_last_commit(spark, data_root, name):
    data_dir, work = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="tidemark-runs-")
    rows = lambda df: sorted(map(str, df.collect()))
    job = _jobs()[name]
    crashed = []

    def crash(batch_id):
        crashed.append(batch_id)
        raise InjectedCrash("stop after output, before commit")

    # A crash leaves output without a commit; the next checkpoint must neither count it nor miss its records.
    with pytest.raises(Exception):
        job(spark, data_dir, work, after_output=crash)
    assert crashed == [0]
    first = rows(job(spark, data_dir, work, checkpoint=f"{work}/second"))
    assert first == rows(job(spark, data_dir, tempfile.mkdtemp(prefix="tidemark-runs-")))
    assert first == rows(job(spark, data_dir, work, checkpoint=f"{work}/third"))
    assert first == rows(job(spark, data_dir, work, checkpoint=f"{work}/second"))


def _windows_of(log):
    """Messages and senders per topic and window, worked out without Spark."""
    found = {}
    for r in brute.distinct_records([row.asDict() for row in log.select(*LOG_COLUMNS).withColumn("ms", F.unix_millis("arrival_ts")).collect()]):
        good, sender, _, _ = brute.parse(r["value"])
        if good and sender is not None:
            for k in range(1, 7):
                found.setdefault((r["topic"], (r["ms"] // 10_000 + k) * 10_000), []).append(sender)
    return {(*key, len(senders), len(set(senders))) for key, senders in found.items()}


def test_window_transforms_look_back_over_batches_and_checkpoints(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    log = spark.read.parquet(f"{data_dir}/log_records.parquet")
    got = jobs.stream_transform_job(spark, data_dir).select("topic", "batch_time_ms", "messages", "senders").collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == _windows_of(log)


def test_a_window_can_lose_its_rows_again(spark):
    # Made-up messages: one sender, then a second one in the same window of a later batch.
    work = tempfile.mkdtemp(prefix="tidemark-window-")
    record = "select 'a' topic, 0 `partition`, {0}L offset, binary(null) key, binary('{{\"id\":\"s{0}\"}}') value, timestamp'2026-03-02T00:00:0{0}Z' arrival_ts, 0 timestamp_type"
    only_one = lambda windowed: windowed.groupBy("batch_time_ms").agg(F.count_distinct("id").alias("senders")).where("senders = 1")
    partitions = spark.sql("select 'a' topic, 1 partition_num")
    sizes = []
    for n in (1, 2):
        spark.sql(record.format(n)).coalesce(1).write.mode("append").parquet(f"{work}/log")
        sizes.append(jobs.run_stream_transform(spark, read_log_stream(spark, f"{work}/log"), partitions, only_one, work).count())
    assert sizes == [6, 0]


def test_a_payload_is_parsed_once(spark):
    # Messages made up for the test; the second payload is deliberately broken.
    folder = tempfile.mkdtemp(prefix="tidemark-parse-")
    values = ['{"id":"a","msg":"m","timestamp":"2026-01-01 00:00:00"}', '{"id":', '{"id":7}']
    rows = [("t", 0, n, None, bytearray(value, "utf-8"), None, 0) for n, value in enumerate(values)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{folder}/log")
    plans = []

    def transform(msgs):
        plans.append(msgs._jdf.queryExecution().withCachedData().toString())
        return msgs.select("group_id", "offset", "id")

    readers = spark.createDataFrame([("g", "t", None)], "group_id string, topic string, ended_at timestamp")
    pipe = ResumablePipeline(spark, read_log_stream(spark, f"{folder}/log"), LedgerStore(spark, f"{folder}/ledger"), readers,
                             spark.createDataFrame([("t", 1)], "topic string, partition_num int"), f"{folder}/work", transform)
    pipe.run()
    assert sorted((r.offset, r.id) for r in pipe.committed_output().collect()) == [(0, "a"), (2, "7")]
    assert [(r.offset, r.reason) for r in spark.read.parquet(pipe.quarantine_path).collect()] == [(1, "not_json")]
    plans = [plan for plan in plans if "InMemoryRelation" in plan]
    assert plans and all("from_json" not in plan.split("InMemoryRelation")[0] for plan in plans)
