"""Batch reports over a data set folder, one function per report.

Each function takes ``(spark, data_dir)``, reads the tables it needs and
returns the report as a DataFrame with a fixed column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from tidemark.operators import audit, counts, ledger, records, sequence, store, windows
from tidemark.sources import log as logsrc
from tidemark.sources.tables import LOG_COLUMNS, Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# -- records and payloads -------------------------------------------------

def drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.drop_replays(_t(spark, data_dir).log_records).select(*LOG_COLUMNS)


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.duplicate_log_rows(_t(spark, data_dir).log_records)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.dedupe_messages(_t(spark, data_dir).log_records)


def decode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.decode_values(_t(spark, data_dir).log_records)


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_messages(_t(spark, data_dir).log_records)


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.quarantine_bad_payloads(_t(spark, data_dir).log_records)


def payload_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.payload_validation_summary(_t(spark, data_dir).log_records)


def timestamp_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.timestamp_format_report(_t(spark, data_dir).log_records)


def key_payload_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.key_payload_mismatch(_t(spark, data_dir).log_records)


# -- counts and profiles --------------------------------------------------

def count_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_timestamp(_t(spark, data_dir).log_records)


def count_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_per_minute(_t(spark, data_dir).log_records)


def per_topic_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.per_topic_minute_volume(_t(spark, data_dir).log_records)


def silent_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.silent_minutes(_t(spark, data_dir).log_records)


def approx_distinct_ids_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.approx_distinct_ids_per_minute(_t(spark, data_dir).log_records)


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.late_message_report(_t(spark, data_dir).log_records)


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.lateness_quantiles(_t(spark, data_dir).log_records)


def message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.message_size_quantiles(_t(spark, data_dir).log_records)


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.partition_skew(_t(spark, data_dir).log_records)


def hot_keys_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.hot_keys_top_k(_t(spark, data_dir).log_records)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.approx_heavy_keys(_t(spark, data_dir).log_records)


def key_partition_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.key_partition_consistency(_t(spark, data_dir).log_records)


def unread_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return counts.unread_partitions(t.log_records, t.topic_config)


def partition_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return counts.partition_count_drift(t.log_records, t.topic_config)


def volume_anomaly_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.volume_anomaly_minutes(_t(spark, data_dir).log_records)


# -- batches and windows --------------------------------------------------

def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.assign_batches(_t(spark, data_dir).log_records)


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.sliding_window(_t(spark, data_dir).log_records)


def windowed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.windowed_counts(_t(spark, data_dir).log_records)


def windowed_counts_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.windowed_counts_by_topic(_t(spark, data_dir).log_records)


def batch_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.batch_offset_ranges(_t(spark, data_dir).log_records)


# -- ordered passes -------------------------------------------------------

def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.log_offset_gaps(_t(spark, data_dir).log_records)


def arrival_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.arrival_order_violations(_t(spark, data_dir).log_records)


def watermark_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.watermark_late_records(_t(spark, data_dir).log_records)


def key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.key_sessions(_t(spark, data_dir).log_records)


# -- scans ------------------------------------------------------------------

def scan_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return logsrc.scan_topics(t.log_records, t.subscriptions)


def scan_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return logsrc.scan_from_offsets(t.log_records, t.offset_commits, t.subscriptions, t.topic_config)


# -- ledger -----------------------------------------------------------------

def latest_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.latest_ranges(_t(spark, data_dir).offset_commits)


def resume_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ledger.resume_positions(t.offset_commits, t.subscriptions, t.topic_config)


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ledger.describe_topics(t.offset_commits, t.subscriptions, t.topic_config)


def export_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.export_offsets(_t(spark, data_dir).offset_commits)


def export_topic_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return ledger.export_topic_metadata(t.subscriptions, t.topic_config)


def batch_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.batch_size_profile(_t(spark, data_dir).offset_commits)


def catchup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.catchup_batches(_t(spark, data_dir).offset_commits)


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.commit_latency(_t(spark, data_dir).offset_commits)


# -- offset store -----------------------------------------------------------

def import_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.import_offsets(_t(spark, data_dir).offset_store)


def import_topic_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.import_topic_metadata(_t(spark, data_dir).offset_store)


def store_vs_ledger_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return store.store_vs_ledger_diff(t.offset_store, t.offset_commits)


# -- audits -----------------------------------------------------------------

def audit_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return audit.audit_minute_counts(t.log_records, t.topic_config)


def audit_offset_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_offset_continuity(_t(spark, data_dir).offset_commits)


def restart_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.restart_boundaries(_t(spark, data_dir).offset_commits)


def reference_resume_error(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return audit.reference_resume_error(t.offset_commits, t.log_records)


def _ledger_args(spark: SparkSession, data_dir: str):
    t = _t(spark, data_dir)
    return t.log_records, t.offset_commits, t.subscriptions, t.topic_config


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.consumer_lag(*_ledger_args(spark, data_dir))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.delivery_reconciliation(*_ledger_args(spark, data_dir))


def replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.replayed_records(*_ledger_args(spark, data_dir))


def lost_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.lost_records(*_ledger_args(spark, data_dir))


def contiguous_committed_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.contiguous_committed_prefix(*_ledger_args(spark, data_dir))


def catchup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.catchup_plan(*_ledger_args(spark, data_dir))


