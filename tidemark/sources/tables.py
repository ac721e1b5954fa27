"""Readers for the tables of a message-log data set.

A data set is a folder of Parquet tables:

* ``log_records``    - every record of every topic, as a Kafka-style source
  delivers it (topic, partition, offset, key, value, arrival_ts,
  timestamp_type). (topic, partition, offset) identifies a record; exported
  copies of a record may repeat the row.
* ``offset_commits`` - every commit attempt of the consumer groups, one row
  per batch and partition; the ledger of consumed offset ranges.
* ``offset_store``   - dumps of an external offset store (a tree of text
  nodes holding JSON records).
* ``topic_config``   - the topic catalogue with configured partition counts.
* ``subscriptions``  - which consumer group reads which topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_COLUMNS = ["topic", "partition", "offset", "key", "value", "arrival_ts", "timestamp_type"]
COMMIT_COLUMNS = [
    "group_id", "run_id", "batch_id", "batch_time", "topic", "partition",
    "from_offset", "until_offset", "committed_at",
]

LOG_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value binary, "
    "arrival_ts timestamp, timestamp_type int"
)
COMMIT_SCHEMA = (
    "group_id string, run_id int, batch_id bigint, batch_time timestamp, topic string, "
    "partition int, from_offset bigint, until_offset bigint, committed_at timestamp"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data set folder."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data set folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log table at ``path`` as a file stream; all new files make one batch, unless limited.

    A table stored as a folder is watched as a whole; a table stored as one
    file is read from its folder with a file-name filter, since a file
    stream source watches folders.
    """
    from tidemark.workdir import is_dir

    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)
