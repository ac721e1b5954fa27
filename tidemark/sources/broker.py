"""Reading a live message broker from the positions that consumer groups have committed.

Offsets stay in the ledger. Spark's broker source never commits any itself and refuses the option to,
so a batch counts as read only once its output is written.
"""

from __future__ import annotations

import json
import socket

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast
from tidemark.operators.ledger import PARTITION_KEY, resume_positions
from tidemark.sources.tables import LOG_COLUMNS


class BrokerUnavailableError(ConnectionError):
    """No broker answers, or Spark has no connector to read one."""


def broker_starts(held: DataFrame, commits: DataFrame, subscriptions: DataFrame, topic_config: DataFrame) -> DataFrame:
    """Where each group can start in every configured partition, given the records the broker still holds.

    ``state`` is 'empty' (no records held), 'new' (never consumed: start at the first record), 'expired' (the next
    record is gone: start at the first one left), 'ahead' (the position lies beyond the end, as after a topic was
    made anew: start at the end) or 'ready'. ``waiting`` counts records from the start on, copies once.
    """
    positions = resume_positions(commits, subscriptions, topic_config)
    held = held.select("topic", "partition", "offset")
    bounds = held.groupBy("topic", "partition").agg(F.min("offset").alias("begin"), (F.max("offset") + 1).alias("end"))
    state = (F.when(F.col("begin").isNull(), "empty").when(F.col("next_offset") == 0, "new")
             .when(F.col("next_offset") < F.col("begin"), "expired").when(F.col("next_offset") > F.col("end"), "ahead").otherwise("ready"))
    start = F.when(F.col("state").isin("new", "expired"), F.col("begin")).when(
        F.col("state") == "ahead", F.col("end")).otherwise(F.col("next_offset"))
    starts = positions.join(bounds, ["topic", "partition"], "left").withColumn("state", state).withColumn("start_offset", start)
    starts = starts.select(*PARTITION_KEY, "next_offset", "state", "start_offset")
    waiting = held.distinct().join(bounded_broadcast(starts.select(*PARTITION_KEY, "start_offset")), ["topic", "partition"]).where(
        "offset >= start_offset").groupBy(*PARTITION_KEY).agg(F.count("*").alias("waiting"))
    return starts.join(waiting, PARTITION_KEY, "left").fillna(0, ["waiting"])


def broker_options(servers: str, starts: DataFrame, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options to read exactly the partitions of ``starts``, each from the earliest start of any group.

    The list has one entry per configured partition. -2 stands for the first record, for partitions without any.
    """
    offset = F.min(F.when(F.col("state") == "empty", -2).otherwise(F.col("start_offset"))).alias("offset")
    assigned: dict[str, dict[str, int]] = {}
    for row in starts.groupBy("topic", "partition").agg(offset).orderBy("topic", "partition").collect():
        assigned.setdefault(row.topic, {})[str(row.partition)] = row.offset
    options = {
        "kafka.bootstrap.servers": servers,
        "assign": json.dumps({topic: list(map(int, parts)) for topic, parts in assigned.items()}),
        "startingOffsets": json.dumps(assigned),
        "failOnDataLoss": "true",
    }
    return options | ({"maxOffsetsPerTrigger": str(max_offsets_per_trigger)} if max_offsets_per_trigger else {})


def find_broker(servers: str, seconds: float = 10) -> None:
    """Raise :class:`BrokerUnavailableError` unless one of ``servers`` (host:port, comma-separated) takes a connection."""
    failed = []
    for server in servers.split(","):
        host, _, port = server.strip().rpartition(":")
        try:
            socket.create_connection((host, int(port)), seconds).close()
            return
        except (OSError, ValueError) as error:
            failed.append(f"{server.strip()} ({error})")
    raise BrokerUnavailableError(f"no broker can be reached: {', '.join(failed)}")


def broker_stream(spark: SparkSession, servers: str, starts: DataFrame, **limits: int) -> DataFrame:
    """The broker's records from ``starts`` on, with the log's columns."""
    find_broker(servers)
    try:
        records = spark.readStream.format("kafka").options(**broker_options(servers, starts, **limits)).load()
    except AnalysisException as error:
        raise BrokerUnavailableError("the session has no Kafka connector (spark-sql-kafka) on its classpath") from error
    return records.withColumnsRenamed({"timestamp": "arrival_ts", "timestampType": "timestamp_type"}).select(*LOG_COLUMNS)
