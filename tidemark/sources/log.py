"""Reading topics of the log: whole subscriptions, or resumed from positions.

On a live cluster the log is a Kafka topic set; the same frames come from
``spark.read``/``readStream.format("kafka")`` with the options built by
:func:`kafka_options`. On an exported log the records are a Parquet table
with the same columns, read here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast
from tidemark.operators.ledger import configured_partitions, resume_positions
from tidemark.sources.tables import LOG_COLUMNS


def scan_topics(log: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every record of every topic each group subscribes to, with ``group_id``.

    The read starts at each partition's first record (a live-end start would
    read nothing from a finished table). The subscription list is
    catalogue-sized and broadcast, so the log is never shuffled by topic.
    """
    subs = subscriptions.where(F.col("ended_at").isNull()).select("group_id", "topic").distinct()
    return log.join(bounded_broadcast(subs), "topic").select("group_id", *LOG_COLUMNS)


def scan_from_offsets(log: DataFrame, commits: DataFrame, subscriptions: DataFrame,
                      topic_config: DataFrame) -> DataFrame:
    """Each group's configured partitions, from the stored start position on.

    The start position is the end of the partition's latest committed
    range, or 0; partitions outside the configuration are not read. Log rows
    pass unchanged, with ``group_id``.
    """
    pos = resume_positions(commits, subscriptions, topic_config)
    joined = log.join(bounded_broadcast(pos), ["topic", "partition"])
    return joined.where(F.col("offset") >= F.col("next_offset")).select("group_id", *LOG_COLUMNS)


def kafka_options(bootstrap_servers: str, topics: list[str], starting_offsets: str | None = None,
                  max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` that resume from stored positions.

    ``starting_offsets`` is the JSON from
    :func:`tidemark.operators.ledger.starting_offsets_json`; without it a
    new consumer starts at the live end. ``maxOffsetsPerTrigger`` bounds the
    catch-up batch after a restart.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets or "latest",
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts
