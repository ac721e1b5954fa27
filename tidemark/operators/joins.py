"""Join helpers that keep skewed keys off a single task.

A log has few topics and one partition per topic may carry a third of all
records, so joining the log to a per-topic or per-partition table on those
keys must not hash-partition the log by them. The per-partition tables
(positions, configured partitions, subscriptions) are bounded by the number
of partitions in the catalogue, so they are broadcast, but only after their
row count has been checked against a limit. Beyond the limit the join is
left to the planner, and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
"""Largest row count broadcast to every task (a few hundred MB at most)."""


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast if it holds at most ``max_rows`` rows.

    The count runs a job over ``small`` only, which is a catalogue-sized
    table; ``limit(max_rows + 1)`` stops the count early on a large input.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small
