"""Time arithmetic that does not depend on the session time zone.

All log times are UTC instants. Formatting them with ``date_format`` would
render them in the session time zone, so minute strings and epoch
milliseconds are computed from epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_MS = 10_000
"""Micro-batch interval of the streaming app: 10 seconds."""

WINDOW_MS = 60_000
"""Sliding window length of the streaming app: 60 seconds."""


def floor_div(col: Column, n: int) -> Column:
    """Integer floor division of a bigint column by a positive constant."""
    # Subtracting the non-negative remainder makes the quotient exact, so
    # the truncating integral ``div`` gives the floor even for negatives.
    return F.call_function("div", col - F.pmod(col, F.lit(n)), F.lit(n))


def epoch_micros(ts: Column) -> Column:
    """Epoch microseconds of a timestamp; independent of the session zone."""
    return F.unix_micros(ts)


def arrival_ms(ts: Column) -> Column:
    """floor(epoch microseconds / 1000): epoch milliseconds, UTC."""
    return floor_div(F.unix_micros(ts), 1000)


def batch_time_ms(ts: Column, k: int | Column = 1) -> Column:
    """End of the k-th 10-second batch slice from the one holding ``ts``.

    ``k = 1`` is the end of the slice that holds the record, i.e. the batch
    time at which a streaming app with a 10 s interval would see it. A record
    exactly on a boundary belongs to the slice starting there.
    """
    return (floor_div(arrival_ms(ts), BATCH_MS) + k) * BATCH_MS


def utc_minute(ts: Column) -> Column:
    """Timestamp truncated to the minute in UTC, as 'yyyy-MM-dd HH:mm'."""
    minutes = floor_div(F.unix_micros(ts), 60_000_000)
    day = floor_div(minutes, 1440)
    in_day = F.pmod(minutes, F.lit(1440))
    return F.format_string(
        "%s %02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (in_day / 60).cast("int"),
        F.pmod(in_day, F.lit(60)).cast("int"),
    )


def truncate_micros(ts: Column, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` microseconds."""
    return F.timestamp_micros(floor_div(F.unix_micros(ts), width_us) * width_us)


def bucket_index(ts: Column, width_us: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_us`` microseconds."""
    return floor_div(F.unix_micros(ts), width_us)
