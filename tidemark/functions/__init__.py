"""Column expressions shared by all operators."""

from tidemark.functions.payload import (
    MESSAGE_SCHEMA,
    decode_utf8,
    has_invalid_utf8,
    is_json_object,
    message_time,
    message_minute,
    parse_message,
    payload_status,
    with_message,
)
from tidemark.functions.timefmt import (
    arrival_ms,
    batch_time_ms,
    floor_div,
    utc_minute,
)
