"""Payload decoding, JSON message parsing and message-time parsing.

A record's ``value`` holds bytes that are normally a UTF-8 JSON object
``{"id", "msg", "timestamp"}``. Everything here is a built-in Spark
expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "id string, msg string, timestamp string"
"""The fixed message schema: three strings, matched by exact field name."""

# The payload is parsed inside [...] of a larger object. Text after the first
# value then breaks that object or adds an element, so it can't go unnoticed.
_PARSE_SCHEMA = "payload array<struct<id: string, msg: string, timestamp: string>>, closed int"

# Strict JSON: single-quoted strings are not JSON. Non-string field values
# are kept as their compact JSON text by the string-typed schema.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Only text with such a part could close the array and go on as a field of the outer object.
_LEAVES_ARRAY = r"\]\s*,\s*\""
_BLANK = r"^[ \t\n\r\f\u000B]*\z"

# Message time: exactly 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd HH:mm:ss.SSS'.
_MESSAGE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]{3})?\z"


# A number with a fraction or exponent, which the parser would write in another form.
_REWRITTEN_NUMBER = r"[:,\[][ \t\r\n]*-?[0-9]+[.eE]"
# Everything up to the next number outside strings, and that number, if it's a value.
_NEXT_NUMBER = (r"(?s)\G((?:[^\"0-9-]++|\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\")*+)"
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,}\]])")
#: A private-use character that marks numbers while they are parsed as strings.
_NUMBER = "\uE0F1"


def decode_utf8(col: Column) -> Column:
    """Bytes to text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def has_invalid_utf8(col: Column) -> Column:
    """True if the bytes hold an invalid UTF-8 sequence; false for null."""
    return F.coalesce(~F.is_valid_utf8(col.cast("string")), F.lit(False))


def parse_message(text: Column) -> Column:
    """Parse decoded text as the one element of ``payload``; ``closed`` is 1 if nothing follows it.

    Where there are numbers like 1.10, all go through the parser as marked strings, see :func:`_as_written`.
    """
    quoted = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER}$2"')
    text = F.when(F.regexp_like(text, F.lit(_REWRITTEN_NUMBER)), quoted).otherwise(text)
    return F.from_json(F.concat(F.lit('{"payload":['), text, F.lit('],"closed":1}')), _PARSE_SCHEMA, _JSON_OPTIONS)


def _as_written(field: Column) -> Column:
    """Take the marks off numbers, in nested JSON text with their quotes."""
    bare = F.regexp_replace(F.regexp_replace(field, f'"{_NUMBER}([0-9.eE+-]+)"', "$1"), f"^{_NUMBER}(?=[0-9.eE+-]+$)", "")
    return F.when(F.contains(field, F.lit(_NUMBER)), bare).otherwise(field)


def is_one_json_value(text: Column) -> Column:
    """True if ``text`` is one JSON value of any kind with nothing after it.

    Inside an array a second value would be a second element; inside an
    object text that closes the array would lose the closing field.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _JSON_OPTIONS)
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"closed":1}')), "value string, closed int", _JSON_OPTIONS)
    return F.coalesce((F.size(items) == 1) & (field["closed"] == 1), F.lit(False))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True if ``text`` is exactly one JSON object (nothing after it)."""
    one = (parsed["closed"] == 1) & (F.size(parsed["payload"]) == 1) & parsed["payload"][0].isNotNull()
    inside = F.when(F.regexp_like(text, F.lit(_LEAVES_ARRAY)), is_one_json_value(text)).otherwise(F.lit(True))
    return F.coalesce(one & F.ltrim(text, F.lit(" \t\n\r")).startswith("{") & inside, F.lit(False))


def payload_status(value: Column, text: Column, good: Column) -> Column:
    """'null', 'empty', 'not_json', 'not_object' or 'ok' for a payload.

    ``empty`` means no bytes or only white space; ``not_object`` is valid
    JSON of another kind (array, literal, number, string).
    """
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.regexp_like(text, F.lit(_BLANK)), F.lit("empty"))
        .when(good, F.lit("ok"))
        .when(is_one_json_value(text), F.lit("not_object"))
        .otherwise(F.lit("not_json"))
    )


# An escaped UTF-16 surrogate pair, as Spark writes characters beyond the
# Basic Multilingual Plane inside the JSON text of a nested value.
_SURROGATE_PAIR = r"\\u(D[89AB][0-9A-F]{2})\\u(D[C-F][0-9A-F]{2})"


def _unescape_surrogates(col: Column) -> Column:
    """Write escaped surrogate pairs in nested JSON text as the characters.

    Nested values are returned as compact JSON text with non-ASCII
    characters kept as they are; only pairs beyond the BMP come back
    escaped, so they are decoded from their UTF-16 code units.
    """
    pattern = F.lit(_SURROGATE_PAIR)
    parts = F.split(col, _SURROGATE_PAIR)
    chars = F.transform(
        F.regexp_extract_all(col, pattern, F.lit(0)),
        lambda m: F.decode(F.unhex(F.regexp_replace(m, r"\\u", "")), "UTF-16BE"),
    )
    joined = F.array_join(
        F.zip_with(parts, F.concat(chars, F.array(F.lit(""))), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))),
        "",
    )
    nested = F.regexp_like(col, F.lit(r"^[\[{]")) & (F.instr(col, "\\uD") > 0)
    return F.when(nested & F.regexp_like(col, pattern), joined).otherwise(col)


def with_message(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``text`` (decoded value), ``good`` and the fields id, msg, timestamp.

    For payloads that are not one JSON object the three fields are null.
    """
    text = decode_utf8(F.col(value_col))
    parsed = parse_message(F.col("text"))
    # An exploded column is computed once; as a plain one it would be parsed again for each field and filter.
    out = df.withColumn("text", text)
    out = out.select("*", F.explode(F.array(parsed)).alias("_parsed"))
    good = is_json_object(F.col("text"), F.col("_parsed"))
    out = out.withColumn("good", good)
    for name in ("id", "msg", "timestamp"):
        out = out.withColumn(name, F.when(
            F.col("good"), _as_written(_unescape_surrogates(F.col("_parsed")["payload"][0][name]))))
    return out.drop("_parsed")


def message_time(ts: Column) -> Column:
    """Parse a message timestamp string as a UTC instant, or null.

    Only 'yyyy-MM-dd HH:mm:ss' and 'yyyy-MM-dd HH:mm:ss.SSS' with a valid
    date and time are accepted; white space, 'T', zones, epoch numbers and
    impossible dates give null. The zone is fixed to UTC, so the result does
    not depend on the session time zone.
    """
    def part(start: int, length: int) -> Column:
        return F.substring(ts, start, length).try_cast("int")

    seconds = F.substring(ts, 18, 6).try_cast("decimal(8,6)")
    made = F.try_make_timestamp(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit("UTC")
    )
    return F.when(F.regexp_like(ts, F.lit(_MESSAGE_TIME)), made)


def message_minute(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm' of a valid message timestamp string, else null."""
    return F.when(message_time(ts).isNotNull(), F.substring(ts, 1, 16))
