"""Which texts count as one JSON object; the payloads are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tidemark.functions.payload import payload_status, with_message

CASES = [
    ('{"id":"a","msg":"x"}', "ok"),
    (' {"id":"a"}\n', "ok"),
    ('{"id":["p"], "x":[{"y":1}], "z":2}', "ok"),
    ('{"id":"a"} {"id":"b"}', "not_json"),
    ('{"id":"a"},{"id":"b"}', "not_json"),
    ('{"id":"a"}}', "not_json"),
    ('{"id":"a"} junk}', "not_json"),
    ('{"id":"a"}],"x":[{"id":"b"}', "not_json"),
    ('{"id":NaN}', "not_json"),
    ('{"id":"a"', "not_json"),
    ("12 hello", "not_json"),
    ("null x", "not_json"),
    ("[1] x", "not_json"),
    ("12", "not_object"),
    ("null", "not_object"),
    ('[{"a":1,"a":2}]', "not_object"),
    ("  ", "empty"),
]


@pytest.fixture(scope="module")
def statuses(spark):
    rows = spark.createDataFrame([(bytearray(text.encode()),) for text, _ in CASES], "value binary")
    parsed = with_message(rows)
    out = parsed.select("text", payload_status(F.col("value"), F.col("text"), F.col("good")).alias("status"))
    return {row.text: row.status for row in out.collect()}


@pytest.mark.parametrize(("text", "status"), CASES)
def test_payload_status(statuses, text, status):
    assert statuses[text] == status


def test_escaped_text_in_a_string_stays(spark):
    rows = spark.createDataFrame([(bytearray(rb'{"msg":"\\uD83D\\uDE00"}'),)], "value binary")
    assert with_message(rows).first().msg == "\\uD83D\\uDE00"


@pytest.mark.parametrize(("value", "text"), [
    ("1772409600.123", "1772409600.123"), ("1.10", "1.10"), ("-2.50E+3 ", "-2.50E+3"), ("12345678901234567890123", "12345678901234567890123"),
    ("7", "7"), ("true", "true"), ('"1.10"', "1.10"), ('{"a": [1.10, "x: 2.0", {"b":3e5}]}', '{"a":[1.10,"x: 2.0",{"b":3e5}]}'),
    ('"say \\": 1.50, \\""', 'say ": 1.50, "'), ('"' + "long 1.5 " * 20_000 + '"', "long 1.5 " * 20_000),
])
def test_numbers_stay_as_written(spark, value, text):
    payload = f'{{"id": {value}, "msg": 0.50, "timestamp":null}}'
    row = with_message(spark.createDataFrame([(bytearray(payload.encode()),)], "value binary")).first()
    assert (row.good, row.id, row.msg, row.timestamp) == (True, text, "0.50", None)


@pytest.mark.parametrize("payload", ['{"id":01.5}', '{"id":1.}', '{"id":-.5}', '{1.5:2}', '{"id":1.5x}', '{"id":1.5 2.5}'])
def test_malformed_numbers_stay_malformed(spark, payload):
    assert not with_message(spark.createDataFrame([(bytearray(payload.encode()),)], "value binary")).first().good
