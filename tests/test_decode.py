"""Decoding rules on hand-made payloads (made up for the test), one case per rule."""

import math

import pytest
from pyspark.sql import functions as F

from tickstream.operators.decode import decode_messages, with_outcome
from tickstream.schemas import ENVELOPE_SCHEMA

CASES = [
    ("two_quotes", b'[{"symbol":"AAA","name":"Alpha","change":1.5,"price":11.5,"changesPercentage":15.0},'
                   b'{"symbol":"BBB","name":"Beta","change":-2,"price":8,"changesPercentage":-20}]',
     [("AAA", "Alpha", 1.5, 11.5, 15.0), ("BBB", "Beta", -2.0, 8.0, -20.0)]),
    ("duplicates", b'[{"symbol":"AAA"},{"symbol":"AAA"}]', [("AAA", None, None, None, None)] * 2),
    ("unicode", '[{"symbol":"AAA","name":"Café"}]'.encode(), [("AAA", "Café", None, None, None)]),
    ("bare_object", b'{"symbol":"AAA","price":1.0}', [("AAA", None, None, 1.0, None)]),
    ("foreign_object", b'{"Hi": "Hello"}', [(None, None, None, None, None)]),
    ("empty_array", b"[]", []),
    ("null_payload", None, []),
    ("empty_payload", b"", []),
    ("json_null", b"null", []),
    ("scalar", b"42", []),
    ("plain_text", b"hello", []),
    ("truncated", b'[{"symbol":"AAA","price":1.0},{"symbol":"B', []),
    ("extra_key", b'[{"symbol":"AAA","volume":5}]', [("AAA", None, None, None, None)]),
    ("wrong_case", b'[{"Symbol":"AAA","changespercentage":1.0,"price":2.0}]', [(None, None, None, 2.0, None)]),
    ("wrong_type", b'[{"symbol":"AAA","price":"abc","change":1.0},{"symbol":"BBB","price":2.0}]',
     [("AAA", None, 1.0, None, None), ("BBB", None, None, 2.0, None)]),
    ("quoted_number", b'[{"symbol":"AAA","price":"1.5"}]', [("AAA", None, None, None, None)]),
    ("non_string", b'[{"symbol":123,"name":{"a": 1}}]', [("123", '{"a":1}', None, None, None)]),
    ("null_element", b'[null,{"symbol":"AAA"}]', [(None, None, None, None, None), ("AAA", None, None, None, None)]),
    ("scalar_element", b'[{"symbol":"AAA"},1]', []),
    ("nested_array", b'[[{"symbol":"AAA"}]]', []),
    ("single_quotes", b"[{'symbol':'AAA'}]", [("AAA", None, None, None, None)]),
    ("non_finite", b'[{"symbol":"AAA","price":NaN,"change":-Infinity}]', [("AAA", None, -math.inf, math.nan, None)]),
    ("trailing_junk", b'[{"symbol":"AAA"}] junk', [("AAA", None, None, None, None)]),
    ("repeated_key", b'[{"symbol":"AAA","symbol":"BBB"}]', [("BBB", None, None, None, None)]),
    ("invalid_utf8", bytes.fromhex("5b7b2273796d626f6c223a2241ff41227d5d"), [("A�A", None, None, None, None)]),
]


def _messages(spark, payloads):
    rows = [(None, p, "quotes", 0, i, None, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", F.current_timestamp())


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("name,payload,expected", CASES, ids=[c[0] for c in CASES])
def test_decode_case(spark, name, payload, expected):
    got = [_norm(tuple(r)) for r in decode_messages(_messages(spark, [payload])).collect()]
    assert sorted(got, key=repr) == sorted([_norm(e) for e in expected], key=repr)


def test_reference_producer_session(spark):
    # Eleven polls of the same snapshot, then the test ping: 23 rows, one all null.
    snapshot = CASES[0][1]
    rows = decode_messages(_messages(spark, [snapshot] * 11 + [b'{"Hi": "Hello"}'])).collect()
    assert len(rows) == 23
    assert sum(1 for r in rows if all(v is None for v in r)) == 1


def test_outcomes(spark):
    payloads = [None, b"", b"[]", b"hello", b'{"Error Message": "limit"}', CASES[0][1], b"[null]"]
    got = {r["offset"]: (r["outcome"], r["n_rows"]) for r in with_outcome(_messages(spark, payloads)).collect()}
    assert got == {
        0: ("no_value", 0), 1: ("no_value", 0), 2: ("empty_array", 0), 3: ("dropped", 0),
        4: ("all_null", 1), 5: ("quotes", 2), 6: ("all_null", 1),
    }
