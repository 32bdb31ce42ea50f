"""Strict JSON profiling and UTF-8 text of payloads (inputs made up for the test)."""

from tickstream.functions.payload import json_profile, utf8_text

PROFILES = [
    (None, (None, None, None)),
    (b"  [1, 2] \n", (True, "array", 2)),
    (b"[NaN, -Infinity]", (True, "array", 2)),
    (b"[]", (True, "array", 0)),
    (b'{"a":1,"a":2}', (True, "object", None)),
    (b"{'a':1}", (False, None, None)),
    (b'{"a":1} junk', (False, None, None)),
    (b'{"a":1}, 2', (False, None, None)),
    (b'1], [2', (False, None, None)),
    (b'1, "w": 2', (False, None, None)),
    (b'[{"a":1}', (False, None, None)),
    (b'"x"', (True, "string", None)),
    (b"true", (True, "boolean", None)),
    (b"null", (True, "null", None)),
    (b"1.5", (True, "number", None)),
    (b"[\xff]", (False, None, None)),
    (b"", (False, None, None)),
    (b"  ", (False, None, None)),
]


def test_profile_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PROFILES)], "i int, v binary")
    found = {r["i"]: tuple(r["p"]) for r in df.select("i", json_profile("v").alias("p")).collect()}
    assert [found[i] for i in range(len(PROFILES))] == [p for _, p in PROFILES]


def test_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"a\xffb",), (None,)], "v binary")
    assert [r["t"] for r in df.select(utf8_text("v").alias("t")).collect()] == ["a�b", None]
