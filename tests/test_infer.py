"""The table inferred from snapshots, against made-up bodies whose types are known."""

import json

from tickstream.plans.poll_jobs import snapshot_table_infer

BODIES = [
    '[{"n": 1, "x": 10.50, "mixed": 10.50, "s": "a\\"b", "flag": true, "none": null,\n "o": {"p": 1, "q": [1.5, 2]}, "l": [1, 2]}, 7, "{\\"no\\": 1}"]',
    '[{"n": 2, "x": 3, "mixed": "ten", "S": "upper", "o": {"p": 2.5, "r": "w"}, "l": [], "n": 12}, null, {}]',
    '[{"n": null, "mixed": {"a": [1.50]}, "big": 123456789012345678901234567890, "o": null}]',
    '{"bare": 1}',
    "not json",
    "[]",
]


def test_written_table_has_the_reported_types(spark, tmp_path):
    rows = [(i, 200, body.encode()) for i, body in enumerate(BODIES)]
    rows += [(0, 200, BODIES[0].encode()), (90, 500, b'[{"failed": 1}]'), (91, 200, None)]
    spark.createDataFrame(rows, "response_id long, status int, value binary").write.parquet(f"{tmp_path}/poll_responses.parquet")
    report = {r["field"]: (r["type"], r["n_present"], r["n_null"]) for r in snapshot_table_infer(spark, str(tmp_path), f"{tmp_path}/table").collect()}
    assert report == {
        "n": ("bigint", 3, 1), "x": ("double", 2, 0), "mixed": ("string", 3, 0), "s": ("string", 1, 0), "S": ("string", 1, 0), "flag": ("boolean", 1, 0),
        "none": ("string", 1, 1), "o": ("struct", 3, 1), "l": ("array", 2, 0), "big": ("double", 1, 0),
    }
    table = spark.read.parquet(f"{tmp_path}/table")
    names = {"s": "s__2"}
    for field, (kind, _, _) in report.items():
        assert table.schema[names.get(field, field)].dataType.typeName() == {"bigint": "long"}.get(kind, kind)
    got = sorted((json.loads(text) for text in table.toJSON().collect()), key=str)
    want = [
        {"n": 1, "x": 10.5, "mixed": "10.50", "s__2": 'a"b', "flag": True, "o": {"p": 1.0, "q": [1.5, 2.0]}, "l": [1, 2]},
        {"n": 12, "x": 3.0, "mixed": "ten", "S": "upper", "o": {"p": 2.5, "r": "w"}, "l": []},
        {"mixed": '{"a": [1.50]}', "big": 1.2345678901234568e29},
        {},
    ]
    assert sorted(got, key=lambda r: sorted(r.items(), key=str).__repr__()) == sorted(want, key=lambda r: sorted(r.items(), key=str).__repr__())
