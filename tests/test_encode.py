"""Encoding quote rows as snapshot messages and decoding them back (rows made up for the test)."""

import math

from pyspark.sql import functions as F

from tickstream.operators.decode import decode_messages
from tickstream.operators.encode import decode_records, encode_records, encode_snapshots


ROWS = [
    ("AAA", "Alpha \"quoted\"", 1.5, 1e7, 0.1),
    (None, None, None, None, None),
    ("ÆØÅ", "名前", -0.0, math.nan, math.inf),
    ("B", "x\ny", -math.inf, 5e-324, 1.7976931348623157e308),
]


def _norm(r):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)


def test_snapshot_round_trip(spark):
    ddl = "i int, symbol string, name string, change double, price double, changesPercentage double"
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(ROWS)], ddl)
    packed = encode_snapshots(df.withColumn("g", F.lit(1)), [F.col("g")], ["i"])
    assert packed.count() == 1
    back = decode_messages(packed.select("value")).collect()
    assert [_norm(tuple(r)) for r in back] == [_norm(r) for r in ROWS]


def test_record_round_trip(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/endpoints.parquet")
    back = decode_records(encode_records(table), table.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)
