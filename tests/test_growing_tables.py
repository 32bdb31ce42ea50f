"""Tables and topics that take new messages run by run, against the decoded rows of all of them."""

import tempfile

from pyspark.sql import functions as F

from tickstream.operators.decode import decode_messages
from tickstream.sources.topics import read_topic, write_topic

ID = ["topic", "partition", "offset"]


def rows(df, columns):
    """Rows as text, in which NaN equals itself."""
    return sorted(repr(tuple(r[c] for c in columns)) for r in df.collect())


def test_topic_keeps_order_over_writes(spark):
    topic = f"{tempfile.mkdtemp(prefix='topic-')}/t"
    for start in (0, 500):
        sent = spark.range(start, start + 500).select(F.lit(None).alias("key"), F.col("id").cast("string").alias("value"), "id", (F.col("id") % 3).alias("shard"))
        write_topic(sent.orderBy(F.rand(1)), "t", topic, num_partitions=2, partition_by=["shard"], order_by=["id"])
    logs = {}
    for r in read_topic(spark, topic).orderBy("partition", "offset").collect():
        logs.setdefault(r["partition"], []).append(int(r["value"]))
    assert sorted(sum(logs.values(), [])) == list(range(1000))
    assert all(log == sorted(log) for log in logs.values())
