"""Publishing jobs: fetched snapshots, typed lines, table rows and mirrors into topics.

Topics here are folder topics below the session's checkpoint root unless a
path is given; with ``bootstrap_servers`` the same frames go to Kafka.
Each job returns the new messages read back from the target topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators.decode import decode_messages, distinct_messages
from tickstream.operators.encode import decode_records, encode_records, encode_snapshot_by_feed_hour
from tickstream.operators.polling import distinct_responses, publishable_bodies
from tickstream.plans.tables import endpoints, messages, poll_responses, typed_lines
from tickstream.schemas import MESSAGE_ID
from tickstream.session import run_folder
from tickstream.sources.topics import read_topic, write_topic


def _read_back(spark: SparkSession, path: str, topic: str) -> DataFrame:
    return read_topic(spark, path).where(F.col("topic") == topic).select("topic", "key", "value")


def endpoint_poll_publish(
    spark: SparkSession, folder: str, topic: str = "quotes", path: str | None = None, num_partitions: int = 12
) -> DataFrame:
    """One keyless message per successful fetch with a body, in fetch order per endpoint."""
    r = distinct_responses(poll_responses(spark, folder))
    ok = publishable_bodies(r)
    out = ok.select(
        F.lit(None).cast("binary").alias("key"), "value", "endpoint_id", "fetched_at", "response_id",
        F.col("fetched_at").alias("timestamp"),
    )
    path = path or run_folder(spark, f"topic_{topic}")
    write_topic(
        out, topic, path, num_partitions=num_partitions,
        partition_by=["endpoint_id"], order_by=["fetched_at", "response_id"],
    )
    return _read_back(spark, path, topic)


def console_lines_publish(
    spark: SparkSession, folder: str, topic: str = "quotes", path: str | None = None, num_partitions: int = 12
) -> DataFrame:
    """One keyless message per typed line, bytes exactly as stored, in line order per session."""
    lines = typed_lines(spark, folder)
    out = lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("line", "UTF-8").alias("value"),
        "session_id", "line_no", "line_id",
        F.col("typed_at").alias("timestamp"),
    )
    path = path or run_folder(spark, f"topic_{topic}")
    write_topic(out, topic, path, num_partitions=num_partitions, partition_by=["session_id"], order_by=["line_no", "line_id"])
    return _read_back(spark, path, topic)


def publish_snapshots(
    spark: SparkSession, folder: str, topic: str = "quotes_mirror", path: str | None = None
) -> DataFrame:
    """Mirrors every distinct message with a value, key and bytes unchanged, partition order kept."""
    src = distinct_messages(messages(spark, folder)).where(F.col("value").isNotNull())
    out = src.select("key", "value", "timestamp", "topic", "partition", "offset")
    out = out.withColumn("src_topic", F.col("topic")).withColumn("src_partition", F.col("partition"))
    path = path or run_folder(spark, f"topic_{topic}")
    # Partition by source partition so each source log stays one ordered log.
    write_topic(
        out.drop("topic", "partition"),
        topic, path, num_partitions=16, partition_by=["src_topic", "src_partition"],
        order_by=["src_topic", "src_partition", "offset"], key_partitioning=False,
    )
    return _read_back(spark, path, topic)


def publish_records(
    spark: SparkSession, folder: str, topic: str = "endpoints_feed", path: str | None = None
) -> DataFrame:
    """Publishes every endpoint row as a JSON object and rebuilds the table from the topic."""
    table = endpoints(spark, folder)
    path = path or run_folder(spark, f"topic_{topic}")
    write_topic(encode_records(table), topic, path, num_partitions=1)
    back = read_topic(spark, path).where(F.col("topic") == topic)
    return decode_records(back, table.schema)


def encode_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded rows packed into one JSON-array message per feed and UTC hour."""
    msgs = distinct_messages(messages(spark, folder).select("key", "value", *MESSAGE_ID, "timestamp"))
    rows = decode_messages(msgs, keep=["key", *MESSAGE_ID, "timestamp"], with_pos=True)
    return encode_snapshot_by_feed_hour(rows)
