"""Topics: a Kafka topic, or a folder of Parquet files with the envelope columns.

Everything after the envelope is shared, so a job tested on a landed topic
folder runs unchanged on a live Kafka topic.  A folder topic is plain files
read by Spark's file source; it imitates no broker.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    *,
    streaming: bool = False,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    **kafka_options: str,
) -> DataFrame:
    """Read a topic as a batch or as a stream with the seven envelope columns.

    With ``bootstrap_servers`` and ``topic`` the Kafka source is used; the
    starting position defaults to ``earliest`` so that a new query sees the
    whole log.  Otherwise ``path`` names a folder (or file) of Parquet files
    with the envelope schema.
    """
    if bootstrap_servers:
        if not topic:
            raise ValueError("a Kafka topic needs both bootstrap_servers and topic")
        reader = spark.readStream if streaming else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        for k, v in kafka_options.items():
            reader = reader.option(k, v)
        return reader.load().select(*ENVELOPE_COLUMNS)
    if path is None:
        raise ValueError("give a topic folder path or Kafka bootstrap_servers and topic")
    if streaming:
        # The file stream source lists a directory or a glob; a glob of the
        # path itself also accepts a single landed file.
        path = _as_glob(path)
        # Folders of micro-batches below it are no partition columns.
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path).select(*ENVELOPE_COLUMNS)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).select(*ENVELOPE_COLUMNS)


def _as_glob(path: str) -> str:
    trimmed = path.rstrip("/")
    if any(ch in trimmed for ch in "*?[{"):
        return path
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def _next_offsets(spark: SparkSession, path: str, topic: str) -> dict[int, int]:
    """Next free offset of each partition of a folder topic; empty if the folder is new."""
    try:
        existing = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    # One row for each partition of the topic.
    return dict(existing.where(F.col("topic") == topic).groupBy("partition").agg(F.max("offset") + 1).collect())


def write_topic(
    df: DataFrame,
    topic: str,
    path: str | None = None,
    *,
    num_partitions: int = 1,
    partition_by: Iterable[str] = (),
    order_by: Iterable[str] = (),
    bootstrap_servers: str | None = None,
    key_partitioning: bool = True,
    batch_id: int | None = None,
) -> None:
    """Append messages (columns ``key``, ``value``) to a topic.

    Kafka assigns offsets itself, and partitions too unless ``partition_by`` or
    ``order_by`` is given.  Otherwise it is done here:
    a keyed message goes to the partition of its key's hash, a keyless one to
    the partition of ``partition_by`` (or partition 0), so messages that must
    stay in order share a partition.  With ``key_partitioning`` off, every
    message goes by ``partition_by``.  Offsets continue each partition's log in
    ``order_by`` order, with gaps.  ``timestamp`` is taken from the frame when it has
    one, else the write time.

    With ``batch_id`` a folder topic keeps the messages in a folder of that batch,
    which a replay of the batch replaces.  A topic takes either such batches or
    plain writes, not both.
    """
    partition_by, order_by = list(partition_by), list(order_by)
    key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
    value = F.col("value").cast("binary")
    if not bootstrap_servers and path is None:
        raise ValueError("give a topic folder path or Kafka bootstrap_servers")
    spark = df.sparkSession
    part_cols = [F.col(c) for c in partition_by]
    if part_cols:
        fallback = F.pmod(F.xxhash64(*part_cols), F.lit(num_partitions))
    else:
        fallback = F.lit(0).cast("long")
    if key_partitioning:
        partition = F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(num_partitions))).otherwise(fallback)
    else:
        partition = fallback
    ts = F.col("timestamp").cast("timestamp") if "timestamp" in df.columns else F.current_timestamp()
    staged = df.select(
        key.alias("key"),
        value.alias("value"),
        partition.cast("int").alias("partition"),
        ts.alias("timestamp"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
    )
    order = [f"_o{i}" for i in range(len(order_by))]
    if bootstrap_servers:
        if partition_by or order_by:
            # One task sends each partition, so that its order is kept.
            messages = staged.repartition(num_partitions, "partition").sortWithinPartitions("partition", *order).select("key", "value", "partition")
        else:
            messages = staged.select("key", "value")
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
        return

    # Tasks take ranges of the log, so a busy partition is spread over many of them, and row ids rise from range to range.
    if order:
        staged = staged.repartitionByRange("partition", *order).sortWithinPartitions("partition", *order)
    bases = _next_offsets(spark, path, topic)
    base = F.lit(0)
    if bases:
        base = F.coalesce(F.create_map(*[F.lit(x) for pair in bases.items() for x in pair])[F.col("partition")], base)
    out = staged.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (base + F.monotonically_increasing_id()).cast("long").alias("offset"),
        "timestamp",
        F.lit(0).alias("timestampType"),
    )
    if batch_id is None:
        out.write.mode("append").parquet(path)
    else:
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
