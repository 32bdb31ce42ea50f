"""Consumer progress: committed offsets of streaming queries against the topic log."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.decode import decode_messages, distinct_messages
from tickstream.schemas import MESSAGE_ID

TP = ("topic", "partition")


def last_batch_commits(commits: DataFrame) -> DataFrame:
    """Per query, the rows of its greatest batch_id (copies removed)."""
    c = commits.dropDuplicates(["query_name", "batch_id", "topic", "partition"])
    last = c.groupBy("query_name").agg(F.max("batch_id").alias("batch_id"))
    return c.join(last, ["query_name", "batch_id"]).select(
        "query_name", "batch_id", "topic", "partition", "committed_offset"
    )


def consumer_lag_by_partition(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """How far each query's last commit is behind every topic partition.

    Partitions of the topic the last batch does not list count as unread.
    The per-partition message counts come from one grouped pass; the
    comparison with commit positions joins messages to the (small) commit
    table on topic and partition.
    """
    last = last_batch_commits(commits)
    ids = distinct_messages(messages.select(*MESSAGE_ID))
    ends = ids.groupBy(*TP).agg((F.max("offset") + 1).alias("end_offset"), F.count(F.lit(1)).alias("_n_all"))
    listed = last.select("query_name", "batch_id", *TP, "committed_offset")
    # The list of queries is one small array, attached to every partition by a
    # scalar subquery and exploded.
    query_list = last.select(F.collect_set(F.struct("query_name", "batch_id"))).scalar()
    unlisted = (
        ends.select(*TP, F.explode(query_list).alias("q"))
        .select("q.query_name", "q.batch_id", *TP)
        .join(listed.select("query_name", *TP), ["query_name", *TP], "left_anti")
        .withColumn("committed_offset", F.lit(None).cast("long"))
    )
    rows = listed.unionByName(unlisted)
    behind = (
        ids.join(listed, list(TP))
        .where(F.col("offset") >= F.col("committed_offset"))
        .groupBy("query_name", *TP)
        .agg(F.count(F.lit(1)).alias("_n_behind"))
    )
    out = rows.join(ends, list(TP), "left").join(behind, ["query_name", *TP], "left")
    lag = F.when(F.col("committed_offset").isNull(), F.coalesce(F.col("_n_all"), F.lit(0))).otherwise(
        F.coalesce(F.col("_n_behind"), F.lit(0))
    )
    return out.select(
        "query_name", "topic", "partition", "batch_id", "committed_offset", "end_offset",
        lag.cast("long").alias("lag_messages"),
    )


def committed_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose offset for a partition is smaller than the query's previous commit for it."""
    c = commits.dropDuplicates(["query_name", "batch_id", "topic", "partition"])
    w = Window.partitionBy("query_name", *TP).orderBy("batch_id")
    c = c.withColumn("prev_batch_id", F.lag("batch_id").over(w)).withColumn(
        "prev_offset", F.lag("committed_offset").over(w)
    )
    return c.where(F.col("committed_offset") < F.col("prev_offset")).select(
        "query_name", "topic", "partition", "batch_id", "committed_offset", "prev_batch_id", "prev_offset"
    )


def resume_positions(commits: DataFrame, query_name: str) -> DataFrame:
    """(topic, partition, start_offset) from the query's last committed batch."""
    last = last_batch_commits(commits).where(F.col("query_name") == query_name)
    return last.select(*TP, F.col("committed_offset").alias("start_offset"))


def kafka_starting_offsets(positions: DataFrame) -> str:
    """The ``startingOffsets`` JSON for Kafka from resume positions (one row per partition)."""
    spec: dict[str, dict[str, int]] = {}
    for r in positions.collect():
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(spec)


def read_from_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after each partition's start offset; unlisted partitions from their start."""
    joined = messages.join(positions, list(TP), "left")
    keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return joined.where(keep).drop("start_offset")


def resume_decode(commits: DataFrame, messages: DataFrame, query_name: str) -> DataFrame:
    """Quotes of the messages a stopped query had not processed, from its last commit on."""
    todo = read_from_positions(messages.select("value", *MESSAGE_ID, "timestamp"), resume_positions(commits, query_name))
    rows = decode_messages(todo, keep=[*MESSAGE_ID, "timestamp"], with_pos=True)
    return rows.withColumn("pos", F.col("pos").cast("int"))


# Reference SQL (DuckDB) stating what the consumer-progress operators return.

COMMITTED_OFFSET_REWINDS_SQL = """
WITH c AS (SELECT DISTINCT query_name, batch_id, topic, "partition", committed_offset FROM committed_offsets),
l AS (
  SELECT *, lag(batch_id) OVER w AS prev_batch_id, lag(committed_offset) OVER w AS prev_offset
  FROM c WINDOW w AS (PARTITION BY query_name, topic, "partition" ORDER BY batch_id)
)
SELECT query_name, topic, "partition", batch_id, committed_offset, prev_batch_id, prev_offset
FROM l WHERE committed_offset < prev_offset
"""

CONSUMER_LAG_BY_PARTITION_SQL = """
WITH c AS (SELECT DISTINCT query_name, batch_id, topic, "partition", committed_offset FROM committed_offsets),
lb AS (SELECT query_name, max(batch_id) AS batch_id FROM c GROUP BY query_name),
lastc AS (SELECT c.* FROM c JOIN lb USING (query_name, batch_id)),
m AS (SELECT DISTINCT topic, "partition", "offset" FROM quote_messages),
tp AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM m GROUP BY topic, "partition"),
r AS (
  SELECT query_name, batch_id, topic, "partition", committed_offset FROM lastc
  UNION ALL
  SELECT lb.query_name, lb.batch_id, tp.topic, tp."partition", NULL
  FROM lb CROSS JOIN tp
  WHERE NOT EXISTS (SELECT 1 FROM lastc x WHERE x.query_name = lb.query_name
                    AND x.topic = tp.topic AND x."partition" = tp."partition")
)
SELECT r.query_name, r.topic, r."partition", r.batch_id, r.committed_offset, tp.end_offset,
       (SELECT count(*) FROM m WHERE m.topic = r.topic AND m."partition" = r."partition"
          AND (r.committed_offset IS NULL OR m."offset" >= r.committed_offset)) AS lag_messages
FROM r LEFT JOIN tp ON tp.topic = r.topic AND tp."partition" = r."partition"
"""
