"""Jobs over the topic log and the feed's decode quality."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickstream.operators import quality as Q
from tickstream.operators import topiclog as L
from tickstream.operators.decode import distinct_messages
from tickstream.plans.tables import committed_offsets, messages
from tickstream.operators import offsets as O
from tickstream.operators.quote_table import QUOTE_KEY, usable_quotes
from tickstream.sources.parquet_tables import append_new
from tickstream.session import allow_duplicate_json_keys, run_folder


def landed_message_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return L.landed_message_dedupe(messages(spark, folder))


def unchanged_snapshot_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return L.unchanged_snapshot_dedupe(messages(spark, folder))


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return L.partition_offset_gaps(messages(spark, folder))


def late_message_report(spark: SparkSession, folder: str, threshold_s: float = 60.0) -> DataFrame:
    return L.late_message_report(messages(spark, folder), threshold_s)


def compacted_topic_view(spark: SparkSession, folder: str) -> DataFrame:
    return L.compacted_topic_view(messages(spark, folder))


def feed_staleness(spark: SparkSession, folder: str) -> DataFrame:
    return L.feed_staleness(messages(spark, folder))


def feed_throughput_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return L.feed_throughput_hourly(messages(spark, folder))


def message_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.message_size_profile(messages(spark, folder))


def empty_snapshot_runs(spark: SparkSession, folder: str, min_run: int = 3) -> DataFrame:
    return L.empty_snapshot_runs(messages(spark, folder), min_run)


def replay_time_range(
    spark: SparkSession, folder: str, start: str = "2026-03-09T00:00:00Z", end: str = "2026-03-10T00:00:00Z"
) -> DataFrame:
    return L.replay_time_range(messages(spark, folder), start, end)


def topic_archive_by_hour(spark: SparkSession, folder: str, archive_path: str | None = None) -> DataFrame:
    """Writes the archive partitioned by dt and hour and returns it read back."""
    path = archive_path or run_folder(spark, "topic_archive")
    L.write_archive(messages(spark, folder), path)
    return spark.read.option("basePath", path).parquet(path).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "dt", "hour"
    )


def message_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.message_outcome_report(messages(spark, folder))


def bad_message_quarantine(
    spark: SparkSession, folder: str, quotes_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Writes good messages' quotes and the quarantine; returns the quarantine read back."""
    quotes_path = quotes_path or run_folder(spark, "quarantine_quotes")
    quarantine_path = quarantine_path or run_folder(spark, "quarantine")
    src = distinct_messages(messages(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = Q.quarantine_split(src)
        good.write.mode("append").parquet(quotes_path)
        bad.write.mode("append").parquet(quarantine_path)
    finally:
        src.unpersist()
    return spark.read.parquet(quarantine_path)


def schema_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return Q.schema_drift_keys(messages(spark, folder))


def field_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return Q.field_type_violations(messages(spark, folder))


def symbol_text_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return Q.symbol_text_anomalies(messages(spark, folder))


def price_move_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return Q.price_move_consistency(messages(spark, folder))


def topic_message_inspect(spark: SparkSession, folder: str) -> DataFrame:
    return Q.inspect_messages(messages(spark, folder))


def consumer_lag_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    return O.consumer_lag_by_partition(committed_offsets(spark, folder), messages(spark, folder))


def committed_offset_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    return O.committed_offset_rewinds(committed_offsets(spark, folder))


def quote_stream_restart(spark: SparkSession, folder: str, query_name: str = "quotes_to_parquet") -> DataFrame:
    return O.resume_decode(committed_offsets(spark, folder), messages(spark, folder), query_name)


def quote_table_daily(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The table that analysts query: every usable quote once, stored by day; returns it.

    ``path`` also takes the quarantine of unusable quotes.  A later call with the same
    path adds the quotes of new messages.
    """
    run = path or run_folder(spark, "quote_table")
    usable, unusable = usable_quotes(messages(spark, folder))
    append_new(unusable, f"{run}/quarantine", QUOTE_KEY)
    return append_new(usable, f"{run}/quotes", QUOTE_KEY, partition_by=["day"])
