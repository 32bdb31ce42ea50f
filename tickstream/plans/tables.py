"""Readers for the landed tables of a feed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstream.sources.topics import read_table, read_topic


def topic_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/quote_messages.parquet"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed quote topic (envelope columns)."""
    return read_topic(spark, topic_path(folder))


def poll_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "poll_responses")


def endpoints(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "endpoints")


def typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "typed_lines")


def committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "committed_offsets")


def live_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "live_quotes")


def symbol_sectors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "symbol_sectors")
