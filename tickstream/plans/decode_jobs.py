"""Decode jobs over the landed quote topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import decode as D
from tickstream.schemas import MESSAGE_ID
from tickstream.plans.tables import messages


def quote_topic_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every message on the topic decoded into flat quote rows (copies kept)."""
    return D.decode_messages(messages(spark, folder))


def payload_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as UTF-8 text next to its identity."""
    return D.payload_to_text(messages(spark, folder), keep=list(MESSAGE_ID))


def parse_json_array(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct message: record count, null elements and first symbol."""
    msgs = D.distinct_messages(messages(spark, folder).select(*MESSAGE_ID, "value"))
    parsed = D.parse_json_array(D.payload_to_text(msgs, keep=list(MESSAGE_ID)), keep=list(MESSAGE_ID))
    rec = F.col(D.RECORDS)
    return parsed.select(
        *MESSAGE_ID,
        F.when(rec.isNotNull(), F.size(rec)).cast("int").alias("n_records"),
        F.when(rec.isNotNull(), F.size(F.filter(rec, lambda r: r.isNull()))).cast("int").alias("n_null_elements"),
        F.try_element_at(rec, F.lit(1))["symbol"].alias("first_symbol"),
    )


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per decoded element of each distinct message, with its position."""
    msgs = D.distinct_messages(messages(spark, folder).select(*MESSAGE_ID, "value"))
    rows = D.decode_messages(msgs, keep=list(MESSAGE_ID), with_pos=True)
    return rows.select(*MESSAGE_ID, F.col("pos").cast("int"), "symbol")
