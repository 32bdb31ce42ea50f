"""Quotes as analysts use them: each once, symbols in one spelling, unusable ones set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.timecols import utc_date
from tickstream.operators.decode import decode_messages, distinct_messages, normalize_symbol
from tickstream.operators.market import finite
from tickstream.schemas import MESSAGE_ID, QUOTE_FIELDS

QUOTE_KEY = (*MESSAGE_ID, "pos")


def usable_quotes(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable quotes with their UTC ``day``, and the others as decoded with a ``reason``.

    A quote needs a symbol that is not blank (else ``no_symbol``) and a finite price
    (else ``no_price``).  Together both frames hold every decoded row once.
    """
    rows = decode_messages(distinct_messages(messages), keep=[*MESSAGE_ID, "timestamp"], with_pos=True)
    rows = rows.withColumn("pos", F.col("pos").cast("int"))
    clean = normalize_symbol("symbol")
    reason = F.when(F.coalesce(F.length(clean), F.lit(0)) == 0, "no_symbol").when(~F.coalesce(finite("price"), F.lit(False)), "no_price")
    rows = rows.withColumn("reason", reason)
    good = rows.where(F.col("reason").isNull()).withColumn("symbol", clean)
    return good.select(utc_date("timestamp").alias("day"), *MESSAGE_ID, "timestamp", "pos", *QUOTE_FIELDS), rows.where(F.col("reason").isNotNull())
