"""Encoding rows as topic messages: snapshots (JSON arrays) and single records."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions.payload import utf8_text
from tickstream.functions.timecols import utc_hour
from tickstream.schemas import QUOTE_FIELDS

# to_json writes non-finite doubles as quoted strings; bare tokens parse back
# as numbers in both Spark's reader and standard lenient readers.
_QUOTED_NON_FINITE = r'"(change|price|changesPercentage)":"(NaN|Infinity|-Infinity)"'
JSON_OPTIONS = {"ignoreNullFields": "false"}
RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def quotes_json(records: Column) -> Column:
    """JSON array text of quote structs, nulls written as null, NaN/Infinity bare."""
    return F.regexp_replace(F.to_json(records, JSON_OPTIONS), _QUOTED_NON_FINITE, "\"$1\":$2")


def encode_snapshots(
    rows: DataFrame,
    by: Sequence[Column],
    order_by: Sequence[str],
    fields: Sequence[str] = QUOTE_FIELDS,
) -> DataFrame:
    """One message per group: its rows as a JSON array ordered by ``order_by``.

    Output columns: the group columns, ``records`` (the ordered structs),
    ``n_records`` and ``value`` (UTF-8 JSON bytes).  Sorting happens on the
    collected array, so no global sort is needed.
    """
    sort_key = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    item = F.struct(sort_key.alias("k"), F.struct(*[F.col(f) for f in fields]).alias("r"))
    grouped = rows.groupBy(*by).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    records = F.transform("_items", lambda x: x["r"])
    out = grouped.withColumn("records", records).drop("_items")
    return out.withColumn("n_records", F.size("records").cast("long")).withColumn(
        "value", F.encode(quotes_json(F.col("records")), "UTF-8")
    )


def encode_snapshot_by_feed_hour(rows: DataFrame) -> DataFrame:
    """Decoded rows packed per feed (message key as text) and UTC hour."""
    keyed = rows.withColumn("feed", utf8_text("key")).withColumn("hour", utc_hour("timestamp"))
    packed = encode_snapshots(keyed, [F.col("feed"), F.col("hour")], ["timestamp", "offset", "pos"])
    return packed.select(
        "feed",
        "hour",
        "n_records",
        F.col("records")[0]["symbol"].alias("first_symbol"),
        F.element_at("records", -1)["symbol"].alias("last_symbol"),
        "value",
    )


def encode_records(df: DataFrame, options: dict | None = None) -> DataFrame:
    """One JSON-object message per row holding every column by name, nulls included."""
    opts = dict(RECORD_JSON_OPTIONS if options is None else options)
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(F.to_json(F.struct("*"), opts), "UTF-8").alias("value"))


def decode_records(messages: DataFrame, schema, options: dict | None = None) -> DataFrame:
    """Rows back from JSON-object messages written by ``encode_records``."""
    opts = dict(RECORD_JSON_OPTIONS if options is None else options)
    return messages.select(F.from_json(utf8_text("value"), schema, opts).alias("r")).select("r.*")
