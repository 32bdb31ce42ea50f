"""Decoding topic messages into quote rows.

The chain is ``payload_to_text -> parse_json_array -> explode_records ->
flatten_record``.  Each step is a plain projection or generator, so the same
functions run on batch and streaming frames and the whole chain compiles into
one narrow stage with no shuffle.

Parsing is Spark's lenient JSON reader with no options: single quotes, bare
NaN/Infinity, trailing text after a complete value and repeated keys (last one
wins) are accepted; a bare object is read as an array of one; a wrong-typed
double field becomes null; a number or object in a string field keeps its
JSON text; an array with an element that is neither object nor null yields
nothing.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.functions.payload import utf8_text
from tickstream.schemas import MESSAGE_ID, QUOTE_FIELDS, QUOTE_SCHEMA, SYMBOL_SCHEMA

RECORDS = "records"
RECORD = "data"

# Outcomes of decoding one message, in the order they are tested.
OUTCOMES = ("no_value", "empty_array", "dropped", "all_null", "quotes")


def snapshot_type(schema: T.StructType = QUOTE_SCHEMA) -> T.ArrayType:
    return T.ArrayType(schema, True)


def parse_records(text: Column, schema: T.StructType = QUOTE_SCHEMA) -> Column:
    """Array of records parsed leniently from a text column (null when nothing decodes)."""
    return F.from_json(text, snapshot_type(schema))


def payload_to_text(df: DataFrame, keep: Sequence[str] = (), name: str = "json_string") -> DataFrame:
    """The payload read as UTF-8 text, named ``json_string``; only ``keep`` columns stay."""
    return df.select(*keep, utf8_text("value").alias(name))


def parse_json_array(
    df: DataFrame,
    schema: T.StructType = QUOTE_SCHEMA,
    keep: Sequence[str] = (),
    text_col: str = "json_string",
) -> DataFrame:
    """Adds ``records``: the text parsed as an array of ``schema`` records."""
    return df.select(*keep, parse_records(F.col(text_col), schema).alias(RECORDS))


def explode_records(df: DataFrame, keep: Sequence[str] = (), with_pos: bool = False) -> DataFrame:
    """One row per record; null and empty arrays give no rows.

    With ``with_pos`` the 0-based array position is kept as ``pos``.
    """
    # The outer generator plus a position test gives exactly explode's rows (a
    # null element still has a position) without the size(...) > 0 filter
    # Spark infers for explode, which would parse every payload a second time.
    rows = df.select(*keep, F.posexplode_outer(RECORDS).alias("pos", RECORD)).where(F.col("pos").isNotNull())
    return rows if with_pos else rows.drop("pos")


def flatten_record(df: DataFrame, keep: Sequence[str] = (), fields: Iterable[str] = QUOTE_FIELDS) -> DataFrame:
    """Lifts the record's fields to top-level columns, in schema order."""
    return df.select(*keep, *[F.col(f"{RECORD}.{f}").alias(f) for f in fields])


def decode_messages(
    df: DataFrame,
    schema: T.StructType = QUOTE_SCHEMA,
    keep: Sequence[str] = (),
    with_pos: bool = False,
) -> DataFrame:
    """Topic messages to flat records: the flagship decode, for batches and streams.

    With empty ``keep`` and ``with_pos`` False the output is exactly the
    record's fields, one row per decoded element; nothing is deduplicated.
    """
    keep = list(keep)
    text = payload_to_text(df, keep=keep)
    parsed = parse_json_array(text, schema, keep=keep)
    exploded = explode_records(parsed, keep=keep, with_pos=with_pos)
    extra = keep + (["pos"] if with_pos else [])
    return flatten_record(exploded, keep=extra, fields=[f.name for f in schema.fields])


def with_records(df: DataFrame, schema: T.StructType = QUOTE_SCHEMA) -> DataFrame:
    """Adds ``records`` (the parsed array) next to every existing column."""
    return df.withColumn(RECORDS, parse_records(utf8_text("value"), schema))


def record_is_all_null(record: Column) -> Column:
    """True when a record is null or all five quote fields are null."""
    cond = record.isNull()
    every = None
    for f in QUOTE_FIELDS:
        c = record[f].isNull()
        every = c if every is None else (every & c)
    return cond | every


def outcome_columns(records: Column, value: Column) -> tuple[Column, Column]:
    """(outcome, n_rows) of a message from its parsed records and raw value."""
    n_rows = F.when(records.isNull(), F.lit(0)).otherwise(F.size(records)).cast("long")
    outcome = (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("no_value"))
        .when(records.isNotNull() & (F.size(records) == 0), F.lit("empty_array"))
        .when(records.isNull(), F.lit("dropped"))
        .when(F.forall(records, record_is_all_null), F.lit("all_null"))
        .otherwise(F.lit("quotes"))
    )
    return outcome, n_rows


def with_outcome(df: DataFrame) -> DataFrame:
    """Adds ``records``, ``outcome`` and ``n_rows`` to a frame of messages."""
    parsed = with_records(df)
    outcome, n_rows = outcome_columns(F.col(RECORDS), F.col("value"))
    return parsed.withColumn("outcome", outcome).withColumn("n_rows", n_rows)


def distinct_messages(df: DataFrame) -> DataFrame:
    """Each broker message once: landed copies share (topic, partition, offset)."""
    return df.dropDuplicates(list(MESSAGE_ID))


def normalize_symbol(col) -> Column:
    """Symbol trimmed of white space (Unicode included) and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def with_clean_symbol(rows: DataFrame) -> DataFrame:
    """The rows with a symbol, trimmed and upper-cased; ``raw_symbol`` keeps it as decoded."""
    rows = rows.withColumn("raw_symbol", F.col("symbol")).withColumn("symbol", normalize_symbol("symbol"))
    return rows.where(F.col("symbol").isNotNull() & (F.length("symbol") > 0))


def decoded_quotes(messages: DataFrame, dedupe: bool = True, schema: T.StructType = QUOTE_SCHEMA) -> DataFrame:
    """Quotes for market analytics.

    Rows decoded from distinct messages, timed by the message timestamp, with
    the envelope (topic, partition, offset, timestamp, key), the element
    position ``pos``, the symbol trimmed and upper-cased and rows without a
    symbol dropped.  ``raw_symbol`` keeps the symbol as decoded.  ``schema``
    names the fields to decode, ``symbol`` among them.
    """
    keep = ["key", *MESSAGE_ID, "timestamp"]
    parsed = parse_json_array(payload_to_text(messages, keep), schema, keep)
    # Copies go after parsing, so only the wanted fields are shuffled and not the payloads.
    parsed = distinct_messages(parsed) if dedupe else parsed
    rows = explode_records(parsed, keep, with_pos=True)
    return with_clean_symbol(flatten_record(rows, [*keep, "pos"], schema.fieldNames()))


def symbol_mentions(messages: DataFrame) -> DataFrame:
    """Every quote of the distinct messages as (key, topic, partition, offset, timestamp, symbol, first).

    These are the rows of ``decoded_quotes``; ``first`` is true for one quote of
    each symbol in a message, so messages can be counted without grouping by them.
    """
    keep = ["key", *MESSAGE_ID, "timestamp"]
    parsed = parse_json_array(payload_to_text(messages, keep), SYMBOL_SCHEMA, keep)
    symbols = F.filter(F.transform(RECORDS, lambda r: normalize_symbol(r["symbol"])), lambda s: F.length(s) > 0)
    parsed = distinct_messages(parsed.select(*keep, F.sort_array(symbols).alias("symbols")))
    marked = F.transform("symbols", lambda s, i: F.struct(s.alias("symbol"), (~s.eqNullSafe(F.get("symbols", i - 1))).alias("first")))
    # As in explode_records, the outer generator keeps Spark from building the array twice.
    return parsed.select(*keep, F.explode_outer(marked).alias("m")).where("m IS NOT NULL").select(*keep, "m.symbol", "m.first")
