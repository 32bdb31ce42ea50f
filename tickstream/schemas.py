"""Schemas shared by every job: the quote record, the topic envelope, the poll record."""

from pyspark.sql import types as T

# The quote record, in the field order the decoded rows carry.
QUOTE_FIELDS = ("symbol", "name", "change", "price", "changesPercentage")

QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("change", T.DoubleType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("changesPercentage", T.DoubleType(), True),
    ]
)

# For jobs that only ask which symbols are quoted.
SYMBOL_SCHEMA = T.StructType([T.StructField("symbol", T.StringType(), True)])

# The day's traded volume so far, which only some feeds send.
VOLUME_SCHEMA = T.StructType([T.StructField("symbol", T.StringType(), True), T.StructField("volume", T.DoubleType(), True)])

# A snapshot is a JSON array of quote records.
SNAPSHOT_SCHEMA = T.ArrayType(QUOTE_SCHEMA, True)

# Columns of a message as Spark's Kafka source exposes it; topic folders use the same.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE_SCHEMA.fields)

# Identity of a broker message.
MESSAGE_ID = ("topic", "partition", "offset")

# One HTTP fetch, as the poll source emits it.
POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll", T.LongType(), True),
        T.StructField("endpoint", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("elapsed_ms", T.IntegerType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)
