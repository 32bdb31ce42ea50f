"""Price alerts: when a symbol's move since the previous close passes a threshold, and when it falls back.

A quote's state is ``up``, ``down`` or ``calm``; an alert is a quote whose state differs
from the one before it.  A late message can make an alert, move one or take one back, so
alerts are kept by symbol and hour of event time: the stream holds the quotes of each open
hour, and whenever one arrives the hour's alerts are written anew.  Whether an hour's
first quote is an alert depends on the hour before; ``current_alerts`` settles that from
one row for each symbol and hour.  So a symbol with a large share of all quotes is
handled hour by hour, and closed hours leave the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.decode import with_clean_symbol
from tickstream.operators.market import finite
from tickstream.streaming.jobs import DEFAULT_DELAY, decode_with_envelope, dedupe_messages

HOUR_KEYS = ["symbol", "hour"]
_ORDER = ["timestamp", "offset", "pos", "topic", "partition"]


def hourly_alerts(stream: DataFrame, threshold: float = 5.0, delay: str = DEFAULT_DELAY) -> DataFrame:
    """For each symbol and hour: its first quote, its last state, and the quotes in between that change the state.

    Run it in update mode and keep the latest row of each symbol and hour.  Quotes more than
    ``delay`` behind the newest timestamp may be dropped.
    """
    rows = with_clean_symbol(decode_with_envelope(dedupe_messages(stream, delay))).where(finite("changesPercentage"))
    move = F.col("changesPercentage")
    state = F.when(move >= threshold, "up").when(move <= -threshold, "down").otherwise("calm")
    quote = F.struct(*_ORDER, "changesPercentage", "price", state.alias("state"))
    hours = rows.groupBy(F.window("timestamp", "1 hour").alias("w"), "symbol").agg(F.sort_array(F.collect_list(quote)).alias("quotes"))
    before = F.transform("quotes", lambda q, i: q.withField("prev_state", F.when(i > 0, F.get("quotes", i - 1)["state"])))
    return hours.select(
        "symbol",
        F.col("w.start").alias("hour"),
        F.get(before, F.lit(0)).alias("first"),
        F.element_at("quotes", -1)["state"].alias("last_state"),
        F.filter(before, lambda q: q["prev_state"] != q["state"]).alias("changes"),
    )


def current_alerts(hours: DataFrame) -> DataFrame:
    """One row for each quote whose state differs from that of the symbol's quote before it, calm before the first."""
    earlier = F.lag("last_state", 1, "calm").over(Window.partitionBy("symbol").orderBy("hour"))
    first = F.col("first").withField("prev_state", F.col("earlier"))
    opening = F.when(F.col("earlier") != F.col("first.state"), F.array(first)).otherwise(F.array().cast(hours.schema["changes"].dataType))
    alerts = hours.withColumn("earlier", earlier).select("symbol", F.explode(F.concat(opening, "changes")).alias("a"))
    return alerts.select("a.topic", "a.partition", "a.offset", "a.pos", "symbol", "a.timestamp", "a.changesPercentage", "a.price", "a.prev_state", "a.state")
