"""Market analytics against direct pandas computations over the same decoded quotes."""

import math
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstream.operators import market as M
from tickstream.operators.decode import decoded_quotes, symbol_mentions
from tickstream.sources.topics import read_topic

ORDER = ["timestamp", "offset", "pos", "topic", "partition"]


@pytest.fixture(scope="module")
def quotes(spark, data_dir):
    q = decoded_quotes(read_topic(spark, f"{data_dir}/odd/quote_messages.parquet")).persist()
    yield q
    q.unpersist()


def _finite(x):
    return x is not None and not (isinstance(x, float) and (math.isnan(x) or math.isinf(x)))


def test_latest_quote(quotes):
    pdf = quotes.toPandas().sort_values(ORDER, kind="stable")
    expected = pdf.groupby("symbol").tail(1).set_index("symbol")
    got = {r["symbol"]: r for r in M.latest_quote_per_symbol(quotes).collect()}
    assert set(got) == set(expected.index)
    for sym, row in expected.iterrows():
        assert got[sym]["offset"] == row["offset"] and got[sym]["topic"] == row["topic"]


def test_return_series(quotes):
    pdf = quotes.toPandas()
    pdf = pdf[pdf["price"].map(_finite) & (pdf["price"] > 0)].sort_values(ORDER, kind="stable")
    pdf["prev"] = pdf.groupby("symbol")["price"].shift(1)
    pdf = pdf.dropna(subset=["prev"])
    expected = {(r.topic, r.partition, r.offset, r.pos): math.log(r.price / r.prev) for r in pdf.itertuples()}
    got = {(r["topic"], r["partition"], r["offset"], r["pos"]): r["ret"] for r in M.quote_return_series(quotes).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)


def test_ohlc_minute(quotes):
    pdf = quotes.toPandas()
    pdf = pdf[pdf["price"].map(_finite)].sort_values(ORDER, kind="stable")
    pdf["minute"] = pdf["timestamp"].dt.floor("min")
    exp = pdf.groupby(["symbol", "minute"])["price"].agg(["first", "max", "min", "last", "count"])
    got = {(r["symbol"], r["window_start"]): r for r in M.quote_ohlc_minute(quotes).collect()}
    assert len(got) == len(exp)
    for (sym, minute), row in exp.iterrows():
        g = got[(sym, minute.to_pydatetime())]
        assert (g["open"], g["high"], g["low"], g["close"], g["n_quotes"]) == (
            row["first"], row["max"], row["min"], row["last"], row["count"]
        )


def test_rolling_window(quotes):
    pdf = quotes.toPandas()
    pdf = pdf[pdf["price"].map(_finite)]
    got = {(r["topic"], r["partition"], r["offset"], r["pos"]): r for r in M.rolling_price_stats(quotes).collect()}
    assert len(got) == len(pdf)
    for sym, grp in list(pdf.groupby("symbol"))[:40]:
        ts = grp["timestamp"].astype("int64").to_numpy()
        prices = grp["price"].to_numpy()
        for (_, r), now in zip(grp.iterrows(), ts):
            inside = prices[(ts > now - 3_600_000_000_000) & (ts <= now)]
            g = got[(r.topic, r.partition, r.offset, r.pos)]
            assert g["n_window"] == len(inside)
            assert abs(g["mean_1h"] - np.mean(inside)) < 1e-9


def test_rolling_window_with_very_many_quotes(spark):
    """The time must not grow with the number of quotes in a window."""
    n = 240_000
    t = F.timestamp_micros(F.lit(1_772_000_000_000_000) + F.col("id") * 30_000)
    quotes = spark.range(n).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(0).alias("pos"), F.lit("A").alias("symbol"), t.alias("timestamp"), (F.col("id") % 7 + 1e6).alias("price"))
    start = time.monotonic()
    got = M.rolling_price_stats(quotes).orderBy("offset").toPandas()
    assert time.monotonic() - start < 60
    assert (got["n_window"] == np.minimum(np.arange(n) + 1, 120_000)).all()
    for i in (0, 5, 119_999, 120_000, 200_003):
        inside = np.arange(max(0, i - 119_999), i + 1) % 7 + 1e6
        assert abs(got["mean_1h"][i] - inside.mean()) < 1e-6 and abs(got["std_1h"][i] - inside.std()) < 1e-6


def test_activity_counts_messages_without_sorting_quotes(spark, data_dir):
    messages = read_topic(spark, f"{data_dir}/odd/quote_messages.parquet")
    twice = messages.limit(1).select(*[F.lit(b'[{"symbol": "zz9"}, {"symbol": " ZZ9"}, null, {"symbol": " "}, {"symbol": "yy9"}]').alias(c) if c == "value" else (F.lit(-5).cast("long").alias(c) if c == "offset" else F.col(c)) for c in messages.columns])
    messages = messages.unionByName(twice).unionByName(twice)
    pdf = decoded_quotes(messages).toPandas()
    pdf["hour"], pdf["key"] = pdf["timestamp"].dt.floor("h"), pdf["key"].map(lambda k: None if k is None else bytes(k))
    pdf["message"] = list(zip(pdf["topic"], pdf["partition"], pdf["offset"]))
    by_hour = M.symbol_activity_hourly(symbol_mentions(messages))
    want = {(s, h.to_pydatetime(), len(g), g["message"].nunique(), g["key"].nunique()) for (s, h), g in pdf.groupby(["symbol", "hour"])}
    assert {tuple(r) for r in by_hour.collect()} == want
    counts = sorted((-g["message"].nunique(), s, len(g)) for s, g in pdf.groupby("symbol"))[:20]
    top = M.top_active_symbols(symbol_mentions(messages))
    assert [(-r["n_messages"], r["symbol"], r["n_quotes"]) for r in top.orderBy("rank").collect()] == counts
    for df in (by_hour, top):
        assert not re.search(r"SortAggregate\(key=\[symbol", df._jdf.queryExecution().executedPlan().toString())
