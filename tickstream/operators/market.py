"""Market analytics over decoded quotes.

The functions take the output of ``decoded_quotes`` (distinct messages,
symbol trimmed and upper-cased, rows without symbol dropped) unless they say otherwise.  The order of
quotes is timestamp, offset, pos, topic, partition; "first" and "last" are
taken with ``min_by``/``max_by`` over that order, which Spark aggregates
partially on the map side, so a hot symbol costs no single large task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.timecols import seconds_between, utc_date, utc_hour, utc_minute
from tickstream.operators.ordered import ordered_scan
from tickstream.schemas import MESSAGE_ID

QUOTE_ORDER = ("timestamp", "offset", "pos", "topic", "partition")
_HOUR_MICROS = 3_600_000_000


def quote_order() -> Column:
    return F.struct(*[F.col(c) for c in QUOTE_ORDER])


def finite(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(math.inf))


def usable_price(quotes: DataFrame, positive: bool = False) -> DataFrame:
    cond = finite("price")
    if positive:
        cond = cond & (F.col("price") > 0)
    return quotes.where(cond)


def latest_quote_per_symbol(quotes: DataFrame, *within: str) -> DataFrame:
    """The newest quote of every symbol with its message identity, for each value of the ``within`` columns if any are given."""
    cols = ["name", "change", "price", "changesPercentage", "timestamp", "topic", "partition", "offset"]
    newest = quotes.groupBy("symbol", *within).agg(F.max_by(F.struct(*cols), quote_order()).alias("q"))
    return newest.select("symbol", *within, *[F.col(f"q.{c}").alias(c) for c in cols])


def symbol_name_changes(quotes: DataFrame) -> DataFrame:
    """Every name a symbol carried, when it was seen, and how many names the symbol had."""
    named = quotes.where(F.col("name").isNotNull())
    per_name = named.groupBy("symbol", "name").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_quotes"),
    )
    n_names = per_name.groupBy("symbol").agg(F.count(F.lit(1)).cast("int").alias("n_names"))
    return per_name.join(n_names, "symbol")


def ohlc(quotes: DataFrame, bucket: Column) -> DataFrame:
    """Open, high, low, close and count per symbol and time bucket over usable prices."""
    priced = usable_price(quotes).withColumn("window_start", bucket)
    return priced.groupBy("symbol", "window_start").agg(
        F.min_by("price", quote_order()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", quote_order()).alias("close"),
        F.count(F.lit(1)).alias("n_quotes"),
    )


def quote_ohlc_minute(quotes: DataFrame) -> DataFrame:
    return ohlc(quotes, utc_minute("timestamp"))


def quote_ohlc_hourly(quotes: DataFrame) -> DataFrame:
    return ohlc(quotes, utc_hour("timestamp"))


def symbol_activity_hourly(mentions: DataFrame) -> DataFrame:
    """Quotes, messages and feeds per symbol and UTC hour, from the output of ``symbol_mentions``."""
    per_feed = mentions.groupBy("symbol", utc_hour("timestamp").alias("hour"), "key").agg(
        F.count(F.lit(1)).alias("n_quotes"), F.count_if("first").alias("n_messages")
    )
    return per_feed.groupBy("symbol", "hour").agg(
        F.sum("n_quotes").alias("n_quotes"),
        F.sum("n_messages").alias("n_messages"),
        F.count("key").alias("n_feeds"),
    )


def top_movers_per_hour(quotes: DataFrame, k: int = 10) -> DataFrame:
    """Ten biggest gainers and losers per UTC hour by the symbol's last percentage move."""
    moves = quotes.where(finite("changesPercentage")).withColumn("hour", utc_hour("timestamp"))
    last = moves.groupBy("hour", "symbol").agg(
        F.max_by(F.struct("changesPercentage", "price"), quote_order()).alias("q")
    ).select("hour", "symbol", "q.changesPercentage", "q.price")
    sides = []
    for side, order in (("gainer", F.col("changesPercentage").desc()), ("loser", F.col("changesPercentage").asc())):
        w = Window.partitionBy("hour").orderBy(order, F.col("symbol").asc())
        ranked = last.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        sides.append(ranked.withColumn("side", F.lit(side)))
    out = sides[0].unionByName(sides[1])
    return out.select("hour", "side", F.col("rank").cast("int"), "symbol", "changesPercentage", "price")


def top_active_symbols(mentions: DataFrame, k: int = 20) -> DataFrame:
    """The symbols in the most messages over the whole feed, ranked, from the output of ``symbol_mentions``."""
    per_symbol = mentions.groupBy("symbol").agg(F.count_if("first").alias("n_messages"), F.count(F.lit(1)).alias("n_quotes"))
    top = per_symbol.orderBy(F.col("n_messages").desc(), F.col("symbol").asc()).limit(k)
    w = Window.orderBy(F.col("n_messages").desc(), F.col("symbol").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "n_messages", "n_quotes")


def _with_previous_quote(quotes: DataFrame, cols: list[str]) -> DataFrame:
    return ordered_scan(quotes, ["symbol"], list(QUOTE_ORDER), previous=cols)


def price_jump_flags(quotes: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Quotes whose price moved more than ``threshold_pct`` from the symbol's previous quote."""
    priced = usable_price(quotes, positive=True).select(*MESSAGE_ID, "pos", "symbol", "timestamp", "price")
    scanned = _with_previous_quote(priced, ["price", "timestamp"])
    jump = (F.col("price") / F.col("prev_price") - 1) * 100
    return (
        scanned.where(F.col("prev_price").isNotNull())
        .withColumn("jump_pct", jump)
        .where(F.abs(F.col("jump_pct")) > threshold_pct)
        .select(
            *MESSAGE_ID,
            F.col("pos").cast("int"),
            "symbol",
            "timestamp",
            F.col("prev_timestamp"),
            "prev_price",
            "price",
            "jump_pct",
        )
    )


def quote_return_series(quotes: DataFrame) -> DataFrame:
    """Quote-to-quote log returns per symbol with the time between the two quotes."""
    priced = usable_price(quotes, positive=True).select(*MESSAGE_ID, "pos", "symbol", "timestamp", "price")
    scanned = _with_previous_quote(priced, ["price", "timestamp"])
    return scanned.where(F.col("prev_price").isNotNull()).select(
        *MESSAGE_ID,
        F.col("pos").cast("int"),
        "symbol",
        "timestamp",
        "price",
        "prev_price",
        F.log(F.col("price") / F.col("prev_price")).alias("ret"),
        seconds_between("timestamp", "prev_timestamp").alias("gap_s"),
    )


def rolling_price_stats(quotes: DataFrame, window_s: int = 3600) -> DataFrame:
    """Trailing window (t - window_s, t] price count, mean and population spread per quote.

    The time axis is cut into buckets of the window length, so a symbol's series
    is split by time rather than held in one task.  A window is the part of its
    quote's bucket up to the quote, and the end of the bucket before.  Both only
    grow while the bucket is read forwards or backwards, so no price is added
    more than twice however many quotes a window has.
    """
    width = window_s * 1_000_000
    priced = usable_price(quotes).select(*MESSAGE_ID, "pos", "symbol", "timestamp", "price")
    priced = priced.withColumn("_t", F.unix_micros("timestamp")).withColumn("_bk", F.floor(F.col("_t") / width))
    own = priced.withColumn("_before", F.lit(None).cast("double"))
    # A quote of the bucket before is in the windows of all quotes earlier than its own time plus the window length.
    before = priced.select("symbol", (F.col("_t") + width).alias("_t"), (F.col("_bk") + 1).alias("_bk"), F.col("price").alias("_before"))
    both = own.unionByName(before, allowMissingColumns=True)
    bucket = Window.partitionBy("symbol", "_bk")
    parts = {
        "price": bucket.orderBy("_t").rangeBetween(Window.unboundedPreceding, 0),
        "_before": bucket.orderBy(F.col("_t").desc()).rangeBetween(Window.unboundedPreceding, -1),
    }
    found = both.select(
        "*", *[f(c).over(w).alias(f"{name}_{c}") for c, w in parts.items() for name, f in (("n", F.count), ("sum", F.sum), ("var", F.var_pop))]
    ).where(F.col("price").isNotNull())
    n, n_before = F.col("n_price"), F.col("n__before")
    total, sum_before = F.col("sum_price"), F.coalesce("sum__before", F.lit(0.0))
    apart = F.coalesce(total / n - sum_before / F.nullif(n_before, F.lit(0)), F.lit(0.0))
    n_window = n + n_before
    squares = n * F.col("var_price") + n_before * F.coalesce("var__before", F.lit(0.0)) + apart * apart * n * n_before / n_window
    stats = found.select("*", n_window.alias("n_window"), ((total + sum_before) / n_window).alias("mean_1h"), F.sqrt(squares / n_window).alias("std_1h"))
    return stats.select(
        *MESSAGE_ID, F.col("pos").cast("int"), "symbol", "timestamp", "price", "n_window", "mean_1h", "std_1h"
    )


def symbol_volatility_daily(quotes: DataFrame) -> DataFrame:
    """Daily realised volatility per symbol from consecutive log returns within the UTC day."""
    priced = usable_price(quotes, positive=True).withColumn("day", utc_date("timestamp"))
    priced = priced.select(*MESSAGE_ID, "pos", "symbol", "timestamp", "price", "day")
    scanned = ordered_scan(priced, ["symbol", "day"], list(QUOTE_ORDER), previous=["price"])
    ret = F.log(F.col("price") / F.col("prev_price"))
    return scanned.withColumn("ret", ret).groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.count("ret").alias("n_returns"),
        F.stddev_samp("ret").alias("vol"),
        F.min_by("price", quote_order()).alias("first_price"),
        F.max_by("price", quote_order()).alias("last_price"),
    )


def hourly_price_grid(quotes: DataFrame) -> DataFrame:
    """Every UTC hour from a symbol's first to its last quote, carrying the last known price."""
    priced = usable_price(quotes).withColumn("hour", utc_hour("timestamp"))
    last = priced.groupBy("symbol", "hour").agg(
        F.max_by(F.struct("price", "timestamp"), quote_order()).alias("q")
    ).select("symbol", "hour", F.col("q.price").alias("h_price"), F.col("q.timestamp").alias("h_asof"))
    span = last.groupBy("symbol").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select(
        "symbol", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    filled = grid.join(last, ["symbol", "hour"], "left")
    w = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "symbol",
        "hour",
        F.last("h_price", ignorenulls=True).over(w).alias("price"),
        F.col("h_asof").isNull().alias("filled"),
        F.last("h_asof", ignorenulls=True).over(w).alias("asof"),
    )


def cross_feed_price_disagreement(quotes: DataFrame, threshold_pct: float = 0.5) -> DataFrame:
    """Symbol-minutes quoted by two or more feeds at prices further apart than ``threshold_pct``."""
    priced = usable_price(quotes, positive=True).where(F.col("key").isNotNull())
    per_minute = priced.withColumn("minute", utc_minute("timestamp")).groupBy("symbol", "minute").agg(
        F.count_distinct("key").alias("n_feeds"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    spread = (F.col("max_price") - F.col("min_price")) / F.col("min_price") * 100
    return (
        per_minute.withColumn("spread_pct", spread)
        .where((F.col("n_feeds") >= 2) & (F.col("spread_pct") > threshold_pct))
        .select("symbol", "minute", "n_feeds", "min_price", "max_price", "spread_pct")
    )


def live_quotes_drift(quotes: DataFrame, live: DataFrame) -> DataFrame:
    """Symbols only on the dashboard, only on the feed, or with a different newest name."""
    feed = quotes.groupBy("symbol").agg(F.max_by(F.struct("name"), quote_order())["name"].alias("feed_name"))
    lv = live.select("symbol", F.col("name").alias("live_name"), F.lit(True).alias("_in_live"))
    fd = feed.withColumn("_in_feed", F.lit(True))
    both = lv.join(fd, "symbol", "full")
    status = (
        F.when(F.col("_in_feed").isNull(), F.lit("live_only"))
        .when(F.col("_in_live").isNull(), F.lit("feed_only"))
        .when(~F.col("live_name").eqNullSafe(F.col("feed_name")), F.lit("renamed"))
    )
    out = both.withColumn("status", status).where(F.col("status").isNotNull())
    case_only = (F.col("status") == "renamed") & F.coalesce(
        F.lower("live_name") == F.lower("feed_name"), F.lit(False)
    )
    return out.select("symbol", "status", "live_name", "feed_name", case_only.alias("case_only"))


def symbol_first_last_seen(quotes: DataFrame, live: DataFrame) -> DataFrame:
    """Per symbol: first and last quote, counts of quotes, messages and feeds, and dashboard presence."""
    per_msg = quotes.groupBy("symbol", *MESSAGE_ID).agg(
        F.count(F.lit(1)).alias("nq"),
        F.min("timestamp").alias("ts_lo"),
        F.max("timestamp").alias("ts_hi"),
        F.first("key").alias("key"),
    )
    per_symbol = per_msg.groupBy("symbol").agg(
        F.min("ts_lo").alias("first_seen"),
        F.max("ts_hi").alias("last_seen"),
        F.sum("nq").alias("n_quotes"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("key").alias("n_feeds"),
    )
    known = live.select("symbol").distinct().withColumn("in_live", F.lit(True))
    return per_symbol.join(known, "symbol", "left").select(
        "symbol", "first_seen", "last_seen", "n_quotes", "n_messages", "n_feeds",
        F.coalesce(F.col("in_live"), F.lit(False)).alias("in_live"),
    )


def actives_membership_changes(quotes: DataFrame, feed_key: str = "stock_market/actives") -> DataFrame:
    """Symbols entering or leaving a list feed from one snapshot to the next in its partition."""
    members = (
        quotes.where(F.col("key") == F.lit(feed_key.encode("utf-8")))
        .groupBy(*MESSAGE_ID)
        .agg(F.min("timestamp").alias("timestamp"), F.array_sort(F.collect_set("symbol")).alias("members"))
    )
    scanned = ordered_scan(members, ["topic", "partition"], ["offset"], previous=["members"])
    prev = F.col("prev_members")
    changes = scanned.where(prev.isNotNull()).select(
        *MESSAGE_ID,
        "timestamp",
        F.array_union(
            F.transform(F.array_except("members", prev), lambda s: F.struct(s.alias("symbol"), F.lit("entered").alias("change"))),
            F.transform(F.array_except(prev, "members"), lambda s: F.struct(s.alias("symbol"), F.lit("left").alias("change"))),
        ).alias("c"),
    )
    return changes.select(*MESSAGE_ID, "timestamp", F.explode("c").alias("x")).select(
        *MESSAGE_ID, "timestamp", "x.symbol", "x.change"
    )
