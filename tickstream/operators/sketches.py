"""Approximate aggregates at a fixed, small memory per group.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) that merge on
the map side; quantiles use Spark's mergeable quantile summaries
(``percentile_approx``) whose rank error is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.timecols import utc_date, utc_hour
from tickstream.operators.market import finite

# log2 of the HLL register count: relative error about 1.04 / sqrt(2^14) = 0.8%.
# Below a few thousand distinct values the sketch holds exact coupons.
HLL_LG_K = 14
# Rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 20_000


def distinct_symbols_approx(quotes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC hour: exact quote count and an HLL estimate of distinct symbols."""
    per_hour = quotes.withColumn("hour", utc_hour("timestamp")).groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.hll_sketch_agg("symbol", lg_k).alias("sk"),
    )
    return per_hour.select("hour", "n_quotes", F.hll_sketch_estimate("sk").alias("est_symbols"))


def symbol_heavy_hitters(quotes: DataFrame, share: float = 0.01) -> DataFrame:
    """Symbols holding at least ``share`` of all quotes, with their counts.

    Counts come from a grouped count that Spark combines on the map side, so
    the shuffle carries one partial count per symbol and task; the counts are
    exact, which is inside any error bound.
    """
    counts = quotes.groupBy("symbol").agg(F.count(F.lit(1)).alias("est_count"))
    total = quotes.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_count") >= total * F.lit(share)).select("symbol", "est_count")


def change_quantiles_approx(quotes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC date: count and approximate 1/25/50/75/99 percent quantiles of changesPercentage."""
    moves = quotes.where(finite("changesPercentage")).withColumn("day", utc_date("timestamp"))
    qs = F.percentile_approx("changesPercentage", [0.01, 0.25, 0.5, 0.75, 0.99], accuracy)
    per_day = moves.groupBy("day").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return per_day.select(
        "day", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["q01", "q25", "q50", "q75", "q99"])]
    )


def latency_quantiles_approx(fetches: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per endpoint: exact count and approximate 50/90/99 percent latency quantiles."""
    done = fetches.where(F.col("elapsed_ms").isNotNull())
    qs = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    per = done.groupBy("endpoint_id").agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
    return per.select(
        "endpoint_id", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["q50", "q90", "q99"])]
    )
