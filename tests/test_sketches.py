"""Approximate aggregates stay inside their error bounds (checked against exact answers)."""

import math

from pyspark.sql import functions as F

from tickstream.functions.timecols import utc_date, utc_hour
from tickstream.operators import sketches as S
from tickstream.operators.decode import decoded_quotes
from tickstream.operators.market import finite
from tickstream.sources.topics import read_topic


def _quotes(spark, data_dir, subset="sf0.01"):
    return decoded_quotes(read_topic(spark, f"{data_dir}/{subset}/quote_messages.parquet"))


def test_distinct_symbols_bound(spark, data_dir):
    q = _quotes(spark, data_dir)
    est = {r["hour"]: r["est_symbols"] for r in S.distinct_symbols_approx(q).collect()}
    exact = {r["hour"]: r["n"] for r in q.groupBy(utc_hour("timestamp").alias("hour")).agg(F.count_distinct("symbol").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for h, n in exact.items():
        if n < 100:
            assert est[h] == n
        assert abs(est[h] - n) <= 0.15 * n


def test_change_quantile_ranks(spark, data_dir):
    q = _quotes(spark, data_dir)
    got = {r["day"]: r for r in S.change_quantiles_approx(q).collect()}
    values = q.where(finite("changesPercentage")).select(utc_date("timestamp").alias("day"), "changesPercentage").toPandas()
    for day, grp in values.groupby("day"):
        v = sorted(grp["changesPercentage"])
        n = len(v)
        assert got[day]["n"] == n
        for name, p in (("q01", 1), ("q25", 25), ("q50", 50), ("q75", 75), ("q99", 99)):
            target = math.ceil(p / 100 * n)
            tol = max(1, 0.005 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got[day][name]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_hitters_exact_threshold(spark, data_dir):
    q = _quotes(spark, data_dir)
    n = q.count()
    got = {r["symbol"]: r["est_count"] for r in S.symbol_heavy_hitters(q).collect()}
    exact = {r["symbol"]: r["c"] for r in q.groupBy("symbol").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {s: c for s, c in exact.items() if c >= 0.01 * n}
