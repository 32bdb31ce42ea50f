"""Symbols that move together: correlation graph of hourly returns and its components.

Correlations are pairwise-complete (over the hours both symbols have
returns), so every pair needs its own sums.  They are computed as Gram
products of dense blocks instead of a self-join per hour: symbols are hashed
into blocks, each block's returns are replicated to the partner blocks it
pairs with, and every (block, block) group computes all its pairs' sums with
six matrix products in numpy.  Only pairs that pass the link test leave the
task.
"""

from __future__ import annotations

import math


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions.timecols import utc_hour
from tickstream.operators.components import connected_components
from tickstream.operators.market import quote_order, usable_price
from tickstream.operators.ordered import ordered_scan

_HOUR_US = 3_600_000_000
EDGE_SCHEMA = "a string, b string, n long, r double"


def hourly_returns(quotes: DataFrame) -> DataFrame:
    """(symbol, hour, ret): log return of the hourly close over the previous hour's close."""
    priced = usable_price(quotes, positive=True).withColumn("hour", utc_hour("timestamp"))
    closes = priced.groupBy("symbol", "hour").agg(F.max_by("price", quote_order()).alias("close"))
    scanned = ordered_scan(closes, ["symbol"], ["hour"], previous=["close", "hour"])
    consecutive = (F.unix_micros("hour") - F.unix_micros("prev_hour")) == _HOUR_US
    ret = F.when(consecutive, F.log(F.col("close") / F.col("prev_close")))
    return scanned.select("symbol", "hour", ret.alias("ret")).where(F.col("ret").isNotNull())


def _block_pairs(min_hours: int, min_corr: float):
    def pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi = int(pdf["lo"].iloc[0]), int(pdf["hi"].iloc[0])
        wide = pdf.pivot_table(index="hour", columns="symbol", values="ret", aggfunc="first")
        left_syms = sorted(pdf.loc[pdf["blk"] == lo, "symbol"].unique())
        right_syms = sorted(pdf.loc[pdf["blk"] == hi, "symbol"].unique())
        x = wide.reindex(columns=left_syms).to_numpy(dtype=float)
        y = wide.reindex(columns=right_syms).to_numpy(dtype=float)
        mx, my = ~np.isnan(x), ~np.isnan(y)
        x0, y0 = np.where(mx, x, 0.0), np.where(my, y, 0.0)
        mxf, myf = mx.astype(float), my.astype(float)
        n = mxf.T @ myf
        sx = x0.T @ myf
        sy = mxf.T @ y0
        sxx = (x0 * x0).T @ myf
        syy = mxf.T @ (y0 * y0)
        sxy = x0.T @ y0
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sxy - sx * sy / n
            vx = sxx - sx * sx / n
            vy = syy - sy * sy / n
            r = cov / np.sqrt(vx * vy)
        keep = (n >= min_hours) & (r >= min_corr) & np.isfinite(r)
        if lo == hi:
            keep &= np.triu(np.ones_like(keep, dtype=bool), k=1)
        ii, jj = np.nonzero(keep)
        return pd.DataFrame(
            {
                "a": pd.Series([left_syms[i] for i in ii], dtype=object),
                "b": pd.Series([right_syms[j] for j in jj], dtype=object),
                "n": pd.Series(n[ii, jj], dtype="int64"),
                "r": pd.Series(r[ii, jj], dtype="float64"),
            }
        )

    return pairs


def correlation_links(returns: DataFrame, min_hours: int = 48, min_corr: float = 0.5, block_size: int = 256) -> DataFrame:
    """Symbol pairs sharing at least ``min_hours`` return hours with correlation >= ``min_corr``."""
    n_symbols = returns.select(F.count_distinct("symbol")).first()[0]
    n_blocks = max(1, math.ceil(n_symbols / block_size))
    blocked = returns.withColumn("blk", F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("partner")
    replicated = blocked.select("*", partner)
    replicated = replicated.select(
        "symbol", "hour", "ret", "blk",
        F.least("blk", "partner").alias("lo"), F.greatest("blk", "partner").alias("hi"),
    )
    return replicated.groupBy("lo", "hi").applyInPandas(_block_pairs(min_hours, min_corr), EDGE_SCHEMA)


def symbol_comovement_components(quotes: DataFrame, min_hours: int = 48, min_corr: float = 0.5) -> DataFrame:
    """Components of the strong-correlation graph: symbol, smallest symbol of its component, size."""
    links = correlation_links(hourly_returns(quotes), min_hours, min_corr)
    comps = connected_components(links).withColumnRenamed("vertex", "symbol")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select("symbol", "component", "component_size")
