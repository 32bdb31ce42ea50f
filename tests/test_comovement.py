"""Correlation links and components against a direct pairwise computation."""

import itertools

import numpy as np

from tickstream.operators.comovement import correlation_links, hourly_returns
from tickstream.operators.decode import decoded_quotes
from tickstream.sources.topics import read_topic


def test_links_match_pairwise(spark, data_dir):
    quotes = decoded_quotes(read_topic(spark, f"{data_dir}/sf0.01/quote_messages.parquet"))
    returns = hourly_returns(quotes).persist()
    got = {(r["a"], r["b"]) if r["a"] < r["b"] else (r["b"], r["a"]) for r in correlation_links(returns, block_size=16).collect()}
    wide = returns.toPandas().pivot_table(index="hour", columns="symbol", values="ret", aggfunc="first")
    expected, borderline = set(), set()
    for a, b in itertools.combinations(sorted(wide.columns), 2):
        both = wide[[a, b]].dropna()
        if len(both) < 48:
            continue
        r = np.corrcoef(both[a], both[b])[0, 1]
        if abs(r - 0.5) < 1e-9:
            borderline.add((a, b))
        elif r >= 0.5:
            expected.add((a, b))
    assert got - borderline == expected - borderline
    assert expected
