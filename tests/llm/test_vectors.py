"""Operators on embeddings against numpy on the whole table."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickstream.llm.hard_negatives import hilbert_keys, mine_hard_negatives
from tickstream.llm.whitening import bidiagonalise, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, n long, x string, part int"


def table(spark, x, labels=None, first=0):
    """Vectors with columns whose names the operators use themselves."""
    labels = labels if labels is not None else [0] * len(x)
    return spark.createDataFrame([(first + i, [float(c) for c in v], int(k), i, "x", i) for i, (v, k) in enumerate(zip(x, labels))], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows that take no part: a null, an empty and a short vector, and entries that are null or not finite."""
    bad = [None, [], [1.0], [None, 1.0, 2.0, 3.0, 4.0], [float("nan"), 1.0, 2.0, 3.0, 4.0], [1.0, float("-inf"), 2.0, 3.0, 4.0]]
    return spark.createDataFrame([(1000 + i, v, 1, None, None, None) for i, v in enumerate(bad)], SCHEMA)


def test_whitening_matches_eigenvectors(spark, odd):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 5)) @ np.diag([3, 2, 1, 0.5, 0.2]) + 1
    # A third of the rows are copies of one vector and count once.
    x = np.concatenate((x, [x[0]] * 100)).astype(np.float32)
    rows = whiten(table(spark, x).union(odd), 3).collect()
    whole = np.floor(x.astype(float) * 256)
    fit = np.unique(whole, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:3], vectors[:, ::-1][:, :3]
    want = (whole - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    got = np.zeros_like(want)
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == int((((len(fit) * whole[r["vec_id"]]) - fit.sum(axis=0)) ** 2).sum())
        assert r["n"] == len(fit) and r["identity_error"] < 1e-9
    assert len(rows) == 900 and np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9


def test_whitening_of_flat_tables(spark, odd):
    line = table(spark, [[i, 2 * i, 0, 0, 0] for i in range(5)])
    assert {r["component"] for r in whiten(line).collect()} == {1}
    same = table(spark, [[1, 2, 3, 4, 5]] * 3)
    for rows in (same, odd, odd.limit(0)):
        assert whiten(rows).columns == whiten(line).columns and whiten(rows).count() == 0


@pytest.mark.parametrize("deviations", [[5, 5, 5, 1, 1, 1], [7, 3, 3, 0, 0, 0], [1e4, 1, 0.1, 0, 0, 0]])
def test_bidiagonalisation_finds_equal_and_missing_components(deviations):
    rng = np.random.default_rng(2)
    a = np.linalg.qr(rng.normal(size=(40, 6)))[0] @ np.diag(deviations) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    vectors, values = bidiagonalise(lambda w: (a.T @ (a @ w), float((a @ w) @ (a @ w))), 6, float((a * a).sum()), 4)
    want = [d * d for d in deviations if d][:4]
    assert np.allclose(values, want, rtol=1e-8, atol=1e-10 * want[0])
    assert np.allclose(a.T @ (a @ vectors), vectors * values, atol=1e-7 * want[0])


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 2), (5, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), axis=-1).reshape(-1, dims)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def brute_negatives(x, labels, ids, is_anchor):
    out = []
    for i in np.flatnonzero(is_anchor):
        scores = (x @ x[i]).astype(int)
        order = np.lexsort((ids, -scores))
        order = order[order != i]
        for p in order[labels[order] == labels[i]][:5]:
            fits = [q for q in order if labels[q] != labels[i] and 50 * scores[p] <= 100 * scores[q] <= 95 * scores[p]][:3]
            out += [(ids[i], ids[p], k + 1, ids[q], scores[p], scores[q]) for k, q in enumerate(fits)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, odd, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5)) * 2
    x = (centres[rng.integers(0, 6, 600)] + rng.normal(size=(600, 5)) * 0.3).astype(np.float32)
    # A third of all rows are one vector, so many scores are equal; one label has a single row.
    x[400:] = x[0]
    labels = rng.integers(0, 3, 600)
    labels[7] = 9
    vectors = table(spark, x, labels)
    without = spark.createDataFrame([(2000, [1.0] * 5, None, None, None, None), (None, [1.0] * 5, 1, None, None, None)], SCHEMA)
    is_anchor = (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 7)
    want = brute_negatives(np.floor(x.astype(float) * 256), labels, np.arange(600), (np.arange(600) % 20 == 0) | (np.arange(600) == 7))
    for size in (64 << 20, 4000):
        # Small chunks make many of them, of anchors as of rows.
        monkeypatch.setattr("tickstream.llm.hard_negatives.CHUNK_BYTES", size)
        got = mine_hard_negatives(vectors.union(vectors.limit(300)).union(odd).union(without), is_anchor)
        assert sorted(map(tuple, got.collect())) == want and len(want) > 200
    assert mine_hard_negatives(odd, is_anchor).count() == mine_hard_negatives(vectors, F.lit(False)).count() == 0
