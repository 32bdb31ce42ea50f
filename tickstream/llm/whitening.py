"""Whiten embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The distinct vectors, less their mean, are the rows of a tall matrix A.  From a
random unit vector v the method alternates the products A v and A' u, and so finds
orthonormal v's and u's between which A is a bidiagonal matrix of at most as many
rows as a vector has entries.  The singular vectors of that small matrix give the
principal components, and its singular values their deviations.

A u has one entry for each vector of the corpus, so it is never stored: every u is A
times a short vector w, and one pass over the rows computes A w and A' (A w) block by
block.  Both the v's and the u's are made orthogonal to all earlier ones after every
step.  The passes end when the wanted components no longer change and what is left of
the total variance is too little to hide another component as strong as them; so
equally strong components are all found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm.vectors import matrix, whole_vectors
from tickstream.session import run_folder

TOLERANCE = 1e-13


class Sums(NamedTuple):
    """Number of fitted vectors, exact sums of their entries, and the exact trace of their covariance times n * n."""

    n: int
    total: list[int]
    spread: int


class Whitening(NamedTuple):
    """Fitted sums, unit components as columns by falling eigenvalue, and their eigenvalues."""

    sums: Sums
    components: np.ndarray
    values: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Project vectors on the components and divide by the deviations."""
        return (x - np.array(self.sums.total) / self.sums.n) @ self.components / np.sqrt(self.values)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            x = np.ascontiguousarray(matrix(batch.column("x")), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([len(x)]), pa.array([x.tobytes()])], names=["n", "x"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for n, x in zip(batch.column("n").to_pylist(), batch.column("x")):
            yield np.frombuffer(x.as_buffer(), dtype=np.int64).reshape(n, -1)


def _summed(fit: DataFrame, of_block) -> np.ndarray | None:
    """Sum of the array that ``of_block`` makes of every block; each task sends a single array."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for x in _blocks(batches):
            now = of_block(x)
            part = now if part is None else part + now
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]), pa.array([part.dtype.str])], names=["part", "kind"])

    parts = [np.frombuffer(part, dtype=kind) for part, kind in fit.mapInArrow(add, "part binary, kind string").collect()]
    return sum(parts[1:], parts[0]) if parts else None


def _sums(fit: DataFrame) -> Sums | None:
    found = _summed(fit, lambda x: np.concatenate(([len(x)], x.sum(axis=0), (x * x).sum(axis=0))))
    if found is None:
        return None
    n, *rest = map(int, found)
    total, squares = rest[: len(rest) // 2], rest[len(rest) // 2 :]
    return Sums(n, total, sum(n * q - s * s for s, q in zip(total, squares)))


def _orthogonal(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = x - basis @ (basis.T @ x)
    return x


def bidiagonalise(product, dims: int, variance: float, count: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` leading components of A'A as columns, and their eigenvalues.

    ``product(w)`` returns A'(A w) and |A w|^2; ``variance`` is the trace of A'A.
    Fewer components come back where A has a lower rank.
    """
    rng = np.random.default_rng(seed)
    none = np.zeros((dims, 0))
    # Columns: v; w with u = A w; and A'u.
    vs, ws, back = none, none, none
    band = np.zeros((dims, dims))
    v, beta = rng.normal(size=dims), 0.0
    v /= np.linalg.norm(v)
    small = np.sqrt(variance) * TOLERANCE
    for k in range(dims):
        vs = np.column_stack((vs, v))
        w = v - beta * ws[:, -1] if k else v
        a_u, square = product(w)
        # u less its parts along earlier u's, as A'A w and those u's are known.
        along = ws.T @ a_u
        w, a_u = w - ws @ along, a_u - back @ along
        alpha = np.sqrt(max(square - along @ along, 0.0))
        if alpha > small:
            w, a_u = w / alpha, a_u / alpha
        else:
            alpha, w, a_u = 0.0, np.zeros(dims), np.zeros(dims)
        ws, back = np.column_stack((ws, w)), np.column_stack((back, a_u))
        band[k, k] = alpha
        left, deviations, right = np.linalg.svd(band[: k + 1, : k + 1])
        v = _orthogonal(a_u - alpha * v, vs)
        beta = float(np.linalg.norm(v))
        values = deviations[:count] ** 2
        settled = k + 1 >= count and (beta * np.abs(left[k, :count])).max() <= small
        if k + 1 == dims or (settled and variance - (deviations**2).sum() < 0.5 * values[-1]):
            break
        if beta <= small:
            # Nothing new lies this way: go on with any direction not seen yet.
            beta, v = 0.0, _orthogonal(rng.normal(size=dims), vs)
            v /= np.linalg.norm(v)
        else:
            v /= beta
        band[k, k + 1] = beta
    keep = values > variance * 1e-12
    return (vs @ right.T)[:, :count][:, keep], values[keep]


def fit_whitening(x: DataFrame, count: int) -> tuple[Whitening, float] | None:
    """Fit on each distinct vector of ``x`` once; also the largest error of the whitened covariance.

    None if there are not two different vectors.
    """
    folder = run_folder(x.sparkSession, "whitening")
    x.select("x").distinct().mapInArrow(_packed, "n long, x binary").write.parquet(folder)
    fit = x.sparkSession.read.parquet(folder)
    sums = _sums(fit)
    if not sums or not sums.spread:
        return None
    mean = np.array(sums.total) / sums.n

    def product(w: np.ndarray) -> tuple[np.ndarray, float]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ w
            return np.append(u @ centred, u @ u)

        found = _summed(fit, both)
        return found[:-1], float(found[-1])

    components, values = bidiagonalise(product, len(mean), sums.spread / sums.n, count)
    model = Whitening(sums, components, values / sums.n)

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.concatenate((white.sum(axis=0), (white.T @ white).ravel()))

    found = _summed(fit, moments) / sums.n
    first, second = found[: len(values)], found[len(values) :].reshape(len(values), -1)
    return model, float(np.abs(second - np.outer(first, first) - np.eye(len(values))).max())


def whiten(vectors: DataFrame, count: int = 4) -> DataFrame:
    """Whitened values of the leading ``count`` components for every usable row of ``vectors`` (vec_id, embedding).

    Columns: vec_id; component, from 1; n, the number of distinct vectors fitted;
    deviation, n * n times the squared distance from the mean, as an exact decimal;
    whitened; explained, the component's share of the variance; identity_error.
    ``whole_vectors`` says which rows are usable.  Equal vectors count once in the fit
    and each get their rows.  There are fewer components if the vectors span fewer
    dimensions, so a table without two different vectors gives no rows.  Other columns
    are ignored.
    """
    rows = whole_vectors(vectors, "vec_id")
    fitted = fit_whitening(rows, count)
    columns = "vec_id long, component int, whitened double, explained double, squares long, along long"
    if not fitted:
        empty = rows.sparkSession.createDataFrame([], columns)
        return _with_deviation(empty, Sums(0, [], 0), 0.0)
    model, error = fitted
    size = len(model.values)
    shares = model.values * model.sums.n**2 / model.sums.spread

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = matrix(batch.column("x")), batch.column("vec_id").to_numpy(zero_copy_only=False)
            arrays = [
                np.repeat(ids, size),
                np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)),
                model.apply(x).ravel(),
                np.tile(shares, len(x)),
                np.repeat((x * x).sum(axis=1), size),
                np.repeat(x @ np.array(model.sums.total, dtype=np.int64), size),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["vec_id", "component", "whitened", "explained", "squares", "along"])

    return _with_deviation(rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(project, columns), model.sums, error)


def _with_deviation(rows: DataFrame, sums: Sums, error: float) -> DataFrame:
    """Add what holds for all rows, and |n x - S|^2 from |x|^2 and x S."""
    whole = lambda number: F.lit(str(number)).cast("decimal(38,0)")
    deviation = whole(sums.n**2) * F.col("squares") - whole(2 * sums.n) * F.col("along") + whole(sum(s * s for s in sums.total))
    return rows.select(
        "vec_id",
        "component",
        F.lit(sums.n).cast("long").alias("n"),
        deviation.cast("decimal(38,0)").alias("deviation"),
        "whitened",
        "explained",
        F.lit(error).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten the ``embeddings`` table to four components; a deviation beyond 64 bits is null."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumn("deviation", F.expr("try_cast(deviation AS long)"))
