"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Rows are ordered by label and along a Hilbert curve through the twelve dimensions that
vary most, so that neighbours on disk are alike, and are written as blocks of one label.
Each block keeps the least and greatest value of every dimension (its zone).  From these,
interval arithmetic bounds the score of an anchor with any row of the block, and only
blocks that may hold a score inside one of the anchor's windows are read for it.

The search runs twice.  For positives the window begins at the best scores within the
anchor's own block; for negatives there is one window for each positive.  Anchors and
blocks are dealt into chunks of bounded size, and each task compares one chunk of
anchors with the blocks it needs from one chunk of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.vectors import matrix, whole_vectors
from tickstream.session import run_folder

BLOCK_ROWS = 512
CHUNK_BYTES = 64 << 20
CURVE_DIMS = 12
CURVE_BITS = 5
_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1
_BLOCK = "part int, block long, label long, n int, ids binary, anchors binary, x binary, low binary, high binary"


class Spread(NamedTuple):
    """Rows, mean and deviation of each dimension, and whether scores are exact as doubles."""

    n: int
    mean: np.ndarray
    deviation: np.ndarray
    as_double: bool


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of coordinates below ``2 ** bits``) on the Hilbert curve through all of them."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(dims):
            upper = (x[i] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(upper, below, swapped)
            x[i] ^= swapped if i else 0
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> bit & 1)
    return key


def _spread(rows: DataFrame) -> Spread | None:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("x")).astype(float)
                sums = np.concatenate(([len(x)], x.sum(axis=0), (x * x).sum(axis=0)))
                yield pa.RecordBatch.from_arrays([pa.array([sums]), pa.array([(x * x).sum(axis=1).max()])], names=["sums", "longest"])

    parts = rows.select("x").mapInArrow(add, "sums array<double>, longest double")
    place = parts.select("longest", F.posexplode("sums").alias("i", "value")).groupBy("i").agg(F.sum("value"), F.max("longest")).orderBy("i").collect()
    if not place:
        return None
    n, *sums = [value for _, value, _ in place]
    mean, squares = np.array(sums).reshape(2, -1) / n
    return Spread(int(n), mean, np.sqrt(np.maximum(squares - mean**2, 0)), place[0][2] < 2**52)


def _keyed(spread: Spread):
    dims = np.argsort(-spread.deviation, kind="stable")[:CURVE_DIMS]
    width = np.maximum(spread.deviation[dims], 1e-9) * 4 / (1 << CURVE_BITS)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.ascontiguousarray(matrix(batch.column("x")), dtype=np.int64)
            cells = np.clip((x[:, dims] - spread.mean[dims]) / width + (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            columns = [*batch.columns[:3], pa.array(hilbert_keys(cells, CURVE_BITS)), pa.array([row.tobytes() for row in x], type=pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "anchor", "key", "x"])

    return key


def _matrix(packed: pa.Scalar, rows: int, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype=kind).reshape(rows, -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut ordered rows into blocks of one label; copies of a row follow each other and are left out."""
    part, number, last = TaskContext.get().partitionId(), 0, None
    for batch in batches:
        if not len(batch):
            continue
        ids, labels = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label"))
        anchors = batch.column("anchor").to_numpy(zero_copy_only=False).astype(bool)
        packed = batch.column("x").to_pylist()
        rows = list(zip(ids, labels, packed))
        new = np.array([row != before for row, before in zip(rows, [last, *rows])])
        last = rows[-1]
        x = np.frombuffer(b"".join(packed), dtype=np.int64).reshape(len(rows), -1)[new]
        ids, labels, anchors = ids[new], labels[new], anchors[new]
        out = []
        borders = [0, *np.flatnonzero(np.diff(labels)) + 1, len(labels)]
        for start, end in zip(borders, borders[1:]):
            for at in range(start, end, BLOCK_ROWS):
                cut = slice(at, min(at + BLOCK_ROWS, end))
                parts = (ids[cut], anchors[cut], x[cut], x[cut].min(axis=0), x[cut].max(axis=0))
                out.append((part, part << 32 | number, int(labels[at]), len(ids[cut]), *[p.tobytes() for p in parts]))
                number += 1
        if out:
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out), types)], names=["part", "block", "label", "n", "ids", "anchors", "x", "low", "high"])


def _anchors(n_positives: int, kind: type):
    """The anchors of each block, with the least score that can be among their best positives: one that their own block reaches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part, label, n, ids, is_anchor, x in zip(*[batch.column(name) for name in ("part", "label", "n", "ids", "anchors", "x")]):
                n = n.as_py()
                ids, x, found = _matrix(ids, n)[:, 0], _matrix(x, n), np.flatnonzero(np.frombuffer(is_anchor.as_buffer(), dtype=bool))
                scores = x[found].astype(kind) @ x.T.astype(kind)
                for row, at in zip(scores, found):
                    others = np.sort(row[ids != ids[at]])
                    least = int(others[-n_positives]) if len(others) >= n_positives else _LEAST
                    out.append((int(ids[at]), label.as_py(), x[at].tobytes(), part.as_py(), [least], [_GREATEST]))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = list(zip(*out)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=["anchor_id", "label", "x", "part", "low", "high"])

    return find


class Wanted(NamedTuple):
    """Anchors of a task: ids, labels, vectors, and the least and greatest score of each window (nothing, if least is above)."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, kind: type) -> Wanted:
        """Shorter lists of windows are filled up with windows that hold nothing."""
        lows, highs = rows["low"].to_pylist(), rows["high"].to_pylist()
        size = max(map(len, lows))
        low = np.array([[*x, *[_GREATEST] * (size - len(x))] for x in lows], dtype=np.int64)
        high = np.array([[*x, *[_LEAST] * (size - len(x))] for x in highs], dtype=np.int64)
        x = np.frombuffer(b"".join(rows["x"].to_pylist()), dtype=np.int64).reshape(len(rows), -1)
        return cls(rows["anchor_id"].to_numpy(), rows["label"].to_numpy(), x.astype(kind), low, high)

    def reach(self, label: int, low: np.ndarray, high: np.ndarray, same: bool) -> np.ndarray:
        """Which anchors may have a score inside a window with a row whose entries lie between ``low`` and ``high``."""
        up, down = np.maximum(self.x, 0), np.minimum(self.x, 0)
        most, least = up @ high + down @ low, up @ low + down @ high
        return ((self.labels == label) == same) & ((self.low <= most[:, None]) & (self.high >= least[:, None]) & (self.low <= self.high)).any(axis=1)


def _needed(kind: type, same: bool):
    """Blocks of a chunk that any of the anchors has to read."""

    def choose(key: tuple[pa.Scalar, ...], anchors: pa.Table, zones: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(zones):
            wanted = Wanted.of(anchors, kind)
            for block, label, low, high in zip(*[zones[name] for name in ("block", "label", "low", "high")]):
                if wanted.reach(label.as_py(), *[_matrix(x, 1, np.int64)[0].astype(kind) for x in (low, high)], same).any():
                    found.append(block.as_py())
        return pa.table({"stripe": pa.array([key[0].as_py()] * len(found), type=pa.int64()), "block": pa.array(found, type=pa.int64())})

    return choose


def _best(anchor: np.ndarray, window: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best entries of each anchor and window, in order."""
    order = np.lexsort((ids, -scores, window, anchor))
    key = anchor[order] << 32 | window[order]
    first = np.concatenate(([True], key[1:] != key[:-1])) if len(key) else np.zeros(0, dtype=bool)
    start = np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
    return order[np.arange(len(key)) - start < count]


def _searched(kind: type, same: bool, count: int):
    """The best rows in each window of each anchor, among the blocks of a chunk."""

    def search(anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        found = [np.zeros(0, dtype=np.int64)] * 4
        wanted = Wanted.of(anchors, kind) if len(anchors) and len(blocks) else None
        for label, n, ids, x, low, high in zip(*[blocks[name] for name in ("label", "n", "ids", "x", "low", "high")]) if wanted else []:
            n = n.as_py()
            ids, x = _matrix(ids, n)[:, 0], _matrix(x, n).T.astype(kind)
            near = np.flatnonzero(wanted.reach(label.as_py(), *[_matrix(z, 1)[0].astype(kind) for z in (low, high)], same))
            for some in np.array_split(near, -(-len(near) // 2048)) if len(near) else []:
                scores = (wanted.x[some] @ x).astype(np.int64)
                other = wanted.ids[some][:, None] != ids
                for window in range(wanted.low.shape[1]):
                    row, column = np.nonzero(other & (scores >= wanted.low[some, window, None]) & (scores <= wanted.high[some, window, None]))
                    new = (some[row], np.full(len(row), window), ids[column], scores[row, column])
                    found = [np.concatenate(pair) for pair in zip(found, new)]
            keep = _best(*found, count)
            found = [part[keep] for part in found]
            # A full window only takes what is at least as good as its last entry.
            anchor, window, _, scores = found
            full = np.flatnonzero((anchor[count - 1 :] == anchor[: len(anchor) - count + 1]) & (window[count - 1 :] == window[: len(window) - count + 1])) + count - 1
            wanted.low[anchor[full], window[full]] = scores[full]
        anchor, window, ids, scores = found
        owners = wanted.ids[anchor] if wanted else anchor
        return pa.table({"anchor_id": owners, "window": window, "vec_id": ids, "score": scores})

    return search


class Candidates(NamedTuple):
    """Written blocks, their number of chunks and of written parts, and the kind of number that scores are computed in."""

    blocks: DataFrame
    chunks: int
    parts: int
    kind: type


def _search(candidates: Candidates, anchors: DataFrame, stripes: int, same: bool, count: int) -> DataFrame:
    """(anchor_id, window, vec_id, score, place): the ``count`` best rows in each of an anchor's windows.

    ``anchors`` has anchor_id, label, x, part and the windows' ends, low and high.
    """
    blocks, chunks, parts, kind = candidates
    dealt = lambda into: F.floor(F.col("part") * F.lit(into) / F.lit(parts)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    anchors = anchors.withColumn("stripe", dealt(stripes)).withColumn("chunk", every(chunks)).groupBy("stripe", "chunk")
    blocks = blocks.withColumn("chunk", dealt(chunks))
    zones = blocks.select("block", "chunk", "label", "low", "high").withColumn("stripe", every(stripes)).groupBy("stripe", "chunk")
    needed = anchors.cogroup(zones).applyInArrow(_needed(kind, same), "stripe long, block long")
    read = blocks.join(needed, "block").groupBy("stripe", "chunk")
    best = anchors.cogroup(read).applyInArrow(_searched(kind, same, count), "anchor_id long, window long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("place", place).where(F.col("place") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.  A score is
    the inner product of two vectors of ``whole_vectors``, higher ones come first, ties by
    smaller vec_id.  An anchor's positives are its ``n_positives`` best other rows of the
    same label, and each one's negatives the ``n_negatives`` best rows of another label
    whose score is between ``window`` percent of the positive's; so a positive below zero
    has none.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null vec_id or label, and those that ``whole_vectors`` leaves out, take no
    part.  Copies of a row count once.  A vec_id should stand for one row: of different
    rows that share it each is a candidate, but only the one with the smallest label and
    vector an anchor.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard-negatives")
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = whole_vectors(usable, F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    spread = _spread(rows)
    if not spread:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    kind = np.float64 if spread.as_double else np.int64

    keyed = rows.mapInArrow(_keyed(spread), "vec_id long, label long, anchor boolean, key long, x binary")
    order = ["label", "key", "vec_id", "x"]
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, _BLOCK).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    found = blocks.mapInArrow(_anchors(n_positives, kind), "anchor_id long, label long, x binary, part int, low array<long>, high array<long>")
    one = F.min(F.struct("label", "x", "part", "low", "high")).alias("row")
    found.groupBy("anchor_id").agg(one).select("anchor_id", "row.*").write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")

    row_bytes = 8 * len(spread.mean)
    stripes = anchors.count() * row_bytes // CHUNK_BYTES + 1
    candidates = Candidates(blocks, spread.n * row_bytes // CHUNK_BYTES + 1, blocks.agg(F.max("part")).first()[0] + 1, kind)
    _search(candidates, anchors, stripes, True, n_positives).write.parquet(f"{folder}/positives")
    positives = spark.read.parquet(f"{folder}/positives").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "place")

    ends = [F.expr(f"ceil(positive_score * {window[0]} / 100BD)"), F.expr(f"floor(positive_score * {window[1]} / 100BD)")]
    windows = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", *[e.cast("long").alias(n) for e, n in zip(ends, ("low", "high"))]))).alias("w"))
    windows = windows.select("anchor_id", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    negatives = _search(candidates, anchors.drop("low", "high").join(windows, "anchor_id"), stripes, False, n_negatives)
    negatives = negatives.select("anchor_id", (F.col("window") + 1).alias("place"), F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return positives.join(negatives, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
