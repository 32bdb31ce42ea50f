"""Embedding vectors as whole numbers, for exact sums and products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(vectors: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns and ``x``, each embedding entry times ``SCALE`` rounded down, of all usable rows.

    A null vector, an empty one and one with a null, NaN or infinite entry are left
    out, and so are vectors of another length than the most common one (of lengths
    that are equally common, the shortest counts).
    """
    broken = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~broken)
    common = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    return usable.where(F.size("embedding") == (common.length if common else 0)).select(*keep, x.alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix with one row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
