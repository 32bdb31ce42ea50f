"""Parquet tables that grow run by run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def append_new(rows: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet, and return the table.

    Running again with the same rows changes nothing, and no row written before is
    touched.  Keys must not be null.  Rows are clustered by the partition columns, so
    each task writes few files; Spark splits a partition that is too large for a task.
    """
    reader = rows.sparkSession.read.schema(rows.schema)
    try:
        rows = rows.join(reader.parquet(path).select(*keys), list(keys), "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    return reader.parquet(path).select(rows.columns)
