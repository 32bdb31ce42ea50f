"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, sink folders and lineage cuts go below it.  Only a
    local session without the setting gets a fresh folder of its own; on a
    cluster the setting is required, because a machine-local folder would not
    survive the loss of an executor.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getConf().get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = context.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running streaming jobs")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickstream-"))
    return context.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tickstream/{job}/{uuid.uuid4().hex}"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Let JSON-to-variant parsing keep the last of repeated keys, as the quote decode does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
