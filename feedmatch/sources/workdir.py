"""Where jobs write intermediate tables and outputs.

Jobs write under the shared folder named by the session's ``spark.checkpoint.dir``
(the cluster-wide checkpoint location), so that every executor can read what
another wrote and a lost executor loses nothing.  A session without that setting
gets a fresh local folder only when Spark runs in local mode; on a cluster the
setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

COMPACT = "zstd"  # intermediate tables take about a third less room than with Spark's default
OPEN_FILES = 8
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="feedmatch-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the checkpoint root.

    With ``fresh`` each call gets its own sub-folder, so concurrent or repeated
    runs never clobber each other.
    """
    base = checkpoint_root(spark)
    parts = [base, "feedmatch", name] + ([uuid.uuid4().hex[:12]] if fresh else [])
    path = "/".join(p.rstrip("/") for p in parts)
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(rows: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a new folder under the checkpoint root and read them back.

    This cuts the lineage, and lets several readers share the work.  Tasks keep a
    file open for each of up to OPEN_FILES partitions, so rows need no sorting by them.
    """
    spark = rows.sparkSession
    path = job_dir(spark, name)
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, OPEN_FILES)
    try:
        rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path, compression=COMPACT)
    finally:
        spark.conf.set(_OPEN_FILES, before)
    return spark.read.schema(rows.schema).parquet(path)
