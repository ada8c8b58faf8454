"""Session-level helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and it is used as is.
    Only when it is unset (a local session, as in tests) is a fresh local folder created and
    registered, so that ``DataFrame.checkpoint()`` and streaming checkpoints have a home.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="tessera-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path below the checkpoint root, for one run of one job."""
    root = checkpoint_root(spark)
    if "://" not in root:
        root = root.removeprefix("file:")
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def read_if_exists(spark: SparkSession, path: str):
    """A batch read of the Parquet data at ``path``, or None when nothing has been written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to shared storage and read back: cuts lineage and survives lost executors."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
