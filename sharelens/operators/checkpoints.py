"""Reliable checkpoints that cut a plan's lineage.

A reliable checkpoint writes the rows to the shared folder named by
``spark.checkpoint.dir`` so that a lost executor cannot make Spark recompute
them differently. When the session has no checkpoint folder and runs in local
mode, a fresh temporary folder is used; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder when unset in local mode."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="sharelens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and continue from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder inside the checkpoint folder and read back.

    As safe as a reliable checkpoint, but compressed and stored by column, so
    that a reader of a few columns does not read whole rows.
    """
    path = f"{scratch_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run's output, inside the checkpoint folder."""
    import os
    import uuid

    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
