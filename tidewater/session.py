"""Session helpers: the shared work folder and session settings."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staging.

    Jobs that stage data, keep stream checkpoints or need a writable table
    location put them below this folder, so every executor can reach them.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            # DataFrame.checkpoint() writes to the context's folder.
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path below the shared work folder."""
    return f"{work_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


def session_time_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def store_measured(df: DataFrame, label: str, **measures: Column) -> tuple[DataFrame, dict]:
    """``df`` stored below the shared work folder, with aggregates taken by that same write.

    The rows are computed once, however often they are read, and are not lost
    with an executor. Measures of an empty table may be missing or None.
    """
    path, taken = new_work_dir(df.sparkSession, label), Observation(f"{label}-{uuid.uuid4().hex[:8]}")
    df.observe(taken, *[m.alias(name) for name, m in measures.items()]).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), taken.get
