"""Results written to the shared work folder and read again.

A staged result survives the loss of any executor, is computed once however
often it is read, and ends the lineage of iterative jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import new_work_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
