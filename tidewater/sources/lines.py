"""Physical lines of text files, numbered per file.

``read_lines`` turns a folder of text files (CSV backups, for example) into
rows of ``(file_name, line_no, line)``: the same shape as a table of backup
lines, so restores run the same way from files and from tables.

Lines split on LF only; a CR before it stays in the line, as the restore
rules expect. Numbering is distributed: every file split is read by its own
task, each split's rows are counted, and a running total over the splits of
a file gives each split its first line number. No task ever holds a whole
file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.joins import join_small
from tidewater.session import new_work_dir


def read_lines(spark: SparkSession, path: str | list[str], *,
               recursive: bool = True) -> DataFrame:
    """Read text files as ``file_name string, line_no bigint, line string``."""
    paths = [path] if isinstance(path, str) else list(path)
    raw = (spark.read.option("lineSep", "\n")
           .option("recursiveFileLookup", str(recursive).lower())
           .text(paths)
           .select(
               F.col("_metadata.file_path").alias("file_name"),
               F.col("_metadata.file_block_start").alias("split_start"),
               # Consecutive within a task, so within a split.
               F.monotonically_increasing_id().alias("pos"),
               F.col("value").alias("line"),
           ))
    # Stored before it is numbered: a second scan could split the files
    # differently, and positions of one scan mean nothing in another.
    stored = new_work_dir(spark, "lines")
    raw.write.parquet(stored)
    raw = spark.read.schema(raw.schema).parquet(stored)
    splits = raw.groupBy("file_name", "split_start").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n"))
    per_file = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per file split.
    splits = splits.withColumn(
        "first_line", F.coalesce(F.sum("n").over(per_file), F.lit(0)) + 1
    ).drop("n")
    numbered = join_small(raw, splits, ["file_name", "split_start"], "inner")
    return numbered.select(
        "file_name",
        (F.col("first_line") + F.col("pos") - F.col("first_pos")).alias("line_no"),
        "line",
    )
