"""Back up query results as CSV files in the backup dialect.

Each output file starts with one unquoted header line (the column names
joined by commas), followed by one record per row (see
``functions.csvtext``), each ended by a line feed. A value holding line
breaks stays inside its quotes, so a record may span several lines.

The export is one scan and one write job: executors render records with
built-in expressions and write them as text in parallel. The header goes in
front of the first record of every file: each task knows the position of
each row within its partition, and with ``max_records_per_file`` set the
writer starts a new file every that many rows, so the rows at multiples of
it are exactly the first rows of files. Files appear when the job commits; a
re-run replaces the folder only when asked to overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.csvtext import RECORD_FORMAT, header_text, record_column
from tidewater.session import session_time_zone
from tidewater.sources.tables import observed_count, observed_rows

_ATOMIC_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}
_ROW_IN_PARTITION = (1 << 33) - 1


class EmptyResult(RuntimeError):
    """The query to back up returned no rows."""


class OutputExists(RuntimeError):
    """The output folder exists and overwriting was not asked for."""


def render_records(df: DataFrame, *, zone: str = "UTC",
                   timestamp_format: str = RECORD_FORMAT) -> DataFrame:
    """``df`` with one more column, ``record``: the row as one CSV record."""
    session_zone = session_time_zone(df.sparkSession)
    return df.select("*", record_column(df, zone=zone, session_zone=session_zone,
                                        timestamp_format=timestamp_format).alias("record"))


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _holds_files(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and (fs.getFileStatus(hpath).isFile() or len(fs.listStatus(hpath)) > 0)


def _drop_written(spark: SparkSession, path: str, *, all_files: bool) -> None:
    """Remove empty part files from a folder that was just written, or all its files.

    Spark writes a file for the first partition even when it has no rows.
    """
    fs, hpath = _file_system(spark, path)
    for status in fs.listStatus(hpath):
        empty_part = status.getLen() == 0 and status.getPath().getName().startswith("part-")
        if status.isFile() and (all_files or empty_part):
            fs.delete(status.getPath(), False)


def export_csv(df: DataFrame, path: str, *, zone: str = "UTC", overwrite: bool = False,
               max_records_per_file: int | None = None,
               order_by: list[str] | None = None,
               timestamp_format: str = RECORD_FORMAT) -> int:
    """Write ``df`` as CSV files under ``path``; returns the record count.

    An empty result is an error and leaves no files, as is a ``path`` that holds
    files unless ``overwrite``. The query runs once; with ``overwrite`` its first
    row is looked for beforehand, so that an empty result can't replace a backup. With ``max_records_per_file``, no file holds more records
    than that, and every file still starts with the header. With
    ``order_by``, rows are range-partitioned and sorted on those columns, so
    files hold consecutive key ranges in file-name order.
    """
    spark = df.sparkSession
    if order_by:
        df = df.orderBy(*order_by)
    if overwrite and df.isEmpty():
        raise EmptyResult("the query returned no rows; nothing to back up")
    if not overwrite and _holds_files(spark, path):
        raise OutputExists(f"{path} holds files; pass overwrite=True to replace them")
    header = header_text(df.columns) + "\n"
    session_zone = session_time_zone(spark)
    record = record_column(df, zone=zone, session_zone=session_zone,
                           timestamp_format=timestamp_format)
    position = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION))
    if max_records_per_file:
        first_in_file = position % F.lit(int(max_records_per_file)) == 0
    else:
        first_in_file = position == 0
    lines = df.select(F.when(first_in_file, F.concat(F.lit(header), record))
                      .otherwise(record).alias("value"))
    observed, obs = observed_count(lines)
    writer = (observed.write.mode("overwrite" if overwrite else "append")
              .options(**_ATOMIC_COMMIT).option("lineSep", "\n"))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    writer.text(path)
    written = observed_rows(obs)
    _drop_written(spark, path, all_files=not written)
    if not written:
        raise EmptyResult("the query returned no rows; nothing to back up")
    return written
