"""Back up only what changed since the last backup.

Rows count by their backup record, so tables without a key work too. A changes
file is a backup file with one more column in front, ``copies``: how many more
(or fewer) rows with that record there are now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.bags import bag_hash
from tidewater.functions.csvtext import record_column, value_text
from tidewater.operators import restore
from tidewater.operators.backup import EmptyResult, export_csv
from tidewater.session import session_time_zone
from tidewater.sources.lines import read_lines

COPIES = "copies"


class BackupMismatch(RuntimeError):
    """The earlier state with the stored changes is not the present state."""


def _texts(df: DataFrame, zone: str) -> DataFrame:
    session_zone = session_time_zone(df.sparkSession)
    return df.select(*[value_text(F.col(f"`{f.name}`"), f.dataType, zone=zone, session_zone=session_zone).alias(f.name)
                       for f in df.schema.fields])


def changed_records(now: DataFrame, earlier: DataFrame, *, zone: str = "UTC") -> DataFrame:
    """Rows as backup text that occur more or less often than before, with the difference in ``copies``.

    Both tables meet in one aggregation; equal rows are combined before the shuffle.
    """
    columns = now.columns
    both = _texts(now, zone).withColumn(COPIES, F.lit(1)).unionByName(
        _texts(earlier.select(*columns), zone).withColumn(COPIES, F.lit(-1)))
    return (both.groupBy(*columns).agg(F.sum(COPIES).alias(COPIES)).filter(F.col(COPIES) != 0)
            .select(COPIES, *columns))


def read_changes(lines: DataFrame) -> DataFrame:
    """``record`` and ``copies`` of stored changes."""
    text = restore.records(lines, crlf=False).select("text")
    return text.select(F.expr("substring(text, instr(text, ',') + 1)").alias("record"),
                       F.regexp_extract("text", '^"(-?[0-9]+)"', 1).cast("bigint").alias(COPIES))


def backup_changes(now: DataFrame, earlier: DataFrame, path: str, *, zone: str = "UTC") -> DataFrame:
    """Write the changes as backup files in ``path``, check them, and return them read back.

    The check adds the stored changes to the earlier records and compares the
    sum with the present records, repeats included. Without changes there are no files.
    """
    spark = now.sparkSession
    try:
        export_csv(changed_records(now, earlier, zone=zone), path, zone=zone)
    except EmptyResult:
        return spark.createDataFrame([], f"record string, {COPIES} bigint")
    changes = read_changes(read_lines(spark, path))

    def total(df: DataFrame, copies=None) -> int:
        return int(df.agg(bag_hash(["record"], copies)).first()[0])

    before, after = (
        total(t.select(record_column(t, zone=zone, session_zone=session_time_zone(spark)).alias("record")))
        for t in (earlier.select(*now.columns), now))
    if before + total(changes, F.col(COPIES)) != after:
        raise BackupMismatch(f"the changes in {path} do not lead from the earlier state to the present one")
    return changes
