"""Recover a lost table from all the CSV backups taken of it over time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.joins import join_small
from tidewater.operators import restore
from tidewater.sources.tables import Tables


def newest_values(kept: DataFrame, file_headers: DataFrame, keys: Sequence[str], schema: StructType) -> DataFrame:
    """One row per key: each column as the newest record tells whose file has that column.

    ``kept`` holds typed records with ``file_name`` and ``line_no``; a greater file
    name is newer, and within a file a greater line. A null is a value like any
    other, but a column that a file's header leaves out says nothing. Values are
    combined where the records are read, so a key with many records is no burden.
    """
    named = file_headers.select("file_name", F.transform("header", lambda name: F.lower(name)).alias("__named"))
    found = join_small(kept, named, ["file_name"], max_rows=restore.HEADER_BROADCAST_ROWS)
    age = F.struct("file_name", "line_no")
    newest = [F.max_by(F.col(f"`{c}`"), F.when(F.array_contains("__named", c.lower()), age)).alias(c)
              for c in schema.fieldNames() if c not in keys]
    return found.groupBy(*keys).agg(*newest).select(*schema.fieldNames())


def rebuild_table(lines: DataFrame, schema: StructType, keys: Sequence[str], tables: Tables, target: str, *,
                  quarantine: str, zone: str = "UTC") -> int:
    """Create ``target`` from the backup ``lines`` of one table; returns its row count.

    Records are formed, checked and converted as in a restore. Rejected records,
    and records without a complete key (reason ``no_key``), go to ``quarantine``.
    """
    kept, rejected = restore.split(restore.classify(restore.records(lines), schema, zone=zone), schema.fieldNames())
    keyless = reduce(or_, [F.col(k).isNull() for k in keys])
    unkeyed = kept.filter(keyless).select("file_name", "line_no", F.lit("no_key").alias("reason"),
                                          F.lit(None).cast("string").alias("column_name"))
    tables.write_new(quarantine, rejected.unionByName(unkeyed))
    return tables.write_new(target, newest_values(kept.filter(~keyless), restore.headers(lines), keys, schema))
