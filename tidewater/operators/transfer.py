"""Copy a table's structure, its rows, or a query result between stores.

* ``copy_structure`` creates an empty table with the source's columns.
* ``copy_data`` fills an existing, empty target; a target that already holds
  rows is left alone and reported as skipped.
* ``copy_table`` does both, optionally for at most ``limit`` rows.
* ``query_append`` appends a query result to an existing table.
* ``query_create_table`` stores a query result as a new table typed from the
  result; an empty result creates nothing.
* ``copy_masked`` copies a table with personal text replaced.

Every write is one Spark job that commits all of its rows or none, and binds
columns by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidewater.functions.masking import mask_columns
from tidewater.session import store_measured
from tidewater.sources.tables import TableExists, Tables


@dataclass(frozen=True)
class CopyResult:
    copied_rows: int
    skipped_rows: int = 0


def _limit_of(limit) -> int | None:
    """A positive integer limit, or None for all rows (0, negatives, junk)."""
    if limit is None or isinstance(limit, bool):
        return None
    if isinstance(limit, str):
        text = limit.strip()
        n = int(text) if text.isdigit() else 0
    elif isinstance(limit, int):
        n = limit
    elif isinstance(limit, float) and limit.is_integer():
        n = int(limit)
    else:
        return None
    return n if n > 0 else None


def table_scan(tables: Tables, name: str) -> DataFrame:
    """Every row and column of ``name``; a missing table raises TableNotFound."""
    return tables.read(name)


def table_append(source: DataFrame, tables: Tables, target: str) -> int:
    """Append ``source`` to ``target`` by column name; returns rows added."""
    return tables.append(target, source)


def copy_structure(source: Tables, source_name: str, target: Tables, target_name: str) -> str:
    """Create ``target_name`` empty with the columns of ``source_name``."""
    schema = source.schema(source_name)
    if target.exists(target_name):
        raise TableExists(f"table {target_name!r} already exists")
    target.create_empty(target_name, schema)
    return target_name


def describe_columns(tables: Tables, name: str) -> DataFrame:
    """Columns of a table: ``column_name, ordinal_position, spark_type, row_count``."""
    df = tables.read(name)
    spark = df.sparkSession
    count = df.count()
    rows = [(f.name, i + 1, f.dataType.simpleString(), count)
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "column_name string, ordinal_position int, spark_type string, row_count bigint")


def copy_data(source: Tables, source_name: str, target: Tables, target_name: str,
              limit=None) -> CopyResult:
    """Copy all rows, or at most ``limit``, into an existing empty target."""
    rows = source.read(source_name)
    existing = target.read(target_name)  # raises when the target is missing
    if not existing.isEmpty():
        return CopyResult(copied_rows=0, skipped_rows=existing.count())
    n = _limit_of(limit)
    if n is not None:
        rows = rows.limit(n)
    return CopyResult(copied_rows=target.append(target_name, rows))


def copy_table(source: Tables, source_name: str, target: Tables, target_name: str,
               limit=None) -> CopyResult:
    """Create the target like the source, then copy its rows into it."""
    copy_structure(source, source_name, target, target_name)
    return copy_data(source, source_name, target, target_name, limit)


def query_append(result: DataFrame, target: Tables, target_name: str) -> int:
    """Append a query result to an existing table; returns rows copied."""
    return target.append(target_name, result)


def query_create_table(result: DataFrame, target: Tables, target_name: str) -> int:
    """Store a query result as a new table; an empty result creates none.

    The query runs once: its result is stored in the work folder first.
    """
    stored, found = store_measured(result, "query-result", rows=F.count(F.lit(1)))
    return target.write_new(target_name, stored) if found.get("rows") else 0


def copy_counts(spark: SparkSession, result: CopyResult, target: Tables,
                target_name: str) -> DataFrame:
    """One row: copied_rows, skipped_rows and the target's rows read back."""
    schema = StructType([StructField(n, LongType()) for n in
                         ("copied_rows", "skipped_rows", "target_rows")])
    target_rows = target.read(target_name).count()
    return spark.createDataFrame(
        [(result.copied_rows, result.skipped_rows, target_rows)], schema)


def copy_masked(source: Tables, name: str, target: Tables, target_name: str, texts: Sequence[str],
                emails: Sequence[str], secret: str) -> int:
    """Create ``target_name`` as a copy whose ``texts`` and ``emails`` are replaced; returns the row count.

    Replaced values compare as the originals did (see ``functions.masking``), and
    the same secret gives the same ones in every table.
    """
    return target.write_new(target_name, mask_columns(source.read(name), texts, emails, secret))
