"""Copy a whole database and measure its declared rules on the copy.

The target keeps no constraints, so every row arrives. The report says, for each
declared column, how many rows a database that enforces its keys and NOT NULL
rules would have refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tidewater.sources.tables import Tables


def copy_tables(source: Tables, target: Tables, names: list[str]) -> None:
    """Create each table in ``target`` with the columns, types and rows of ``source``."""
    for name in names:
        target.write_new(name, source.read(name))


def _same_key_rows(df: DataFrame, keys: list[str]) -> int:
    """Rows whose key value another row holds too; a key with a null part equals no other."""
    shared = df.select(*keys).dropna().groupBy(*keys).count().filter("count > 1")
    return shared.agg(F.sum("count")).first()[0] or 0


def column_report(df: DataFrame, columns: list[Row]) -> list[tuple[str, str, int, int, int]]:
    """Per declared column of one table: its rows, nulls and refused rows.

    ``columns`` are rows of the column catalog. All rows that share a key value
    count as refused. The nulls of all columns are counted in one pass, and each
    key in one more over its own columns.
    """
    counts = df.agg(F.count(F.lit(1)), *[F.count_if(F.col(f"`{c.column_name}`").isNull()) for c in columns]).first()
    primary = [c.column_name for c in columns if c.column_key == "PRI"]
    shared = _same_key_rows(df, primary) if primary else 0
    out = []
    for column, nulls in zip(columns, counts[1:], strict=True):
        refused = nulls if column.is_nullable == "NO" else 0
        if column.column_key == "PRI":
            refused += shared
        elif column.column_key == "UNI":
            refused += _same_key_rows(df, [column.column_name])
        out.append((column.table_name, column.column_name, counts[0], nulls, refused))
    return out


def migrate_database(source: Tables, target: Tables, column_catalog: DataFrame) -> DataFrame:
    """Copy every table that ``column_catalog`` names; one report row per declared column.

    The catalog has one row per column of a database, so it is small.
    """
    by_table: dict[str, list[Row]] = {}
    for column in column_catalog.orderBy("table_name", "ordinal_position").collect():
        by_table.setdefault(column.table_name, []).append(column)
    copy_tables(source, target, list(by_table))
    rows = [row for name, columns in by_table.items() for row in column_report(target.read(name), columns)]
    return column_catalog.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, row_count bigint, null_count bigint, refused_rows bigint")
