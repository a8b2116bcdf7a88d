"""Key and index checks: rows that would break a key on the target.

Parquet tables and most file formats keep no constraints, so a primary key
or unique index the target declares becomes a data check here. Keys are
counted first, so only key columns are shuffled; whole rows are compared for
the keys that break the rule alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_groups(df: DataFrame, keys: Sequence[str], broken: Column) -> DataFrame:
    """Per key value that is ``broken``: ``row_count`` and ``distinct_rows``.

    ``broken`` may use the keys and ``row_count``; NULL equals NULL.
    """
    found = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter(broken)
             .select(*[F.col(k).alias(f"__{k}") for k in keys]))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    whole = (df.join(found, same_key, "left_semi")
             .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n")))
    return whole.groupBy(*keys).agg(
        F.sum("__n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"))


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, and key values with a NULL part
    (a NULL breaks a primary key even once)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (_key_groups(df, keys, (F.col("row_count") > 1) | any_null)
            .select(*keys, "row_count", "distinct_rows"))


def unique_index_violations(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with the ids of those rows."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.array_sort(F.collect_list(id_column)).alias("ids"))
            .filter(F.col("row_count") > 1))


def repeated_keys(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Per table and repeated key: ``key_text`` (key values joined by ``|``),
    ``row_count`` and ``distinct_rows``."""
    parts = []
    for name, (df, keys) in tables.items():
        g = _key_groups(df, keys, F.col("row_count") > 1)
        parts.append(g.select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
            .alias("key_text"),
            "row_count", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_primary_keys(column_catalog: DataFrame) -> DataFrame:
    """Per table: its primary-key columns in ordinal order (empty when none)."""
    cat = column_catalog.select("table_name", "column_name", "ordinal_position",
                                "column_key").distinct()
    pri = F.when(F.col("column_key") == "PRI",
                 F.struct("ordinal_position", "column_name"))
    return (cat.groupBy("table_name")
            .agg(F.array_sort(F.collect_list(pri)).alias("k"))
            .select("table_name",
                    F.transform("k", lambda x: x["column_name"]).alias("key_columns")))
