"""Insert-only sync of a target table from a source table.

Sync adds source rows the target lacks; it never updates a changed row or
deletes an extra one (reports for both are below).

* With a key: rows whose key is absent from the target (left anti-join).
* Without a key: rows with no all-column match in the target. NULL matches
  NULL by default (``<=>``, planned as an equi-join); ``null_safe=False``
  reproduces plain equality, where a row holding a NULL never matches and is
  added again on every run. ``collations`` compares chosen text columns
  under a collation, e.g. ``UNICODE_CI_AI`` to ignore case and accents.
* All copies of an unmatched source row are added; a matched row adds none.

Each sync is one anti-join and one append: each side shuffles at most once
(or the target's key columns are broadcast when their size is checked to be
small), and no row passes through the driver. The count of added rows comes
from the write itself, not from evaluating the anti-join again, since after
the write the target already holds those rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.transfer import copy_structure
from tidewater.session import new_work_dir
from tidewater.sources.tables import Tables

DEFAULT_BATCH_ROWS = 1000


# Copies of a target row that may reach a join, one from each group of tasks.
_TARGET_COPIES = 64


def _few_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with at most ``_TARGET_COPIES`` copies of each, for existence checks.

    Copies collapse map-side, so a repeated row never piles up in one task. A
    plain ``distinct`` would lend its shuffle to the join, and adaptive
    execution then can't split a hot key of the other side.
    """
    group = F.spark_partition_id() % F.lit(_TARGET_COPIES)
    return rows.withColumn("__group", group).distinct().drop("__group")


def missing_by_key(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key does not occur in the target.

    The target side is reduced to few copies of each key first; a hot key on
    the source side is split by adaptive execution.
    """
    return source.join(_few_copies(target.select(*keys)), list(keys), "left_anti")


def _match(s: Column, t: Column, null_safe: bool, collation: str | None) -> Column:
    if collation:
        s, t = F.collate(s, collation), F.collate(t, collation)
    return s.eqNullSafe(t) if null_safe else (s == t)


def missing_by_row(source: DataFrame, target: DataFrame, *, null_safe: bool = True,
                   collations: dict[str, str] | None = None) -> DataFrame:
    """Source rows with no all-column match in the target (all copies kept)."""
    collations = {k.lower(): v for k, v in (collations or {}).items()}
    cols = source.columns
    t_by_lower = {c.lower(): c for c in target.columns}
    s = source.alias("__s")
    t = _few_copies(target.select(*[t_by_lower[c.lower()] for c in cols])).alias("__t")
    conds = [_match(F.col(f"__s.`{c}`"), F.col(f"__t.`{t_by_lower[c.lower()]}`"),
                    null_safe, collations.get(c.lower()))
             for c in cols]
    return s.join(t, reduce(lambda a, b: a & b, conds), "left_anti").select(
        *[F.col(f"__s.`{c}`").alias(c) for c in cols])


def sync_by_key(source: DataFrame, tables: Tables, target: str, keys: Sequence[str]) -> int:
    """Append source rows whose key the target lacks; returns rows added."""
    return tables.append(target, missing_by_key(source, tables.read(target), keys))


def sync_by_row(source: DataFrame, tables: Tables, target: str, *, null_safe: bool = True,
                collations: dict[str, str] | None = None) -> int:
    """Append source rows with no all-column match; returns rows added."""
    missing = missing_by_row(source, tables.read(target), null_safe=null_safe,
                             collations=collations)
    return tables.append(target, missing)


def sync_in_batches(source: DataFrame, tables: Tables, target: str, keys: Sequence[str], *,
                    batch_rows: int = DEFAULT_BATCH_ROWS,
                    max_batches: int | None = None) -> tuple[int, int]:
    """Keyed sync committed in batches of at most ``batch_rows`` rows.

    One anti-join finds the missing rows; they are sorted by key and staged
    in the shared work folder as files of at most ``batch_rows`` rows each
    (one range-partitioned sort, one write). Each batch then appends one
    staged file and commits, so a batch costs a read of ``batch_rows`` rows,
    not another pass over both tables. A stop after any batch loses nothing:
    the next run finds the missing rows afresh from what the target then
    holds, so no row is added twice. Returns (rows added, batches
    committed); stops when nothing is missing or after ``max_batches``.
    """
    spark = source.sparkSession
    missing = missing_by_key(source, tables.read(target), keys)
    staging = new_work_dir(spark, "sync_batches")
    (missing.orderBy(*keys).write.option("maxRecordsPerFile", batch_rows)
     .parquet(staging))
    files = sorted(_data_files(spark, staging), key=_batch_order)
    added = batches = 0
    for path in files:
        if max_batches is not None and batches >= max_batches:
            break
        n = tables.append(target, spark.read.parquet(path))
        if n == 0:
            continue
        added += n
        batches += 1
    return added, batches


def _data_files(spark: SparkSession, folder: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [st.getPath().toString() for st in fs.listStatus(path)
            if st.getPath().getName().startswith("part-")]


def _batch_order(path: str) -> tuple[int, int]:
    """Files of a sorted write in key order: by task number, then file number."""
    name = path.rsplit("/", 1)[-1]
    part = int(name.split("-")[1])
    seq = int(name.rsplit("-c", 1)[-1].split(".")[0]) if "-c" in name else 0
    return part, seq


@dataclass(frozen=True)
class SyncResult:
    table_name: str
    strategy: str
    source_rows: int
    target_rows_before: int
    rows_added: int
    target_rows_after: int


def sync_table(source_tables: Tables, target_tables: Tables, table: str,
               keys: Sequence[str] = (), *, target_name: str | None = None,
               null_safe: bool = True) -> SyncResult:
    """Sync one table: create a missing target and fill it, fill an empty one,
    else add missing rows by key (when ``keys``) or by whole row."""
    target = target_name or table
    source = source_tables.read(table)
    source_rows = source.count()
    if not target_tables.exists(target):
        copy_structure(source_tables, table, target_tables, target)
        strategy, before = "created", 0
        added = target_tables.append(target, source)
    else:
        before = target_tables.read(target).count()
        if before == 0:
            strategy = "full_load"
            added = target_tables.append(target, source)
        elif keys:
            strategy = "by_key"
            added = sync_by_key(source, target_tables, target, keys)
        else:
            strategy = "by_row"
            added = sync_by_row(source, target_tables, target, null_safe=null_safe)
    return SyncResult(table, strategy, source_rows, before, added, before + added)


def results_frame(spark: SparkSession, results: Sequence[SyncResult]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(asdict(r).values()) for r in results],
        "table_name string, strategy string, source_rows bigint, target_rows_before bigint, "
        "rows_added bigint, target_rows_after bigint")


def missing_count(source: DataFrame, target: DataFrame, keys: Sequence[str], *,
                  batch_rows: int = DEFAULT_BATCH_ROWS) -> DataFrame:
    """One row: source_rows, target_rows, missing_rows and batches to add them."""
    zero, one = F.lit(0), F.lit(1)
    tagged = (source.select(one.alias("s"), zero.alias("t"), zero.alias("m"))
              .unionByName(target.select(zero.alias("s"), one.alias("t"), zero.alias("m")))
              .unionByName(missing_by_key(source, target, keys)
                           .select(zero.alias("s"), zero.alias("t"), one.alias("m"))))
    totals = tagged.agg(
        F.coalesce(F.sum("s"), zero).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("t"), zero).cast("bigint").alias("target_rows"),
        F.coalesce(F.sum("m"), zero).cast("bigint").alias("missing_rows"))
    return totals.withColumn(
        "batches", F.ceil(F.col("missing_rows") / F.lit(batch_rows)).cast("bigint"))


def changed_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys in both tables whose other columns differ (NULL-safe, exact)."""
    others = [c for c in source.columns if c not in keys]
    s = source.alias("__s")
    t = target.alias("__t")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"__s.`{k}`") == F.col(f"__t.`{k}`") for k in keys])
    flags = F.array(*[F.when(~F.col(f"__s.`{c}`").eqNullSafe(F.col(f"__t.`{c}`")), F.lit(c))
                      for c in others])
    return (s.join(t, cond, "inner")
            .select(*[F.col(f"__s.`{k}`").alias(k) for k in keys],
                    F.filter(flags, lambda x: x.isNotNull()).alias("changed_columns"))
            .filter(F.size("changed_columns") > 0))


def extra_target_rows(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key no longer occurs in the source."""
    return target.join(source.select(*keys), list(keys), "left_anti")


def batches_for(rows: int, batch_rows: int = DEFAULT_BATCH_ROWS) -> int:
    return math.ceil(rows / batch_rows) if rows > 0 else 0
