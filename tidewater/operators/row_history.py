"""Sync a target and keep what it held: changed and deleted rows are closed, not lost.

The target has three more columns: ``valid_from``, ``valid_to`` and
``is_current``. Its current rows equal the source after each run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import CatalogTables


def with_validity(rows: DataFrame) -> DataFrame:
    """``rows`` as current rows whose start is not known."""
    unknown = F.lit(None).cast("timestamp_ntz")
    return rows.select("*", unknown.alias("valid_from"), unknown.alias("valid_to"),
                       F.lit(True).alias("is_current"))


def close_and_add(source: DataFrame, target: DataFrame, keys: Sequence[str],
                  as_of: dt.datetime) -> DataFrame:
    """The target's rows after a sync at ``as_of``.

    ``keys`` identify a source row and a current target row. Rows compare in
    all source columns, NULL equal to NULL and text exactly. One join on the
    keys finds equal, changed, deleted and new rows together.
    """
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    never = F.lit(None).cast("timestamp_ntz")
    columns = source.columns
    held = target.filter("is_current").select(
        *keys, F.struct(*columns).alias("old"), F.col("valid_from").alias("since"))
    pairs = held.join(source.select(*keys, F.struct(*columns).alias("new")), list(keys), "full")
    same = F.col("old").eqNullSafe(F.col("new"))

    def row(values, start, end, current):
        return F.struct(values.alias("row"), start.alias("valid_from"), end.alias("valid_to"),
                        current.alias("is_current"))

    kept = F.when(F.col("old").isNotNull(),
                  row(F.col("old"), F.col("since"), F.when(~same, now), same))
    added = F.when(F.col("new").isNotNull() & ~same, row(F.col("new"), now, never, F.lit(True)))
    after = (pairs.select(F.explode(F.array_compact(F.array(kept, added))).alias("r"))
             .select("r.row.*", "r.valid_from", "r.valid_to", "r.is_current"))
    return after.unionByName(target.filter("not is_current"))


def sync_keep_history(source: DataFrame, tables: CatalogTables, target: str, keys: Sequence[str],
                      as_of: dt.datetime) -> int:
    """Bring ``target`` up to date, all or nothing; returns its row count."""
    return tables.switch_table(target, close_and_add(source, tables.read(target), keys, as_of))
