"""Add stock snapshots to the history table, each day whole or not at all.

The history is a catalog table partitioned by stock day. The new rows of a day
are written to a folder of their own, which then becomes the partition's location
in one step: readers see the day's old rows until the new ones are complete, and
a snapshot without rows empties the day. Any reader of the table sees the result.

Ids: every new row gets an id above the largest id the history held before
the run, unique without a global sort. The rows are first stored, so their
partitioning is fixed; each partition's rows are then counted, a running
total over the partitions (one row per partition) gives each partition its
first id, and a row's id is that plus its position within the partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.joins import join_small
from tidewater.session import new_work_dir
from tidewater.sources.tables import CatalogTables

DAY = "stock_day"
_ROW_IN_PARTITION = (1 << 33) - 1


def with_new_ids(rows: DataFrame, first_id: int) -> DataFrame:
    """``rows`` with ``id`` = ``first_id``, ``first_id + 1``, ... (dense, unique).

    Rows are stored with their position first, so counting them and giving
    out ids see the same partitions.
    """
    tagged = rows.select("*", F.spark_partition_id().alias("__part"),
                         F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION))
                         .alias("__pos"))
    stored = new_work_dir(rows.sparkSession, "new_ids")
    tagged.write.parquet(stored)
    tagged = rows.sparkSession.read.schema(tagged.schema).parquet(stored)
    sizes = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0))
                           .alias("__offset"))
    with_ids = join_small(tagged, offsets, ["__part"], "inner")
    return with_ids.select(
        (F.lit(first_id) + F.col("__offset") + F.col("__pos")).cast("bigint").alias("id"),
        *rows.columns)


def create_history(rows: DataFrame, tables: CatalogTables, history: str) -> int:
    """Store ``rows`` as a new history whose stock days can be replaced."""
    return tables.write_new(history, rows.withColumn(DAY, F.to_date("stock_date").cast("string")), [DAY])


def load_stock_day(snapshot: DataFrame, tables: CatalogTables, history: str, day: dt.date) -> int:
    """Make ``snapshot`` all that ``history`` holds of ``day``; returns rows written."""
    max_id = tables.read(history).agg(F.max("id")).first()[0]
    rows = with_new_ids(snapshot, (max_id or 0) + 1)
    return tables.switch_partition(history, rows, DAY, day.isoformat())


def load_missing_days(snapshot_of: Callable[[dt.date], DataFrame], tables: CatalogTables, history: str,
                      first: dt.date, last: dt.date) -> list[dt.date]:
    """Load each day from ``first`` to ``last`` of which the history has no row."""
    found = (tables.read(history).filter(F.col(DAY).between(str(first), str(last)))
             .select(DAY).distinct().collect())  # a row a day
    present = {dt.date.fromisoformat(r[DAY]) for r in found}
    days = [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]
    missing = [d for d in days if d not in present]
    for d in missing:
        load_stock_day(snapshot_of(d), tables, history, d)
    return missing


def read_history(tables: CatalogTables, history: str) -> DataFrame:
    """The history without its partition column."""
    return tables.read(history).drop(DAY)
