"""Number rows in a global order without bringing them into one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.joins import join_small
from tidewater.llm.staging import stage

_ROW_IN_PARTITION = (1 << 33) - 1


def number_rows(rows: DataFrame, order: list[str], within: list[str] | None = None) -> DataFrame:
    """``rows`` with ``position`` (from 0, in ``order``) and ``total`` among those equal in ``within``.

    ``order`` names columns; a leading ``-`` sorts downwards. Null sorts first,
    and a null in ``within`` is a group like any other. Equal rows get different
    positions. Rows are sorted by range into partitions, so a group of any size is
    spread over many tasks; only a count per group and partition is then summed up.
    ``rows`` is read twice, so store it first if it is dear.
    """
    within = within or []
    keys = [F.col(c) for c in within] + [
        F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_first() for c in order]
    sorted_rows = stage(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION)).alias("_at")), "sorted")
    group = Window.partitionBy(*within)
    counts = (sorted_rows.groupBy(*within, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
              .select(F.col("_part").alias("_in"), *[F.col(c).alias(f"_of_{c}") for c in within],
                      (F.sum("_n").over(group.orderBy("_part")) - F.col("_n") - F.col("_first")).alias("_shift"),
                      F.sum("_n").over(group).alias("total")))
    same = reduce(lambda a, b: a & b, [sorted_rows[c].eqNullSafe(counts[f"_of_{c}"]) for c in within],
                  sorted_rows["_part"] == counts["_in"])
    return join_small(sorted_rows, counts, same).select(
        *rows.columns, (F.col("_at") + F.col("_shift")).alias("position"), "total")
