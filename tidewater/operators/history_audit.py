"""Tell which stored stock days can be trusted.

Each stored day is compared with the snapshot that the inbound lines known at
its run time give now. Days are taken in the order of their runs, and a line
that one run knew is known to all later ones. So each line is kept once, at the
first day that should hold it, and a running total over the days says what a
later day should hold. Stored and expected lines meet in one aggregation, so
NULL keys match and a line with many rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.operators import snapshot

LINE = ["sortir_id", "sortir_line_id"]


def compare_days(history: DataFrame, inbound: DataFrame, sku_master: DataFrame, sku_warehouse: DataFrame,
                 pack_details: DataFrame, p: snapshot.SnapshotParams) -> DataFrame:
    """Per stock day of the selected warehouses: row counts, and missing, surplus and differing lines.

    A day's run time is its latest ``add_time``. A line differs when it has
    another number of rows or another total of units (NULL counts as 0). The
    masters count as they are now, so a day stored before they changed may differ.
    """
    stored = (snapshot.selected_lines(history, p).filter(F.col("stock_date").isNotNull())
              .withColumn("stock_day", F.to_date("stock_date")))
    # One entry per stored day: bounded by the calendar, not by the rows.
    days = stored.groupBy("stock_day").agg(F.max("add_time").alias("run")).collect()
    runs = sorted((d.run, d.stock_day) for d in days if d.run is not None)
    # Days without a run time come before all others: nothing is expected of them.
    places = [(day, at) for at, (_, day) in enumerate(runs)] + [
        (day, -1 - i) for i, day in enumerate(d.stock_day for d in days if d.run is None)]
    place = F.broadcast(history.sparkSession.createDataFrame(places, "stock_day date, at int"))
    none = F.lit(0).cast("bigint")

    def total(column) -> Column:
        return F.coalesce(F.sum(column), none)

    lines = stored.join(place, "stock_day").select(
        "at", *LINE, F.lit(1).cast("bigint").alias("stored"), F.col("qty_each").cast("bigint").alias("stored_units"),
        none.alias("new"), none.alias("new_units"))
    if runs:
        times = [F.lit(run.isoformat(sep=" ")).cast("timestamp_ntz") for run, _ in runs]
        first = F.size(F.filter(F.array(*times), lambda run: run <= F.col("add_time")))
        known = snapshot.matched_lines(inbound.filter(F.col("add_time") < times[-1]), sku_master, sku_warehouse,
                                       pack_details, p)
        lines = lines.unionByName(known.select(
            first.alias("at"), *LINE, none.alias("stored"), none.alias("stored_units"), F.lit(1).cast("bigint").alias("new"),
            (F.col("qty").cast("bigint") * F.col("pack_qty").cast("bigint")).alias("new_units")))
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    of_line = Window.partitionBy(*LINE).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = (lines.groupBy("at", *LINE).agg(*[total(c).alias(c) for c in ("stored", "stored_units", "new", "new_units")])
            .withColumn("expected", F.sum("new").over(of_line))
            .withColumn("expected_units", F.sum("new_units").over(of_line)))

    def lines_where(condition: str) -> Column:
        return F.count(F.when(F.expr(condition), 1))

    by_day = both.groupBy("at").agg(
        F.sum("stored").alias("stored_rows"), F.sum("new").alias("new_rows"),
        lines_where("new > 0 and expected = new").alias("new_lines"),
        lines_where("stored > 0 and expected > 0").alias("found_lines"),
        lines_where("stored > 0 and expected = 0").alias("surplus_lines"),
        lines_where("stored > 0 and expected > 0 and (stored != expected or stored_units != expected_units)")
        .alias("differing_lines"))
    return by_day.join(place, "at").select(
        "stock_day", "stored_rows", F.sum("new_rows").over(so_far).alias("expected_rows"),
        (F.sum("new_lines").over(so_far) - F.col("found_lines")).alias("missing_lines"),
        "surplus_lines", "differing_lines")
