"""Find from the values which columns refer to which others.

Every table is read once. Each value is counted per column that holds it, so all
columns that share a value meet in one small group (at most one entry a column).
Values held by the same set of columns are then added up, and only these sums,
not the values, are compared column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import Tables

NUMBERS = ("int", "bigint")
TEXTS = ("varchar", "char", "text")


def _values(table: DataFrame, columns: list) -> DataFrame:
    """Rows (kind, value, place) for each filled field; texts stand as their SHA-256, so long ones stay cheap."""
    cells = []
    for c in columns:
        number = c.data_type in NUMBERS
        field = F.col(f"`{c.column_name}`")
        cells.append(F.struct(F.lit("number" if number else "text").alias("kind"),
                              (field.cast("string") if number else F.sha2(field, 256)).alias("value"),
                              F.struct(F.lit(c.table_name).alias("table_name"),
                                       F.lit(c.column_name).alias("column_name")).alias("place")))
    return table.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").filter("value is not null")


def discover_references(tables: Tables, catalog: DataFrame, least_percent: int = 95) -> DataFrame:
    """Ordered pairs of columns where the second holds the values of the first.

    ``catalog`` lists the columns; whole numbers compare with whole numbers, and
    text with text, exactly. A column refers to another one if at least
    ``least_percent`` of its filled rows have a value that occurs there.
    """
    listed = (catalog.filter(F.lower("data_type").isin(*NUMBERS, *TEXTS))
              .select("table_name", "column_name", F.lower("data_type").alias("data_type")).distinct().collect())
    by_table = {}
    for column in listed:
        by_table.setdefault(column.table_name, []).append(column)
    result = ("table_name", "column_name", "ref_table_name", "ref_column_name", "filled_rows", "matched_rows",
              "distinct_values")
    if not by_table:
        return catalog.sparkSession.createDataFrame(
            [], ", ".join(f"{c} {'string' if c.endswith('name') else 'bigint'}" for c in result))
    cells = reduce(DataFrame.unionByName, (_values(tables.read(t), cols) for t, cols in sorted(by_table.items())))
    counted = cells.groupBy("kind", "value", "place").agg(F.count(F.lit(1)).alias("n"))
    holders = counted.groupBy("kind", "value").agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("held"))
    sets = (holders.select(F.col("held.place").alias("places"), F.explode("held").alias("own"))
            .groupBy("places", F.col("own.place").alias("place"))
            .agg(F.sum("own.n").alias("n"), F.count(F.lit(1)).alias("values")))
    pairs = (sets.select("place", "n", "values", F.explode("places").alias("ref"))
             .groupBy("place", "ref").agg(F.sum("n").alias("matched_rows"), F.sum("values").alias("values")))
    # A column matches all of its own values: that pair tells its totals.
    totals = pairs.filter("place = ref").select(
        "place", F.col("matched_rows").alias("filled_rows"), F.col("values").alias("distinct_values"))
    return (pairs.filter("place != ref").join(totals, "place")
            .filter(F.col("matched_rows") * 100 >= F.col("filled_rows") * least_percent)
            .select("place.*", F.col("ref.table_name").alias("ref_table_name"),
                    F.col("ref.column_name").alias("ref_column_name"), "filled_rows", "matched_rows", "distinct_values"))
