"""Cheap planning queries for large backups and syncs.

* ``estimate_export`` predicts a backup's size and duration from one scan, which
  counts the rows and draws a uniform random sample of at most 100; only these
  are rendered as JSON.
* ``range_boundaries`` picks key values that split an export into parts of
  about equal row counts, from one approximate-percentile aggregation.
* ``approx_distinct_keys`` and ``approx_missing_keys`` estimate key counts
  with HyperLogLog sketches, which merge map-side: no key shuffle at all;
  the missing-key count is exact, from one anti-join of key columns.
* ``hot_keys`` finds values holding a large share of rows, exactly, with a
  partially aggregated count per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.sources.tables import observed_count, observed_rows

# Export rate (rows per second) assumed for results under each size:
# under 100,000 rows, under 1,000,000, under 10,000,000, and above.
EXPORT_RATES = [(100_000, 80_000), (1_000_000, 60_000), (10_000_000, 40_000), (None, 20_000)]
# Allowance for quoting and separators over the JSON size of a row.
CSV_OVERHEAD = 1.5
SAMPLE_ROWS = 100
# Size label units, base 1024.
SIZE_UNITS = ["Bytes", "KB", "MB", "GB", "TB"]
LARGE_EXPORT_MB = 1000


def _trimmed(number: Column) -> Column:
    """A number with up to two decimals, trailing zeros removed."""
    text = F.format_string("%.2f", number)
    return F.regexp_replace(F.regexp_replace(text, r"0+$", ""), r"\.$", "")


def size_label(nbytes: Column) -> Column:
    """``0 Bytes``, ``512 Bytes``, ``1.5 KB``, ... ``3.25 TB``."""
    exp = F.least(F.floor(F.log(1024.0, nbytes)), F.lit(len(SIZE_UNITS) - 1)).cast("int")
    units = F.array(*[F.lit(u) for u in SIZE_UNITS])
    value = nbytes / F.pow(F.lit(1024.0), exp)
    return F.when(nbytes == 0, F.lit("0 Bytes")).otherwise(
        F.concat(_trimmed(value), F.lit(" "), F.element_at(units, exp + 1)))


def time_label(seconds: Column) -> Column:
    """``12.3 seconds``, ``2m 5s`` or ``1h 2m``."""
    minutes = F.floor(seconds / 60).cast("bigint")
    rest = F.round(seconds % 60).cast("bigint")
    hours = F.floor(seconds / 3600).cast("bigint")
    hour_minutes = F.floor((seconds % 3600) / 60).cast("bigint")
    return (F.when(seconds < 60, F.concat(F.format_string("%.1f", seconds), F.lit(" seconds")))
            .when(seconds < 3600, F.concat(minutes.cast("string"), F.lit("m "),
                                           rest.cast("string"), F.lit("s")))
            .otherwise(F.concat(hours.cast("string"), F.lit("h "),
                                hour_minutes.cast("string"), F.lit("m"))))


def _rate(total: Column) -> Column:
    expr = None
    for bound, rate in EXPORT_RATES:
        if bound is None:
            expr = expr.otherwise(F.lit(rate)) if expr is not None else F.lit(rate)
        elif expr is None:
            expr = F.when(total < bound, F.lit(rate))
        else:
            expr = expr.when(total < bound, F.lit(rate))
    return expr.cast("bigint")


def estimate_export(df: DataFrame, *, sample_rows: int = SAMPLE_ROWS, seed: int = 17) -> DataFrame:
    """One row predicting a backup of ``df``; no row when ``df`` is empty."""
    spark = df.sparkSession
    counted, obs = observed_count(df)
    json_len = F.length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                  {"ignoreNullFields": "false"}))
    # A random order, so that the rows kept come from all parts of the table.
    average = counted.orderBy(F.rand(seed)).limit(sample_rows).agg(F.avg(json_len)).first()[0]
    total = observed_rows(obs)
    out = spark.createDataFrame([(total, average)] if total else [], "total_rows bigint, avg_row_size double")
    out = out.withColumn("estimated_bytes",
                         F.round(F.col("total_rows") * F.col("avg_row_size") * CSV_OVERHEAD)
                         .cast("double"))
    out = out.withColumn("rate", _rate(F.col("total_rows")))
    out = out.withColumn("estimated_seconds", F.col("total_rows") / F.col("rate"))
    out = out.withColumn("is_large",
                         F.round(F.col("estimated_bytes") / F.lit(1024.0 * 1024.0))
                         > LARGE_EXPORT_MB)
    return out.select("total_rows", "avg_row_size", "estimated_bytes", "rate",
                      "estimated_seconds", "is_large",
                      size_label(F.col("estimated_bytes")).alias("size_label"),
                      time_label(F.col("estimated_seconds")).alias("time_label"))


def range_boundaries(df: DataFrame, column: str, parts: int = 10, *,
                     accuracy: int = 100_000) -> DataFrame:
    """``parts - 1`` boundaries: boundary k is about the k/parts quantile."""
    qs = [k / parts for k in range(1, parts)]
    return (df.agg(F.percentile_approx(column, qs, accuracy).alias("b"))
            .select(F.posexplode("b").alias("i", "boundary"))
            .select((F.col("i") + 1).cast("int").alias("boundary_no"), "boundary"))


def _key(df: DataFrame, keys: Sequence[str]) -> tuple[Column, Column]:
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    value = F.col(keys[0]) if len(keys) == 1 else F.struct(*keys)
    return F.when(complete, value), complete


def approx_distinct_keys(tables: dict[str, tuple[DataFrame, Sequence[str]]], *,
                         rsd: float = 0.01) -> DataFrame:
    """Per table and key: exact row count and estimated distinct complete keys."""
    parts = []
    for name, (df, keys) in tables.items():
        key, _ = _key(df, keys)
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_columns"),
            F.count(F.lit(1)).alias("total_rows"),
            F.approx_count_distinct(key, rsd).cast("double").alias("distinct_est")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_missing_keys(source: DataFrame, target: DataFrame, keys: Sequence[str], *,
                        rsd: float = 0.01) -> DataFrame:
    """One row: estimated distinct source keys and target keys, and the number
    of distinct source keys absent from the target.

    The two key counts come from HyperLogLog sketches (merged map-side, no
    shuffle of keys). The missing count is a difference of two large sets,
    which sketches cannot bound when it is small, so it is counted with one
    anti-join of the distinct key columns only - far cheaper than the sync.
    """
    s_key, _ = _key(source, keys)
    t_key, _ = _key(target, keys)
    both = (source.select(s_key.alias("k"), F.lit(True).alias("in_source"))
            .unionByName(target.select(t_key.alias("k"), F.lit(False).alias("in_source"))))
    est = both.agg(
        F.approx_count_distinct(F.when(F.col("in_source"), F.col("k")), rsd)
        .cast("double").alias("source_keys_est"),
        F.approx_count_distinct(F.when(~F.col("in_source"), F.col("k")), rsd)
        .cast("double").alias("target_keys_est"))
    s_keys = source.select(*keys).dropna().distinct()
    t_keys = target.select(*keys).dropna().distinct()
    missing = (s_keys.join(t_keys, list(keys), "left_anti")
               .agg(F.count(F.lit(1)).cast("double").alias("missing_keys_est")))
    return est.unionByName(missing, allowMissingColumns=True).agg(
        F.max("source_keys_est").alias("source_keys_est"),
        F.max("target_keys_est").alias("target_keys_est"),
        F.max("missing_keys_est").alias("missing_keys_est"))


def hot_keys(df: DataFrame, column: str, threshold: float = 0.02) -> DataFrame:
    """Values of ``column`` holding at least ``threshold`` of all rows.

    Columns: the value and ``share_est``, its fraction of rows. Counts are
    exact: each value's count is aggregated map-side before the shuffle, so
    a value holding a third of all rows costs no more than any other.
    """
    total = df.count()
    if total == 0:
        return df.select(column).limit(0).withColumn("share_est", F.lit(0.0))
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= F.lit(threshold * total))
            .select(column, (F.col("n") / F.lit(float(total))).alias("share_est")))
