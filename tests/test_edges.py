"""Edge cases of text rules, samples and stored scans. All values are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.csvtext import strip_line
from tidewater.plans.estimate import estimate_export
from tidewater.plans.queries import NotAQuery, run_select
from tidewater.sources.lines import read_lines


def test_lines_keep_their_numbers_when_splits_change(spark, tmp_path):
    n = 50_000
    (tmp_path / "a.csv").write_text("".join(f"row {i}\n" for i in range(1, n + 1)))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "100k")
        lines = read_lines(spark, str(tmp_path))
        spark.conf.set(key, "37k")
        wrong = lines.filter(F.col("line") != F.concat(F.lit("row "), F.col("line_no"))).count()
        assert (lines.count(), lines.select("line_no").distinct().count(), wrong) == (n, n, 0)
    finally:
        spark.conf.set(key, before)


def test_one_carriage_return_is_dropped(spark):
    rows = spark.createDataFrame([("abc\r\r",), ("abc\r",), ("abc",), ("a\r\x85",)], "line string")
    got = [r[0] for r in rows.select(strip_line(F.col("line"), F.lit(2))).collect()]
    assert got == ["abc\r", "abc", "abc", "a\r\x85"]


def test_sample_covers_the_whole_table(spark):
    rows = spark.range(40_000).select(F.repeat(F.lit("x"), F.when(F.col("id") < 20_000, 10).otherwise(400)).alias("t"))
    mean = rows.agg(F.avg(F.length("t") + 8)).first()[0]
    assert abs(estimate_export(rows).first()["avg_row_size"] - mean) < 0.25 * mean


@pytest.mark.parametrize("query", ["SELECT 1 AS x; -- done", "SELECT 1 AS x;;", "SELECT 1 AS x; /* end; */",
                                   "SELECT 1 AS x -- done", "SELECT '; -- no end' AS x"])
def test_queries_may_end_in_comments(spark, query):
    assert run_select(spark, query).count() == 1


@pytest.mark.parametrize("query", ["DROP TABLE t; -- done", "SELECT 1; DROP TABLE t", ";;", "SET a=b;"])
def test_commands_stay_refused(spark, query):
    with pytest.raises(NotAQuery):
        run_select(spark, query)
