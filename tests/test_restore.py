"""CSV restore: record assembly, malformed rows, empty fields, dates, casts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tidewater.jobs import restore as restore_jobs
from tidewater.operators import restore
from tidewater.sources.tables import ParquetTables
from tests import brute_csv


@pytest.fixture(scope="module")
def lines_rows(spark, data_root):
    d = f"{data_root}/sf0.01"
    return [tuple(r) for r in ParquetTables(spark, d).read("csv_lines")
            .select("file_name", "line_no", "line").collect()]


@pytest.mark.parametrize("multiline", [True, False])
def test_records_match_plain_reading(spark, data_root, lines_rows, multiline):
    lines = ParquetTables(spark, f"{data_root}/sf0.01").read("csv_lines")
    recs = restore.records(lines, multiline=multiline, block_lines=7)
    got_bad = Counter((r.file_name, r.line_no, r.field_count, r.header_count)
                      for r in restore.malformed(recs).collect())
    got_fields = Counter((r.file_name, r.line_no, tuple(r.fields))
                         for r in restore.well_formed(recs).collect())
    exp_bad, exp_fields = Counter(), Counter()
    for file_name, line_no, header, text in brute_csv.records(lines_rows, multiline=multiline):
        fields = brute_csv.parse_record(text)
        if len(fields) != len(header):
            exp_bad[(file_name, line_no, len(fields), len(header))] += 1
        else:
            exp_fields[(file_name, line_no, tuple(fields))] += 1
    assert got_bad == exp_bad
    assert got_fields == exp_fields
    assert sum(exp_fields.values()) > 0 and sum(exp_bad.values()) > 0


def test_block_size_does_not_change_records(spark, data_root):
    lines = ParquetTables(spark, f"{data_root}/sf0.01").read("csv_lines")
    a = restore.records(lines, block_lines=3).select("file_name", "line_no", "field_count")
    b = restore.records(lines).select("file_name", "line_no", "field_count")
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def _lines(spark, file_name, texts):
    return spark.createDataFrame(
        [(file_name, i + 1, t) for i, t in enumerate(texts)],
        "file_name string, line_no bigint, line string")


def test_restore_edge_rows(spark):
    lines = _lines(spark, "b/t_00001.csv",
                   ["﻿ id , \"A\" ,b\r", "1,x,y\r", "2,x", "3,x,y,z", '4,,""',
                    '5,"p', 'q",r', ""])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType()), T.StructField("c", T.StringType())])
    kept, rej = restore.restore_table(lines, schema)
    got = sorted(tuple(r) for r in kept.select("id", "a", "b", "c").collect())
    assert got == [(1, "x", "y", None), (4, None, None, None), (5, "p\nq", "r", None)]
    bad = sorted((r.line_no, r.reason) for r in rej.collect())
    assert bad == [(3, "field_count"), (4, "field_count"), (8, "field_count")]


def test_line_mode_splits_multiline_values(spark):
    lines = _lines(spark, "b/t_00001.csv", ["id,a", '1,"p', 'q"', "2,z"])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType())])
    kept, rej = restore.restore_table(lines, schema, multiline=False)
    assert sorted(tuple(r) for r in kept.select("id", "a").collect()) == [(1, "p"), (2, "z")]
    assert [(r.line_no, r.reason) for r in rej.collect()] == [(3, "field_count")]


def test_bad_values_reject_with_first_header_column(spark):
    lines = _lines(spark, "b/t_00001.csv", ["n,id,ts", "1.5,abc,2020-01-01", " 7 ,2,02/30/2020",
                                            "3,3,2020-13-45", "4,4,07/29/2020 9:10"])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("n", T.IntegerType()),
                           T.StructField("ts", T.TimestampNTZType())])
    kept, rej = restore.restore_table(lines, schema)
    assert [tuple(r) for r in kept.select("id", "n", "ts").collect()] == [
        (4, 4, dt.datetime(2020, 7, 29, 9, 10))]
    assert sorted((r.line_no, r.column_name) for r in rej.collect()) == [
        (2, "n"), (3, "ts"), (4, "ts")]


@pytest.mark.parametrize("name", ["target_schema_lookup", "bind_csv_header",
                                  "drop_malformed_rows", "empty_to_null", "normalize_dates",
                                  "normalize_dates_day_first", "cast_to_target_schema",
                                  "restore_rejects", "unparsed_dates_report",
                                  "infer_date_order"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restore_jobs_run(spark, data_root, name, folder):
    df = getattr(restore_jobs, name)(spark, f"{data_root}/{folder}")
    assert df.count() >= 0


def test_kept_plus_rejected_equals_records(spark, data_root):
    d = f"{data_root}/sf0.01"
    lines = ParquetTables(spark, d).read("csv_lines")
    catalog = ParquetTables(spark, d).read("column_catalog")
    recs = restore.records(lines)
    total = recs.count()
    kept = 0
    for table in ("app_users", "posts", "inbound_details"):
        schema = restore.catalog_schema(catalog, table)
        kept += restore.kept_rows(recs.filter(F.col("table_name") == table), schema).count()
    rejected = restore_jobs.restore_rejects(spark, d).count()
    assert kept + rejected == total


def test_unclosed_quote_spanning_blocks(spark):
    # Made-up file whose second record opens a quote that never closes.
    texts = ["id,a", "1,x", '2,"open'] + [f"line {i}, more" for i in range(40)]
    lines = _lines(spark, "b/t_00001.csv", texts)
    small = restore.records(lines, block_lines=4)
    big = restore.records(lines)
    got = sorted((r.line_no, r.field_count) for r in small.collect())
    assert got == sorted((r.line_no, r.field_count) for r in big.collect())
    assert got == [(2, 2), (3, 2)]
    text = [r.text for r in small.collect() if r.line_no == 3][0]
    assert text.count("\n") == 40


def test_dry_run_accounts_for_every_record(spark, data_root):
    d = f"{data_root}/sf0.01"
    summary = restore_jobs.restore_dry_run(spark, d).collect()
    lines = ParquetTables(spark, d).read("csv_lines")
    per_file = {r.file_name: r.n for r in restore.records(lines).groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r.file_name: r.records for r in summary} == per_file
    for r in summary:
        assert r.kept + r.rejected_field_count + r.rejected_bad_value + r.no_target_table == r.records
    rejected = sum(r.rejected_field_count + r.rejected_bad_value for r in summary)
    assert rejected == restore_jobs.restore_rejects(spark, d).count()
    catalog = ParquetTables(spark, d).read("column_catalog")
    schema = restore.catalog_schema(catalog, "app_users")
    users = restore.records(restore.lines_of_table(lines, "app_users"))
    assert sum(r.kept for r in summary if r.table_name == "app_users") == \
        restore.kept_rows(users, schema).count()
