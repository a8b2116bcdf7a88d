"""CSV backup: rendering, export files, round trip and planning estimates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import backup as backup_jobs
from tidewater.jobs import restore as restore_jobs
from tidewater.jobs import sql as job_sql
from tidewater.jobs import sync as sync_jobs
from tidewater.operators import backup, transfer
from tidewater.plans import estimate
from tidewater.session import new_work_dir
from tidewater.sources.lines import read_lines
from tidewater.sources.tables import ParquetTables
from tests.oracle import assert_same_bag, duckdb_rows


@pytest.mark.parametrize("name", ["target_schema_lookup", "bind_csv_header"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restore_job_matches_sql(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    assert_same_bag(getattr(restore_jobs, name)(spark, d), job_sql.load(name), d)


def test_roundtrip_odd_rows(spark, odd):
    assert_same_bag(backup_jobs.backup_restore_roundtrip(spark, odd),
                    job_sql.load("backup_restore_roundtrip"), odd)


def test_render_dialect(spark):
    df = spark.createDataFrame(
        [(None, "", 1, 'a"b,c', dt.date(2020, 7, 29), dt.datetime(2020, 7, 29, 9, 10, 54, 999000))],
        "n string, e string, i int, q string, d date, t timestamp_ntz")
    rec = backup.render_records(df).first().record
    assert rec == ',"","1","a""b,c","2020-07-29 00:00:00","2020-07-29 09:10:54"'


def _files(path):
    return sorted(os.path.join(path, f) for f in os.listdir(path)
                  if f.startswith("part-") and not f.endswith(".crc"))


def test_chunked_files_have_headers_and_bounded_records(spark):
    # Made-up rows; some values span lines.
    rows = [(i, f"v{i}" if i % 7 else f"multi\nline {i}") for i in range(53)]
    df = spark.createDataFrame(rows, "id bigint, v string").repartition(3)
    path = new_work_dir(spark, "test_chunks").replace("file:", "")
    n = backup.export_csv(df, path, max_records_per_file=10)
    assert n == 53
    files = _files(path)
    assert len(files) >= 6
    total = 0
    for f in files:
        lines = read_lines(spark, f)
        from tidewater.operators import restore
        recs = restore.records(lines)
        k = recs.count()
        assert 0 < k <= 10
        assert open(f).readline() == "id,v\n"
        total += k
    assert total == 53


def test_export_refuses_empty_and_existing(spark):
    empty = spark.createDataFrame([], "id bigint")
    path = new_work_dir(spark, "test_export")
    with pytest.raises(backup.EmptyResult):
        backup.export_csv(empty, path)
    df = spark.createDataFrame([(1,)], "id bigint")
    backup.export_csv(df, path)
    with pytest.raises(backup.OutputExists):
        backup.export_csv(df, path)
    assert backup.export_csv(spark.createDataFrame([(2,), (3,)], "id bigint"), path,
                             overwrite=True) == 2


def test_an_empty_export_leaves_no_files_and_the_query_runs_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    result = spark.range(0, 1000, 1, 4).mapInArrow(count, "id bigint")
    path = str(tmp_path / "out")
    with pytest.raises(backup.EmptyResult):
        backup.export_csv(spark.range(0), path)
    assert not list((tmp_path / "out").iterdir())
    assert backup.export_csv(result, path) == 1000 and seen.value == 1000
    store = ParquetTables(spark, str(tmp_path / "tables"))
    assert transfer.query_create_table(result, store, "t") == 1000 and seen.value == 2000
    assert transfer.query_create_table(spark.range(0), store, "none") == 0 and store.names() == ["t"]
    assert estimate.estimate_export(result).first().total_rows == 1000 and seen.value == 3000


def test_estimate_export(spark, sf01):
    row = backup_jobs.estimate_export(spark, sf01).first()
    inbound = ParquetTables(spark, sf01).read("inbound_details")
    full = inbound.agg(F.avg(F.length(F.to_json(F.struct(*inbound.columns),
                                                {"ignoreNullFields": "false"})))).first()[0]
    assert row.total_rows == inbound.count()
    assert abs(row.avg_row_size - full) / full < 0.25
    assert row.estimated_bytes == round(row.total_rows * row.avg_row_size * 1.5)
    assert row.rate == 80_000 and row.estimated_seconds == row.total_rows / 80_000
    assert not row.is_large


@pytest.mark.parametrize("nbytes,label", [(0, "0 Bytes"), (512, "512 Bytes"), (1536, "1.5 KB"),
                                          (1048576, "1 MB"), (5 * 1024**4, "5 TB")])
def test_size_label(spark, nbytes, label):
    assert spark.range(1).select(estimate.size_label(F.lit(float(nbytes)))).first()[0] == label


@pytest.mark.parametrize("secs,label", [(12.34, "12.3 seconds"), (125.0, "2m 5s"),
                                        (3720.0, "1h 2m")])
def test_time_label(spark, secs, label):
    assert spark.range(1).select(estimate.time_label(F.lit(secs))).first()[0] == label


def test_estimate_of_empty_result(spark):
    assert estimate.estimate_export(spark.createDataFrame([], "id bigint")).count() == 0


def test_range_boundaries_within_tolerance(spark, sf01):
    got = {r.boundary_no: r.boundary for r in backup_jobs.export_range_boundaries(spark, sf01).collect()}
    assert sorted(got) == list(range(1, 10))
    assert [got[k] for k in range(1, 10)] == sorted(got.values())
    _, ids = duckdb_rows("SELECT sortir_id FROM inbound_details ORDER BY 1", sf01)
    ids = [r[0] for r in ids]
    n = len(ids)
    for k, b in got.items():
        frac = sum(1 for x in ids if x <= b) / n
        assert abs(frac - k / 10) <= 0.01 + 1e-9 or frac >= k / 10


def test_approx_counts_within_tolerance(spark, sf01):
    est = {r.table_name: r for r in backup_jobs.approx_distinct_keys(spark, sf01).collect()}
    exact = {
        "inbound_details": "SELECT COUNT(*) FROM (SELECT DISTINCT sortir_id, sortir_line_id "
                           "FROM inbound_details WHERE sortir_id IS NOT NULL "
                           "AND sortir_line_id IS NOT NULL)",
        "app_users": "SELECT COUNT(DISTINCT email) FROM app_users",
        "posts": "SELECT COUNT(DISTINCT user_id) FROM posts",
    }
    for table, sql in exact.items():
        value = duckdb_rows(sql, sf01)[1][0][0]
        assert abs(est[table].distinct_est - value) / value <= 0.03
    m = backup_jobs.approx_missing_count(spark, sf01).first()
    exact_missing = sync_jobs.sync_missing_count(spark, sf01).first().missing_rows
    assert abs(m.missing_keys_est - exact_missing) <= 0.05 * exact_missing + 0.01 * m.source_keys_est


def test_ordered_export_files_hold_key_ranges(spark):
    df = spark.createDataFrame([(i, f"v{i}") for i in range(40, 0, -1)], "id bigint, v string")
    path = new_work_dir(spark, "test_ordered").replace("file:", "")
    backup.export_csv(df, path, max_records_per_file=7, order_by=["id"])
    seen = []
    for f in _files(path):
        lines = open(f).read().splitlines()
        assert lines[0] == "id,v"
        seen.extend(int(x.split(",")[0].strip('"')) for x in lines[1:])
    assert seen == list(range(1, 41))


def test_timestamp_format_option(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 7, 29, 9, 10, 54, 123456),)], "t timestamp_ntz")
    rec = backup.render_records(df, timestamp_format="yyyy-MM-dd HH:mm:ss.SSSSSS").first().record
    assert rec == '"2020-07-29 09:10:54.123456"'
