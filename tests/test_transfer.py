"""Table scan, copy, append and query jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import sql as job_sql
from tidewater.jobs import transfer as transfer_jobs
from tidewater.operators import transfer
from tidewater.plans.queries import NotAQuery, register_views, run_select
from tidewater.session import new_work_dir
from tidewater.sources.tables import ParquetTables, TableExists, TableNotFound
from tests.oracle import assert_same_bag

JOBS = ["table_scan", "copy_table", "query_create_table", "select_query",
        "active_users_query", "recent_logins_query", "copy_structure"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf01, name):
    df = getattr(transfer_jobs, name)(spark, sf01)
    assert_same_bag(df, job_sql.load(name), sf01)


def test_select_query_order(spark, sf01):
    rows = transfer_jobs.select_query(spark, sf01).collect()
    users = ParquetTables(spark, sf01).read("app_users").select("id", "created_at")
    created = {r.id: r.created_at for r in users.collect()}
    seq = [created[r.id] for r in rows]
    assert seq == sorted(seq, reverse=True)


@pytest.fixture
def store(spark):
    return ParquetTables(spark, new_work_dir(spark, "test_transfer"))


def test_scan_missing_table_is_error(spark, sf01):
    with pytest.raises(TableNotFound):
        transfer.table_scan(ParquetTables(spark, sf01), "no_such_table")


def test_names_resolve_ignoring_case(spark, sf01):
    assert ParquetTables(spark, sf01).read("App_Users").count() > 0


def test_copy_preconditions(spark, store):
    src = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id bigint, v string")
    store.write_new("src", src)
    transfer.copy_structure(store, "src", store, "dst")
    assert store.read("dst").count() == 0
    assert store.schema("dst") == store.schema("src")
    with pytest.raises(TableExists):
        transfer.copy_structure(store, "src", store, "dst")
    with pytest.raises(TableNotFound):
        transfer.copy_structure(store, "missing", store, "other")
    with pytest.raises(TableNotFound):
        transfer.copy_data(store, "src", store, "missing_target")
    first = transfer.copy_data(store, "src", store, "dst")
    assert (first.copied_rows, first.skipped_rows) == (3, 0)
    second = transfer.copy_data(store, "src", store, "dst")
    assert (second.copied_rows, second.skipped_rows) == (0, 3)


@pytest.mark.parametrize("limit,expected", [(2, 2), (0, 3), (-1, 3), (None, 3), ("x", 3)])
def test_copy_limit(spark, store, limit, expected):
    src = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    store.write_new("src", src)
    transfer.copy_table(store, "src", store, "dst", limit=limit)
    out = [r.id for r in store.read("dst").collect()]
    assert len(out) == expected and len(set(out)) == expected


def test_append_binds_by_name_and_fills_missing(spark, store):
    store.write_new("t", spark.createDataFrame([(1, "a", "x")], "id bigint, a string, b string"))
    n = transfer.table_append(spark.createDataFrame([("q", 2)], "A string, id bigint"), store, "t")
    assert n == 1
    got = sorted(tuple(r) for r in store.read("t").collect())
    assert got == [(1, "a", "x"), (2, "q", None)]
    with pytest.raises(ValueError):
        transfer.table_append(spark.createDataFrame([(3, 1)], "id bigint, z int"), store, "t")


def test_failed_append_leaves_target(spark, store):
    store.write_new("t", spark.createDataFrame([(1,)], "id int"))
    bad = spark.createDataFrame([("1",), ("x",)], "id string")
    with pytest.raises(Exception):
        transfer.table_append(bad, store, "t")
    assert [r.id for r in store.read("t").collect()] == [1]


def test_query_create_table_empty_result(spark, store):
    empty = spark.createDataFrame([], "id bigint")
    assert transfer.query_create_table(empty, store, "q") == 0
    assert not store.exists("q")
    res = spark.createDataFrame([(1, 2**40)], "a int, b bigint")
    assert transfer.query_create_table(res, store, "q") == 1
    assert store.schema("q") == res.schema


@pytest.mark.parametrize("text", [
    "SELECT 1 AS x",
    "  -- leading comment\nSELECT 1 AS x;",
    "WITH a AS (SELECT 1 AS x) SELECT x FROM a",
    "/* block */ select 1 as x",
])
def test_accepts_read_only_queries(spark, text):
    assert run_select(spark, text).collect()[0].x == 1


@pytest.mark.parametrize("text", [
    "INSERT INTO t VALUES (1)",
    "WITH a AS (SELECT 1 AS x) INSERT INTO t SELECT x FROM a",
    "DROP TABLE t",
    "DELETE FROM t",
    "CREATE TABLE t2 (x INT)",
    "SELECT 1; DROP TABLE t",
])
def test_refuses_commands(spark, text):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("t")
    with pytest.raises(NotAQuery):
        run_select(spark, text)
    assert spark.table("t").count() == 1


def test_register_views(spark, sf01):
    register_views(ParquetTables(spark, sf01), ["posts"])
    assert run_select(spark, "select count(*) c from posts").first().c > 0
    assert F is not None
