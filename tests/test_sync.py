"""Insert-only sync, its counts and reconciliation reports."""

from __future__ import annotations

import pytest

from tidewater.jobs import sql as job_sql
from tidewater.jobs import sync as sync_jobs
from tidewater.operators import sync
from tidewater.session import new_work_dir
from tidewater.sources.tables import ParquetTables
from tests.oracle import assert_same_bag


@pytest.mark.parametrize("name", ["sync_missing_count", "sync_changed_rows",
                                  "sync_extra_target_rows"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    assert_same_bag(getattr(sync_jobs, name)(spark, d), job_sql.load(name), d)


@pytest.fixture
def store(spark):
    return ParquetTables(spark, new_work_dir(spark, "test_sync"))


def _rows(store, name):
    return sorted(store.read(name).collect(), key=lambda r: tuple(str(x) for x in r))


def test_keyless_sync_edge_cases(spark, store):
    schema = "k int, v string"
    source = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (3, "c")], schema)
    store.write_new("t", spark.createDataFrame([(1, "a"), (2, None)], schema))
    assert sync.sync_by_row(source, store, "t") == 2
    assert sorted(tuple(r) for r in store.read("t").collect() if r.k == 3) == [(3, "c"), (3, "c")]
    assert sync.sync_by_row(source, store, "t") == 0

    store.write_new("u", spark.createDataFrame([(1, "a"), (2, None)], schema))
    assert sync.sync_by_row(source, store, "u", null_safe=False) == 3
    assert sync.sync_by_row(source, store, "u", null_safe=False) == 1


def test_case_accent_insensitive_sync(spark, store):
    schema = "k int, title string"
    source = spark.createDataFrame(
        [(1, "Résumé"), (2, "ABC"), (3, " abc"), (4, None), (5, "x")], schema)
    store.write_new("t", spark.createDataFrame(
        [(1, "resume"), (2, "abc"), (3, "abc"), (4, None)], schema))
    added = sync.sync_by_row(source, store, "t", collations={"title": "UNICODE_CI_AI"})
    assert added == 2  # the padded title and the new row
    got = {r.k: r.title for r in store.read("t").collect() if r.k in (3, 5) and r.title != "abc"}
    assert got == {3: " abc", 5: "x"}


def test_keyed_sync_leaves_existing_rows(spark, store):
    schema = "id bigint, v string"
    source = spark.createDataFrame([(1, "new"), (2, "b"), (3, "c")], schema)
    store.write_new("t", spark.createDataFrame([(1, "old"), (9, "gone")], schema))
    assert sync.sync_by_key(source, store, "t", ["id"]) == 2
    assert [tuple(r) for r in _rows(store, "t")] == [(1, "old"), (2, "b"), (3, "c"), (9, "gone")]
    assert sync.sync_by_key(source, store, "t", ["id"]) == 0


def test_composite_key_sync(spark, store):
    schema = "a int, b int, v string"
    source = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (2, 1, "z")], schema)
    store.write_new("t", spark.createDataFrame([(1, 1, "q")], schema))
    assert sync.sync_by_key(source, store, "t", ["a", "b"]) == 2


def test_batches_resume_without_repeats(spark, store):
    source = spark.createDataFrame([(i, str(i)) for i in range(25)], "id bigint, v string")
    store.write_new("t", spark.createDataFrame([(3, "3")], "id bigint, v string"))
    added, batches = sync.sync_in_batches(source, store, "t", ["id"], batch_rows=10,
                                          max_batches=1)
    assert (added, batches) == (10, 1)
    added, batches = sync.sync_in_batches(source, store, "t", ["id"], batch_rows=10)
    assert (added, batches) == (14, 2)
    ids = [r.id for r in store.read("t").collect()]
    assert sorted(ids) == list(range(25))


def test_sync_table_strategies(spark, store):
    src = ParquetTables(spark, new_work_dir(spark, "test_sync_src"))
    src.write_new("a", spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, v string"))
    src.write_new("b", spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, v string"))
    r1 = sync.sync_table(src, store, "a", ["id"])
    assert (r1.strategy, r1.rows_added, r1.target_rows_after) == ("created", 2, 2)
    store.create_empty("b", src.schema("b"))
    r2 = sync.sync_table(src, store, "B")
    assert (r2.strategy, r2.rows_added) == ("full_load", 2)
    r3 = sync.sync_table(src, store, "a", ["id"])
    assert (r3.strategy, r3.rows_added) == ("by_key", 0)
    r4 = sync.sync_table(src, store, "b")
    assert (r4.strategy, r4.rows_added) == ("by_row", 0)


def test_sync_plan_is_an_equi_join(spark, store):
    schema = "k int, v string"
    source = spark.createDataFrame([(1, "a")], schema)
    target = spark.createDataFrame([(1, "a")], schema)
    plan = sync.missing_by_row(source, target)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    ci = sync.missing_by_row(source, target, collations={"v": "UNICODE_CI_AI"})
    plan = ci._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
