"""Changes-only backups, references found from values, and masked copies."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.functions import masking
from tidewater.jobs import backup as backup_jobs
from tidewater.jobs import transfer as transfer_jobs
from tidewater.jobs import warehouse
from tidewater.operators import backup, incremental, restore, transfer
from tidewater.session import new_work_dir
from tidewater.sources.tables import ParquetTables, TableNotFound


def _records(df):
    return Counter(r.record for r in backup.render_records(df).select("record").collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_earlier_records_plus_changes_are_the_present_ones(spark, data_root, folder):
    tables = ParquetTables(spark, f"{data_root}/{folder}")
    changes = defaultdict(Counter)
    for row in backup_jobs.incremental_backup(spark, f"{data_root}/{folder}").collect():
        assert row.copies and row.record not in changes[row.table_name]
        changes[row.table_name][row.record] = row.copies
    for name in ("app_users", "posts"):
        state = _records(tables.read(f"{name}_copy").select(*tables.read(name).columns))
        state.update(changes[name])
        assert {r: n for r, n in state.items() if n} == _records(tables.read(name))


def test_changes_of_made_up_rows(spark):
    # Made-up rows: a repeat, a null beside an empty text, a quote and a line break.
    earlier = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (4, "same")], "k int, v string")
    now = spark.createDataFrame([(1, "a"), (2, ""), (3, 'two\nlines, "x"'), (4, "same")], "k int, v string")
    got = incremental.backup_changes(now, earlier, new_work_dir(spark, "changes-test"))
    assert sorted(map(tuple, got.collect())) == [
        ('"1","a"', -1), ('"2",', -1), ('"2",""', 1), ('"3","two\nlines, ""x"""', 1)]
    assert incremental.backup_changes(now, now, new_work_dir(spark, "changes-test")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_references_equal_plain_sets(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    catalog = pd.read_parquet(f"{data}/column_catalog.parquet")
    columns = {}
    for c in catalog.drop_duplicates(["table_name", "column_name"]).itertuples():
        kind = {"int": "n", "bigint": "n", "varchar": "t", "char": "t", "text": "t"}.get(c.data_type)
        if kind:
            values = pd.read_parquet(f"{data}/{c.table_name}.parquet", columns=[c.column_name])[c.column_name].dropna()
            columns[c.table_name, c.column_name] = kind, Counter(values)
    expected = set()
    for a, (kind, own) in columns.items():
        for b, (other_kind, other) in columns.items():
            matched = sum(n for v, n in own.items() if v in other)
            if a != b and kind == other_kind and own and matched * 100 >= own.total() * 95:
                expected.add((*a, *b, own.total(), matched, len(own)))
    got = [tuple(r) for r in transfer_jobs.discover_references(spark, data).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_masked_values_compare_as_the_originals(spark, odd):
    users = {r.id: r for r in ParquetTables(spark, odd).read("app_users").collect()}
    copied = transfer_jobs.copy_masked_users(spark, odd, "made-up secret").collect()
    assert len(copied) == len(users)
    for column in ("name", "username", "email"):
        pairs = [(users[r.id][column], r[column]) for r in copied]
        assert all((a is None) == (b is None) for a, b in pairs)
        filled = {p for p in pairs if p[0] is not None}
        assert len(filled) == len({a for a, _ in filled}) == len({b for _, b in filled})
        lowered = {(a.lower(), b.lower()) for a, b in filled}
        assert len(lowered) == len({a for a, _ in lowered}) == len({b for _, b in lowered})
        assert not {a for a, _ in filled} & {b for _, b in filled}
    assert all(r.email is None or r.email.endswith("@example.invalid") for r in copied)
    assert all((r.active, r.created_at, r.last_login) == (users[r.id].active, users[r.id].created_at,
                                                         users[r.id].last_login) for r in copied)


def test_masking_needs_the_secret_and_hides_it(spark):
    # Made-up names that differ in case only, and an empty one.
    store = ParquetTables(spark, new_work_dir(spark, "mask-test"))
    store.write_new("t", spark.createDataFrame([("Ann",), ("ANN",), ("",), (None,)], "name string"))
    with pytest.raises(ValueError):
        transfer.copy_masked(store, "t", store, "none", ["name"], [], "")
    plan = masking.mask_columns(store.read("t"), ["name"], [], "one")._jdf.queryExecution().toString()
    inner = bytes(b ^ 0x36 for b in b"one".ljust(64, b"\0"))
    assert inner.hex() not in plan.lower().replace(" ", "") and str(list(inner))[1:20] not in plan
    results = []
    for i, secret in enumerate(["one", "one", "two"]):
        transfer.copy_masked(store, "t", store, f"copy{i}", ["name"], [], secret)
        results.append({r.name for r in store.read(f"copy{i}").collect()})
    assert results[0] == results[1] and results[0] & results[2] == {None} and len(results[0]) == 4


def test_restore_into_a_missing_table_fails_first(spark, sf001):
    given = ParquetTables(spark, sf001)
    store = ParquetTables(spark, new_work_dir(spark, "missing-test"))
    schema = restore.catalog_schema(given.read("column_catalog"), "posts")
    with pytest.raises(TableNotFound):
        restore.restore_into(given.read("csv_lines"), schema, store, "posts", quarantine=(store, "bad"))
    assert not store.exists("bad")


def test_snapshot_is_the_same_in_both_ways_to_join(spark, odd):
    got = warehouse.snapshot_skew_split(spark, odd)
    plain = warehouse.stock_snapshot(spark, odd)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))
    assert got.agg(F.count("*")).first()[0]
