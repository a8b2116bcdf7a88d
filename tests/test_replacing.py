"""Tables whose parts are replaced whole, row history, exports with carriage returns, hot sync keys."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import backup as backup_jobs
from tidewater.operators import backup, compaction, history_load, row_history, sync
from tidewater.session import new_work_dir
from tidewater.sources.tables import CatalogTables

DAY = dt.date(2025, 11, 24)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def store(spark):
    path = new_work_dir(spark, "replacing")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{path}'")
    return CatalogTables(spark, name)


@pytest.fixture
def history(spark, store):
    rows = spark.createDataFrame(
        [(1, "a", "2025-11-23 01:00:00"), (2, "b", "2025-11-24 01:00:00"), (3, "c", None)],
        "id bigint, sku string, stock_date string")
    rows = rows.withColumn("stock_date", F.col("stock_date").cast("timestamp_ntz"))
    history_load.create_history(rows, store, "h")
    return rows


def test_empty_snapshot_empties_the_day(store, history):
    history_load.load_stock_day(history.drop("id").limit(0), store, "h", DAY)
    assert {r.id for r in history_load.read_history(store, "h").collect()} == {1, 3}
    history_load.load_stock_day(history.drop("id").filter("sku = 'b'"), store, "h", DAY)
    assert {r.id for r in history_load.read_history(store, "h").collect()} == {1, 3, 4}


def test_any_reader_sees_the_last_load(spark, store, history):
    for sku in "bac":  # the last load counts, whatever the clock says
        history_load.load_stock_day(history.drop("id").filter(F.col("sku") == sku), store, "h", DAY)
    seen = spark.sql(f"SELECT sku FROM {store.database}.h WHERE stock_day = '{DAY}'")
    assert _rows(seen) == Counter([("c",)])
    assert len(store.read("h").filter(F.col("stock_day") == str(DAY)).inputFiles()) == 1


def test_stop_before_the_switch_keeps_the_old_day(store, history, monkeypatch):
    write = store._write_beside

    def stop_after_writing(*args):
        write(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(store, "_write_beside", stop_after_writing)
        with pytest.raises(KeyboardInterrupt):
            history_load.load_stock_day(history.drop("id").filter("sku = 'b'"), store, "h", DAY)
    assert _rows(history_load.read_history(store, "h")) == _rows(history)


def test_missing_days_load_once(store, history):
    def snapshot_of(day):
        return history.drop("id").filter("sku = 'a'").withColumn(
            "stock_date", F.lit(f"{day} 02:00:00").cast("timestamp_ntz"))

    days = [dt.date(2025, 11, 22), DAY]
    assert history_load.load_missing_days(snapshot_of, store, "h", *days) == days[:1]
    assert history_load.load_missing_days(snapshot_of, store, "h", *days) == []
    assert history_load.read_history(store, "h").count() == 4


def test_newest_batches_keep_copies_and_empty_versions(spark):
    rows = spark.createDataFrame(
        [("s", "u", 1, "x"), ("s", "u", 1, "y"), ("s", "u", 2, "z"), ("s", "u", 2, "z"),
         ("t", "u", 1, "x"), ("t", "v", 3, "old"), ("t", "v", 4, None)],
        "store string, unit string, batch_id bigint, record string")
    newest = compaction.newest_batches(rows, ["store", "unit"], "batch_id")
    assert _rows(newest) == Counter({("s", "u", 2, "z"): 2, ("t", "u", 1, "x"): 1,
                                     ("t", "v", 4, None): 1})
    assert _rows(compaction.newest_batches(newest, ["store", "unit"], "batch_id")) == _rows(newest)


def test_a_later_batch_replaces_a_compacted_one(spark, store):
    schema = "unit string, batch_id bigint, record string"
    store.write_new("v", spark.createDataFrame([("a", n, f"r{n}") for n in range(5)] + [("b", 1, "x")], schema))
    assert compaction.compact(store, "v", ["unit"], "batch_id") == 2
    assert _rows(store.read("v")) == Counter([("a", 4, "r4"), ("b", 1, "x")])
    store.append("v", spark.createDataFrame([("b", 2, "y"), ("b", 2, "y")], schema))
    assert _rows(compaction.newest_batches(store.read("v"), ["unit"], "batch_id")) == Counter(
        {("a", 4, "r4"): 1, ("b", 2, "y"): 2})
    compaction.compact(store, "v", ["unit"], "batch_id")
    assert _rows(store.read("v")) == Counter({("a", 4, "r4"): 1, ("b", 2, "y"): 2})


def test_row_history_closes_changed_and_deleted_rows(spark, store):
    schema = "id bigint, name string"
    old = spark.createDataFrame([(1, "same"), (2, "was"), (3, "gone"), (4, None)], schema)
    new = spark.createDataFrame([(1, "same"), (2, "is"), (4, None), (5, "new")], schema)
    store.write_new("t", row_history.with_validity(old))
    first, later = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    row_history.sync_keep_history(new, store, "t", ["id"], first)
    got = _rows(store.read("t"))
    assert got == Counter([
        (1, "same", None, None, True), (4, None, None, None, True),
        (2, "was", None, first, False), (3, "gone", None, first, False),
        (2, "is", first, None, True), (5, "new", first, None, True)])
    row_history.sync_keep_history(new, store, "t", ["id"], later)
    assert _rows(store.read("t")) == got


def test_export_keeps_carriage_returns_and_writes_no_headerless_file(spark, tmp_path):
    # Made-up values; the filter leaves the first partition empty.
    rows = spark.range(0, 40, 1, 4).filter("id >= 30").select(
        F.concat(F.lit("a\r\nb\r"), F.col("id").cast("string"), F.lit("\r")).alias("v"))
    path = str(tmp_path / "out")
    assert backup.export_csv(rows, path) == 10
    parts = list((tmp_path / "out").glob("part-*"))
    assert parts and all(p.read_bytes().startswith(b"v\n") for p in parts)
    got = {r.record for r in backup_jobs.read_back_records(spark, path).collect()}
    assert got == {f'"a\r\nb\r{i}\r"' for i in range(30, 40)}


def test_sync_splits_a_hot_source_key(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        source = spark.range(0, 200_000, 1, 8).select(
            F.when(F.col("id") % 4 > 0, -1).otherwise(F.col("id")).alias("k"), F.col("id").alias("v"))
        target = spark.range(0, 100_000, 1, 8).select(F.col("id").alias("k"))
        missing = sync.missing_by_key(source, target, ["k"])
        assert len(missing.collect()) == 175_000
        assert "skew=true" in missing._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
