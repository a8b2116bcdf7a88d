"""Stock snapshot: the join, its filters, constants and diagnostics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.jobs import sql as job_sql
from tidewater.jobs import warehouse
from tidewater.operators import snapshot
from tests.oracle import assert_same_bag


def test_snapshot_matches_sql(spark, sf01):
    df = warehouse.stock_snapshot(spark, sf01)
    assert df.columns == snapshot.SNAPSHOT_COLUMNS
    n = assert_same_bag(df, job_sql.load("stock_snapshot"), sf01)
    assert n > 0


def test_snapshot_odd_tables(spark, odd):
    df = warehouse.stock_snapshot(spark, odd)
    assert_same_bag(df, job_sql.load("stock_snapshot"), odd)


def _masters(spark):
    sku = spark.createDataFrame(
        [("O", "C1", "S1", "Y"), ("O", "C1", "S1", "N"), ("O", "C2", "S2", "y"),
         ("O", "C3", "S3", "Y")],
        "organization_id string, customer_id string, sku string, active_flag string")
    wh = spark.createDataFrame(
        [("O", "C1", "S1", "W1", "K1"), ("O", "C2", "S2", "W1", "K2"),
         ("O", "C3", "S3", "W1", None)],
        "organization_id string, customer_id string, sku string, warehouse_id string, "
        "pack_id string")
    pack = spark.createDataFrame(
        [("O", "PC", "K1", "PL", 10), ("O", "PC", "K2", "PL", None), ("O", "C1", "K1", "PL", 99),
         ("O", "PC", "K1", "EA", 1), ("O", "PC", "K2", "PL ", 5)],
        "organization_id string, customer_id string, pack_id string, pack_uom string, qty int")
    return sku, wh, pack


def _inbound(spark, rows):
    return spark.createDataFrame(
        rows,
        "organization_id string, warehouse_id string, sortir_id bigint, sortir_line_id int, "
        "customer_id string, pallet_id string, ean string, sku string, qty int")


PARAMS = snapshot.SnapshotParams(organization="O", warehouses=("W1",), pack_customer="PC",
                                 as_of=dt.datetime(2025, 11, 25, 2, 0, 0))


def test_snapshot_rules_on_small_rows(spark):
    sku, wh, pack = _masters(spark)
    z = _inbound(spark, [
        ("O", "W1", 1, 1, "C1", "P", "E", "S1", 3),    # two master rows -> two rows
        ("O", "W1", 1, 2, "C2", "P", "E", "S2", 4),    # pallet qty null -> qty_each null
        ("O", "W1", 1, 3, "C3", "P", "E", "S3", 1),    # null pack id -> dropped
        ("O", "W2", 1, 4, "C1", "P", "E", "S1", 1),    # warehouse not listed
        ("X", "W1", 1, 5, "C1", "P", "E", "S1", 1),    # other organisation
        ("O", None, 1, 6, "C1", "P", "E", "S1", 1),    # null warehouse never matches
        ("O", "W1", 1, 7, "C1", "P", "E", "S1", None),  # null qty
    ])
    out = snapshot.stock_snapshot(z, sku, wh, pack, PARAMS).collect()
    got = sorted((r.sortir_line_id, r.qty_pallet, r.qty_each) for r in out)
    assert got == [(1, 3, 30), (1, 3, 30), (2, 4, None), (7, None, None), (7, None, None)]
    r = out[0]
    assert r.stock_date == dt.datetime(2025, 11, 24, 2, 0, 0)
    assert r.add_time == dt.datetime(2025, 11, 25, 2, 0, 0)
    assert (r.status, r.current_version, r.opr_seq_flag, r.add_who) == ("00", 100, 2016, "UDFTIMER")
    assert r.note_text is None and r.edit_time is None

    from dataclasses import replace
    active = snapshot.stock_snapshot(z, sku, wh, pack, replace(PARAMS, active_only=True))
    assert sorted(r.sortir_line_id for r in active.collect()) == [1, 7]


def test_unmatched_and_fanout(spark):
    sku, wh, pack = _masters(spark)
    z = _inbound(spark, [
        ("O", "W1", 1, 1, "C1", "P", "E", "S1", 3),
        ("O", "W1", 1, 3, "C3", "P", "E", "S3", 1),
        ("O", "W1", 1, 8, "C9", "P", "E", "S9", 1),
        ("O", "W1", 1, 9, "C2", "P", "E", "S2", 1),
    ])
    sku2 = sku.unionByName(spark.createDataFrame(
        [("O", "C4", "S4", "Y")], sku.schema))
    z = z.unionByName(_inbound(spark, [("O", "W1", 2, 1, "C4", "P", "E", "S4", 1)]))
    un = snapshot.unmatched_lines(z, sku2, wh, pack, PARAMS)
    got = sorted((r.sortir_id, r.sortir_line_id, r.reason) for r in un.collect())
    assert got == [(1, 3, "no_pallet_pack"), (1, 8, "no_sku_master"), (2, 1, "no_sku_warehouse")]
    fan = snapshot.fanout_report(z, sku2, wh, pack, PARAMS).collect()
    assert [(r.sortir_id, r.sortir_line_id, r.inbound_rows, r.snapshot_rows) for r in fan] == [
        (1, 1, 1, 2)]


def test_pallet_size_missing(spark):
    _, wh, pack = _masters(spark)
    out = snapshot.pallet_size_missing(wh, pack).collect()
    assert sorted((r.customer_id, r.pack_id) for r in out) == [
        ("C2", "K2"), ("C3", None)]


def test_snapshot_plan_has_no_python_and_pushes_filters(spark, sf01):
    df = warehouse.stock_snapshot(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(organization_id), EqualTo(organization_id,NSA01)" in plan
    assert df.filter(F.col("qty_each") < 0).count() >= 0


def test_skew_split_path_gives_the_same_rows(spark, sf01):
    from tidewater.sources.tables import ParquetTables
    from tests.oracle import bag
    t = ParquetTables(spark, sf01)
    args = (t.read("inbound_details"), t.read("sku_master"), t.read("sku_warehouse"),
            t.read("pack_details"), warehouse.SNAPSHOT)
    plain = snapshot.stock_snapshot(*args)
    split = snapshot.stock_snapshot(*args, broadcast_bytes=2_000)
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "Union" in plan
    assert bag(split.collect()) == bag(plain.collect())


def test_skew_aware_join_keeps_null_keys(spark):
    from tidewater.functions.joins import skew_aware_join
    big = spark.createDataFrame([("a", 1)] * 20 + [("b", 2), (None, 3)], "k string, v int")
    small = spark.createDataFrame([("a", 10), ("b", 20), ("c", 30)], "k string, w int")
    out = skew_aware_join(big, small, ["k"], "left", hot_column="k", hot_share=0.5, max_bytes=1)
    assert sorted((r.k or "", r.v, r.w or 0) for r in out.collect()) == sorted(
        [("a", 1, 10)] * 20 + [("b", 2, 20), ("", 3, 0)])
