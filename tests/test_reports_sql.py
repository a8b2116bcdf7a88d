"""Read-only jobs against the SQL that states what they return."""

from __future__ import annotations

import pytest

from tidewater.jobs import keys, warehouse

JOBS = {
    "stock_snapshot_unmatched": warehouse.stock_snapshot_unmatched,
    "snapshot_fanout_report": warehouse.snapshot_fanout_report,
    "snapshot_foreign_pack_lines": warehouse.snapshot_foreign_pack_lines,
    "pack_pallet_size_missing": warehouse.pack_pallet_size_missing,
    "check_master_duplicates": warehouse.check_master_duplicates,
    "stock_history_double_loads": warehouse.stock_history_double_loads,
    "stock_balance_by_sku": warehouse.stock_balance_by_sku,
    "stock_balance_day_change": warehouse.stock_balance_day_change,
    "storage_pallet_days": warehouse.storage_pallet_days,
    "stock_history_audit": warehouse.stock_history_audit,
    "primary_key_columns": keys.primary_key_columns,
    "check_unique_keys": keys.check_unique_keys,
    "check_unique_index": keys.check_unique_index,
}


def test_audit_keeps_each_line_once_for_all_days(spark, data_root, capsys):
    warehouse.stock_history_audit(spark, f"{data_root}/sf0.001").explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Generate" not in plan
