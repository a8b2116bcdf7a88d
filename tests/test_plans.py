"""Physical plans: built-in expressions only, equi-joins only, pruned scans."""

from __future__ import annotations

import inspect

import pytest

from tidewater.jobs import backup, keys, restore, sync, transfer, warehouse

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]
# Arguments that a job needs besides its data; the secret is made up for the test.
ARGUMENTS = {"transfer.copy_masked_users": {"secret": "made-up secret"}}


def _jobs():
    out = []
    for module in (backup, keys, restore, sync, transfer, warehouse):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out.append((f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn))
    return out


@pytest.mark.parametrize("name,fn", _jobs(), ids=[n for n, _ in _jobs()])
def test_plan_has_no_python_and_no_pair_joins(spark, sf001, name, fn):
    plan = fn(spark, sf001, **ARGUMENTS.get(name, {}))._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_snapshot_reads_only_needed_columns(spark, sf001):
    plan = warehouse.stock_snapshot(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "note_text" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "edit_time" not in plan


def test_history_report_prunes_columns(spark, sf001):
    plan = warehouse.stock_balance_by_sku(spark, sf001)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "udf01" not in text and "note_text" not in text
