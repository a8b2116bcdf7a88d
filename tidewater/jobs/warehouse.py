"""Stock snapshot jobs and history reports for the warehouse tables.

Tables: ``inbound_details`` (inbound pallet lines), ``sku_master``,
``sku_warehouse``, ``pack_details`` and the history ``stock_balance``.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import checks, history, history_audit, snapshot
from tidewater.sources.tables import ParquetTables

# The deployment's snapshot selection: organisation, warehouses, pack customer,
# and the run time the snapshot is stamped with.
SNAPSHOT = snapshot.SnapshotParams(
    organization="NSA01",
    warehouses=("WHC11", "WHB07"),
    pack_customer="CU001",
    as_of=dt.datetime(2025, 11, 25, 2, 0, 0),
)

# Days that a storage statement covers.
STATEMENT_DAYS = dt.date(2025, 11, 1), dt.date(2025, 11, 24)

log = logging.getLogger(__name__)

# Natural keys of the snapshot's master tables.
MASTER_KEYS = {
    "sku_master": ["organization_id", "customer_id", "sku"],
    "sku_warehouse": ["organization_id", "customer_id", "sku", "warehouse_id"],
    "pack_details": ["organization_id", "customer_id", "pack_id", "pack_uom"],
}


def _inputs(spark: SparkSession, data_dir: str):
    t = ParquetTables(spark, data_dir)
    return (t.read("inbound_details"), t.read("sku_master"), t.read("sku_warehouse"),
            t.read("pack_details"))


def stock_snapshot(spark: SparkSession, data_dir: str,
                   params: snapshot.SnapshotParams = SNAPSHOT) -> DataFrame:
    """The day's snapshot rows for the configured selection."""
    return snapshot.stock_snapshot(*_inputs(spark, data_dir), params)


def stock_snapshot_of_day(spark: SparkSession, data_dir: str,
                          day: dt.date = SNAPSHOT.stock_date.date()) -> DataFrame:
    """The snapshot as the run on the morning after ``day`` would have made it.

    Only inbound lines that existed then count; the masters count as they are now.
    """
    as_of = dt.datetime.combine(day + dt.timedelta(days=1), SNAPSHOT.as_of.time())
    inbound, *masters = _inputs(spark, data_dir)
    known = inbound.filter(F.col("add_time") < F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    return snapshot.stock_snapshot(known, *masters, replace(SNAPSHOT, as_of=as_of))


def stock_snapshot_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot over active SKUs only (master flag exactly ``Y``)."""
    return snapshot.stock_snapshot(*_inputs(spark, data_dir),
                                   replace(SNAPSHOT, active_only=True))


def stock_snapshot_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected inbound lines the snapshot drops, with the join that drops them."""
    return snapshot.unmatched_lines(*_inputs(spark, data_dir), SNAPSHOT)


def snapshot_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound keys that repeated master rows multiply in the snapshot."""
    return snapshot.fanout_report(*_inputs(spark, data_dir), SNAPSHOT)


def snapshot_foreign_pack_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows per customer that borrow the pack customer's pallet size."""
    return snapshot.foreign_pack_lines(stock_snapshot(spark, data_dir), SNAPSHOT.pack_customer)


def pack_pallet_size_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU-warehouse settings whose pack lacks a pallet unit with a quantity."""
    t = ParquetTables(spark, data_dir)
    return snapshot.pallet_size_missing(t.read("sku_warehouse"), t.read("pack_details"))


def check_master_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys repeated in the snapshot's master tables."""
    t = ParquetTables(spark, data_dir)
    return checks.repeated_keys({name: (t.read(name), keys)
                                 for name, keys in MASTER_KEYS.items()})


def stock_history_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock days the history holds from more than one snapshot run."""
    return history.double_loads(ParquetTables(spark, data_dir).read("stock_balance"))


def stock_balance_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stock per warehouse, customer and SKU from each day's latest run."""
    return history.balance_by_sku(ParquetTables(spark, data_dir).read("stock_balance"))


def stock_balance_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of unit stock per warehouse, customer and SKU."""
    return history.balance_day_change(stock_balance_by_sku(spark, data_dir))


def storage_pallet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage statement per customer and warehouse, with missed and doubly loaded days put right."""
    return history.storage_statement(ParquetTables(spark, data_dir).read("stock_balance"), *STATEMENT_DAYS)


def stock_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored stock day, how far it is from what the inbound lines and masters give for it."""
    stored = ParquetTables(spark, data_dir).read("stock_balance")
    return history_audit.compare_days(stored, *_inputs(spark, data_dir), SNAPSHOT)


def snapshot_skew_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot rows, joined in two ways that must agree; the log tells how long each took."""
    rows, seconds = snapshot.run_both_ways(*_inputs(spark, data_dir), SNAPSHOT)
    for way, taken in seconds.items():
        log.info("stock snapshot by %s: %.1f s", way, taken)
    return rows
