"""Daily pre-receipt stock snapshot and its diagnostics.

The snapshot joins inbound pallet lines to the SKU master, the per-warehouse
SKU settings and the pallet pack unit, converts pallets to units and stamps
each row one day before the run time. Its rules:

* One organisation, a list of warehouses and one pack customer are selected.
  A line of any customer takes the pallet size of that pack customer.
* All three joins act as inner joins: a line without a SKU master row, a
  warehouse setting or a pallet pack row yields nothing.
* Matching is exact and NULL never matches. Repeated master rows multiply the
  output; nothing is de-duplicated.

Plan: the three masters are joined to each other first (they are small next
to the inbound lines), so the inbound lines meet one combined master table
in a single join on (organisation, customer, SKU, warehouse). That join
broadcasts the masters, stored once, when their bytes are within a bound.
Otherwise lines of hot SKUs (a single SKU may hold a large share of all
lines) join a broadcast of their few master rows, and the other lines
shuffle once on the four keys. Filters on organisation and warehouse reach
the parquet scans.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.bags import bag_hash
from tidewater.functions.joins import DEFAULT_BROADCAST_BYTES, skew_aware_join, split_hot_join
from tidewater.session import store_measured

LINE_KEYS = ["organization_id", "customer_id", "sku", "warehouse_id"]
SKU_KEYS = ["organization_id", "customer_id", "sku"]

# Output columns of the snapshot, in table order.
SNAPSHOT_COLUMNS = [
    "organization_id", "warehouse_id", "sortir_id", "sortir_line_id", "customer_id",
    "pallet_id", "ean", "qty_pallet", "qty_each", "packey", "sku", "stock_date", "status",
    "stop_calculate_date", "note_text", "udf01", "udf02", "udf03", "udf04", "udf05",
    "current_version", "opr_seq_flag", "add_who", "add_time", "edit_who", "edit_time",
]


@dataclass(frozen=True)
class SnapshotParams:
    """What one snapshot run selects and stamps."""

    organization: str
    warehouses: tuple[str, ...]
    pack_customer: str
    as_of: dt.datetime
    pallet_uom: str = "PL"
    active_only: bool = False
    active_flag: str = "Y"
    # Constants stamped on every snapshot row.
    status: str = "00"
    current_version: int = 100
    opr_seq_flag: int = 2016
    add_who: str = "UDFTIMER"
    stock_day_offset: dt.timedelta = field(default=dt.timedelta(days=1))

    @property
    def stock_date(self) -> dt.datetime:
        return self.as_of - self.stock_day_offset


def selected_lines(inbound: DataFrame, p: SnapshotParams) -> DataFrame:
    """Inbound lines of the organisation in the listed warehouses."""
    return inbound.filter(
        (F.col("organization_id") == p.organization)
        & F.col("warehouse_id").isin(list(p.warehouses)))


def _sku_master(sku_master: DataFrame, p: SnapshotParams) -> DataFrame:
    s = sku_master.filter(F.col("organization_id") == p.organization)
    if p.active_only:
        s = s.filter(F.col("active_flag") == p.active_flag)
    return s.select(*SKU_KEYS)


def _sku_warehouse(sku_warehouse: DataFrame, p: SnapshotParams) -> DataFrame:
    return sku_warehouse.filter(
        (F.col("organization_id") == p.organization)
        & F.col("warehouse_id").isin(list(p.warehouses))
    ).select(*LINE_KEYS, "pack_id")


def _pallet_packs(pack_details: DataFrame, p: SnapshotParams) -> DataFrame:
    return pack_details.filter(
        (F.col("organization_id") == p.organization)
        & (F.col("pack_uom") == p.pallet_uom)
        & (F.col("customer_id") == p.pack_customer)
    ).select("organization_id", "pack_id", F.col("qty").alias("pack_qty"))


def combined_masters(sku_master: DataFrame, sku_warehouse: DataFrame,
                     pack_details: DataFrame, p: SnapshotParams) -> DataFrame:
    """One row per matching (SKU master, warehouse setting, pallet pack) triple,
    keyed by organisation, customer, SKU and warehouse."""
    w = _sku_warehouse(sku_warehouse, p)
    s = _sku_master(sku_master, p)
    pk = _pallet_packs(pack_details, p)
    return (w.join(s, SKU_KEYS, "inner")
            .join(pk, ["organization_id", "pack_id"], "inner")
            .select(*LINE_KEYS, "pack_id", "pack_qty"))


def matched_lines(inbound: DataFrame, sku_master: DataFrame, sku_warehouse: DataFrame,
                  pack_details: DataFrame, p: SnapshotParams, *,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Selected inbound lines with ``pack_id`` and ``pack_qty``, once per matching master rows."""
    m = combined_masters(sku_master, sku_warehouse, pack_details, p)
    return skew_aware_join(selected_lines(inbound, p), m, LINE_KEYS, "inner", hot_column="sku",
                           max_bytes=broadcast_bytes)


def stock_snapshot(inbound: DataFrame, sku_master: DataFrame, sku_warehouse: DataFrame,
                   pack_details: DataFrame, p: SnapshotParams, *,
                   broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The snapshot rows, in ``SNAPSHOT_COLUMNS`` order."""
    return _stamped(matched_lines(inbound, sku_master, sku_warehouse, pack_details, p,
                                  broadcast_bytes=broadcast_bytes), p)


def _stamped(joined: DataFrame, p: SnapshotParams) -> DataFrame:
    null_ts = F.lit(None).cast("timestamp_ntz")
    null_s = F.lit(None).cast("string")
    return joined.select(
        "organization_id", "warehouse_id", "sortir_id", "sortir_line_id", "customer_id",
        "pallet_id", "ean",
        F.col("qty").alias("qty_pallet"),
        (F.col("qty").cast("bigint") * F.col("pack_qty").cast("bigint")).alias("qty_each"),
        F.col("pack_id").alias("packey"),
        "sku",
        F.lit(p.stock_date).cast("timestamp_ntz").alias("stock_date"),
        F.lit(p.status).alias("status"),
        null_ts.alias("stop_calculate_date"),
        null_s.alias("note_text"),
        *[null_s.alias(f"udf0{i}") for i in range(1, 6)],
        F.lit(p.current_version).cast("int").alias("current_version"),
        F.lit(p.opr_seq_flag).cast("int").alias("opr_seq_flag"),
        F.lit(p.add_who).alias("add_who"),
        F.lit(p.as_of).cast("timestamp_ntz").alias("add_time"),
        null_s.alias("edit_who"),
        null_ts.alias("edit_time"),
    )


def run_both_ways(inbound: DataFrame, sku_master: DataFrame, sku_warehouse: DataFrame,
                  pack_details: DataFrame, p: SnapshotParams, *,
                  hot_share: float = 0.02) -> tuple[DataFrame, dict[str, float]]:
    """The snapshot as if its masters were too large to broadcast, and the seconds of two ways to join them.

    ``hot_split`` joins the lines of hot SKUs to a broadcast of their few master
    rows and shuffles the rest; ``plain_shuffle`` shuffles all lines. Both results
    are stored; different rows are an error. Adaptive execution is left as the
    session has it.
    """
    masters = combined_masters(sku_master, sku_warehouse, pack_details, p)
    lines = selected_lines(inbound, p)
    ways = {
        "hot_split": lambda: split_hot_join(lines, masters, LINE_KEYS, "inner", hot_column="sku", hot_share=hot_share),
        "plain_shuffle": lambda: lines.hint("merge").join(masters, LINE_KEYS),
    }
    stored, bags, seconds = {}, {}, {}
    for way, joined in ways.items():
        began = time.monotonic()
        rows = _stamped(joined(), p)
        stored[way], bags[way] = store_measured(rows, f"snapshot-{way}", rows=F.count(F.lit(1)), bag=bag_hash(rows.columns))
        seconds[way] = time.monotonic() - began
    if bags["hot_split"] != bags["plain_shuffle"]:
        raise RuntimeError(f"the two ways to join gave different rows: {bags}")
    return stored["hot_split"], seconds


def master_coverage(sku_master: DataFrame, sku_warehouse: DataFrame,
                    pack_details: DataFrame, p: SnapshotParams) -> DataFrame:
    """Per (organisation, customer, SKU, warehouse): which joins would match.

    Columns ``has_sku``, ``has_warehouse``, ``has_pallet`` and ``fanout`` (the
    number of snapshot rows one inbound line with these keys yields).
    """
    warehouses = F.explode(F.array(*[F.lit(w) for w in p.warehouses]))
    s_keys = (_sku_master(sku_master, p)
              .groupBy(*SKU_KEYS).agg(F.count(F.lit(1)).alias("s_rows"))
              .select("*", warehouses.alias("warehouse_id")))
    w = _sku_warehouse(sku_warehouse, p)
    pk = (_pallet_packs(pack_details, p)
          .groupBy("organization_id", "pack_id").agg(F.count(F.lit(1)).alias("p_rows")))
    w_cov = (w.join(pk, ["organization_id", "pack_id"], "left")
             .groupBy(*LINE_KEYS)
             .agg(F.sum(F.coalesce("p_rows", F.lit(0))).alias("wp_rows")))
    cov = s_keys.join(w_cov, LINE_KEYS, "full")
    return cov.select(
        *LINE_KEYS,
        F.col("s_rows").isNotNull().alias("has_sku"),
        F.col("wp_rows").isNotNull().alias("has_warehouse"),
        (F.coalesce("wp_rows", F.lit(0)) > 0).alias("has_pallet"),
        (F.coalesce("s_rows", F.lit(0)) * F.coalesce("wp_rows", F.lit(0))).alias("fanout"),
    )


def unmatched_lines(inbound: DataFrame, sku_master: DataFrame, sku_warehouse: DataFrame,
                    pack_details: DataFrame, p: SnapshotParams, *,
                    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Selected inbound lines the snapshot drops, with the first failing join."""
    z = selected_lines(inbound, p).select(
        "sortir_id", "sortir_line_id", *LINE_KEYS)
    cov = master_coverage(sku_master, sku_warehouse, pack_details, p)
    j = skew_aware_join(z, cov, LINE_KEYS, "left", hot_column="sku", max_bytes=broadcast_bytes)
    reason = (F.when(~F.coalesce("has_sku", F.lit(False)), F.lit("no_sku_master"))
              .when(~F.coalesce("has_warehouse", F.lit(False)), F.lit("no_sku_warehouse"))
              .when(~F.coalesce("has_pallet", F.lit(False)), F.lit("no_pallet_pack")))
    return (j.select("sortir_id", "sortir_line_id", "customer_id", "sku", "warehouse_id",
                     reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def fanout_report(inbound: DataFrame, sku_master: DataFrame, sku_warehouse: DataFrame,
                  pack_details: DataFrame, p: SnapshotParams, *,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Inbound keys whose snapshot rows outnumber their inbound rows."""
    z = selected_lines(inbound, p).select("sortir_id", "sortir_line_id", *LINE_KEYS)
    cov = master_coverage(sku_master, sku_warehouse, pack_details, p).select(
        *LINE_KEYS, "fanout")
    j = skew_aware_join(z, cov, LINE_KEYS, "left", hot_column="sku", max_bytes=broadcast_bytes)
    return (j.groupBy("sortir_id", "sortir_line_id")
            .agg(F.count(F.lit(1)).alias("inbound_rows"),
                 F.sum(F.coalesce("fanout", F.lit(0))).cast("bigint").alias("snapshot_rows"))
            .filter(F.col("snapshot_rows") > F.col("inbound_rows")))


def foreign_pack_lines(snapshot: DataFrame, pack_customer: str) -> DataFrame:
    """Per customer other than the pack customer: its snapshot rows and units."""
    return (snapshot.filter(F.col("customer_id") != pack_customer)
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("snapshot_rows"),
                 F.sum("qty_each").cast("bigint").alias("qty_each_total")))


def pallet_size_missing(sku_warehouse: DataFrame, pack_details: DataFrame,
                        pallet_uom: str = "PL") -> DataFrame:
    """Distinct SKU-warehouse settings whose pack has no pallet unit with a
    quantity for the same organisation and customer."""
    keys = ["organization_id", "customer_id", "sku", "warehouse_id", "pack_id"]
    pallets = (pack_details
               .filter((F.col("pack_uom") == pallet_uom) & F.col("qty").isNotNull())
               .select("organization_id", "customer_id", "pack_id").distinct())
    return (sku_warehouse.select(*keys).distinct()
            .join(pallets, ["organization_id", "customer_id", "pack_id"], "left_anti")
            .select(*keys))
