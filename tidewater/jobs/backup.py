"""Backup jobs: CSV rendering, export, round trip, and export planning.

Exports go to a fresh folder below the shared work folder and are returned
read back as records (header lines excluded). Times render in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import backup, incremental, restore, transfer
from tidewater.plans import estimate
from tidewater.plans.queries import register_views, run_select
from tidewater.session import new_work_dir
from tidewater.sources.lines import read_lines
from tidewater.sources.tables import ParquetTables

ZONE = "UTC"
CHUNK_RECORDS = 100_000
ACTIVE_USERS_QUERY = "SELECT * FROM app_users WHERE active = 1"


def read_back_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of exported CSV files (no header lines), one row per record."""
    recs = restore.records(read_lines(spark, path), crlf=False)
    return recs.select(F.col("text").alias("record"))


def format_export_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user rendered as one CSV record of the backup dialect."""
    users = ParquetTables(spark, data_dir).read("app_users")
    return backup.render_records(users, zone=ZONE).select("id", "record")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the active users as CSV; return the records read back."""
    register_views(ParquetTables(spark, data_dir), ["app_users"])
    path = new_work_dir(spark, "export_csv")
    backup.export_csv(run_select(spark, ACTIVE_USERS_QUERY), path, zone=ZONE)
    return read_back_records(spark, path)


def export_csv_chunked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up every inbound line in files of at most 100,000 records."""
    path = new_work_dir(spark, "export_csv_chunked")
    inbound = ParquetTables(spark, data_dir).read("inbound_details")
    backup.export_csv(inbound, path, zone=ZONE, max_records_per_file=CHUNK_RECORDS)
    return read_back_records(spark, path)


def backup_restore_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``posts`` to CSV and restore the files into a new empty table."""
    source = ParquetTables(spark, data_dir)
    work = new_work_dir(spark, "roundtrip")
    path = f"{work}/backup"
    backup.export_csv(source.read("posts"), path, zone=ZONE)
    target = ParquetTables(spark, f"{work}/tables")
    transfer.copy_structure(source, "posts", target, "posts")
    lines = read_lines(spark, path)
    restore.restore_into(lines, target.schema("posts"), target, "posts", zone=ZONE, crlf=False,
                         quarantine=(target, "posts_rejected"))
    return target.read("posts")


def estimate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted size and duration of backing up every inbound line."""
    return estimate.estimate_export(ParquetTables(spark, data_dir).read("inbound_details"))


def export_range_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt ids that split an inbound export into ten equal parts."""
    inbound = ParquetTables(spark, data_dir).read("inbound_details")
    return estimate.range_boundaries(inbound, "sortir_id", 10)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys of the inbound lines, user e-mails and post authors."""
    t = ParquetTables(spark, data_dir)
    return estimate.approx_distinct_keys({
        "inbound_details": (t.read("inbound_details"), ["sortir_id", "sortir_line_id"]),
        "app_users": (t.read("app_users"), ["email"]),
        "posts": (t.read("posts"), ["user_id"]),
    })


def approx_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated user ids missing from the copy, without running the sync."""
    t = ParquetTables(spark, data_dir)
    return estimate.approx_missing_keys(t.read("app_users"), t.read("app_users_copy"), ["id"])


def hot_sku_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs holding at least 2% of inbound lines (skew in the snapshot joins)."""
    return estimate.hot_keys(ParquetTables(spark, data_dir).read("inbound_details"), "sku", 0.02)


def incremental_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed in the user and post tables since the last backup, written as backup files and read back."""
    t = ParquetTables(spark, data_dir)
    work = new_work_dir(spark, "incremental")
    changes = [incremental.backup_changes(t.read(name), t.read(f"{name}_copy"), f"{work}/{name}", zone=ZONE)
               .select(F.lit(name).alias("table_name"), "record", "copies") for name in ("app_users", "posts")]
    return changes[0].unionByName(changes[1])
