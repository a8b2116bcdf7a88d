"""Restore checks and reports over stored backup lines (``csv_lines``).

``csv_lines`` holds the physical lines of backup files; a file's target
table is the name before ``_NNNNN.csv``; ``column_catalog`` declares the
targets' columns and types. Times are read in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import recovery, restore
from tidewater.session import new_work_dir
from tidewater.sources.tables import ParquetTables

ZONE = "UTC"


def _inputs(spark: SparkSession, data_dir: str):
    t = ParquetTables(spark, data_dir)
    return t.read("csv_lines"), t.read("column_catalog")


def target_schema_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared column types and the types a restore casts to."""
    return restore.schema_lookup(ParquetTables(spark, data_dir).read("column_catalog"))


def bind_csv_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each backup file's header fields and whether the target has them."""
    return restore.bound_header(*_inputs(spark, data_dir))


def drop_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose field count differs from their file's header."""
    lines, _ = _inputs(spark, data_dir)
    return restore.malformed(restore.records(lines))


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every well-formed record, empty fields as NULL."""
    lines, _ = _inputs(spark, data_dir)
    return restore.field_values(restore.records(lines)).select(
        "file_name", "line_no", "column_name", "value")


def normalize_dates(spark: SparkSession, data_dir: str, *, day_first: bool = False) -> DataFrame:
    """Date-column values of well-formed records, raw and normalised."""
    lines, catalog = _inputs(spark, data_dir)
    return restore.date_values(restore.records(lines), catalog, zone=ZONE,
                               day_first=day_first).select(
        "file_name", "line_no", "column_name", "raw", "normalized")


def normalize_dates_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date normalisation with the day-first fallback switched on."""
    return normalize_dates(spark, data_dir, day_first=True)


def cast_to_target_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept inbound-line records, typed as the target declares."""
    lines, catalog = _inputs(spark, data_dir)
    schema = restore.catalog_schema(catalog, "inbound_details")
    recs = restore.records(restore.lines_of_table(lines, "inbound_details"))
    return restore.kept_rows(recs, schema, zone=ZONE)


def restore_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every backup record a restore would refuse, with the reason."""
    lines, catalog = _inputs(spark, data_dir)
    # Assembled once to the shared checkpoint folder; each table's check reads it.
    recs = restore.records(lines).checkpoint()
    # Only tables that backup files name need their conversions checked.
    named = [r.table_name for r in recs.select("table_name").distinct().collect()]
    schemas = restore.catalog_schemas(catalog, named)
    return restore.rejects(recs, schemas, zone=ZONE)


def unparsed_dates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date texts no rule turns into a valid datetime, with their counts."""
    lines, catalog = _inputs(spark, data_dir)
    return restore.unparsed_dates(restore.date_values(restore.records(lines), catalog,
                                                      zone=ZONE))


def infer_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per backed-up date column: month-first, day-first, mixed or undecided."""
    lines, catalog = _inputs(spark, data_dir)
    return restore.date_order(restore.date_values(restore.records(lines), catalog, zone=ZONE))


def restore_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per backup file: records, and how many a restore would keep or reject."""
    lines, catalog = _inputs(spark, data_dir)
    recs = restore.records(lines).checkpoint()
    named = [r.table_name for r in recs.select("table_name").distinct().collect()]
    judged = restore.judge_all(recs, restore.catalog_schemas(catalog, named), zone=ZONE)
    return restore.dry_run(judged)


def rebuild_table_from_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user table as all its successive backups together last knew it."""
    lines, catalog = _inputs(spark, data_dir)
    store = ParquetTables(spark, new_work_dir(spark, "rebuilt"))
    recovery.rebuild_table(restore.lines_of_table(lines, "app_users"), restore.catalog_schema(catalog, "app_users"),
                           ["id"], store, "app_users", quarantine="app_users_rejected", zone=ZONE)
    return store.read("app_users")
