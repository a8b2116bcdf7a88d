"""Sync planning and reconciliation reports between a source and its copy.

The user tables: source ``app_users`` and its stale copy ``app_users_copy``,
keyed by ``id``. These jobs write nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import sync
from tidewater.sources.tables import ParquetTables

USER_KEY = ["id"]


def _pair(spark: SparkSession, data_dir: str):
    t = ParquetTables(spark, data_dir)
    return t.read("app_users"), t.read("app_users_copy")


def sync_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source, target and missing row counts, with 1,000-row batches needed."""
    return sync.missing_count(*_pair(spark, data_dir), USER_KEY)


def sync_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users present in both tables whose other columns differ."""
    return sync.changed_rows(*_pair(spark, data_dir), USER_KEY)


def sync_extra_target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy rows whose user no longer exists in the source."""
    return sync.extra_target_rows(*_pair(spark, data_dir), USER_KEY)
