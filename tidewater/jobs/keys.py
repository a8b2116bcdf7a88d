"""Key discovery and key checks over the declared catalog and source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import checks
from tidewater.sources.tables import ParquetTables

# Primary key of the inbound lines, as the target declares it.
INBOUND_KEY = ["sortir_id", "sortir_line_id"]


def primary_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's primary-key columns in order, from ``column_catalog``."""
    return checks.declared_primary_keys(ParquetTables(spark, data_dir).read("column_catalog"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inbound key values that would break the target's primary key."""
    inbound = ParquetTables(spark, data_dir).read("inbound_details")
    return checks.primary_key_violations(inbound, INBOUND_KEY)


def check_unique_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """User e-mails that would break the target's unique e-mail index."""
    users = ParquetTables(spark, data_dir).read("app_users")
    return checks.unique_index_violations(users, "email", "id")
