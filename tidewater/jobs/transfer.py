"""Table scan, copy and query jobs over a folder of parquet tables.

Targets of the copy jobs are new tables in a fresh folder below the shared
work folder; each job returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import migration, references, transfer
from tidewater.plans.queries import register_views, run_select
from tidewater.session import new_work_dir
from tidewater.sources.tables import ParquetTables

# Documented backup queries over the user and post tables.
ACTIVE_USERS_QUERY = "SELECT * FROM app_users WHERE active = 1"
RECENT_LOGINS_QUERY = """
SELECT id, username, email, last_login
FROM app_users
WHERE last_login > TIMESTAMP_NTZ '2025-11-25 00:00:00' - INTERVAL 30 DAYS
"""
USER_POSTS_QUERY = """
-- Posts of users created since 2024, newest users first.
SELECT u.id, u.name, u.email, p.title, p.created_at
FROM app_users u
JOIN posts p ON u.id = p.user_id
WHERE u.created_at >= TIMESTAMP_NTZ '2024-01-01 00:00:00'
ORDER BY u.created_at DESC
"""
USER_POSTS_TABLE_QUERY = """
SELECT u.id, u.name, u.email, p.title, p.created_at AS post_created_at
FROM app_users u
JOIN posts p ON u.id = p.user_id
WHERE u.created_at >= TIMESTAMP_NTZ '2024-01-01 00:00:00'
"""


def _query(spark: SparkSession, data_dir: str, query: str, names: list[str]) -> DataFrame:
    register_views(ParquetTables(spark, data_dir), names)
    return run_select(spark, query)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the inbound lines, as stored."""
    return transfer.table_scan(ParquetTables(spark, data_dir), "inbound_details")


def copy_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty copy of ``app_users``; describe the new table's columns."""
    target = ParquetTables(spark, new_work_dir(spark, "copy_structure"))
    transfer.copy_structure(ParquetTables(spark, data_dir), "APP_USERS", target,
                            "app_users_structure")
    return transfer.describe_columns(target, "app_users_structure")


def copy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table like ``sku_master`` and copy all its rows; read it back."""
    target = ParquetTables(spark, new_work_dir(spark, "copy_table"))
    transfer.copy_table(ParquetTables(spark, data_dir), "sku_master", target, "sku_master_copy")
    return target.read("sku_master_copy")


def query_create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the user-posts join as a new table typed from the result."""
    result = _query(spark, data_dir, USER_POSTS_TABLE_QUERY, ["app_users", "posts"])
    target = ParquetTables(spark, new_work_dir(spark, "query_create_table"))
    if transfer.query_create_table(result, target, "user_posts") == 0:
        return result.limit(0)
    return target.read("user_posts")


def select_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented user-posts query, accepted as read-only input."""
    return _query(spark, data_dir, USER_POSTS_QUERY, ["app_users", "posts"])


def active_users_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented backup query: every column of the active users."""
    return _query(spark, data_dir, ACTIVE_USERS_QUERY, ["app_users"])


def recent_logins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented backup query: users who logged in during the last 30 days."""
    return _query(spark, data_dir, RECENT_LOGINS_QUERY, ["app_users"])


def migrate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every declared table, and count per column the rows that its declared rules would refuse."""
    source = ParquetTables(spark, data_dir)
    target = ParquetTables(spark, new_work_dir(spark, "migrated"))
    return migration.migrate_database(source, target, source.read("column_catalog"))


def discover_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which declared columns hold values of which others, to know what tables must move together."""
    source = ParquetTables(spark, data_dir)
    return references.discover_references(source, source.read("column_catalog"))


def copy_masked_users(spark: SparkSession, data_dir: str, secret: str) -> DataFrame:
    """The user table copied to a test database with names and addresses replaced."""
    target = ParquetTables(spark, new_work_dir(spark, "masked"))
    transfer.copy_masked(ParquetTables(spark, data_dir), "app_users", target, "app_users",
                         ["name", "username"], ["email"], secret)
    return target.read("app_users")
