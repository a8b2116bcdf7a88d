"""Table stores: parquet folders and the session catalog behave alike."""

from __future__ import annotations

import pytest

from tidewater.session import new_work_dir
from tidewater.sources.tables import CatalogTables, ParquetTables, TableExists, TableNotFound


@pytest.fixture(params=["parquet", "catalog"])
def store(request, spark):
    if request.param == "parquet":
        return ParquetTables(spark, new_work_dir(spark, "test_store"))
    name = f"db_{new_work_dir(spark, 'x').rsplit('-', 1)[1]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_work_dir(spark, 'catalog')}'")
    return CatalogTables(spark, name)


def test_store_round_trip(spark, store):
    schema = "id bigint, name string"
    store.create_empty("Users", spark.createDataFrame([], schema).schema)
    assert store.exists("users") and store.resolve("USERS") == store.resolve("Users")
    with pytest.raises(TableExists):
        store.create_empty("users", spark.createDataFrame([], schema).schema)
    assert store.is_empty("users")
    n = store.append("users", spark.createDataFrame([("a", 1), ("b", 2)], "name string, id bigint"))
    assert n == 2
    assert sorted(tuple(r) for r in store.read("USERS").collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(TableNotFound):
        store.read("missing")
    assert store.write_new("copy", store.read("users")) == 2


def test_partition_replace(spark, store):
    df = spark.createDataFrame([(1, "d1"), (2, "d1"), (3, "d2")], "id bigint, day string")
    store.write_new("h", df, partition_by=["day"])
    store.replace_partitions("h", spark.createDataFrame([(9, "d1")], "id bigint, day string"),
                             ["day"])
    assert sorted((r.id, r.day) for r in store.read("h").collect()) == [(3, "d2"), (9, "d1")]


def test_temporary_views_are_no_stored_tables(spark, store):
    spark.createDataFrame([(7,)], "id bigint").createOrReplaceTempView("viewed")
    try:
        assert not store.exists("viewed")
        with pytest.raises(TableNotFound):
            store.read("viewed")
        assert store.write_new("viewed", spark.createDataFrame([(1,), (2,)], "id bigint")) == 2
        assert sorted(r.id for r in store.read("viewed").collect()) == [1, 2]
    finally:
        spark.catalog.dropTempView("viewed")
