"""A table rebuilt from its backups, and a migrated database's broken rules."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_csv
from tidewater.jobs import restore as restore_jobs
from tidewater.jobs import transfer as transfer_jobs
from tidewater.operators import migration, recovery, restore
from tidewater.session import new_work_dir
from tidewater.sources.tables import ParquetTables


def test_newest_value_of_each_column_counts(spark):
    # Made-up backups: the newer file lacks b, and its c is empty for id 1.
    texts = {"b/t_00001.csv": ["id,a,b,c", "1,old,keep,x", "2,only,,y", ",no id,,"],
             "b/t_00002.csv": ["c,id,a", ",1,new", "z,3,z", "w,3,last", "one,too,many,fields"]}
    lines = spark.createDataFrame([(f, i + 1, t) for f, rows in texts.items() for i, t in enumerate(rows)],
                                  "file_name string, line_no bigint, line string").repartition(4)
    schema = spark.createDataFrame([], "id bigint, a string, b string, c string, d int").schema
    store = ParquetTables(spark, new_work_dir(spark, "rebuild-test"))
    assert recovery.rebuild_table(lines, schema, ["id"], store, "t", quarantine="bad") == 3
    assert sorted(map(tuple, store.read("t").collect())) == [
        (1, "new", "keep", None, None), (2, "only", None, "y", None), (3, "last", None, "w", None)]
    assert Counter(r.reason for r in store.read("bad").collect()) == {"no_key": 1, "field_count": 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rebuilt_users_equal_plain_merge(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    given = ParquetTables(spark, data)
    lines = restore.lines_of_table(given.read("csv_lines"), "app_users")
    schema = restore.catalog_schema(given.read("column_catalog"), "app_users")
    rows = [(r.file_name, r.line_no, r.line) for r in lines.select("file_name", "line_no", "line").distinct().collect()]
    named = {f: {h.lower() for h in header} for f, _, header, _ in brute_csv.records(rows, multiline=True)}
    merged = {}
    kept = restore.kept_rows(restore.records(lines), schema).collect()
    for row in sorted(kept, key=lambda r: (r.file_name, r.line_no)):
        if row.id is not None:
            state = merged.setdefault(row.id, dict.fromkeys(schema.fieldNames()))
            state.update({c: row[c] for c in schema.fieldNames() if c in named[row.file_name]})
    got = restore_jobs.rebuild_table_from_backups(spark, data).collect()
    assert Counter(map(tuple, got)) == Counter(tuple(s.values()) for s in merged.values()) and got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_migration_report_equals_plain_count(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    catalog = pd.read_parquet(f"{data}/column_catalog.parquet")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in transfer_jobs.migrate_database(spark, data).collect()}
    assert len(got) == len(catalog)
    for name, columns in catalog.groupby("table_name"):
        table = pd.read_parquet(f"{data}/{name}.parquet")
        for column in columns.itertuples():
            keys = {"PRI": list(columns.column_name[columns.column_key == "PRI"]), "UNI": [column.column_name]}
            nulls = table[column.column_name].isna()
            refused = nulls & (column.is_nullable == "NO")
            if column.column_key in keys:
                whole = table[keys[column.column_key]].dropna()
                refused = refused.astype(int).sum() + whole.duplicated(keep=False).sum()
            else:
                refused = refused.sum()
            assert got[name, column.column_name] == (len(table), nulls.sum(), refused)


def test_migrated_rows_equal_the_source(spark):
    source, target = (ParquetTables(spark, new_work_dir(spark, "migrate-test")) for _ in range(2))
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "A")], "k int, v string")
    source.write_new("t", rows)
    source.write_new("none", rows.limit(0))
    catalog = spark.createDataFrame(
        [("t", "k", 1, "int", "NO", "PRI"), ("t", "v", 2, "varchar", "YES", "UNI"), ("none", "k", 1, "int", "NO", "PRI")],
        "table_name string, column_name string, ordinal_position int, data_type string, is_nullable string, column_key string")
    got = migration.migrate_database(source, target, catalog)
    assert sorted(map(tuple, got.collect())) == [("none", "k", 0, 0, 0), ("t", "k", 4, 1, 3), ("t", "v", 4, 1, 2)]
    assert Counter(map(tuple, target.read("t").collect())) == Counter(map(tuple, rows.collect()))
    assert target.read("t").agg(F.count("*")).first()[0] == 4
