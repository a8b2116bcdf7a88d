"""Table stores.

A store is a named set of tables that jobs read from and write to. Three are
provided, all with the same small interface:

* ``ParquetTables`` - a folder holding one parquet table per ``<name>.parquet``
  file or folder; works on any Hadoop file system.
* ``CatalogTables`` - one database of the session catalog.
* ``JdbcTables``    - one schema of a JDBC database, read in parallel by
  a numeric column and written in batches.

Names resolve case-insensitively, as most SQL databases do. Writes bind
columns by name, never by position; columns the rows lack become NULL.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Commit task output only at job commit, so a failed job adds no files.
_ATOMIC_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}
# Folder inside a partitioned table that keeps its schema while it has no rows.
_SCHEMA_FOLDER = "_schema"


class TableNotFound(LookupError):
    """The named table does not exist in the store."""


class TableExists(RuntimeError):
    """A table of that name already exists in the store."""


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``df``'s columns in ``schema`` order, matched by name ignoring case.

    Columns of ``schema`` missing from ``df`` become typed NULLs. A column of
    ``df`` that ``schema`` lacks is an error, as an INSERT naming an unknown
    column would be.
    """
    by_lower = {c.lower(): c for c in df.columns}
    known = {f.name.lower() for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in known]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    cols = []
    for field in schema.fields:
        src = by_lower.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def observed_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


class Tables:
    """Interface shared by the stores."""

    spark: SparkSession

    def names(self) -> list[str]:
        raise NotImplementedError

    def resolve(self, name: str) -> str | None:
        """The stored spelling of ``name``, matched ignoring case, or None."""
        wanted = name.lower()
        for stored in self.names():
            if stored.lower() == wanted:
                return stored
        return None

    def exists(self, name: str) -> bool:
        return self.resolve(name) is not None

    def _require(self, name: str) -> str:
        stored = self.resolve(name)
        if stored is None:
            raise TableNotFound(f"table {name!r} does not exist")
        return stored

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def create_empty(self, name: str, schema: StructType,
                     partition_by: Sequence[str] = ()) -> None:
        raise NotImplementedError

    def write_new(self, name: str, df: DataFrame,
                  partition_by: Sequence[str] = ()) -> int:
        """Create ``name`` holding the rows of ``df``; returns the row count."""
        raise NotImplementedError

    def append(self, name: str, df: DataFrame) -> int:
        """Append ``df`` bound by column name; returns the appended row count."""
        raise NotImplementedError

    def replace_partitions(self, name: str, df: DataFrame,
                           partition_by: Sequence[str]) -> int:
        """Replace the partitions ``df`` holds rows for, leaving the others."""
        raise NotImplementedError

    def is_empty(self, name: str) -> bool:
        return self.read(name).isEmpty()


class ParquetTables(Tables):
    """Tables stored as ``<root>/<name><suffix>`` parquet files or folders."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    # Hadoop file system access, so the store works on HDFS, S3 and local disk.
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def names(self) -> list[str]:
        fs, root = self._fs_path(self.root)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            fname = status.getPath().getName()
            if fname.endswith(self.suffix) and not fname.startswith(("_", ".")):
                out.append(fname[: len(fname) - len(self.suffix)])
        return sorted(out)

    def path(self, name: str) -> str:
        stored = self.resolve(name) or name
        return f"{self.root}/{stored}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        path = self.path(self._require(name))
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as err:
            # A partitioned table created empty has no data file to read the
            # schema from; it was saved beside the data when the table was made.
            if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
            saved = self.spark.read.text(f"{path}/{_SCHEMA_FOLDER}").first()
            if saved is None:
                raise
            return self.spark.read.schema(StructType.fromJson(json.loads(saved[0]))).parquet(path)

    def _save_schema(self, path: str, schema: StructType) -> None:
        (self.spark.createDataFrame([(schema.json(),)], "value string").coalesce(1)
         .write.mode("overwrite").text(f"{path}/{_SCHEMA_FOLDER}"))

    def create_empty(self, name: str, schema: StructType,
                     partition_by: Sequence[str] = ()) -> None:
        if self.exists(name):
            raise TableExists(f"table {name!r} already exists")
        empty = self.spark.createDataFrame([], schema)
        writer = empty.write.mode("errorifexists").options(**_ATOMIC_COMMIT)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = f"{self.root}/{name}{self.suffix}"
        writer.parquet(path)
        if partition_by:
            self._save_schema(path, schema)

    def write_new(self, name: str, df: DataFrame,
                  partition_by: Sequence[str] = ()) -> int:
        if self.exists(name):
            raise TableExists(f"table {name!r} already exists")
        observed, obs = observed_count(df)
        writer = observed.write.mode("errorifexists").options(**_ATOMIC_COMMIT)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{name}{self.suffix}")
        return observed_rows(obs)

    def append(self, name: str, df: DataFrame) -> int:
        stored = self._require(name)
        aligned = align_to_schema(df, self.schema(stored))
        observed, obs = observed_count(aligned)
        observed.write.mode("append").options(**_ATOMIC_COMMIT).parquet(self.path(stored))
        return observed_rows(obs)

    def replace_partitions(self, name: str, df: DataFrame,
                           partition_by: Sequence[str]) -> int:
        stored = self._require(name)
        aligned = align_to_schema(df, self.schema(stored))
        observed, obs = observed_count(aligned)
        (observed.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .options(**_ATOMIC_COMMIT)
         .partitionBy(*partition_by)
         .parquet(self.path(stored)))
        return observed_rows(obs)


class CatalogTables(Tables):
    """Tables of one database in the session catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def names(self) -> list[str]:
        # The catalog lists the session's temporary views with the tables of any database.
        return [t.name for t in self.spark.catalog.listTables(self.database) if not t.isTemporary]

    def qualified(self, name: str) -> str:
        stored = self.resolve(name) or name
        return f"`{self.database}`.`{stored}`"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(self._require(name)))

    def create_empty(self, name: str, schema: StructType,
                     partition_by: Sequence[str] = ()) -> None:
        if self.exists(name):
            raise TableExists(f"table {name!r} already exists")
        writer = self.spark.createDataFrame([], schema).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"`{self.database}`.`{name}`")

    def write_new(self, name: str, df: DataFrame,
                  partition_by: Sequence[str] = ()) -> int:
        if self.exists(name):
            raise TableExists(f"table {name!r} already exists")
        observed, obs = observed_count(df)
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"`{self.database}`.`{name}`")
        return observed_rows(obs)

    def append(self, name: str, df: DataFrame) -> int:
        stored = self._require(name)
        aligned = align_to_schema(df, self.schema(stored))
        observed, obs = observed_count(aligned)
        observed.write.insertInto(self.qualified(stored))
        return observed_rows(obs)

    def replace_partitions(self, name: str, df: DataFrame,
                           partition_by: Sequence[str]) -> int:
        stored = self._require(name)
        aligned = align_to_schema(df, self.schema(stored))
        observed, obs = observed_count(aligned)
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            observed.write.insertInto(self.qualified(stored), overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        return observed_rows(obs)


    def _write_beside(self, name: str, df: DataFrame) -> tuple[str, int]:
        """Store ``df`` in a new folder of the database, which no table names yet."""
        home = self.spark.catalog.getDatabase(self.database).locationUri
        path = f"{home.rstrip('/')}/{name.lower()}-{uuid.uuid4().hex}"
        observed, obs = observed_count(df)
        observed.write.options(**_ATOMIC_COMMIT).parquet(path)
        return path, observed_rows(obs)

    def switch_partition(self, name: str, df: DataFrame, column: str, value: str) -> int:
        """Make ``df`` (possibly without rows) all that one partition holds; returns the row count.

        The rows are written to a folder of their own. Then one step in the catalog
        makes it the partition's location: readers see all old rows or all new ones,
        and a stop before that step leaves the old. ``name`` is a parquet table
        partitioned by the text column ``column``. Files of the old rows stay where
        they are, for queries that still read them, until you remove them.
        """
        stored = self._require(name)
        schema = StructType([f for f in self.schema(stored).fields if f.name.lower() != column.lower()])
        path, rows = self._write_beside(stored, align_to_schema(df, schema))
        part = f"PARTITION (`{column}` = {_sql_text(value)})"
        table = self.qualified(stored)
        known = not self.spark.sql(f"SHOW PARTITIONS {table} {part}").isEmpty()
        self.spark.sql(f"ALTER TABLE {table} {part} SET LOCATION {_sql_text(path)}" if known else
                       f"ALTER TABLE {table} ADD {part} LOCATION {_sql_text(path)}")
        return rows

    def switch_table(self, name: str, df: DataFrame) -> int:
        """As ``switch_partition``, for a whole parquet table without partitions."""
        stored = self._require(name)
        path, rows = self._write_beside(stored, align_to_schema(df, self.schema(stored)))
        self.spark.sql(f"ALTER TABLE {self.qualified(stored)} SET LOCATION {_sql_text(path)}")
        return rows


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


class JdbcTables(Tables):
    """Tables of a JDBC database.

    Reads split on ``partition_column`` (when given for a table) into
    ``num_partitions`` ranges between the column's bounds; writes go in
    batches of ``batch_size`` rows, committed per partition by the driver.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 *, num_partitions: int = 8, batch_size: int = 1000,
                 partition_columns: dict[str, str] | None = None,
                 table_names: Iterable[str] = ()):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.num_partitions = num_partitions
        self.batch_size = batch_size
        self.partition_columns = dict(partition_columns or {})
        self._names = list(table_names)

    def names(self) -> list[str]:
        if self._names:
            return list(self._names)
        listing = (self.spark.read.format("jdbc").option("url", self.url)
                   .options(**self.properties)
                   .option("query", "SELECT table_name FROM information_schema.tables")
                   .load())
        return [r[0] for r in listing.collect()]

    def _reader(self):
        return self.spark.read.format("jdbc").option("url", self.url).options(**self.properties)

    def read(self, name: str) -> DataFrame:
        stored = self._require(name)
        column = self.partition_columns.get(stored)
        if not column:
            return self._reader().option("dbtable", stored).load()
        bounds = (self._reader()
                  .option("query", f"SELECT MIN({column}) lo, MAX({column}) hi FROM {stored}")
                  .load().first())
        if bounds is None or bounds[0] is None:
            return self._reader().option("dbtable", stored).load()
        return (self._reader().option("dbtable", stored)
                .option("partitionColumn", column)
                .option("lowerBound", str(bounds[0])).option("upperBound", str(bounds[1]))
                .option("numPartitions", str(self.num_partitions)).load())

    def create_empty(self, name: str, schema: StructType,
                     partition_by: Sequence[str] = ()) -> None:
        if self.exists(name):
            raise TableExists(f"table {name!r} already exists")
        (self.spark.createDataFrame([], schema).write.format("jdbc")
         .option("url", self.url).options(**self.properties)
         .option("dbtable", name).mode("errorifexists").save())
        if self._names:
            self._names.append(name)

    def write_new(self, name: str, df: DataFrame,
                  partition_by: Sequence[str] = ()) -> int:
        if self.exists(name):
            raise TableExists(f"table {name!r} already exists")
        observed, obs = observed_count(df)
        (observed.write.format("jdbc").option("url", self.url).options(**self.properties)
         .option("dbtable", name).option("batchsize", str(self.batch_size))
         .mode("errorifexists").save())
        if self._names:
            self._names.append(name)
        return observed_rows(obs)

    def append(self, name: str, df: DataFrame) -> int:
        stored = self._require(name)
        aligned = align_to_schema(df, self.schema(stored))
        observed, obs = observed_count(aligned)
        (observed.write.format("jdbc").option("url", self.url).options(**self.properties)
         .option("dbtable", stored).option("batchsize", str(self.batch_size))
         .mode("append").save())
        return observed_rows(obs)
