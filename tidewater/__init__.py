"""tidewater: move, reconcile, back up and snapshot tables with Spark.

The package is a set of functions from DataFrames to DataFrames plus a thin
layer that reads and writes tables:

* ``sources``   - table stores (parquet folders, the Spark catalog, JDBC) and
  the physical-line reader used for CSV backups.
* ``functions`` - column expressions: CSV rendering and parsing, date
  normalisation, type mapping and casting, size and time labels.
* ``operators`` - table copy, insert-only sync, key checks, CSV backup and
  restore, the warehouse stock snapshot and its history reports.
* ``plans``     - cheap planning queries: export estimates, range boundaries,
  approximate key counts, skew detection, read-only query acceptance.
* ``streaming`` - the same jobs over sources read as streams.
* ``jobs``      - ready-made jobs over a folder of parquet tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "jobs"]
