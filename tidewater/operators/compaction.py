"""Reduce tables that store a whole unit again with every batch that touches it.

Streaming jobs write such tables: the rows of a unit's largest batch replace all
its earlier ones. Compaction leaves only those rows, so reads open no old files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.joins import join_small
from tidewater.sources.tables import CatalogTables


def newest_batches(rows: DataFrame, unit: Sequence[str], batch: str) -> DataFrame:
    """Of each unit, the rows of its largest ``batch``, all copies kept."""
    newest = rows.groupBy(*unit).agg(F.max(batch).alias(batch))
    return join_small(rows, newest, [*unit, batch], "inner").select(*rows.columns)


def compact(tables: CatalogTables, name: str, unit: Sequence[str], batch: str) -> int:
    """Leave each unit's newest batch in ``name``, all at once; returns the rows kept.

    Batches appended later, also while no compaction runs, replace a compacted
    one as before: read such a table through ``newest_batches``.
    """
    return tables.switch_table(name, newest_batches(tables.read(name), unit, batch))
