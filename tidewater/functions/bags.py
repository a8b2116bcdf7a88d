"""Compare tables as bags of rows by an aggregate that needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """64-bit hash of a row that tells which of its columns are NULL."""
    return F.xxhash64(*[part for c in columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])


def bag_hash(columns: Sequence[str], copies: Column | None = None) -> Column:
    """Sum of the row hashes, each counted ``copies`` times: equal bags have equal sums, in any order."""
    hashed = row_hash(columns).cast("decimal(38,0)")
    return F.coalesce(F.sum(hashed if copies is None else hashed * copies.cast("decimal(18,0)")), F.lit(0)).cast(
        "decimal(38,0)")
