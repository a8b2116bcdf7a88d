"""Join helpers that broadcast only a side whose size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.session import store_measured

# Largest side, in rows, that a join ships to every executor. Callers joining
# wide rows (arrays, long text) pass a smaller bound.
DEFAULT_BROADCAST_ROWS = 1_000_000
# The same in bytes, where a side is stored and measured first.
DEFAULT_BROADCAST_BYTES = 64 << 20
# The same for a stream, where every batch collects and ships the side again.
STREAM_BROADCAST_BYTES = 8 << 20


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Every partition sends one number, so no task receives the rows themselves.
    """
    return df.count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str] | Column,
               how: str = "inner", *, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when it is small.

    Beyond ``max_rows`` both sides shuffle on the keys (sort-merge join) and
    adaptive execution splits skewed partitions.
    """
    if isinstance(on, Column):
        cond = on
    else:
        cond = list(on)
    if fits_broadcast(small, max_rows):
        return big.join(F.broadcast(small), cond, how)
    return big.join(small, cond, how)


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row of ``df`` takes in memory: text by length, other values 8 each."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return sum((F.coalesce(F.octet_length(f"`{t}`"), F.lit(0)) for t in texts), F.lit(8 * len(df.columns) + 8))


def hot_values(df: DataFrame, column: str, share: float) -> list:
    """Values of ``column`` holding at least ``share`` of the rows of ``df``.

    Exact counts, aggregated map-side; at most ``1 / share`` values come back.
    """
    total = df.count()
    if total == 0:
        return []
    rows = (df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") >= F.lit(share * total)).select(column).collect())
    return [r[0] for r in rows]


def skew_aware_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", *,
                    hot_column: str, hot_share: float = 0.02,
                    max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` to ``small`` where ``big`` may have a few very hot keys.

    ``small`` is computed once, stored and measured. Up to ``max_bytes`` this is
    a broadcast join. Otherwise the rows of ``big`` whose ``hot_column`` value
    holds at least ``hot_share`` of its rows join a broadcast of the matching
    rows of ``small`` (when those fit, measured), and the remaining rows take a
    shuffle join, so no shuffle partition receives a hot key. The union is the
    same bag of rows as the plain join. A stream can't be counted ahead: beyond
    ``STREAM_BROADCAST_BYTES`` all its rows take the shuffle join.
    """
    size = F.sum(row_bytes(small))
    small, measured = store_measured(small, "small-side", size=size)
    if (measured.get("size") or 0) <= (min(max_bytes, STREAM_BROADCAST_BYTES) if big.isStreaming else max_bytes):
        return big.join(F.broadcast(small), list(on), how)
    if big.isStreaming:
        # Stored files are much smaller than their rows, so Spark might broadcast them after all.
        return big.join(small.hint("merge"), list(on), how)
    return split_hot_join(big, small, on, how, hot_column=hot_column, hot_share=hot_share, max_bytes=max_bytes)


def split_hot_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", *,
                   hot_column: str, hot_share: float = 0.02,
                   max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The second part of ``skew_aware_join``, for a ``small`` too large to broadcast whole."""
    hot = [v for v in hot_values(big, hot_column, hot_share) if v is not None]
    if not hot:
        return big.join(small, list(on), how)
    is_hot = F.col(hot_column).isin(hot)
    small_hot = small.filter(is_hot)
    if (small_hot.agg(F.sum(row_bytes(small))).first()[0] or 0) > max_bytes:
        return big.join(small, list(on), how)
    hot_part = big.filter(is_hot).join(F.broadcast(small_hot), list(on), how)
    cold_part = big.filter(~is_hot | F.col(hot_column).isNull()).join(
        small.filter(~is_hot | F.col(hot_column).isNull()), list(on), how)
    return hot_part.unionByName(cold_part)
