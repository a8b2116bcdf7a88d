"""A fixed-size filter that thins out a large table before a shuffled join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the bitmap: 8 million bits, two megabytes as a broadcast table.
WORDS = 1 << 17


def _place(key: str) -> tuple[Column, Column]:
    spread = F.xxhash64(key)
    return F.pmod(spread, F.lit(WORDS)), F.expr(f"shiftleft(1L, cast(pmod(shiftright(xxhash64(`{key}`), 32), 64) as int))")


def thin_out(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key may occur in ``keys``; none that does is lost.

    The bitmap never has more than WORDS rows, so it can be broadcast for any
    number of keys. With very many keys it lets more other rows pass, and the
    exact join that must follow removes them. Null keys match nothing.
    """
    word, bit = _place(key)
    bitmap = (keys.filter(F.col(key).isNotNull()).groupBy(word.alias("_word"))
              .agg(F.bit_or(bit).alias("_bits")))
    return (df.join(F.broadcast(bitmap), word == F.col("_word"))
            .filter(F.col("_bits").bitwiseAND(bit) != 0).select(*[df[c] for c in df.columns]))
