"""Replace personal text so that comparisons behave as on the original.

A replacement is 64 letters. Which letters depends on the secret, the column
and the value's lower-case form; which of them are capitals, on the exact value.
So two replacements are equal exactly when the values are, and equal but for case
exactly when the values are. Both come from keyed hashes (HMAC-SHA-256), so a
guess at a value can't be checked without the secret.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 takes at a time
_PADS = ("__inner_pad", "__outer_pad")


def _with_pads(df: DataFrame, secret: str) -> DataFrame:
    """Add the secret's HMAC pads as columns.

    They are read from a one-row table, so query plans and event logs don't show them.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pads = df.sparkSession.createDataFrame([tuple(bytearray(b ^ x for b in key) for x in (0x36, 0x5C))],
                                           ", ".join(f"{p} binary" for p in _PADS))
    return df.withColumns({p: pads.select(p).scalar() for p in _PADS})


def _keyed_hash(text: Column) -> Column:
    """HMAC-SHA-256 of ``text`` in UTF-8, as lowercase hex."""
    inner, outer = map(F.col, _PADS)
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def _masked(name: str) -> Column:
    value = F.col(f"`{name}`")
    letters = F.translate(_keyed_hash(F.concat(F.lit(f"{name}/letters/"), F.lower(value))),
                          "0123456789abcdef", "abcdefghijklmnop")
    capitals = _keyed_hash(F.concat(F.lit(f"{name}/capitals/"), value))
    return F.array_join(F.zip_with(F.split(letters, ""), F.split(capitals, ""),
                                   lambda a, b: F.when(b >= "8", F.upper(a)).otherwise(a)), "")


def mask_columns(df: DataFrame, texts: Sequence[str], emails: Sequence[str], secret: str) -> DataFrame:
    """``df`` with its ``texts`` and ``emails`` replaced; NULL stays NULL.

    E-mail addresses end in a domain that no mail reaches. An empty secret is an error.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    replaced = {c: _masked(c) for c in texts} | {c: F.concat(_masked(c), F.lit("@example.invalid")) for c in emails}
    return _with_pads(df, secret).withColumns(replaced).drop(*_PADS)
