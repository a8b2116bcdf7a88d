"""CSV text in the backup dialect: rendering values and splitting records.

Dialect: comma separator, LF line ends, an unquoted header line of column
names, NULL as an empty field with no quotes, and every other value wrapped
in double quotes with each inner quote doubled. Readers accept a CR before
the LF, bare (unquoted) values and values spanning several lines.

Quote state is the parity of the quotes seen so far: a quote either toggles
the state or pairs with its neighbour as an escaped quote, which changes the
count by two. So a comma is a separator exactly when an even number of
quotes precedes it in the record, and a physical line starts a new record
exactly when an even number of quotes precedes it in the file. Both are
computed with built-in array and window functions, never per-row Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE = '"'
RECORD_FORMAT = "yyyy-MM-dd HH:mm:ss"


# --------------------------------------------------------------- rendering
def value_text(col: Column, data_type: T.DataType, *, zone: str = "UTC",
               session_zone: str = "UTC", timestamp_format: str = RECORD_FORMAT) -> Column:
    """Text of one value as the backup writes it (before quoting).

    Wall-clock timestamps print as they are; instants print in ``zone``.
    Dates print with a midnight time. Any fraction of a second is dropped,
    never rounded. Binary prints as hex, nested values as JSON.
    """
    if isinstance(data_type, T.TimestampNTZType):
        return F.date_format(col, timestamp_format)
    if isinstance(data_type, T.TimestampType):
        wall = F.convert_timezone(F.lit(session_zone), F.lit(zone), col.cast("timestamp_ntz"))
        return F.date_format(wall, timestamp_format)
    if isinstance(data_type, T.DateType):
        return F.date_format(col.cast("timestamp_ntz"), timestamp_format)
    if isinstance(data_type, T.BinaryType):
        return F.hex(col)
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType, T.VariantType)):
        return F.to_json(col)
    return col.cast("string")


def quote_field(text: Column) -> Column:
    """NULL becomes an empty field; anything else is quoted, quotes doubled."""
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit(QUOTE), F.replace(text, F.lit(QUOTE), F.lit(QUOTE * 2)), F.lit(QUOTE)))


def record_column(df: DataFrame, *, zone: str = "UTC", session_zone: str = "UTC",
                  columns: Sequence[str] | None = None,
                  timestamp_format: str = RECORD_FORMAT) -> Column:
    """One CSV record per row: every field rendered and quoted, comma-joined.

    ``timestamp_format`` is a Spark datetime pattern; the default keeps whole
    seconds, ``yyyy-MM-dd HH:mm:ss.SSSSSS`` keeps microseconds.
    """
    names = list(columns) if columns is not None else df.columns
    fields = [
        quote_field(value_text(F.col(f"`{n}`"), df.schema[n].dataType,
                               zone=zone, session_zone=session_zone,
                               timestamp_format=timestamp_format))
        for n in names
    ]
    return F.concat_ws(",", *fields)


def header_text(columns: Sequence[str]) -> str:
    return ",".join(columns)


# ----------------------------------------------------------------- parsing
def strip_line(line: Column, line_no: Column) -> Column:
    """A physical line without one trailing CR and, on line 1, a leading BOM."""
    no_cr = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^﻿", "")).otherwise(no_cr)


def header_names(header_line: Column) -> Column:
    """Header fields: split on every comma, trimmed, all quotes removed."""
    return F.transform(
        F.split(header_line, ",", -1),
        lambda x: F.regexp_replace(F.replace(x, F.lit(QUOTE), F.lit("")), r"^\s+|\s+$", ""),
    )


def quote_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(QUOTE), F.lit("")))


def _commas(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))


def separator_count(text: Column, starts_quoted: Column | bool = False) -> Column:
    """Commas outside quotes in ``text``, given the quote state at its start."""
    segs = F.split(text, QUOTE, -1)
    even = F.array_join(F.filter(segs, lambda x, i: i % 2 == 0), "")
    odd = F.array_join(F.filter(segs, lambda x, i: i % 2 == 1), "")
    if isinstance(starts_quoted, bool):
        return _commas(odd) if starts_quoted else _commas(even)
    return F.when(starts_quoted, _commas(odd)).otherwise(_commas(even))


# Marks separating commas while a record is split; a record that already
# holds this (private-use) character takes the slower exact fold instead.
_SEPARATOR_MARK = "\ue000"


def split_fields(text: Column) -> Column:
    """Fields of one record, quotes removed, ``""`` inside quotes kept as ``"``.

    Commas split fields only outside quotes; fields are not trimmed. The
    record is split on quotes first: even segments lie outside quotes, odd
    ones inside, and an empty even segment between two inside segments is
    an escaped quote. In one pass over the segments the separating commas
    are marked, quotes dropped and escaped quotes kept; the marked text is
    then split on the mark.
    """
    segs = F.split(text, QUOTE, -1)
    marked = F.array_join(F.transform(segs, lambda x, i: F.when(
        i % 2 == 0, F.replace(x, F.lit(","), F.lit(_SEPARATOR_MARK))
    ).otherwise(F.concat(x, F.when((i + 2 < F.size(segs)) & (F.get(segs, i + 1) == ""),
                                   F.lit(QUOTE)).otherwise(F.lit(""))))), "")
    return F.when(text.contains(_SEPARATOR_MARK), _fold_fields(segs)).otherwise(
        F.split(marked, _SEPARATOR_MARK, -1))


def _fold_fields(segs: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(0), F.size(segs) - 1),
        F.array(F.lit("")),
        lambda acc, i: F.when(
            i % 2 == 0,
            F.concat(
                F.slice(acc, F.lit(1), F.size(acc) - 1),
                F.array(F.concat(F.element_at(acc, -1),
                                 F.element_at(F.split(F.get(segs, i), ",", -1), 1))),
                F.slice(F.split(F.get(segs, i), ",", -1), F.lit(2),
                        F.size(F.split(F.get(segs, i), ",", -1)) - 1),
            ),
        ).otherwise(
            F.concat(
                F.slice(acc, F.lit(1), F.size(acc) - 1),
                F.array(F.concat(
                    F.element_at(acc, -1),
                    F.get(segs, i),
                    F.when((i + 2 < F.size(segs)) & (F.get(segs, i + 1) == ""),
                           F.lit(QUOTE)).otherwise(F.lit("")),
                )),
            )
        ),
    )
