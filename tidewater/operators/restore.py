"""Restore CSV backups into tables, with row and date clean-up.

Input is the physical lines of backup files, ``(file_name, line_no, line)``,
either read from files with ``sources.read_lines`` or stored as a table. The
restore order is: header, record assembly, field split, field-count check,
empty to NULL, date normalisation, cast to the target types, append.

* A file's lines lose one trailing CR; line 1 loses a leading byte-order
  mark and is the header: split on every comma, names trimmed and stripped
  of quotes, bound to target columns by name ignoring case, in any order or
  subset. Header names the target lacks are ignored; target columns the
  header lacks are NULL.
* A record continues onto the next line while a quote is open (unless
  ``multiline=False``, where every line is a record of its own).
* A record whose field count differs from its header's is rejected
  (``field_count``), as is a record with a non-NULL value that does not
  convert to its column's type (``bad_value``, naming the first such header
  column).
* Empty fields, quoted or not, become NULL; other text is kept exactly.

Record assembly is distributed. The stripped lines are stored once, with a mark
on those that hold an odd number of quotes: only these change the quote state,
and they are few. Each block of ``block_lines`` lines lists its own; a running
total over a file's blocks tells whether a record is open when a block begins and
where it started. So each block knows which of its lines belong to multi-line
records, and no task holds a whole file. Every other line is a whole record by
itself and needs no sort or grouping; the text of a multi-line record is assembled
only when its field count matches the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.csvtext import (
    header_names,
    quote_count,
    separator_count,
    split_fields,
    strip_line,
)
from tidewater.functions.dates import date_order_class, normalize_date
from tidewater.functions.joins import DEFAULT_BROADCAST_ROWS, join_small
from tidewater.functions.types import (
    cast_text,
    needs_normalizing,
    data_type_of,
    is_date_type,
    spark_type_column,
    valid_datetime_text,
)
from tidewater.session import store_measured

BLOCK_LINES = 1 << 16
# Most files whose headers are broadcast to every executor; beyond it the
# records and headers shuffle on the file name.
HEADER_BROADCAST_ROWS = 200_000
_TABLE_OF_FILE = r"([^/]+)_[0-9]+\.[Cc][Ss][Vv]$"


class RestoreError(RuntimeError):
    """A restore that must not write: a file without any valid record."""


def table_of_file(file_name: Column) -> Column:
    """Target table named by a backup file: the name before ``_NNNNN.csv``."""
    return F.regexp_extract(file_name, _TABLE_OF_FILE, 1)


def headers(lines: DataFrame) -> DataFrame:
    """Per file: ``table_name``, ``header`` (names) and ``header_count``."""
    return _headers(lines.filter(F.col("line_no") == 1).select(
        "file_name", strip_line(F.col("line"), F.col("line_no")).alias("text")))


def _headers(first_lines: DataFrame) -> DataFrame:
    return first_lines.select(
        "file_name",
        table_of_file(F.col("file_name")).alias("table_name"),
        header_names(F.col("text")).alias("header"),
    ).withColumn("header_count", F.size("header"))


def _store_lines(lines: DataFrame, crlf: bool) -> tuple[DataFrame, int]:
    """The lines' text, marked ``odd`` where it changes the quote state, and the number of files."""
    stripped = strip_line(F.col("line"), F.col("line_no"))
    text = stripped if crlf else F.when(F.col("line_no") == 1, stripped).otherwise(F.col("line"))
    stored, found = store_measured(
        lines.select("file_name", "line_no", text.alias("text"))
        .withColumn("odd", quote_count(F.col("text")) % 2 == 1),
        "backup-lines", files=F.count(F.when(F.col("line_no") == 1, 1)))
    return stored, found.get("files") or 0


def _multi_line_members(body: DataFrame, block_lines: int) -> tuple[DataFrame, int]:
    """``(file_name, record_line, line_no)`` of every line of a multi-line record, stored, and their number.

    An odd line opens a record and the next one closes it; an unclosed record
    runs to the end of its file. No row ever expands into more than one block.
    """
    blocks = (body.groupBy("file_name", F.floor(F.col("line_no") / F.lit(block_lines)).alias("blk"))
              .agg(F.sort_array(F.collect_list(F.when(F.col("odd"), F.col("line_no")))).alias("odds"),
                   F.min("line_no").alias("begin"), F.max("line_no").alias("end")))
    before = Window.partitionBy("file_name").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    is_open = F.coalesce(F.sum(F.size("odds")).over(before), F.lit(0)) % 2 == 1
    opener = F.last(F.try_element_at("odds", F.lit(-1)), ignorenulls=True).over(before)
    # Openers and closers in turn, beginning with the record that is open at the block's start.
    turns = blocks.select("file_name", "begin", "end", F.when(
        is_open, F.concat(F.array(opener), "odds")).otherwise(F.col("odds")).alias("turns")).filter(F.size("turns") > 0)
    pieces = turns.select(
        "file_name", "begin", "end", "turns", F.explode(F.sequence(F.lit(0), F.size("turns") - 1, F.lit(2))).alias("i")
    ).select("file_name", F.get("turns", F.col("i")).alias("record_line"), "begin",
             F.coalesce(F.get("turns", F.col("i") + 1), F.col("end")).alias("last"))
    members = pieces.select("file_name", "record_line", F.explode(F.sequence(
        F.greatest("record_line", "begin"), "last")).alias("line_no"))
    stored, found = store_measured(members, "multi-line", rows=F.count(F.lit(1)))
    return stored, found.get("rows") or 0


def _whole_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", "text",
                        (separator_count(F.col("text")) + 1).alias("field_count"))


def _spanning_records(body: DataFrame, members: DataFrame, file_headers: DataFrame) -> DataFrame:
    parts = body.join(members, ["file_name", "line_no"]).withColumn(
        "commas", separator_count(F.col("text"), F.col("line_no") != F.col("record_line")))
    stats = (parts.groupBy("file_name", "record_line")
             .agg((F.sum("commas") + 1).cast("int").alias("field_count")))
    good = (stats.join(file_headers.select("file_name", "header_count"), ["file_name"], "inner")
            .filter(F.col("field_count") == F.col("header_count"))
            .select("file_name", "record_line"))
    texts = (parts.join(good, ["file_name", "record_line"], "left_semi")
             .groupBy("file_name", "record_line")
             .agg(F.array_join(
                 F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))),
                             lambda x: x["text"]), "\n").alias("text")))
    return (stats.join(texts, ["file_name", "record_line"], "left")
            .select("file_name", F.col("record_line").alias("line_no"), "text", "field_count"))


def records(lines: DataFrame, *, multiline: bool = True, crlf: bool = True,
            block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records of backup files with their header.

    With ``crlf``, lines may end in CRLF and lose one CR. Pass False for files
    known to end lines in LF alone, as our exports do, to keep CRs in values.

    Columns: ``file_name, line_no`` (first physical line), ``text`` (NULL for
    a multi-line record whose field count is wrong), ``field_count``,
    ``table_name, header, header_count``. ``lines`` is read once.
    """
    stored, n_files = _store_lines(lines, crlf)
    file_headers = _headers(stored.filter(F.col("line_no") == 1))
    if n_files <= HEADER_BROADCAST_ROWS:  # one row per file, each holding the header's names
        file_headers = F.broadcast(file_headers)
    body = stored.filter(F.col("line_no") >= 2)
    members, n_members = _multi_line_members(body, block_lines) if multiline else (None, 0)
    if n_members:
        if n_members <= DEFAULT_BROADCAST_ROWS:
            members = F.broadcast(members)
        recs = _whole_lines(body.join(members, ["file_name", "line_no"], "left_anti")).unionByName(
            _spanning_records(body, members, file_headers))
    else:
        recs = _whole_lines(body)
    return recs.withColumn("field_count", F.col("field_count").cast("int")).join(file_headers, ["file_name"])


def malformed(recs: DataFrame) -> DataFrame:
    """Records whose field count differs from their header's."""
    return (recs.filter(F.col("field_count") != F.col("header_count"))
            .select("file_name", "line_no", "field_count", "header_count"))


def well_formed(recs: DataFrame) -> DataFrame:
    """Well-formed records with their ``fields`` (quotes removed, not trimmed)."""
    return (recs.filter(F.col("field_count") == F.col("header_count"))
            .withColumn("fields", split_fields(F.col("text"))))


def field_values(recs: DataFrame) -> DataFrame:
    """One row per field of every well-formed record: ``file_name, line_no,
    table_name, position, column_name, value`` (empty becomes NULL)."""
    wf = well_formed(recs)
    return wf.select(
        "file_name", "line_no", "table_name", "header",
        F.posexplode("fields").alias("pos", "field"),
    ).select(
        "file_name", "line_no", "table_name",
        (F.col("pos") + 1).alias("position"),
        F.try_element_at("header", F.col("pos") + 1).alias("column_name"),
        F.nullif(F.col("field"), F.lit("")).alias("value"),
    )


# ----------------------------------------------------------- target types
def schema_lookup(column_catalog: DataFrame) -> DataFrame:
    """Declared columns with the Spark type a restore casts to."""
    cat = column_catalog.dropDuplicates(["table_name", "column_name"])
    return cat.select(
        "table_name", "column_name", "data_type",
        spark_type_column(F.col("data_type")).alias("spark_type"),
        is_date_type(F.col("data_type")).alias("is_date"),
        (F.col("is_nullable") == "YES").alias("nullable"),
    )


def catalog_schemas(column_catalog: DataFrame,
                    tables: Sequence[str] | None = None) -> dict[str, T.StructType]:
    """Restore targets' schemas from the declared catalog, read in one pass.

    The catalog has one row per declared column, so it is small and fixed.
    """
    cat = column_catalog
    if tables is not None:
        cat = cat.filter(F.col("table_name").isin(list(tables)))
    rows = (cat.dropDuplicates(["table_name", "column_name"])
            .select("table_name", "column_name", "ordinal_position", "data_type", "is_nullable")
            .collect())
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    return {
        name: T.StructType([
            T.StructField(r.column_name, data_type_of(r.data_type), r.is_nullable == "YES")
            for r in sorted(cols, key=lambda r: r.ordinal_position)])
        for name, cols in by_table.items()}


def catalog_schema(column_catalog: DataFrame, table: str) -> T.StructType:
    """The restore target's schema from the declared catalog (fixed, small)."""
    schema = catalog_schemas(column_catalog, [table]).get(table)
    if schema is None:
        raise LookupError(f"no declared columns for table {table!r}")
    return schema


def date_values(recs: DataFrame, column_catalog: DataFrame, *, zone: str = "UTC",
                day_first: bool = False) -> DataFrame:
    """Values of date columns in well-formed records, raw and normalised."""
    dates = (schema_lookup(column_catalog).filter("is_date")
             .select("table_name", F.lower("column_name").alias("lname")))
    vals = field_values(recs).withColumn("lname", F.lower("column_name"))
    vals = join_small(vals, dates, ["table_name", "lname"], "left_semi")
    return vals.select(
        "file_name", "line_no", "table_name", "column_name",
        F.col("value").alias("raw"),
        normalize_date(F.col("value"), zone=zone, day_first=day_first).alias("normalized"))


# -------------------------------------------------------------- casting
def _bound_positions(header: Column, schema: T.StructType) -> list[Column]:
    low = F.transform(header, lambda x: F.lower(x))
    return [F.array_position(low, F.lit(f.name.lower())).cast("int") for f in schema.fields]


def classify(recs: DataFrame, schema: T.StructType, *, zone: str = "UTC",
             day_first: bool = False) -> DataFrame:
    """Every record of one target table, converted and judged.

    Columns: ``file_name, line_no``, every target column typed (NULL for a
    rejected record), ``reason`` (NULL when kept, ``field_count`` or
    ``bad_value``) and ``column_name`` (for ``bad_value``: the first header
    column, in header order, whose non-NULL value does not convert).

    The conversion runs in stages (raw text, normalised dates, typed values,
    checks) so every expression is computed once per value. Use ``split`` to
    separate kept rows from rejected records.
    """
    positions = _bound_positions(F.col("header"), schema)
    n = len(schema.fields)
    wf = (F.col("field_count") == F.col("header_count"))
    base = recs.select(
        "file_name", "line_no", "header", wf.alias("__wf"),
        F.when(wf, split_fields(F.col("text"))).alias("fields"),
        *[p.alias(f"__p{i}") for i, p in enumerate(positions)])
    raw = base.select(
        "file_name", "line_no", "header", "__wf", *[f"__p{i}" for i in range(n)],
        *[F.when(F.col(f"__p{i}") > 0,
                 F.nullif(F.try_element_at("fields", F.col(f"__p{i}")), F.lit("")))
          .alias(f"__r{i}") for i in range(n)])
    dated = [i for i, f in enumerate(schema.fields) if needs_normalizing(f.dataType)]
    raw = raw.select("*", *[normalize_date(F.col(f"__r{i}"), zone=zone,
                                           day_first=day_first).alias(f"__n{i}")
                            for i in dated])
    values, oks = [], []
    for i, f in enumerate(schema.fields):
        norm = F.col(f"__n{i}") if i in dated else None
        value, ok = cast_text(F.col(f"__r{i}"), f.dataType, zone=zone, normalized=norm)
        values.append(value.alias(f.name))
        oks.append(ok.alias(f"__ok{i}"))
    typed = raw.select("file_name", "line_no", "header", "__wf",
                       *[f"__p{i}" for i in range(n)], *values, *oks)
    all_ok = F.col("__ok0")
    for i in range(1, n):
        all_ok = all_ok & F.col(f"__ok{i}")
    fails = [F.when(~F.col(f"__ok{i}"),
                    F.struct(F.col(f"__p{i}").alias("p"),
                             F.try_element_at("header", F.col(f"__p{i}")).alias("c")))
             for i in range(n)]
    reason = (F.when(~F.col("__wf"), F.lit("field_count"))
              .when(~all_ok, F.lit("bad_value")))
    judged = typed.select(
        "file_name", "line_no", *schema.fieldNames(), reason.alias("reason"),
        F.when(F.col("__wf"), F.array_min(F.array(*fails))["c"]).alias("column_name"))
    kept = F.col("reason").isNull()
    return judged.select(
        "file_name", "line_no",
        *[F.when(kept, F.col(f"`{name}`")).alias(name) for name in schema.fieldNames()],
        "reason", F.when(F.col("reason") == "bad_value", F.col("column_name"))
        .alias("column_name"))


def split(classified: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected records) of a ``classify`` result.

    The judged records are checkpointed to the shared work folder first, so
    the conversion runs once and both parts read its result.
    """
    judged = classified.checkpoint()
    kept = judged.filter(F.col("reason").isNull()).select("file_name", "line_no", *columns)
    rejected = judged.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "column_name")
    return kept, rejected


def judge_all(recs: DataFrame, schemas: dict[str, T.StructType], *, zone: str = "UTC",
              day_first: bool = False) -> DataFrame:
    """Every record of every file, judged against its table's schema.

    Columns: ``file_name, line_no, table_name, reason, column_name``;
    ``reason`` is NULL for a kept record, else ``field_count``,
    ``bad_value`` or, for a file naming no table of ``schemas``,
    ``no_target_table``. Stored once to the shared work folder.
    """
    unknown = recs.filter(~F.col("table_name").isin(list(schemas)))
    parts = [unknown.select(
        "file_name", "line_no", "table_name",
        F.when(F.col("field_count") != F.col("header_count"), F.lit("field_count"))
        .otherwise(F.lit("no_target_table")).alias("reason"),
        F.lit(None).cast("string").alias("column_name"))]
    for table, schema in schemas.items():
        judged = classify(recs.filter(F.col("table_name") == table), schema, zone=zone,
                          day_first=day_first)
        parts.append(judged.select("file_name", "line_no", F.lit(table).alias("table_name"),
                                   "reason", "column_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.checkpoint()


def rejects(recs: DataFrame, schemas: dict[str, T.StructType], *, zone: str = "UTC",
            day_first: bool = False) -> DataFrame:
    """Every record a restore refuses: ``file_name, line_no, reason, column_name``.

    ``schemas`` maps table names to target schemas; files of other tables
    are checked for their field count only.
    """
    judged = judge_all(recs, schemas, zone=zone, day_first=day_first)
    return (judged.filter(F.col("reason").isin("field_count", "bad_value"))
            .select("file_name", "line_no", "reason", "column_name"))


def dry_run(judged: DataFrame) -> DataFrame:
    """Per file: records, and how many a restore would keep or reject, by reason."""
    reason = F.col("reason")
    return judged.groupBy("file_name", "table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(reason.isNull(), 1)).alias("kept"),
        F.count(F.when(reason == "field_count", 1)).alias("rejected_field_count"),
        F.count(F.when(reason == "bad_value", 1)).alias("rejected_bad_value"),
        F.count(F.when(reason == "no_target_table", 1)).alias("no_target_table"))


def kept_rows(recs: DataFrame, schema: T.StructType, *, zone: str = "UTC",
              day_first: bool = False) -> DataFrame:
    """Typed rows of the kept records, with ``file_name`` and ``line_no``."""
    kept, _ = split(classify(recs, schema, zone=zone, day_first=day_first),
                    schema.fieldNames())
    return kept


# ------------------------------------------------------------- reports
def bound_header(lines: DataFrame, column_catalog: DataFrame) -> DataFrame:
    """Per file and header field: its name and whether the target has it."""
    h = headers(lines)
    fields = h.select("file_name", "table_name",
                      F.posexplode("header").alias("pos", "column_name"))
    cols = (column_catalog.select("table_name", F.lower("column_name").alias("lname"))
            .distinct().withColumn("matched", F.lit(True)))
    fields = fields.withColumn("lname", F.lower("column_name"))
    j = join_small(fields, cols, ["table_name", "lname"], "left")
    return j.select("file_name", (F.col("pos") + 1).cast("int").alias("field_position"),
                    "column_name", F.coalesce("matched", F.lit(False)).alias("matched"))


def unparsed_dates(dates: DataFrame) -> DataFrame:
    """Distinct raw date texts whose normalised text is no valid datetime."""
    bad = dates.filter(F.col("normalized").isNotNull()
                       & ~valid_datetime_text(F.col("normalized")))
    return bad.groupBy(F.col("raw").alias("raw_value")).agg(
        F.first("normalized").alias("normalized"),
        F.count(F.lit(1)).alias("occurrences"))


def date_order(dates: DataFrame) -> DataFrame:
    """Per table and date column: whether n/n/nnnn values read month or day first."""
    cls = date_order_class(F.col("raw"))
    counted = dates.filter(F.col("raw").rlike(r"^(\d{1,2})([/-])(\d{1,2})\2(\d{4})"))
    agg = counted.groupBy("table_name", "column_name").agg(
        F.count(F.lit(1)).alias("values_counted"),
        F.count(F.when(cls == "month_first_only", 1)).alias("month_first_only"),
        F.count(F.when(cls == "day_first_only", 1)).alias("day_first_only"),
        F.count(F.when(cls == "ambiguous", 1)).alias("ambiguous"))
    verdict = (F.when((F.col("month_first_only") > 0) & (F.col("day_first_only") > 0), "mixed")
               .when(F.col("month_first_only") > 0, "month_first")
               .when(F.col("day_first_only") > 0, "day_first")
               .otherwise("undecided"))
    return agg.withColumn("verdict", verdict)


def files_without_valid_records(recs: DataFrame, kept: DataFrame) -> DataFrame:
    """Files holding no record that would be kept (header-only files included)."""
    files = recs.select("file_name").distinct()
    kept_files = kept.select("file_name").distinct()
    return files.join(kept_files, ["file_name"], "left_anti")


def restore_table(lines: DataFrame, schema: T.StructType, *, zone: str = "UTC",
                  multiline: bool = True,
                  day_first: bool = False) -> tuple[DataFrame, DataFrame]:
    """(kept typed rows, rejected records) of backup lines for one table."""
    recs = records(lines, multiline=multiline)
    return split(classify(recs, schema, zone=zone, day_first=day_first),
                 schema.fieldNames())


def lines_of_table(lines: DataFrame, table: str) -> DataFrame:
    """Backup lines of the files that belong to ``table``."""
    return lines.filter(table_of_file(F.col("file_name")) == table)


def restore_into(lines: DataFrame, schema: T.StructType, tables, target: str, *,
                 zone: str = "UTC", multiline: bool = True, crlf: bool = True,
                 day_first: bool = False,
                 quarantine: tuple | None = None) -> tuple[int, int]:
    """Restore backup lines into ``target``; returns (rows kept, records rejected).

    Fails, writing nothing, when ``target`` is missing or a file holds no valid record. The judged
    records are checkpointed once, so the check, the quarantine and the
    append all read the same result. Rejected records go to ``quarantine``
    (a ``(store, table)`` pair) when given.
    """
    tables.schema(target)  # a missing table is an error before anything is read
    recs = records(lines, multiline=multiline, crlf=crlf)
    kept, rejected = split(classify(recs, schema, zone=zone, day_first=day_first),
                           schema.fieldNames())
    files = lines.select("file_name").distinct()
    empty = files.join(kept.select("file_name").distinct(), ["file_name"], "left_anti")
    n_empty = empty.count()
    if n_empty:
        first = [r.file_name for r in empty.orderBy("file_name").limit(10).collect()]
        raise RestoreError(f"{n_empty} files without a valid record, the first being {first}")
    n_rej = 0
    if quarantine is not None:
        q_store, q_table = quarantine
        if not q_store.exists(q_table):
            n_rej = q_store.write_new(q_table, rejected)
        else:
            n_rej = q_store.append(q_table, rejected)
    n_kept = tables.append(target, kept.select(*schema.fieldNames()))
    return n_kept, n_rej


__all__: Sequence[str] = [
    "BLOCK_LINES", "RestoreError", "bound_header", "catalog_schema", "catalog_schemas",
    "classify", "dry_run", "judge_all", "date_order",
    "date_values", "field_values", "files_without_valid_records", "headers", "kept_rows",
    "lines_of_table", "malformed", "records", "rejects", "restore_into", "restore_table",
    "schema_lookup", "split", "table_of_file", "unparsed_dates", "well_formed",
]
