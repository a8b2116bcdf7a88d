"""Document fingerprints from closed syncmers, with built-in expressions only.

A text is read as short units: each ends with the first ``e``, rare letter or
sign that is no letter. A run of UNITS units is an anchor when the smallest unit
hash lies at one of its two ends. Both rules look at nothing outside the run, so a
passage keeps its anchors wherever it stands, but for the first unit, which what
stands before it may lengthen. A fingerprint holds the smallest anchor hashes; two
of them estimate which share of anchors two texts have in common.
``anchor_positions`` tells where the anchors stand, to match passages by place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

UNITS = 4
#: Anchor hashes in a fingerprint.
KEPT = 64
#: Letters that don't end a unit: all but e and the rare ones (b, j, k, q, v, w, x, z).
_UNIT = r"(?s)[acdf-il-pr-uyACDF-IL-PR-UY]*."
#: Units whose lengths are added up at once when positions are counted.
_BLOCK = 256


def _with_runs(df: DataFrame, text: str, name: str) -> tuple[DataFrame, str, str, list[str]]:
    """Add the text's units, their hashes, and these hashes once for each place in a run; with the columns' names."""
    units, hashes = f"{name}_units", f"{name}_hashes"
    df = df.withColumn(units, F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_UNIT), F.lit(0)))
    df = df.withColumn(hashes, F.transform(units, lambda u: F.xxhash64(u)))
    # The hashes next to each other: one array per place in a run, to be zipped.
    places = [f"{name}_{k}" for k in range(UNITS)]
    return df.select("*", *(F.slice(hashes, k + 1, F.greatest(F.size(hashes) - (UNITS - 1), F.lit(0))).alias(p)
                            for k, p in enumerate(places))), units, hashes, places


def _anchor(run: Column, places: list[str]) -> Column:
    """Hash of a run that is an anchor, else null."""
    first, *inner, last = (run[p] for p in places)
    return F.when(F.least(first, last) <= F.least(*inner), F.xxhash64(first, *inner, last))


def with_anchors(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: the smallest anchor hashes of ``text``, ascending.

    A text with fewer than UNITS units has itself as its only anchor; an empty
    or null text has none.
    """
    df, units, hashes, places = _with_runs(df, text, name)
    found = F.when(F.size(hashes) >= UNITS, F.array_compact(
        F.transform(F.arrays_zip(*places), lambda run: _anchor(run, places)))).when(
        F.size(hashes) > 0, F.array(F.xxhash64(text))).otherwise(F.array().cast("array<bigint>"))
    return df.withColumn(name, F.slice(F.sort_array(F.array_distinct(found)), 1, KEPT)).drop(units, hashes, *places)


def anchor_positions(docs: DataFrame) -> DataFrame:
    """Every anchor of every text: doc_id, position, length (both in code points) and anchor.

    Anchors that two texts share at one distance belong to one common passage.
    Repeated rows give their anchors again; empty and null texts have none, and
    a text with fewer than UNITS units is one anchor. Other columns are ignored.
    """
    df, units, hashes, places = _with_runs(docs.select("doc_id", "text"), "text", "run")
    none = F.array().cast("array<struct<unit:int,anchor:bigint>>")

    def placed(run: Column, i: Column) -> Column:
        anchor = _anchor(run, places)
        return F.when(anchor.isNotNull(), F.struct(i.alias("unit"), anchor.alias("anchor")))

    found = F.when(F.size(hashes) >= UNITS, F.array_compact(F.transform(F.arrays_zip(*places), placed))).when(
        F.size(hashes) > 0, F.array(F.struct(F.lit(0).alias("unit"), F.xxhash64("text").alias("anchor")))).otherwise(none)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0), lambda a, b: a + b)

    # Positions are counted in two steps, by blocks and within one, so a long text costs no more per unit.
    df = df.select("doc_id", found.alias("found"), F.transform(units, F.length).alias("lengths"))
    last = F.floor(F.size("lengths") / _BLOCK).cast("int")
    df = df.select("*", F.transform(F.sequence(F.lit(0), last), lambda b: total(
        F.slice("lengths", b * _BLOCK + 1, F.lit(_BLOCK)))).alias("sums"))
    df = df.select("*", F.transform("sums", lambda _, b: total(F.slice("sums", F.lit(1), b))).alias("starts"))

    def spot(a: Column) -> Column:
        block = F.floor(a["unit"] / _BLOCK).cast("int")
        before = total(F.slice("lengths", block * _BLOCK + 1, a["unit"] - block * _BLOCK))
        return F.struct((F.get("starts", block) + before).alias("position"),
                        total(F.slice("lengths", a["unit"] + 1, F.lit(UNITS))).alias("length"), a["anchor"].alias("anchor"))

    # Naming "starts" twice keeps the optimizer from computing it again for each anchor.
    spots = F.when(F.size("starts") > 0, F.transform("found", spot))
    return df.select("doc_id", F.explode(spots).alias("spot")).select("doc_id", "spot.*")


def fingerprint(anchors: str) -> Column:
    """Anchor hashes as one hexadecimal string."""
    return F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 16, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Estimated share of common anchors, 0 to 1; two texts without anchors are alike."""
    lowest = F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)
    both = F.size(F.array_intersect(lowest, F.array_intersect(a, b)))
    return F.when(F.size(lowest) == 0, 1.0).otherwise(both / F.size(lowest)).cast("double")


def with_next(docs: DataFrame, carried: list[str], blocks: int) -> DataFrame:
    """Add ``next_<column>`` from the next row by descending doc_id; the first follows the last.

    Rows are dealt into ``blocks`` ranges of ids, and the first row of each range
    is copied to the end of the one before, so no task orders the whole table.
    """
    shares = [i / blocks for i in range(1, blocks)]
    bounds = sorted({int(b) for b in docs.approxQuantile("doc_id", shares, 0.2 / blocks)}) if shares else []
    block = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b <= F.col("doc_id")))
    docs = docs.withColumn("block", F.coalesce(F.when(F.col("doc_id").isNotNull(), block), F.lit(-1)))
    heads = docs.groupBy("block").agg(F.max("doc_id").alias("first")).orderBy("block").collect()  # one per block
    # The first row of a range follows the last of the range above; the very first row, the very last.
    target = docs.sparkSession.createDataFrame(
        [(h["block"], h["first"], heads[(i + 1) % len(heads)]["block"]) for i, h in enumerate(heads)],
        "block int, first bigint, to int")
    docs = docs.join(F.broadcast(target), "block")
    copies = F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.array("to")).otherwise(
        F.array().cast("array<int>"))
    dealt = docs.select(*docs.columns, F.posexplode(F.concat(F.array("block"), copies)).alias("copy", "range"))
    order = Window.partitionBy("range").orderBy("copy", F.col("doc_id").desc_nulls_last(), *carried)
    return dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in carried)).filter("copy = 0")


def compare_with_edits(docs: DataFrame, blocks: int) -> DataFrame:
    """Fingerprint every text and a copy whose last third comes from the next document.

    Returns doc_id, n_chars, edited_sha256, both fingerprints, and how alike the
    text's fingerprint is to the edited one and to the next document's. Null
    texts count as empty; a single document is its own next one.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(with_anchors(texts, "text", "anchors"), ["text", "anchors"], blocks)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = paired.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "anchors", "next_anchors",
        F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                 F.substring("next_text", F.lit(1), third)).alias("edited"))
    return with_anchors(edited, "edited", "edited_anchors").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("anchors").alias("fingerprint"), fingerprint("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"))


def fingerprint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited copy and the next document."""
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"), blocks)
