"""Removal of long repeated byte strings by an enhanced suffix array.

A suffix array over every byte of a corpus can't be shuffled, so suffixes start
at anchors only: each string of LEAST bytes names its smallest hashed k-mer as
anchor, and equal strings name the same one. Suffixes are brought together by
their first k-mer. Where all surroundings of an anchor are equal, later ones
are repeats as a whole. For the others, the borders of repeats, the suffixes are
sorted, neighbours' common prefixes give the interval tree by a stack scan, and
inside each interval the bytes before the anchors are scanned in the same way.
Intervals whose members differ on both sides are the maximal repeats, each with
all its occurrences; all but the earliest are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.llm import textbatch
from tidewater.llm.reducer import thin_out
from tidewater.llm.staging import stage

#: Bytes that a repeated string must have.
LEAST = 100
#: Bytes of an anchor.
KMER = 24
#: Bytes before an anchor that a string through it can have.
BEFORE = LEAST - KMER
#: Border suffixes that one task sorts together.
BUCKET_SUFFIXES = 40_000


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values, by doubling."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def anchors(texts: textbatch.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions of all anchors and the hash of the k-mer there."""
    size = len(texts.data)
    if size < LEAST:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(size - KMER + 1)
    hashes = texts.hash_runs(KMER)
    inside = np.repeat(texts.offsets[1:], np.diff(texts.offsets))[:size - LEAST + 1] >= at[:size - LEAST + 1] + LEAST
    lowest = np.where(inside, _slide(hashes, BEFORE + 1, np.minimum), np.uint64(0))
    edge = np.zeros(BEFORE, np.uint64)
    named = _slide(np.concatenate((edge, lowest, edge)), BEFORE + 1, np.maximum)
    found = np.flatnonzero((named == hashes) & (named > 0))
    return found, hashes[found]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in textbatch.slices(batch.column("text")):
            found, kmers = anchors(texts)
            text = np.searchsorted(texts.offsets, found, side="right") - 1
            first, last = texts.offsets[text], texts.offsets[text + 1]
            start = np.maximum(found - BEFORE, first)
            around = texts.hash_spans(start, np.minimum(found + LEAST, last)) + (found - start).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(kmers.view(np.int64)), pa.array(around.view(np.int64)),
                 batch.column("doc_id").take(pa.array(texts.first + text)),
                 pa.array((found - first).astype(np.int32))], names=["kmer", "around", "doc_id", "at"])


def _intervals(keys: list[int], lengths: list[int], size: int, least: int) -> Iterator[tuple[int, int, int]]:
    """(depth, first, last) of each run of sorted keys with a longest common prefix of ``least`` or more.

    Keys are byte strings of ``size`` as numbers, of which ``lengths`` bytes count.
    """
    stack: list[tuple[int, int]] = []
    for i in range(1, len(keys) + 1):
        depth = 0 if i == len(keys) else min(
            size - ((keys[i - 1] ^ keys[i]).bit_length() + 7) // 8, lengths[i - 1], lengths[i])
        first = i - 1
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            yield top, first, i - 1
        if depth >= max(least, 1) and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def maximal_repeats(before: list[bytes], after: list[bytes]) -> Iterator[tuple[int, int, list[int]]]:
    """Maximal repeats through anchors with one k-mer: bytes before, bytes from there on, members.

    ``before`` holds the bytes before each anchor, nearest first.
    """
    right = [int.from_bytes(x.ljust(LEAST, b"\0"), "big") for x in after]
    left = [int.from_bytes(x.ljust(BEFORE, b"\0"), "big") for x in before]
    order = sorted(range(len(after)), key=lambda i: (right[i], len(after[i])))
    rank = {i: r for r, i in enumerate(order)}
    keys, lengths = [right[i] for i in order], [len(after[i]) for i in order]
    for depth, first, last in _intervals(keys, lengths, LEAST, KMER):
        members = sorted(order[first:last + 1], key=lambda i: (left[i], len(before[i])))
        wanted = LEAST - depth
        whole = [(0, 0, len(members) - 1)] if wanted <= 0 else []
        for back, a, b in [*_intervals([left[i] for i in members], [len(before[i]) for i in members],
                                       BEFORE, wanted), *whole]:
            group = members[a:b + 1]
            low, high = min(rank[i] for i in group), max(rank[i] for i in group)
            same = min(LEAST - ((keys[low] ^ keys[high]).bit_length() + 7) // 8, lengths[low], lengths[high])
            if same <= depth:  # else a deeper interval has this group
                yield back, depth, group


def _search(table: pa.Table) -> pa.Table:
    """Removed bytes around each border anchor: doc_id, start, stop."""
    kmer, doc, at = (table[c].to_numpy() for c in ("kmer", "doc_id", "at"))
    before, after = table["before"].to_pylist(), table["after"].to_pylist()
    order = np.argsort(kmer, kind="stable")
    cuts = np.flatnonzero(np.concatenate(([True], kmer[order][1:] != kmer[order][:-1], [True])))
    docs, starts, stops = [], [], []
    for a, b in zip(cuts, cuts[1:], strict=False):
        rows = order[a:b].tolist()
        places = list(zip(doc[rows].tolist(), at[rows].tolist(), strict=True))
        reach: dict[int, tuple[int, int]] = {}
        for back, ahead, group in maximal_repeats([before[i] for i in rows], [after[i] for i in rows]):
            earliest = min(places[i] for i in group)
            for i in group:
                if places[i] != earliest:
                    known = reach.get(i, (0, 0))
                    reach[i] = max(known[0], back), max(known[1], ahead)
        for i, (back, ahead) in reach.items():
            docs.append(places[i][0])
            starts.append(places[i][1] - back)
            stops.append(places[i][1] + ahead)
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "start": pa.array(starts, pa.int32()),
                     "stop": pa.array(stops, pa.int32())})


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each border anchor of a text."""
    for batch in batches:
        out = []
        for doc, text, borders in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "borders")),
                                      strict=True):
            data = text.encode("utf-8")
            for border in borders:
                at = border["at"]
                out.append((border["kmer"], doc, at, data[max(at - BEFORE, 0):at][::-1], data[at:at + LEAST]))
        if out:
            columns = zip(*out, strict=True)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["kmer", "doc_id", "at", "before", "after"])


def find_repeats(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans`` (start, stop) of bytes that repeat earlier text, unmerged.

    Earlier means a smaller doc_id, or the same text further ahead. A stop may
    lie beyond the text's end. Rows that share an id count as one text.
    """
    texts = docs.filter("doc_id is not null and length(text) > 0").select("doc_id", "text")
    found = texts.mapInArrow(_find_anchors, "kmer bigint, around bigint, doc_id bigint, at int")
    by_kmer = Window.partitionBy("kmer")
    ranked = found.select(
        "*", F.rank().over(Window.partitionBy("kmer", "around").orderBy("doc_id", "at")).alias("rank"),
        (F.min("around").over(by_kmer) != F.max("around").over(by_kmer)).alias("varied"))
    # Per text: anchors whose surroundings occur earlier as a whole, and first ones that differ from others.
    marked = stage(ranked.filter("rank > 1 or varied").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("rank") > 1, F.col("at"))).alias("copied"),
        F.collect_list(F.when(F.col("rank") == 1, F.struct("kmer", "at"))).alias("borders")), "anchors")
    edges = marked.filter(F.size("borders") > 0).select("doc_id", "borders")
    buckets = (edges.agg(F.sum(F.size("borders"))).first()[0] or 0) // BUCKET_SUFFIXES + 1
    border_spans = (thin_out(texts, edges, "doc_id").join(edges, "doc_id")
                    .mapInArrow(_surroundings, "kmer bigint, doc_id bigint, at int, before binary, after binary")
                    .groupBy(F.pmod("kmer", F.lit(buckets)))
                    .applyInArrow(_search, "doc_id bigint, start int, stop int"))
    copied = marked.select("doc_id", F.explode("copied").alias("at")).select(
        "doc_id", F.greatest(F.col("at") - BEFORE, F.lit(0)).alias("start"), (F.col("at") + LEAST).alias("stop"))
    return stage(border_spans.unionByName(copied).groupBy("doc_id")
                 .agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeats")


def kept_runs(size: int, spans: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of bytes that no span covers."""
    start, stop = np.array([(s["start"], min(s["stop"], size)) for s in spans], np.int64).reshape(-1, 2).T
    order = np.argsort(start)
    reach = np.concatenate(([0], np.maximum.accumulate(stop[order])))
    begin, end = reach, np.concatenate((start[order], [size]))
    some = end > begin
    return begin[some], end[some]


def _cut(text: str | None, spans: list[dict] | None) -> tuple[int, int, list[bytes]]:
    """Size of a text, its removed runs, and the parts that stay."""
    data = (text or "").encode("utf-8")
    if not spans:
        return len(data), 0, [data]
    begin, end = kept_runs(len(data), spans)
    removed = len(begin) + 1 - (len(begin) > 0 and begin[0] == 0) - (len(end) > 0 and end[-1] == len(data))
    return len(data), int(removed), [data[a:b] for a, b in zip(begin, end, strict=True)]


def describe_removal(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                size, removed, parts = _cut(text.as_py(), spans)
                kept = b"".join(parts)
                rows.append((size, size - len(kept), removed, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return docs.select("doc_id", "text").join(find_repeats(docs), "doc_id", "left").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def describe_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeats of 100 bytes and more leaves of every document."""
    return describe_removal(spark.read.parquet(f"{data_dir}/documents.parquet"))


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without their repeated strings; characters cut in two go as a whole."""
    @F.pandas_udf("string")
    def cut(text, spans):
        import pandas as pd

        return pd.Series([None if t is None else b"".join(_cut(t, None if s is None else list(s))[2])
                          .decode("utf-8", "ignore") for t, s in zip(text, spans, strict=True)])

    found = find_repeats(docs).select(F.col("doc_id").alias("repeat_id"), F.col("spans").alias("repeat_spans"))
    joined = docs.join(found, F.col("doc_id") == F.col("repeat_id"), "left")
    whole = F.col("repeat_spans").isNull()
    text = F.when(whole, docs["text"]).otherwise(cut(docs["text"], "repeat_spans"))
    cut_docs = joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
    return cut_docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut_docs
