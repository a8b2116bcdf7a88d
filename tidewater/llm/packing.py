"""Packing token sequences into windows by a solved length histogram.

Documents are cut into full windows and a rest. Rests are cut to a multiple of
a grain, and what is left over is a short tail. The lengths of all pieces form
one small histogram, whatever the size of the corpus. Shallow combinations of
lengths that fill a window exactly are enumerated, non-negative least squares
finds how often to repeat each, the counts are rounded down, and the pieces
that remain are packed greedily, longest first.

The plan says which slots the pieces of each length fill; a piece finds its slot
by its rank among the pieces of its length. Each task numbers its own pieces as it
cuts them, and sums over the tasks' counts turn that into ranks, so the pieces
themselves are neither shuffled nor sorted.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.joins import join_small
from tidewater.llm import textbatch
from tidewater.llm.staging import stage
from tidewater.llm.word_ids import WordIds

WINDOW = 4096
GRAIN = 64
#: The tokenizer's id that ends a document.
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


@dataclass(frozen=True)
class Slots:
    """Places for the pieces ``first`` to ``last - 1`` of one length."""

    length: int
    first: int
    last: int
    sequence: int      # of the first of these pieces
    per_sequence: int
    offset: int        # of the first piece in its sequence


def combinations(units: int, depth: int) -> list[tuple[int, ...]]:
    """All multisets of at most ``depth`` lengths that sum to ``units``, longest first."""
    def build(left: int, most: int, room: int) -> Iterator[tuple[int, ...]]:
        if not left:
            yield ()
        elif room:
            for part in range(min(left, most), (left - 1) // room, -1):
                for rest in build(left - part, part, room - 1):
                    yield (part, *rest)
    return list(build(units, units, depth))


def solve_nonnegative(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    gradient = a.T @ b
    tolerance = 1e-9 * max(1.0, np.abs(gradient).max(initial=0))
    for _ in range(3 * a.shape[1]):
        if active.all() or gradient[~active].max() <= tolerance:
            break
        active[np.argmax(np.where(active, -np.inf, gradient))] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            active &= x > 1e-12 * max(1.0, x.max())
            x[~active] = 0
            if not active.any():
                break
        x = trial if active.any() else np.zeros_like(x)
        gradient = a.T @ (b - a @ x)
    return x


def plan_slots(histogram: dict[int, int], window: int = WINDOW, grain: int = GRAIN,
               depth: int = 3) -> list[Slots]:
    """Slots for every piece of a histogram of lengths up to ``window``."""
    left = Counter({length: n for length, n in histogram.items() if n})
    taken: Counter[int] = Counter()
    slots: list[Slots] = []
    sequence = 0

    def place(parts: Counter[int], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length, each in sorted(parts.items(), reverse=True):
            slots.append(Slots(length, taken[length], taken[length] + each * times, sequence, each, offset))
            taken[length] += each * times
            left[length] -= each * times
            offset += each * length
        sequence += times

    mixes = combinations(window // grain, depth)
    wanted = np.array([left[(i + 1) * grain] for i in range(window // grain)], float)
    matrix = np.zeros((len(wanted), len(mixes)))
    for column, parts in enumerate(mixes):
        for part in parts:
            matrix[part - 1, column] += 1
    repeats = solve_nonnegative(matrix, wanted)
    for column in np.argsort(-repeats, kind="stable"):
        parts = Counter(part * grain for part in mixes[column])
        times = min(int(repeats[column] + 1e-6), *(left[p] // n for p, n in parts.items()))
        if times > 0:
            place(parts, times)
    while lengths := sorted((length for length, n in left.items() if n), reverse=True):
        room, parts = window, Counter()
        for length in lengths:
            if each := min(left[length], room // length):
                parts[length] = each
                room -= each * length
        place(parts, min(left[p] // n for p, n in parts.items()))
    return slots


def cut_lengths(total: int, window: int = WINDOW, grain: int = GRAIN) -> list[int]:
    """Lengths of the pieces of a document with ``total`` ids, in order."""
    full, rest = divmod(total, window)
    return [window] * full + [n for n in (rest // grain * grain, rest % grain) if n]


def cut_documents(docs: DataFrame, tokenizer: WordIds, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, and ids if asked for.

    ``task`` and ``nth`` number the pieces of one length within the task that cut them.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, nth bigint"
    schema += ", ids binary" * with_ids
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)  # the tokenizer file, under 2 MB
    end = np.array([END_ID], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for texts in textbatch.slices(batch.column("text")):
                rows = batch.slice(texts.first, len(texts))
                of, out = [], []
                for row, text in enumerate(rows.column("text").to_pylist()):
                    ids = shared.value.encode(text or "") + end
                    start = 0
                    for length in cut_lengths(len(ids) // 4):
                        piece = ids[4 * start:4 * (start + length)]
                        of.append(row)
                        out.append((start, length, zlib.crc32(piece), len(ids) // 4, seen[length], piece))
                        seen[length] += 1
                        start += length
                columns = list(zip(*out, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(of)), *(pa.array(c, pa.int64()) for c in columns[:5]),
                     *([pa.array(columns[5], pa.binary())] if with_ids else [])],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "nth"] + ["ids"] * with_ids)

    return docs.select("doc_id", "text").mapInArrow(run, schema).withColumn("task", F.spark_partition_id())


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces.

    The numbers of the pieces must not change, so pass a stored table. All sequences but the
    last few are full; an empty table gives an empty result.
    """
    counts = pieces.groupBy("length", "task").count()
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("count")).collect()}  # at most WINDOW rows
    entries: dict[int, list[Slots]] = {}
    for slots in plan_slots(histogram):
        entries.setdefault(slots.length, []).append(slots)
    plan = pieces.sparkSession.createDataFrame(
        [(length, [(s.first, s.last, s.sequence, s.per_sequence, s.offset) for s in of])
         for length, of in entries.items()],
        "length bigint, slots array<struct<first:bigint,last:bigint,sequence:bigint,per_sequence:bigint,at:bigint>>")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = join_small(pieces, counts, ["length", "task"]).withColumn("rank", F.col("nth") + F.col("before"))
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") < s["last"]))[0]
    placed = ranked.join(F.broadcast(plan), "length").withColumn("slot", slot)
    within = F.col("rank") - F.col("slot.first")
    return placed.select(
        *[c for c in pieces.columns if c not in ("nth", "task")],
        (F.col("slot.sequence") + F.floor(within / F.col("slot.per_sequence"))).alias("sequence_id"),
        (F.col("slot.at") + within % F.col("slot.per_sequence") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: WordIds, with_ids: bool = False) -> DataFrame:
    """Cut documents into pieces and give each its place in a sequence of WINDOW ids.

    Null and empty texts hold only the closing id and are packed too; repeated
    rows are packed once each.
    """
    return pack_pieces(stage(cut_documents(docs, tokenizer, with_ids), "pieces"))


def read_tokenizer(tokenizer_dir: str | None = None) -> WordIds:
    """The tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as spec:
        return WordIds(spec.read())


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer())


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces with their token ids and their places, for the documents given."""
    return pack_documents(docs, read_tokenizer(), with_ids=True)
