"""Importance resampling: draw the documents that look most like a target text collection.

Words and runs of words are hashed into buckets. A bucket that is more frequent
in the target than in the corpus gains a document weight, others cost it. The
draw adds Gumbel noise to each weight, so taking the highest scores samples
without replacement in proportion to the importance weights.

A text is lower-cased and split as UTF-8 bytes by one byte table: separators
become blanks and every byte of a character beyond ASCII is part of a word. The
checksum of a run of words continues that of the run without its last word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.numbering import number_rows
from tidewater.llm.staging import stage

#: Different runs that a task counts before it adds them to the buckets.
COUNTED_RUNS = 1 << 17


@dataclass(frozen=True)
class Draw:
    """What counts as a feature, and how many documents are drawn."""

    longest_run: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024


def _letters_and_blanks() -> bytes:
    """A byte table: a-z, 0-9 and bytes beyond ASCII stay, A-Z become a-z, all others blanks."""
    return bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))


_TABLE = _letters_and_blanks()


def run_hashes(text: bytes, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the checksums of all runs of 1 to ``longest`` words joined by one space."""
    words = text.translate(_TABLE).split()
    last = list(map(crc32, words))
    found = list(last)
    for size in range(2, longest + 1):
        last = [crc32(word, crc32(b" ", before)) for before, word in zip(last, words[size - 1:], strict=False)]
        found += last
    return len(words), found


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield text.as_py() or b""


def count_buckets(texts: DataFrame, rule: Draw) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counted = np.zeros(rule.buckets, np.int64), Counter()

        def add_up() -> None:
            at = np.fromiter(counted.keys(), np.int64, len(counted)) % rule.buckets
            np.add.at(total, at, np.fromiter(counted.values(), np.int64, len(counted)))
            counted.clear()

        for batch in batches:
            for text in _texts(batch):
                counted.update(run_hashes(text, rule.longest_run)[1])
                if len(counted) > COUNTED_RUNS:
                    add_up()
        add_up()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    found = (texts.select("text").mapInArrow(run, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())  # at most one row a bucket
    out = np.zeros(rule.buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and corpus."""
    size, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, rule: Draw = Draw()) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document; a null text has no words.

    ``target`` needs a column ``text``. With an empty target the gains say only
    how rare a bucket is in the corpus.
    """
    gains = bucket_gains(count_buckets(docs, rule), count_buckets(target, rule))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                words, found = run_hashes(text, rule.longest_run)
                at = np.fromiter(found, np.int64, len(found)) % rule.buckets
                rows.append((words, len(found), gains[at].sum()))
            numbers = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, numbers)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def rank_documents(docs: DataFrame, target: DataFrame, rule: Draw = Draw()) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document.

    ``rule.percent`` of the documents with at least ``rule.min_words`` words are
    drawn and ranked from 1, highest score first, then smallest doc_id; others have
    no rank. The noise depends on the doc_id alone, so a run repeats; a row without
    a doc_id has no score and is never drawn. Repeated rows count and rank singly.
    """
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{rule.seed}:"), F.col("doc_id").cast("string")), 256), 1, 8),
                      16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_by + 0.5) / 2.0**32)))
    scored = stage(weigh_documents(docs, target, rule).withColumn("score", F.col("weight") + noise), "scores")
    fit = F.col("n_words") >= rule.min_words
    ranked = number_rows(scored.filter(fit & F.col("score").isNotNull()), ["-score", "doc_id"])
    draws = scored.filter(fit).count() * rule.percent // 100
    rank = F.when(F.col("position") < draws, F.col("position") + 1)
    return (ranked.select(*scored.columns, rank.alias("rank"))
            .unionByName(scored.filter(~fit | F.col("score").isNull()).withColumn("rank", F.lit(None).cast("long"))))


def resample(docs: DataFrame, target: DataFrame, rule: Draw = Draw()) -> DataFrame:
    """The drawn documents with all their columns. Rows that share a doc_id come together."""
    drawn = rank_documents(docs, target, rule).filter("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"] == drawn["_drawn"], "left_semi")


def rank_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document, drawn to look like the benchmark texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(docs, target).drop("n_words")
