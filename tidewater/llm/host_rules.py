"""Quality rules judged per document and per host.

Every document is measured against a few rules. Failures are then summed by
host, each host's failure rate is shrunk towards the rate of all hosts by an
empirical beta prior (so a host with two documents is not condemned by one bad
page), and documents of hosts whose shrunk rate is too high go as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import textbatch
from tidewater.llm.staging import stage

SYMBOLS = b"#*$%&|<>"
WINDOW = 8


@dataclass(frozen=True)
class HostRules:
    """Limits of the rules."""

    min_words: int = 20
    #: Largest percentage of words that lie in repeated 8-word windows.
    max_repeat_percent: int = 30
    #: A host goes when its shrunk share of failing documents is above this.
    max_host_rate: float = 0.6


def _measure(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    out = {n: np.zeros(batch.num_rows, np.int64) for n in names}
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS)] = True
    for texts in textbatch.slices(batch.column("text")):
        rows = slice(texts.first, texts.first + len(texts))
        start, end, owner = texts.words()
        n_words = np.bincount(owner, minlength=len(texts))
        out["n_words"][rows] = n_words
        out["n_symbols"][rows] = texts.per_text(symbol[texts.data])
        heads = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80, dtype=np.int64)))
        out["word_chars"][rows] = np.bincount(
            owner, weights=heads[end] - heads[start], minlength=len(texts)).astype(np.int64)
        out["n_repeat_words"][rows] = _repeated_words(texts.hash_spans(start, end), owner, len(texts))
        out["n_dup_lines"][rows] = _repeated_lines(texts, start)
    return out


def _repeated_words(words: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Words of each text inside an 8-word window that the text holds twice or more."""
    if len(words) < WINDOW:
        return np.zeros(n_texts, np.int64)
    last = len(words) - WINDOW + 1
    whole = np.flatnonzero(owner[:last] == owner[WINDOW - 1:])
    salt = textbatch.mix(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
    key = textbatch.mix(owner[whole].astype(np.uint64))
    for i in range(WINDOW):
        key += words[whole + i] * salt[i]
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, whole[again], 1)
    np.add.at(edges, whole[again] + WINDOW, -1)
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=n_texts)


def _repeated_lines(texts: textbatch.Texts, word_starts: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    start, end, owner = texts.words(b"\n")
    worded = np.searchsorted(word_starts, end) > np.searchsorted(word_starts, start)
    start, end, owner = start[worded], end[worded], owner[worded]
    key = texts.hash_spans(start, end) + textbatch.mix(owner.astype(np.uint64))
    _, first = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[first] = False
    return np.bincount(owner[again], minlength=len(texts))


def measure_rules(docs: DataFrame, keep: list[str], rules: HostRules = HostRules()) -> DataFrame:
    """Columns ``keep``, the measures of each text, and ``base_failed``.

    Null and empty texts have no words, so they fail. Texts are measured whole.
    """
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = docs.select(*keep).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"{m} bigint" for m in measures])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measure(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(found[m]) for m in measures],
                names=[*keep, *measures])

    measured = docs.select(*keep, "text").mapInArrow(run, schema)
    return measured.withColumn(
        "base_failed",
        (F.col("n_words") < rules.min_words)
        | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")))


def host_verdicts(measured: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate, verdict.

    The beta prior is fitted to the hosts' own rates by the method of moments.
    With fewer than two hosts, or rates that do not differ, the prior carries
    the weight of all documents of an average host.
    """
    hosts = measured.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    row = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg("n_docs")).first()
    mean, variance, size = row[0] or 0.0, row[1] or 0.0, row[2] or 1.0
    weight = mean * (1 - mean) / variance - 1 if variance > 0 else size
    weight = min(max(weight, 1.0), size)
    shrunk = (F.col("n_failed") + mean * weight) / (F.col("n_docs") + weight)
    return hosts.select(
        F.col("source").alias("host"), "n_docs", "n_failed", shrunk.alias("host_rate"),
        (shrunk > rules.max_host_rate).alias("host_failed"))


def apply_host_rules(docs: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """Measures of each document with its own and its host's verdict.

    Returns doc_id, source, the measures, ``base_failed``, ``host_rate`` and
    ``kept``. Documents without a source count as one host. Repeated rows are
    judged alike and all returned; an empty table gives an empty result.
    """
    measured = stage(measure_rules(docs, ["doc_id", "source"], rules), "host-rules")
    verdicts = host_verdicts(measured, rules)
    joined = measured.join(verdicts, measured["source"].eqNullSafe(verdicts["host"]), "left")
    return joined.select(
        *measured.columns, "host_rate", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures and verdict of every document of the corpus."""
    return apply_host_rules(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("source")


def drop_failing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass their own rules and come from an acceptable host."""
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "source", "text")
    measured = stage(measure_rules(packed, ["doc", "source"]), "host-rules")
    verdicts = host_verdicts(measured)
    joined = measured.join(verdicts, measured["source"].eqNullSafe(verdicts["host"]), "left")
    return joined.filter(~F.col("base_failed") & ~F.col("host_failed")).select("doc.*")
