"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and reduced to words of letters with one blank between them.
All runs of 1 to LONGEST characters are hashed into buckets. Spark counts them per
language over all labelled texts; the log probabilities, one row a language, are
broadcast, and batches of texts are scored with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textbatch import mix

LONGEST = 3
BUCKETS = 1 << 16
#: Added to each count, so that no unseen run rules a language out.
SMOOTHING = 0.5
#: Characters handled at once, unless one text alone is longer.
SLICE_CHARS = 1 << 19
#: The answer for texts without a letter.
UNDETERMINED = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append((text.as_py() or "").lower())
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


def hashed_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character runs of lower-case ``texts``, and the text of each."""
    chars = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le"), np.uint32)
    letter = _is_letter()[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one blank after each word, and one before the first
    keep[0] = True
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), np.flatnonzero(keep))
    symbol = np.where(letter, chars, 0)[keep].astype(np.uint64)
    found, of, code = [], [], np.zeros(len(symbol) + 1, np.uint64)
    for size in range(1, LONGEST + 1):
        code = code[:len(symbol) - size + 1] * np.uint64(0x110000) + symbol[size - 1:]
        # A run has a letter and no blank but at its ends, so it never joins two words or texts.
        whole = code > 0
        for k in range(1, size - 1):
            whole &= symbol[k:k + len(code)] > 0
        first = np.flatnonzero(whole)
        found.append(mix(code[first] ^ mix(np.full(1, size, np.uint64))) % np.uint64(BUCKETS))
        of.append(owner[first + (symbol[first] == 0)])
    return np.concatenate(found).astype(np.int64), np.concatenate(of)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the log share of each, and of each bucket within each."""

    languages: list[str]
    prior: np.ndarray
    chances: np.ndarray

    def judge(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each lower-case text and its probability."""
        keys, owner = hashed_runs(texts)
        lettered = np.bincount(owner, minlength=len(texts)) > 0
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        # Each letter lies in runs of LONGEST sizes, which are not independent evidence.
        fit = self.prior[:, None] + np.array([
            np.bincount(owner, weights=row[keys], minlength=len(texts)) for row in self.chances]) / LONGEST
        best = fit.argmax(axis=0)
        chance = 1 / np.exp(fit - fit.max(axis=0)).sum(axis=0)
        return ([self.languages[b] if some else UNDETERMINED for b, some in zip(best, lettered, strict=True)],
                np.where(lettered, chance, 0.0))


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Fit the model on every row of ``labelled`` that has a text and a ``lang``.

    The driver receives at most BUCKETS counts a language.
    """
    rows = labelled.filter("text is not null and lang is not null").select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, texts in _slices(batch.column("text")):
                keys, owner = hashed_runs(texts)
                of = names[first:first + len(texts)]
                for name in set(of):
                    mine = keys[(of == name)[owner]]
                    counts[name] = counts.get(name, 0) + np.bincount(mine, minlength=BUCKETS)
        for name, count in counts.items():
            some = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(count[some])],
                                             names=["lang", "bucket", "n"])

    found = (rows.mapInArrow(run, "lang string, bucket bigint, n bigint")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    texts = dict(rows.groupBy("lang").count().toPandas().itertuples(index=False))
    languages = sorted(texts)
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    if languages:
        row = np.searchsorted(np.array(languages, object), np.array(found["lang"].to_pylist(), object))
        counts[row, found["bucket"].to_numpy()] += found["n"].to_numpy()
    share = np.array([texts[name] for name in languages], float)
    return LanguageModel(languages, np.log(share / max(share.sum(), 1)),
                         np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (the language's probability) of every row.

    Null texts and texts without a letter give ``und`` and 0. Ties go to the first
    language by name. Repeated rows are judged alike and all returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS floats a language

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, texts in _slices(batch.column("text")):
                found, chance = shared.value.judge(texts)
                names += found
                scores.append(chance)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))],
                names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def held_out() -> Column:
    """A fifth of all documents, chosen by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def identify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; the held-out ones take no part in the fit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, train_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
