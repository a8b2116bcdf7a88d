"""Toxicity from two Kneser-Ney language models, one per class.

A toxic and an ordinary bigram model are counted over all labelled training
documents. Both discount their own counts and back off to the same model of all
words, which ends in continuation counts (after how many different words an
expression occurs). The discount is what a class would count if it were like all
text, with room for chance, so an expression moves the score only where a class
uses it clearly more than the other; rare expressions weigh the same in both.
A text's score is the difference of the two log-likelihoods per word, mapped to
a probability on labelled texts that the counts have not seen.

Words and word pairs are counted exactly, by key. Most of them weigh the same in
both classes and add a constant; the others form a table of gains that grows with
the corpus and is joined to the texts' words and pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import textbatch
from tidewater.llm.reducer import thin_out
from tidewater.llm.staging import stage

#: 64-bit words of the bitmap that thins out expressions before they are joined: 8 megabytes.
MARKS = 1 << 20
#: Taken from shared counts in favour of continuation counts.
DISCOUNT = 0.75
#: A class keeps what it counts beyond EXCESS times the expected count and
#: SPREAD times its standard deviation.
EXCESS, SPREAD = 2.0, 3.0
#: Added to the count of a context: pairs matter only after well-known words.
CONTEXT_TRUST = 100_000.0
#: Labelled documents that the score is mapped to a probability on.
CALIBRATION_DOCS = 5_000
#: Folds of training ids; the last is left for calibration.
HELD_OUT, CALIBRATION = 0, 4

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def fold(doc_id: str = "doc_id"):
    """0 to 4: the fold of a document; fold 0 is never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)).cast("int")


def _expressions(texts: textbatch.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, their text, and the positions of words that follow another; pair hashes."""
    start, end, owner = texts.words(_SEPARATORS)
    words = texts.hash_spans(start, end, textbatch.lower_ascii())
    second = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    pairs = textbatch.mix(words[second - 1] * np.uint64(3) + words[second])
    return words, owner, second, pairs


def _first_in_text(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Marks the first of equal expressions of a text: one text repeating itself proves little."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes ^ textbatch.mix(owner.astype(np.uint64)), return_index=True)[1]] = True
    return first


def _marks(keys: DataFrame, key: str) -> Broadcast:
    """A bitmap of hashes. It passes every hash in ``keys``, and some others: more, the more keys there are."""
    found = (keys.groupBy(F.expr(f"shiftright({key}, 6) & {MARKS - 1}L").alias("cell"))
             .agg(F.expr(f"bit_or(shiftleft(1L, cast({key} & 63 as int)))").alias("bits")).toArrow())  # at most MARKS rows
    bitmap = np.zeros(MARKS, np.uint64)
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = bitmap[(hashes >> np.uint64(6)) & np.uint64(MARKS - 1)]
    return (cells >> (hashes & np.uint64(63))) & np.uint64(1) > 0


def _positions(texts: DataFrame, marks: Broadcast | None = None) -> DataFrame:
    """Every word of the texts with the two before it, or only those that end a marked pair.

    ``previous`` and ``pair`` are null for the first word of a text, ``third`` is 0
    where the text begins. ``new`` is 1 for the first of equal words of a text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for part in textbatch.slices(batch.column("text")):
                words, owner, second, pairs = _expressions(part)
                previous, third, pair = (np.zeros(len(words), np.uint64) for _ in range(3))
                previous[second] = words[second - 1]
                third[second] = previous[second - 1]
                pair[second] = pairs
                begins = np.ones(len(words), bool)
                begins[second] = False
                new = _first_in_text(words, owner).astype(np.int32)
                rows = pa.RecordBatch.from_arrays(
                    [pa.array(toxic[part.first + owner], pa.int32()), pa.array(words.view(np.int64)),
                     pa.array(previous.view(np.int64), mask=begins), pa.array(third.view(np.int64)),
                     pa.array(pair.view(np.int64), mask=begins), pa.array(new)],
                    names=["toxic", "word", "previous", "third", "pair", "new"])
                yield rows if marks is None else rows.filter(pa.array(_marked(marks.value, pair) & ~begins))

    return texts.select("text", "toxic").mapInArrow(
        run, "toxic int, word bigint, previous bigint, third bigint, pair bigint, new int")


@dataclass
class ToxicityModel:
    gains: DataFrame           # expression, gain: what a word or pair adds to the usual gain of a word
    marks: Broadcast           # bitmap of these expressions
    usual: float               # toxic less ordinary log-likelihood of a word that both classes use alike
    slope: float = 1.0
    shift: float = 0.0


def _kept(count: Column, expected: Column) -> Column:
    return F.greatest(count - EXCESS * expected - SPREAD * F.sqrt(expected + 1), F.lit(0.0))


def _least_kept(share: float) -> float:
    """A class with this share of all words keeps nothing of a pair that it counts less often.

    At least what the class itself counts is counted in all, so the expected
    count is never below ``share`` times the own one.
    """
    rest = 1 - EXCESS * share
    if rest <= 0:
        return math.inf
    spread = SPREAD ** 2
    return (spread * share + math.sqrt((spread * share) ** 2 + 4 * spread * rest ** 2)) / (2 * rest ** 2)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Per word: in how many texts of each class it occurs, and after how many different words."""
    side = [F.sum(F.when(F.col("toxic") == s, F.col("new")).otherwise(0)).alias(f"n_{s}") for s in (0, 1)]
    return (_positions(texts).groupBy("word", "previous").agg(*side)
            .groupBy("word").agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"), F.count("previous").alias("before")))


def _pair_counts(texts: DataFrame, shares: list[float]) -> DataFrame:
    """Per pair: after how many different words it occurs in each class, and in all.

    Pairs of which no class can keep anything are left out.
    """
    least = [_least_kept(share) for share in shares]
    able = [s for s in (0, 1) if least[s] < math.inf]
    enough = F.lit(False)
    for s in able:
        enough |= F.sum((F.col("toxic") == s).cast("int")) >= 0.999 * least[s]
    counted = _positions(texts.filter(F.col("toxic").isin(able))).filter("pair is not null").groupBy("pair")
    marks = _marks(counted.agg(enough.alias("enough")).filter("enough"), "pair")
    side = [F.max((F.col("toxic") == s).cast("int")).alias(f"n_{s}") for s in (0, 1)]
    pair = ["pair", "previous", "word"]
    return (_positions(texts, marks).groupBy(*pair, "third").agg(*side)
            .groupBy(*pair).agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"), F.count("*").alias("n")))


def build_model(texts: DataFrame) -> ToxicityModel:
    """Discounted probabilities from the counts of labelled texts (text, toxic).

    The weight of the shorter model after a word is the same for both classes,
    so it cancels in the ratio and is left out.
    """
    counts = stage(_word_counts(texts), "word-counts")
    different, *sizes, before = (x or 0 for x in counts.agg(
        F.count("*"), F.sum("n_0"), F.sum("n_1"), F.sum(F.col("before") + 0.5)).first())
    total, sizes = max(sum(sizes), 1), [max(size, 1) for size in sizes]
    together = F.col("n_0") + F.col("n_1")
    shared = (together - DISCOUNT + DISCOUNT * different * (F.col("before") + 0.5) / max(before, 0.5)) / total
    words = counts.select("word", together.alias("together"), shared.alias("shared"), *(
        _kept(F.col(f"n_{s}"), size * shared).alias(f"kept_{s}") for s, size in enumerate(sizes)))
    kept = [x or 0.0 for x in words.agg(F.sum("kept_0"), F.sum("kept_1")).first()]
    left = [(size - k) / size for size, k in zip(sizes, kept, strict=True)]
    usual = math.log(left[1]) - math.log(left[0])
    words = words.select("*", *(
        (F.col(f"kept_{s}") / size + left[s] * F.col("shared")).alias(f"chance_{s}") for s, size in enumerate(sizes)))
    gain = F.log("chance_1") - F.log("chance_0")
    pairs = (_pair_counts(texts, [size / total for size in sizes])
             .select("pair", "previous", "word", *(
                 _kept(F.col(f"n_{s}"), F.col("n") * size / total).alias(f"pair_{s}") for s, size in enumerate(sizes)))
             .filter("pair_0 > 0 or pair_1 > 0")
             .join(words.select("word", "chance_0", "chance_1"), "word")
             .join(words.select(F.col("word").alias("previous"), "together"), "previous"))
    after = [F.log(F.col(f"chance_{s}") + F.col(f"pair_{s}") / (F.col("together") * size / total + CONTEXT_TRUST))
             for s, size in enumerate(sizes)]
    gains = stage(words.filter("kept_0 > 0 or kept_1 > 0").select(F.col("word").alias("expression"), (gain - usual).alias("gain"))
                  .unionByName(pairs.select(F.col("pair").alias("expression"), (after[1] - after[0] - gain).alias("gain"))),
                  "gains")
    return ToxicityModel(gains, _marks(gains, "expression"), usual)


def calibrate(ratios: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through scored labels, by Newton steps.

    With one class only, the shift is the share of toxic texts and the slope 1.
    """
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if len(np.unique(toxic)) < 2:
        return 1.0, float(np.log(share / (1 - share)))
    scale = max(float(ratios.std()), 1e-9)
    x = np.column_stack((ratios / scale, np.ones(len(ratios))))
    w = np.array([1.0, np.log(share / (1 - share))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        penalty = np.array([1e-2, 1e-4])
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.diag(penalty),
                               x.T @ (toxic - p) - penalty * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0] / scale), float(w[1])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Count all labelled documents outside the held-out fold, then calibrate.

    Labels without id or value are left out; an id with several labels is toxic
    if one of them says so. Without labels every text gets the same score.
    """
    known = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic")).withColumn("fold", fold()))
    counted = known.filter(~F.col("fold").isin(HELD_OUT, CALIBRATION)).select("doc_id", "toxic")
    texts = thin_out(docs.select("doc_id", "text"), counted, "doc_id").join(counted, "doc_id")
    model = build_model(stage(texts.select("text", "toxic"), "labelled-texts"))
    sample = (known.filter(F.col("fold") == CALIBRATION).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_DOCS))
    rated = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    scored = rate_texts(rated, model, "toxic").toArrow()
    model.slope, model.shift = calibrate(scored["ratio"].to_numpy(), scored["toxic"].to_numpy())
    return model


def rate_texts(texts: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    """Column ``keep`` and ratio of every row: toxic less ordinary log-likelihood per word; 0 without words."""
    marks = model.marks

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textbatch.slices(batch.column("text")):
                rows = batch.slice(part.first, len(part))
                words, owner, second, pairs = _expressions(part)
                found, of = np.concatenate((words, pairs)), np.concatenate((owner, owner[second]))
                some = _marked(marks.value, found)
                # Each text has a row of its own that counts nothing, so none is lost.
                own = textbatch.mix(rows.column("row").to_numpy().astype(np.uint64))
                of = np.concatenate((np.arange(len(part)), of[some]))
                counts = np.arange(len(of)) >= len(part)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(keep).take(pa.array(of)), rows.column("row").take(pa.array(of)),
                     pa.array(np.bincount(owner, minlength=len(part))[of]),
                     pa.array(np.concatenate((own, found[some])).view(np.int64)), pa.array(counts)],
                    names=[keep, "row", "n_words", "expression", "counts"])

    kind = texts.schema[keep].dataType.simpleString()
    found = texts.select(keep, "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        run, f"{keep} {kind}, row bigint, n_words bigint, expression bigint, counts boolean")
    gain = F.coalesce(F.sum(F.when(F.col("counts"), F.col("gain"))), F.lit(0.0))
    return (found.join(model.gains, "expression", "left").groupBy("row", keep, "n_words").agg(gain.alias("gain"))
            .select(keep, F.when(F.col("n_words") > 0, model.usual + F.col("gain") / F.col("n_words"))
                    .otherwise(0.0).alias("ratio")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score and predicted (1 from 0.5 on) of every row; null texts score as empty ones."""
    power = F.greatest(F.least(model.slope * F.col("ratio") + model.shift, F.lit(40.0)), F.lit(-40.0))
    # Rounded, as gains are added in any order.
    scored = rate_texts(docs, model, "doc_id").select("doc_id", F.round(1 / (1 + F.exp(-power)), 9).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; ``held_out`` marks those never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold() == HELD_OUT).alias("held_out"), "score", "predicted")
