"""Quality grades from a cumulative-link (ordinal) regression on hashed text.

One weight vector over hashed word and word-shape features gives each text a
position on a single quality line; ordered thresholds cut that line into
grades. The model yields the expected grade and, for selection, the
probability that a text reaches a wanted grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import textbatch

#: Hash buckets of the shared weight vector.
BUCKETS = 1 << 16
#: Rated documents that the model is fitted on; those with the smallest hashed ids.
SAMPLE_DOCS = 8_000
#: Grades of rated documents: poor text, sound text with toxic wording, good text.
GRADES = 3
#: Feature shares are small numbers; scaled up, the fit needs fewer steps.
SCALE = 4.0


def _shape_table() -> np.ndarray:
    """Bytes by kind: capitals A, digits 0, other letters and UTF-8 bytes a, marks themselves."""
    table = np.arange(256, dtype=np.uint8)
    table[48:58] = 48
    table[65:91] = 65
    table[97:123] = 97
    table[128:] = 97
    return table


_SHAPES = _shape_table()


def text_features(texts: textbatch.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all texts, and the text of each.

    Each word gives itself, the shape of its last three bytes, and whether it
    is new to its text, occurred before, or repeats the word just before it.
    """
    start, end, owner = texts.words()
    words = texts.hash_spans(start, end, textbatch.lower_ascii())
    shaped = textbatch.Texts(texts.first, _SHAPES[texts.data], texts.offsets)
    tails = shaped.hash_spans(np.maximum(start, end - 3), end)
    _, first = np.unique(words ^ textbatch.mix(owner.astype(np.uint64)), return_index=True)
    again = np.ones(len(words), np.uint64)
    again[first] = 0
    again[1:] += (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    repeats = textbatch.mix(again + np.uint64(1))
    keys = np.concatenate((words, tails, repeats)) & np.uint64(BUCKETS - 1)
    return keys.astype(np.int32), np.tile(owner, 3).astype(np.int32)


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def positions(self, texts: textbatch.Texts) -> np.ndarray:
        """Place of each text on the quality line; texts without words lie at 0."""
        keys, owner = text_features(texts)
        total = np.bincount(owner, weights=self.weights[keys], minlength=len(texts))
        return SCALE * total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)

    def at_least(self, positions: np.ndarray) -> np.ndarray:
        """P(grade >= j) for j = 1.. in columns."""
        return _sigmoid(positions[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class CountedTexts:
    """Features of some texts: each bucket once per text, and how often it occurs there."""

    keys: np.ndarray
    times: np.ndarray
    owner: np.ndarray


def count_features(texts: textbatch.Texts) -> CountedTexts:
    """The features of ``texts``, in text order."""
    keys, owner = text_features(texts)
    both, times = np.unique(owner.astype(np.int64) * BUCKETS + keys, return_counts=True)
    return CountedTexts((both % BUCKETS).astype(np.int32), times.astype(np.int32), (both // BUCKETS).astype(np.int32))


def fit_grades(counted: CountedTexts, grades: np.ndarray, steps: int = 150,
               rate: float = 0.3, decay: float = 1e-6) -> GradeModel:
    """Fit weights and ordered thresholds by Adam on the ordinal likelihood.

    Thresholds are kept in order by learning the first and the logarithms of
    the gaps. Without texts, or with a single grade, the model says nothing
    beyond the share of each grade.
    """
    keys, owner, n_texts = counted.keys, counted.owner, len(grades)
    share = SCALE / np.maximum(np.bincount(owner, weights=counted.times, minlength=n_texts), 1)
    each = share[owner] * counted.times
    n, cuts = max(n_texts, 1), GRADES - 1
    reach = np.array([((grades >= j).sum() + 0.5) / (n + 1) for j in range(1, GRADES)])
    start = -np.log(reach / (1 - reach))
    theta = np.concatenate(([start[0]], np.log(np.maximum(np.diff(start), 1e-2))))
    params = np.concatenate((np.zeros(BUCKETS), theta))
    if not n_texts or len(np.unique(grades)) < 2:
        steps = 0
    m, v = np.zeros_like(params), np.zeros_like(params)
    for t in range(1, steps + 1):
        w, theta = params[:BUCKETS], params[BUCKETS:]
        cut = np.concatenate(([theta[0]], theta[0] + np.cumsum(np.exp(theta[1:]))))
        x = np.bincount(owner, weights=w[keys] * each, minlength=n_texts)
        edge = np.column_stack((np.full(len(x), 1.0), _sigmoid(x[:, None] - cut), np.zeros(len(x))))
        i = np.arange(len(x))
        above, below = edge[i, grades], edge[i, grades + 1]
        p = np.maximum(above - below, 1e-12)
        up, down = above * (1 - above) / p, below * (1 - below) / p
        by_text = (up - down) / n
        slope = np.zeros(cuts)
        np.add.at(slope, grades[grades > 0] - 1, -up[grades > 0] / n)
        np.add.at(slope, grades[grades < cuts], down[grades < cuts] / n)
        tail = slope[::-1].cumsum()[::-1]
        grad = -np.concatenate((
            np.bincount(keys, weights=by_text[owner] * each, minlength=BUCKETS) - decay * w,
            [tail[0]], tail[1:] * np.exp(theta[1:])))
        m = 0.9 * m + 0.1 * grad
        v = 0.999 * v + 0.001 * grad * grad
        params = params - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    theta = params[BUCKETS:]
    cut = np.concatenate(([theta[0]], theta[0] + np.cumsum(np.exp(theta[1:]))))
    return GradeModel(params[:BUCKETS].astype(np.float32), cut)


def rated_grades(labels: DataFrame) -> DataFrame:
    """doc_id and grade of rated documents: 0 poor, 1 sound but toxic, 2 good.

    Rows without an id or a quality rating are left out; a missing toxicity
    rating counts as not toxic. Contradictory ratings of one id give the lower.
    """
    return (labels.filter("doc_id is not null and quality is not null")
            .groupBy("doc_id")
            .agg(F.min(F.expr("case when quality = 0 then 0 when toxic = 1 then 1 else 2 end"))
                 .alias("grade")))


def train_grades(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> GradeModel:
    """Fit the model on at most ``sample_docs`` rated documents, chosen by hashed id.

    A text sends at most BUCKETS counted features, however long it is.
    """
    sample = rated_grades(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbatch.slices(batch.column("text")):
                found = count_features(texts)
                at = pa.array(np.searchsorted(found.owner, np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("grade").slice(texts.first, len(texts)),
                     pa.ListArray.from_arrays(at, pa.array(found.keys)),
                     pa.ListArray.from_arrays(at, pa.array(found.times))], names=["grade", "keys", "times"])

    # At most sample_docs rows of two numbers, so the broadcast is small.
    rated = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = rated.select("grade", "text").mapInArrow(run, "grade int, keys array<int>, times array<int>").toArrow()
    sizes = pc.list_value_length(found["keys"]).to_numpy()
    counted = CountedTexts(*(pc.list_flatten(found[c]).to_numpy() for c in ("keys", "times")),
                           np.repeat(np.arange(len(sizes)), sizes))
    grades = found["grade"].to_numpy().astype(np.int64)
    del found  # the fit needs the room
    return fit_grades(counted, grades)


def grade_documents(docs: DataFrame, model: GradeModel, keep: list[str], wanted_grade: int = 1,
                    min_probability: float = 0.5) -> DataFrame:
    """Columns ``keep`` with expected_grade, tail_probability and selected.

    ``tail_probability`` is P(grade >= wanted_grade); a text is selected when it
    reaches ``min_probability``. Null and empty texts have no words and are never
    selected. Repeated rows are all returned.
    """
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
                       + ["expected_grade double", "tail_probability double", "selected boolean"])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS floats

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = np.zeros((batch.num_rows, GRADES - 1))
            for texts in textbatch.slices(batch.column("text")):
                there = np.bincount(texts.words()[2], minlength=len(texts)) > 0
                reach[texts.first:texts.first + len(texts)] = (
                    shared.value.at_least(shared.value.positions(texts)) * there[:, None])
            tail = reach[:, wanted_grade - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep]
                + [pa.array(reach.sum(axis=1)), pa.array(tail), pa.array(tail >= min_probability)],
                names=[*keep, "expected_grade", "tail_probability", "selected"])

    return docs.select(*keep, "text").mapInArrow(run, schema)


def grade_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, tail probability and selection of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_grades(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return grade_documents(docs, model, ["doc_id"])


def keep_selected(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the quality classifier selects, with their own columns."""
    model = train_grades(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), "text")
    return grade_documents(packed, model, ["doc"]).filter("selected").select("doc.*")
