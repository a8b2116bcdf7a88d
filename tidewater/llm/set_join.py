"""Exact Jaccard self-join of documents' word shingles over a token-group matrix.

Candidates come first. Equal shingle sets are one set. Two sets that are alike
enough differ in at most D shingles, so when each is dealt by hash into more than
D parts, the parts beyond D are the same in both. Shingles of widespread passages
are left out of the parts: that can't add a difference, and documents that merely
quote the same passage then share few parts. Sets that share enough parts, directly
or through others, form a family; no link ever leaves a family.

Then each family is searched. Its sets are ordered so that similar ones are
neighbours and cut into groups, and every group keeps the union of its tokens.
The overlap of a set with a group's union bounds its overlap with each member, so
only groups that reach the needed overlap are opened and compared exactly.
Families too large for one task are dealt into chunks that meet pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.functions.joins import join_small
from tidewater.llm import textbatch
from tidewater.llm.components import connected_components
from tidewater.llm.reducer import thin_out
from tidewater.llm.staging import stage

#: Shingles, plus SET_COST for each set, that one task searches at once.
CELL_TOKENS = 1 << 20
SET_COST = 256
#: Documents that show which shingles are widespread, and the cells these are marked in.
#: Any marks give right results; they only decide how many sets meet.
SAMPLE_DOCS = 4_000
MARKS = 1 << 22
WIDESPREAD = 4
#: Document ids, with a few numbers each, that are sent to all tasks instead of shuffling the texts: about 100 MB.
BROADCAST_IDS = 2_000_000
#: Sets in a group, and sets compared with an opened group at once.
GROUP_SETS = 32
QUERIES = 512


@dataclass(frozen=True)
class Likeness:
    """Shingle length in words, and the least Jaccard similarity in percent."""

    words: int = 3
    percent: int = 90

    def differences(self, size: np.ndarray) -> np.ndarray:
        """Shingles that only one of two alike sets can have, in all, if neither has more than ``size``."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)


def _size_classes(rule: Likeness, largest: int) -> np.ndarray:
    """Upper ends of the classes of set sizes; alike sets lie in one class or in neighbours."""
    ends = [rule.percent // (101 - rule.percent)]
    while ends[-1] < largest * 100 // rule.percent + 1:
        ends.append(ends[-1] * 3 // 2 + 2)
    return np.array(ends, np.int64)


def distinct_shingles(texts: textbatch.Texts, rule: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """The set of each text as hashes, and the text of each hash, in text order."""
    start, end, owner = texts.words()
    found, of = textbatch.shingles(texts.hash_spans(start, end, textbatch.lower_ascii()), owner, rule.words)
    first = np.zeros(len(found), bool)
    key = found ^ textbatch.mix(of.astype(np.uint64))
    order = np.argsort(key)
    ordered = key[order]
    first[order[np.concatenate((np.ones(min(len(key), 1), bool), ordered[1:] != ordered[:-1]))]] = True
    return found[first], of[first]


def _sums(values: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """64-bit sums of ``values`` by cell; halves add up exactly as floats."""
    low = np.bincount(at, weights=(values & np.uint64(0xFFFFFFFF)).astype(float), minlength=size)
    high = np.bincount(at, weights=(values >> np.uint64(32)).astype(float), minlength=size)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def _part_hashes(found: np.ndarray, of: np.ndarray, sizes: np.ndarray, classes: np.ndarray, chosen: np.ndarray,
                 ends: np.ndarray, rule: Likeness, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the parts of the chosen texts, dealt as their size class asks, their texts, and each text's need.

    The need is how many of these hashes a text has in common with any that is like it, at least.

    An empty part says nothing. A text with more empty parts than there are
    spare ones gives single tokens too: its smallest, enough of them that two
    such texts have one in common if they are alike. With any other text that is
    like it, it shares a part: more parts are unchanged than the other has empty.
    """
    differ = rule.differences(ends[classes])
    spare = np.where(differ > 0, differ // 5 + 2, 0)
    parts = np.where(chosen, differ + 1 + spare, 0)
    base = np.concatenate(([0], np.cumsum(parts)))
    mine = chosen[of]
    token, owner = textbatch.mix(found[mine]), of[mine]
    rare = ~marks[token % np.uint64(MARKS)] | (parts[owner] == 1)
    at = base[owner] + ((token >> np.uint64(20)) % parts[owner].astype(np.uint64)).astype(np.int64)
    full = np.bincount(at[rare], minlength=base[-1]) > 0
    text = np.repeat(np.arange(len(sizes)), parts)
    salt = textbatch.mix((classes[text] * 1_000_003 + np.arange(base[-1]) - base[text]).astype(np.uint64))
    hashes = textbatch.mix(_sums(token[rare], at[rare], base[-1]) ^ salt)
    empty = np.bincount(text[~full], minlength=len(sizes))
    bare = chosen & (empty > spare)
    extra, extra_of = [hashes[full]], [text[full]]
    for t in np.flatnonzero(bare):
        tokens = np.sort(token[slice(*np.searchsorted(owner, [t, t + 1]))])
        need = len(tokens) - -(-rule.percent * len(tokens) // 100) + 1
        extra.append(tokens[:need])
        extra_of.append(np.full(need, t))
    return np.concatenate(extra), np.concatenate(extra_of), np.maximum(spare + 1 - empty, 1)


def widespread(docs: DataFrame, rule: Likeness) -> np.ndarray:
    """Marks of shingles that several of at most SAMPLE_DOCS documents have."""
    sample = (docs.filter("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(SAMPLE_DOCS).distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbatch.slices(batch.column("text")):
                cells = (textbatch.mix(distinct_shingles(texts, rule)[0]) % np.uint64(MARKS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([cells.tobytes()], pa.binary())], names=["cells"])

    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text")
             .mapInArrow(run, "cells binary").toArrow())
    count = np.zeros(MARKS, np.int64)
    for cells in found["cells"]:
        count += np.bincount(np.frombuffer(cells.as_buffer(), np.int32), minlength=MARKS)
    return count >= WIDESPREAD


def _describe(rule: Likeness):
    """doc_id, n_shingles and a hash of the set in two numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbatch.slices(batch.column("text")):
                found, of = distinct_shingles(texts, rule)
                n = len(texts)
                one, two = _sums(textbatch.mix(found), of, n), _sums(textbatch.mix(found + np.uint64(7)), of, n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, n), pa.array(np.bincount(of, minlength=n), pa.int64()),
                     pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                    names=["doc_id", "n_shingles", "set_a", "set_b"])
    return run


def _deal(rule: Likeness, marks: Broadcast):
    """Rows (part, doc_id, need): documents that share a part may be alike.

    Most of what the join shuffles are these rows, so a part is 48 bits of its hash.
    Two parts that happen to be equal there can only add a link to check.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = marks.value
        for batch in batches:
            for texts in textbatch.slices(batch.column("text")):
                found, of = distinct_shingles(texts, rule)
                sizes = np.bincount(of, minlength=len(texts))
                ends = _size_classes(rule, int(sizes.max(initial=1)))
                own = np.searchsorted(ends, sizes)
                partner = np.searchsorted(ends, sizes * 100 // rule.percent)
                doc = batch.column("doc_id").slice(texts.first, len(texts)).to_numpy()
                for classes, chosen in ((own, sizes > 0), (partner, (sizes > 0) & (partner > own))):
                    parts, text, need = _part_hashes(found, of, sizes, classes, chosen, ends, rule, marked)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((parts >> np.uint64(16)).view(np.int64)), pa.array(doc[text]),
                         pa.array(need[text].astype(np.int32))], names=["part", "doc_id", "need"])
    return run


def _likely_links(parts: DataFrame) -> DataFrame:
    """Links (doc_id, hub) that connect all alike documents, but few that only quote the same passage.

    The hub of a part is its smallest document. Two alike documents have at least
    ``need`` parts in common. These have at most as many hubs as either document
    has in all, so one hub holds at least an equal share of them for both: links
    with fewer parts than such a share can go. A document dealt in two size classes
    with the same need has them counted together, which only keeps more links.
    """
    shared = parts.withColumn("hub", F.min("doc_id").over(Window.partitionBy("part"))).filter("hub != doc_id")
    links = shared.groupBy("doc_id", "need", "hub").agg(F.count("*").alias("common"))
    hubs = F.count("*").over(Window.partitionBy("doc_id", "need")) + 1  # it may be a hub itself
    return links.withColumn("hubs", hubs).filter("common * hubs >= need").select("doc_id", "hub").distinct()


def _tokens(rule: Likeness):
    """The sorted shingle hashes of each text as bytes, with the columns that place it."""
    keep = ["family", "chunks", "doc_id", "copies"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbatch.slices(batch.column("text")):
                found, of = distinct_shingles(texts, rule)
                at = np.searchsorted(of, np.arange(len(texts) + 1))
                rows = [np.sort(found[a:b]).tobytes() for a, b in zip(at, at[1:], strict=False)]
                part = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(rows, pa.binary())],
                                                 names=[*keep, "tokens"])
    return run


def linked_pairs(sets: list[np.ndarray], chunk: np.ndarray, across: bool, percent: int) -> np.ndarray:
    """Index pairs of sets that are alike, each once; chunks of two tasks meet ``across``."""
    order = np.argsort([s[0] for s in sets], kind="stable")  # the smallest hash: alike sets become neighbours
    size = np.array([len(sets[i]) for i in order])
    side = chunk[order]
    token = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), size)
    # Tokens that one set alone has can't be common to two.
    shared = np.bincount(token)[token] > 1
    owner, token = owner[shared], token[shared]
    ends = np.searchsorted(owner, np.arange(len(sets) + 1))
    needed = -(-percent * size // 100)
    place = np.full(int(token.max(initial=-1)) + 1, -1)
    out = [np.zeros((0, 2), np.int64)]
    for start in range(0, len(sets), GROUP_SETS):
        stop = min(start + GROUP_SETS, len(sets))
        union = np.unique(token[ends[start]:ends[stop]])
        place[union] = np.arange(len(union))
        # Each pair is met once: from the later group, or within one.
        at, of = place[token[ends[start]:]], owner[ends[start]:]
        at, of = at[at >= 0], of[at >= 0]
        bound = np.bincount(of, minlength=len(sets))
        opened = np.flatnonzero((bound >= needed) & (bound > 0))
        row = np.full(len(sets), -1)
        row[opened] = np.arange(len(opened))
        inside = row[of] >= 0
        members = np.zeros((stop - start, len(union)), np.float32)
        own = of < stop
        members[of[own] - start, at[own]] = 1
        queries = np.zeros((min(len(opened), QUERIES), len(union)), np.float32)
        at, of = at[inside], row[of[inside]]
        for first in range(0, len(opened), QUERIES):
            some = slice(*np.searchsorted(of, [first, first + QUERIES]))
            queries[:] = 0
            queries[of[some] - first, at[some]] = 1
            x = opened[first:first + QUERIES]
            common = (queries[:len(x)] @ members.T).astype(float)
            alike = 100 * common >= percent * (size[x][:, None] + size[start:stop][None, :] - common)
            i, j = np.nonzero(alike)
            i, j = x[i], j + start
            keep = (i > j) & ((side[i] != side[j]) if across else True)
            out.append(np.column_stack((order[i[keep]], order[j[keep]])))
        place[union] = -1
    return np.concatenate(out)


def smallest_reachable(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` indices the smallest one it is connected with."""
    label = np.arange(n)
    while len(pairs):
        before = label.copy()
        low = np.minimum(label[pairs[:, 0]], label[pairs[:, 1]])
        np.minimum.at(label, label[pairs[:, 0]], low)
        np.minimum.at(label, label[pairs[:, 1]], low)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def _search(percent: int):
    """Links of the families in one cell: doc_id, links found, and its smallest linked document."""
    def run(table: pa.Table) -> pa.Table:
        columns = {c: table[c].to_numpy() for c in ("family", "chunk", "other", "doc_id", "copies")}
        tokens = table["tokens"].combine_chunks()
        order = np.lexsort((columns["doc_id"], columns["family"]))
        family = columns["family"][order]
        cuts = np.flatnonzero(np.concatenate(([True], family[1:] != family[:-1], [True])))
        ids, links, roots = [], [], []
        for a, b in zip(cuts, cuts[1:], strict=False):
            rows = order[a:b]
            sets = [np.frombuffer(tokens[int(r)].as_buffer(), np.uint64) for r in rows]
            doc, copies = columns["doc_id"][rows], columns["copies"][rows]
            across = bool(columns["chunk"][rows[0]] != columns["other"][rows[0]])
            pairs = linked_pairs(sets, columns["chunk"][rows], across, percent)
            count = (np.bincount(pairs[:, 0], weights=copies[pairs[:, 1]], minlength=len(rows))
                     + np.bincount(pairs[:, 1], weights=copies[pairs[:, 0]], minlength=len(rows)))
            ids.append(doc)
            links.append(count.astype(np.int64))
            roots.append(doc[smallest_reachable(len(rows), pairs)])
        return pa.table({"doc_id": np.concatenate(ids), "links": np.concatenate(links), "root": np.concatenate(roots)})
    return run


def _place(members: DataFrame) -> DataFrame:
    """Into how many chunks each family's sets are dealt: one, unless a task can't hold it."""
    families = members.groupBy("family").agg(F.sum(F.col("n_shingles") + SET_COST).alias("weight"))
    chunks = F.when(F.col("weight") > CELL_TOKENS, F.ceil(F.col("weight") * 2 / CELL_TOKENS)).otherwise(1)
    return members.join(families.select("family", chunks.cast("int").alias("chunks")), "family")


def _meet(sets: DataFrame, cells: int) -> DataFrame:
    """Deal sets to cells: small families share one, every two chunks of a large one have their own."""
    dealt = (sets.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    meeting = F.xxhash64("family", F.least("chunk", "other"), F.greatest("chunk", "other"))
    return dealt.withColumn("cell", F.when(F.col("chunks") == 1, F.pmod(F.xxhash64("family"), F.lit(cells)))
                            .otherwise(meeting))


def join_similar(docs: DataFrame, rule: Likeness = Likeness()) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links of every document.

    ``component_id`` is the smallest doc_id reachable over links and ``n_links``
    counts a document's direct partners, equal texts included. Null, empty and
    wordless texts have no shingles and no partner. doc_id must be a whole number.
    """
    marks = docs.sparkSession.sparkContext.broadcast(widespread(docs, rule))  # MARKS bytes
    sized = stage(docs.select("doc_id", "text").mapInArrow(
        _describe(rule), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint"), "shingle-sets")
    same = ["set_a", "set_b", "n_shingles"]
    first = stage(sized.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
                  .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-sets")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    # Equal sets have equal parts, so it does no harm if some copies pass.
    parts = (thin_out(texts, first.select(F.col("first").alias("doc_id")), "doc_id")
             .mapInArrow(_deal(rule, marks), "part bigint, doc_id bigint, need int"))
    families = connected_components(_likely_links(parts), "doc_id", "hub")
    members = stage(families.join(first, families["node"] == first["first"])
                    .select(F.col("node").alias("doc_id"), F.col("component").alias("family"), "n_shingles", "copies"),
                    "families")
    tokens = (join_small(thin_out(texts, members, "doc_id"), _place(members), ["doc_id"], max_rows=BROADCAST_IDS)
              .mapInArrow(_tokens(rule), "family bigint, chunks int, doc_id bigint, copies bigint, tokens binary"))
    weight = members.agg(F.sum(F.col("n_shingles") + SET_COST)).first()[0] or 0
    found = stage(
        _meet(tokens, weight * 2 // CELL_TOKENS + 1).groupBy("cell").applyInArrow(_search(rule.percent), "doc_id bigint, links bigint, root bigint"), "links")
    component = connected_components(found, "doc_id", "root")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    judged = (first.join(links, first["first"] == links["doc_id"], "left").drop("doc_id")
              .join(component, F.col("first") == component["node"], "left")
              .select(*same, F.coalesce("component", "first").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return sized.join(judged, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def join_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles are at least 90% the same."""
    return join_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: 5-word shingles, 80% the same.

    Of repeated rows, equal in doc_id and text, one stays. Where different texts
    share a doc_id, they stay if one of them does. Rows without a doc_id stay.
    """
    joined = join_similar(docs, Likeness(words=5, percent=80))
    # Most documents stay as they are, so only the ids of the others meet the texts.
    others = stage(joined.filter("doc_id is not null").groupBy(F.col("doc_id").alias("other_id"))
                   .agg(F.count(F.when(F.col("component_id") == F.col("doc_id"), 1)).alias("heads"))
                   .filter("heads != 1"), "others")
    same = docs["doc_id"] == others["other_id"]
    kept = join_small(docs, others, same, "left_anti", max_rows=BROADCAST_IDS)
    repeated = others.filter("heads > 1")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(join_small(docs, repeated, same, "left_semi", max_rows=BROADCAST_IDS)
                            .dropDuplicates(["doc_id", "text"]))
