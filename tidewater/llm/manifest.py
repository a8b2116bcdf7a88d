"""A Merkle manifest: prove for each document alone that a dataset is unchanged.

Every row is a leaf. The leaves of a source, in order of doc_id, form a tree whose
runs of FANOUT neighbours are hashed together until one node is left, and the
sources' nodes form a tree in the same way. With its proof, the siblings on the way
up, a row can be checked against the root without any other row.

Leaves are dealt into aligned blocks. Each block builds its own subtree. Then the
blocks exchange nodes in rounds, as a butterfly: blocks at the same place of FANOUT
neighbouring subtrees meet, and each hashes their common parent itself. So every
block learns its upper proof on the way up, and none has to be sent down. A round
is one grouping of at most FANOUT rows each.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.joins import join_small
from tidewater.llm.numbering import number_rows
from tidewater.llm.staging import stage

FANOUT = 3
#: Levels that one task builds; a block has FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7
#: Most blocks whose proofs (up to a few kilobytes each) are broadcast.
BROADCAST_BLOCKS = 10_000
_PROOF = "array<struct<place: int, others: array<string>>>"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over the values of ``columns``: ``-`` for null, else byte length, colon, value."""
    def field(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def prove_block(digests: list[str], levels: int) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The node ``levels`` above the leaves of one block, and each leaf's proof up to it."""
    nodes, proofs = digests, [[] for _ in digests]
    for span in (FANOUT**level for level in range(levels)):
        for i in range(len(nodes)):
            first, place = i - i % FANOUT, i % FANOUT
            step = (place, nodes[first:i] + nodes[i + 1:first + FANOUT])
            for proof in proofs[i * span:(i + 1) * span]:
                proof.append(step)
        nodes = _parents(nodes)
    return nodes[0], proofs


def _prove_blocks(block_levels: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        total = table["total"][0].as_py()
        levels = next((n for n in range(block_levels) if FANOUT**n >= total), block_levels)
        node, proofs = prove_block(table["digest"].to_pylist(), levels)
        steps = pa.array([[{"place": p, "others": o} for p, o in proof] for proof in proofs],
                         pa.list_(pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))])))
        return table.append_column("node", pa.array([node] * len(table))).append_column("proof", steps)
    return run


def _exchange(blocks: DataFrame, span: int) -> DataFrame:
    """One round: blocks (tree, block, total, node, proof) whose node covers FANOUT times ``span`` blocks.

    The last node of a tree may have fewer blocks than its siblings; its blocks then
    also stand in for the missing ones. Trees with one node left stay as they are.
    """
    number, nodes = F.floor(F.col("block") / span), F.ceil(F.col("total") / span)
    in_last = F.col("total") - (nodes - 1) * span
    own = F.col("block") % span
    until = F.when((number == nodes - 1) & (nodes > 1), F.lit(span - 1)).otherwise(own)
    met = (blocks.select("*", F.explode(F.sequence(own, until.cast("long"), in_last.cast("long"))).alias("at"))
           .groupBy("tree", F.floor(number / FANOUT).alias("parent"), "at")
           .agg(F.sort_array(F.collect_list(F.struct(
               number.alias("number"), "node", "block", "total", "proof", (F.col("at") == own).alias("own")))).alias("met"))
           .select("tree", F.col("met.node").alias("nodes"), F.explode("met").alias("one")).filter("one.own")
           .select("tree", "nodes", "one.*"))
    place = (F.col("number") % FANOUT).cast("int")
    others = F.concat(F.slice("nodes", F.lit(1), place), F.slice("nodes", place + 2, F.lit(FANOUT)))
    step = F.array(F.struct(place.alias("place"), others.alias("others")))
    joined = F.ceil(F.col("total") / span) > 1
    return met.select(
        "tree", "block", "total",
        F.when(joined, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("node")).alias("node"),
        F.when(joined, F.concat("proof", step)).otherwise(F.col("proof")).alias("proof"))


def prove(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> tuple[DataFrame, DataFrame]:
    """Proofs of the leaves (tree, item, digest, position, total) of any number of trees.

    Returns the leaves with ``block`` and the proof within it, and per block the
    root of its tree with the rest of the proof.
    """
    size = FANOUT**block_levels
    placed = leaves.withColumn("block", F.floor(F.col("position") / size))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    proven = stage(placed.groupBy("tree", "block").applyInArrow(
        _prove_blocks(block_levels), f"{schema}, node string, proof {_PROOF}"), "blocks")
    blocks = proven.filter(F.col("position") % size == 0).select(
        "tree", "block", F.ceil(F.col("total") / size).alias("total"), "node", F.expr(f"cast(array() as {_PROOF})").alias("proof"))
    most, span = blocks.agg(F.max("total")).first()[0] or 0, 1
    while span < most:
        blocks, span = _exchange(blocks, span), span * FANOUT
    return proven, stage(blocks, "upper-proofs")


def build_manifest(docs: DataFrame, columns: list[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """doc_id, source, leaf, subroot, root and proof of every row of ``docs``.

    A leaf is the digest of ``columns``. ``proof`` has one step a level: the row's
    ``place`` among its run, and the digests of the ``others``. Null sources are one
    source, null ids sort first, and repeated rows are leaves of their own. An empty
    table has an empty manifest.
    """
    leaves = stage(docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("item"),
                               row_digest(columns).alias("digest")), "leaves")
    proven, blocks = prove(number_rows(leaves, ["item", "digest"], ["tree"]), block_levels)
    sources = blocks.filter("block = 0").select(F.lit("all").alias("tree"), F.col("tree").alias("item"), F.col("node").alias("digest"))
    named, tops = prove(number_rows(sources, ["item"]), block_levels)
    whole = named.join(tops.select(F.col("block").alias("top"), F.col("node").alias("root"), F.col("proof").alias("above")),
                       F.col("block") == F.col("top"))
    whole = whole.select(F.col("item").alias("source"), F.col("digest").alias("subroot"), "root",
                         F.concat("proof", "above").alias("last"))
    upper = join_small(blocks, whole, blocks["tree"].eqNullSafe(whole["source"]), max_rows=BROADCAST_BLOCKS)
    upper = stage(upper.select("source", F.col("block").alias("part"), "subroot", "root", F.concat("proof", "last").alias("upper")),
                  "proofs")
    same = proven["tree"].eqNullSafe(upper["source"]) & (proven["block"] == upper["part"])
    return join_small(proven, upper, same, max_rows=BROADCAST_BLOCKS).select(
        F.col("item").alias("doc_id"), "source", F.col("digest").alias("leaf"), "subroot", "root",
        F.concat("proof", "upper").alias("proof"))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give; null for a null leaf."""
    def up(node: Column, step: Column) -> Column:
        others, place = step["others"], step["place"]
        return F.sha2(F.concat(F.array_join(F.slice(others, F.lit(1), place), ""), node,
                               F.array_join(F.slice(others, place + 1, F.lit(FANOUT)), "")), 256)

    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf upwards and left to right."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: step["others"])), ""), 256)


def verify_documents(docs: DataFrame, manifest: DataFrame, columns: list[str]) -> DataFrame:
    """The manifest's rows with ``folded_root``, from the present ``docs``, and ``verified``.

    ``verified`` is false where a row changed, and where no row has its doc_id, which
    leaves folded_root null. If different rows share a doc_id, each is checked.
    """
    now = docs.select(F.col("doc_id").alias("_id"), row_digest(columns).alias("_leaf")).distinct()
    found = manifest.join(now, manifest["doc_id"].eqNullSafe(now["_id"]), "left").withColumn(
        "folded_root", fold_proof(F.col("_leaf"), F.col("proof")))
    return found.select(*manifest.columns, "folded_root",
                        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
