"""A Merkle tree over a dataset, to prove that a record belongs to it and is unchanged.

Each source has a tree of its own, and the roots of these trees are the leaves
of the tree of the whole dataset.  Levels are built from the bottom: every node
is joined with its siblings, whose positions follow from its own, and the first
node of each family gives the parent.  Then the paths are handed down from the
root, so that every record gets the digests that lead from it to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityledger.operators.ordered import with_positions
from cityledger.session import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """SHA-256 of a record: each field as its length in bytes, ':' and its value, or '-' if it is null."""
    def framed(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and the digests on its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the digests of the siblings to the left (before) and to the right (after) of each node.

    Siblings fill a node's family of ``arity`` positions except its own slot; for
    arity 2 that is the position with its last bit flipped.
    """
    others, slot = range(arity - 1), F.col("position") % arity
    for k in others:
        sibling = nodes.select("tree", F.col("position").alias("at"), F.col("digest").alias(f"other_{k}"))
        nodes = nodes.withColumn("at", F.col("position") - slot + k + (slot <= k).cast("int")).join(
            sibling, ["tree", "at"], "left").drop("at")
    return nodes.withColumns({
        "before": F.concat_ws("", *(F.when(slot > k, F.col(f"other_{k}")) for k in others)),
        "after": F.concat_ws("", *(F.when(slot <= k, F.col(f"other_{k}")) for k in others)),
    }).drop(*(f"other_{k}" for k in others))


def _grow(leaves: DataFrame, largest: int, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Build all trees over leaves (tree, position, size, digest) at once; ``size`` is the tree's number of leaves.

    Returns the levels from the bottom, without roots, and the roots as (tree,
    digest, height).  The largest size tells how many levels there are.
    """
    levels, roots, nodes = [], [], leaves
    while True:
        roots.append(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
        if largest <= 1:
            return levels, reduce(DataFrame.union, roots)
        level = stored(_with_siblings(nodes.where("size > 1"), arity), f"tree-level-{len(levels)}")
        levels.append(level)
        nodes = level.where(F.col("position") % arity == 0).select(
            "tree", F.floor(F.col("position") / arity).alias("position"), F.ceil(F.col("size") / arity).alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        largest = -(-largest // arity)


def _hand_down(levels: list[DataFrame], roots: DataFrame, arity: int) -> DataFrame:
    """The path of every leaf, given the roots (tree, height, path) with the path above them: tree, position, path."""
    def at_height(height: int) -> DataFrame:
        return roots.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("position"), "path")

    known = at_height(len(levels))
    for height in range(len(levels) - 1, -1, -1):
        above = known.select("tree", F.col("position").alias("parent"), F.col("path").alias("above"))
        nodes = levels[height].withColumn("parent", F.floor(F.col("position") / arity)).join(above, ["tree", "parent"])
        known = nodes.select("tree", "position", F.concat(F.array(F.struct("before", "after")), "above").alias("path")).union(
            at_height(height))
    return known


def build_manifest(records: DataFrame, tree: str = "source", arity: int = ARITY) -> DataFrame:
    """Give every leaf its place in the dataset's Merkle tree.

    Takes a column ``leaf`` (see ``leaf_digest``), doc_id and the column that
    says which tree a record belongs to, and returns all columns with subroot
    (of that tree), root (of the dataset) and path, a list of (before, after):
    the siblings' digests on both sides at each level.  Leaves follow doc_id,
    then their digest, nulls first; trees follow the bytes of their name, null
    first.  Repeated rows are leaves of their own.  A parent is the SHA-256 of
    its children's digests, written as hex digits one after the other.
    """
    rows = records.select(F.struct(*records.columns).alias("record"), F.col(tree).alias("tree_name"), "doc_id", "leaf")
    placed = with_positions(rows, [F.asc_nulls_first("tree_name"), F.asc_nulls_first("doc_id"), F.col("leaf")], "place")
    trees = placed.groupBy(F.col("tree_name").alias("name")).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    leaves = stored(placed.join(trees, F.col("tree_name").eqNullSafe(F.col("name"))).select(
        "record", "tree", "size", (F.col("place") - F.col("tree")).alias("position")), "leaves")
    nodes = leaves.select("tree", "position", "size", F.col("record.leaf").alias("digest"))
    levels, roots = _grow(nodes, nodes.agg(F.max("size")).first()[0] or 0, arity)

    upper = with_positions(roots.withColumnRenamed("tree", "subtree"), [F.col("subtree")])
    n_trees = upper.count()
    upper = upper.withColumns({"tree": F.lit(0).cast("long"), "size": F.lit(n_trees).cast("long")})
    upper_levels, top = _grow(upper.select("tree", "position", "size", "digest"), n_trees, arity)
    root = next((row.digest for row in top.collect()), None)  # one row, or none without records
    ends = top.withColumn("path", F.array().cast("array<struct<before: string, after: string>>"))
    subroots = stored(upper.join(_hand_down(upper_levels, ends, arity), ["tree", "position"]).select(
        F.col("subtree").alias("tree"), "height", F.col("digest").alias("subroot"), "path"), "subroots")
    return (leaves.join(_hand_down(levels, subroots, arity), ["tree", "position"])
            .join(subroots.select("tree", "subroot"), "tree")
            .select("record.*", "subroot", F.lit(root).cast("string").alias("root"), "path"))


def check_copy(documents: DataFrame, copy: DataFrame) -> DataFrame:
    """Check a copy of the documents, record by record, against the Merkle tree of the originals.

    Returns a row for each original: doc_id, leaf, subroot, root, path,
    folded_root (the root that follows from the copy's record and the original
    siblings) and verified, whether the two roots agree.  A record that the copy
    lacks has neither root nor proof: folded_root is null and verified is false.
    Of different records with the same doc_id in the copy, the one with the
    smallest digest counts.
    """
    originals = documents.select("doc_id", "source", leaf_digest().alias("leaf"))
    found = copy.select(F.col("doc_id").alias("found_id"), leaf_digest().alias("found")).groupBy("found_id").agg(F.min("found").alias("found"))
    manifest = build_manifest(originals.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left").drop("found_id"))
    folded = manifest.withColumn("folded_root", fold(F.col("found"), F.col("path")))
    return folded.select("doc_id", "leaf", "subroot", "root", "path", "folded_root",
                         F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings' digests on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
