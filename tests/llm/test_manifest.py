"""The Merkle manifest against a plain version, on records made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cityledger.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, position string"


def joined(*digests):
    return sha256("".join(digests).encode()).hexdigest()


def leaf(row):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(leaves, arity):
    """The root and each leaf's path."""
    level, paths = leaves, [[] for _ in leaves]
    while len(level) > 1:
        width = -(-len(leaves) // len(level)) if level is leaves else width * arity
        for k, path in enumerate(paths):
            at = k // width
            first = at - at % arity
            path.append(("".join(level[first:at]), "".join(level[at + 1:first + arity])))
        level = [joined(*level[k:k + arity]) for k in range(0, len(level), arity)]
    return level[0], paths


def plain_manifest(rows, arity):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources]
    trees = [plain_tree([leaf(r) for r in group], arity) for group in groups]
    root, upper = plain_tree([subroot for subroot, _ in trees], arity)
    return [(r[0], leaf(r), subroot, root, path + above)
            for group, (subroot, paths), above in zip(groups, trees, upper) for r, path in zip(group, paths)]


@pytest.fixture(scope="module")
def rows():
    """Sources of 1 to 30 records, nulls in every column, a very long text, a repeated row and clashing columns."""
    sizes = {None: 4, "a": 1, "é": 3, "Z": 30, "": 2, "b": 10}
    rows = [(100 * s + k, source, None if k % 3 else "en", k, f"text {s} {k}\nend", "x", None)
            for s, (source, size) in enumerate(sizes.items()) for k in range(size)]
    return [*rows, rows[20], (None, "Z", None, None, None, None, None), (7, "b", "de", 1, "long " * 100_000, None, None)]


@pytest.mark.parametrize("arity", [2, 3])
def test_matches_a_plain_tree(spark, rows, arity):
    records = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.leaf_digest())
    found = manifest.build_manifest(records, arity=arity).select("doc_id", "leaf", "subroot", "root", "path", "position").collect()
    found = [(*r[:4], [tuple(step) for step in r.path]) for r in found]
    assert sorted(found, key=repr) == sorted(plain_manifest(rows, arity), key=repr)


def test_copy_with_changed_and_missing_records(spark, rows):
    originals = spark.createDataFrame(rows, SCHEMA)
    copy = originals.where("doc_id IS NULL OR doc_id != 302").withColumn("text", F.when(F.col("doc_id") == 303, "new").otherwise(F.col("text")))
    found = manifest.check_copy(originals, copy).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.verified} == {302, 303}
    assert {r.doc_id for r in found if r.folded_root is None} == {302}
    assert all((r.folded_root == r.root) == r.verified for r in found if r.folded_root)


def test_proof_digest_and_empty_table(spark):
    path = [("a", "b"), ("", "c")]
    one = spark.createDataFrame([(path,)], "path array<struct<before: string, after: string>>")
    assert one.select(manifest.proof_digest(F.col("path"))).first()[0] == joined("a", "b", "c")
    nothing = spark.createDataFrame([], SCHEMA)
    assert manifest.check_copy(nothing, nothing).collect() == []
