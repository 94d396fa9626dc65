"""Manifest trees against a plain recursion over all leaves."""

import hashlib

import pytest
from pyspark.sql import functions as F

from loomkit.llm import merkle as M


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root and the digests beside each leaf's way up."""
    ways, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            beside = place ^ 1
            ways[i].append(leaves[beside] if beside < len(leaves) else "")
            at[i] = place // 2
        leaves = [digest(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)]
    return leaves[0], ways


def test_leaf_marks_nulls_and_lengths(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    assert row.select(M.leaf_digest(*map(F.col, "abc"))).first()[0] == digest("2:12", "-", "2:é")


# Small blocks make trees of several rounds.
@pytest.mark.parametrize("levels", [2, 8])
def test_manifest_matches_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(M, "BLOCK", 1 << levels)
    sizes = {None: 1, "": 2, "de": 37, "en": 16, "é": 5, "🙂": 4}
    rows = [(None if n == 0 else n // 2, group, digest(str(group), str(n)), "clash")
            for group, size in sizes.items() for n in range(size)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, digest string")
    found = M.build_manifest(table, keep=["digest"]).withColumn("folded", M.folded_root("leaf")) \
        .withColumn("altered", M.folded_root(F.sha2("leaf", 256))).collect()
    assert len(found) == len(rows)
    groups = {}
    for group in sizes:
        leaves = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        groups[group] = ([r[2] for r in leaves], *tree([r[2] for r in leaves]))
    root, tops = tree([subroot for _, subroot, _ in groups.values()])
    for r in found:
        leaves, subroot, ways = groups[r.lang]
        assert (r.subroot, r.root, r.folded, r.digest) == (subroot, root, root, "clash")
        assert r.altered != root and leaves[r.position] == r.leaf
        assert r.siblings == ways[r.position] + tops[list(sizes).index(r.lang)]


def test_no_rows_and_one_row(spark):
    table = spark.createDataFrame([(1, "en", digest("x"))], "doc_id long, lang string, leaf string")
    assert M.build_manifest(table.limit(0)).count() == 0
    only = M.build_manifest(table).first()
    assert only.root == only.subroot == only.leaf and only.siblings == []
