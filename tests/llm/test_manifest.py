"""Merkle manifests against trees built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ordgrove.llm.manifest import climb, grow, leaf, prove, roots


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree_by_hand(nodes):
    """The root and, for every leaf, its siblings from the lowest level up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a - a % 8
            siblings[i].append(("".join(nodes[run:a]), "".join(nodes[a + 1 : run + 8])))
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at = [a // 8 for a in at]
    return nodes[0], siblings


@pytest.fixture(scope="module")
def sizes():
    return {"one": 1, "eight": 8, "nine": 9, "many": 530, "thousands": 4100}


def test_trees_of_all_heights(spark, sizes):
    rows = [(tree, i * 7, sha(f"{tree}{i}"), i) for tree, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, order bigint, node string, i int").select("tree", "order", "node", F.struct("i").alias("row"))
    forest = grow(leaves)
    tops = {r.tree: r.node for r in roots(forest).collect()}
    proofs = prove(forest).withColumn("root", climb(F.col("node"), F.col("steps"))).select("tree", "row.i", "node", "steps", "root").collect()
    assert len(proofs) == len(rows)
    for tree, n in sizes.items():
        root, siblings = tree_by_hand([sha(f"{tree}{i}") for i in range(n)])
        assert tops[tree] == root
        for r in (r for r in proofs if r.tree == tree):
            assert r.node == sha(f"{tree}{r.i}") and [tuple(s) for s in r.steps] == siblings[r.i] and r.root == root


def test_single_leaves_and_no_leaves(spark):
    leaves = spark.createDataFrame([("a", None, "n1"), ("b", 1, "n2")], "tree string, order bigint, node string").withColumn("row", F.struct("order"))
    assert {(r.tree, r.node, len(r.steps)) for r in prove(grow(leaves)).collect()} == {("a", "n1", 0), ("b", "n2", 0)}
    assert prove(grow(leaves.limit(0))).count() == 0


def test_repeated_rows_and_missing_places_keep_their_leaves(spark):
    rows = [("t", None, "x"), ("t", None, "x"), ("t", 3, "b"), ("t", 3, "a")] + [("t", 5, "c")] * 20
    leaves = spark.createDataFrame(rows, "tree string, order bigint, node string").withColumn("row", F.struct("order"))
    forest = grow(leaves)
    root, siblings = tree_by_hand(["x", "x", "a", "b"] + ["c"] * 20)
    assert [r.node for r in roots(forest).collect()] == [root]
    assert sorted(map(str, ([tuple(s) for s in r.steps] for r in prove(forest).collect()))) == sorted(map(str, siblings))


def test_a_row_is_read_without_doubt(spark):
    row = spark.createDataFrame([(12, None, "ä-", "")], "a bigint, b string, c string, d string")
    assert row.select(leaf([F.col(c) for c in row.columns])).first()[0] == sha("2:12" + "-" + "3:ä-" + "0:")
