"""Shuffled accuracy against all pairs of rows."""

from collections import Counter

import pytest

from ordgrove.operators.importance import shuffled_accuracy

# made for the test: two trees over the columns a and b; no node splits on c
NODES = [
    (0, "r0", None, None, 0, "a", "+"),
    (0, "r0x", "r0", "x", 1, None, "+"),
    (0, "r0y", "r0", "y", 1, "b", "-"),
    (0, "r0y1", "r0y", "1", 2, None, "-"),
    (0, "r0y2", "r0y", "2", 2, None, "+"),
    (1, "r1", None, None, 0, "b", "-"),
    (1, "r1a", "r1", "1", 1, None, "+"),
    (1, "r1b", "r1", "3", 1, None, "-"),
]
ROWS = [("x", "1", "+"), ("x", "2", "-"), ("y", "1", "-"), ("y", "3", "-"), ("y", None, "+"), (None, "3", "-"), ("z", "9", "+"), ("x", "1", "+"), ("y", "2", "+")]


def predict(a, b):
    votes = [{"x": "+", "y": {"1": "-", "2": "+"}.get(b)}.get(a), {"1": "+", "3": "-"}.get(b)]
    counts = Counter(v for v in votes if v)
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def test_all_pairs_of_rows(spark):
    nodes = spark.createDataFrame(NODES, "tree_id int, node_id string, parent_id string, branch_value string, depth int, split_feature string, prediction string")
    rows = spark.createDataFrame([(i, a, b, "c", y) for i, (a, b, y) in enumerate(ROWS)], "id int, a string, b string, c string, label string")
    found = {r.feature: r for r in shuffled_accuracy(rows, nodes, ["a", "b", "c"], "label").collect()}
    n = len(ROWS)
    expected = {
        "a": sum(predict(other[0], b) == y for _, b, y in ROWS for other in ROWS) / n**2,
        "b": sum(predict(a, other[1]) == y for a, _, y in ROWS for other in ROWS) / n**2,
    }
    assert {f: r.shuffled_accuracy for f, r in found.items()} == pytest.approx(expected)
    assert [r.accuracy for r in found.values()] == pytest.approx([sum(predict(a, b) == y for a, b, y in ROWS) / n] * 2)
    assert [f for f, r in sorted(found.items(), key=lambda x: x[1].rank)] == sorted(expected, key=expected.get)
