"""Vector search against a comparison with all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordgrove.llm import vectorsearch
from ordgrove.llm.partitions import balanced_parts, neighbour_graph, unit
from ordgrove.llm.vectorsearch import nearest_vectors


def by_hand(rows, k, asked):
    ids = sorted(rows)
    units = unit(np.array([rows[i] for i in ids], dtype=float))
    result = {}
    for i in filter(asked, ids):
        near = [(-round(float(units[ids.index(i)] @ u), 9), j) for j, u in zip(ids, units, strict=True) if j != i]
        result[i] = [(j, -s) for s, j in sorted(near)[:k]]
    return result


def found(df):
    result = {}
    for r in df.orderBy("query_id", "rank").collect():
        result.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    return result


def test_one_partition_is_exact_on_unusual_rows(spark):
    rng = np.random.default_rng(3)
    good = {i: rng.standard_normal(4).tolist() for i in range(40)}
    good |= {i: [1.0, 2.0, 3.0, 4.0] for i in range(50, 60)} | {70: [1e200, 0.0, 0.0, 0.0], 71: [5.0, 10.0, 15.0, 20.0]}
    bad = [(80, None), (81, [0.0] * 4), (82, [1.0, None, 1.0, 1.0]), (83, [1.0, float("nan"), 0.0, 0.0]), (84, [float("inf")] * 4), (85, [1.0]), (86, []), (None, [1.0] * 4)]
    rows = [*good.items(), *bad, (5, good[5]), (50, good[50])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS id", "2 AS part", "'x' AS vector", "3 AS score")
    assert found(nearest_vectors(vectors, F.col("vec_id") % 5 == 0)) == by_hand(good, 5, lambda i: i % 5 == 0)


def test_few_vectors_and_none(spark):
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "vec_id bigint, embedding array<float>")
    assert {(r.query_id, r.rank, r.vec_id) for r in nearest_vectors(two, F.lit(True)).collect()} == {(1, 1, 2), (2, 1, 1)}
    assert nearest_vectors(two.where("vec_id = 1"), F.lit(True)).count() == 0
    assert nearest_vectors(two.limit(0), F.lit(True)).count() == 0


@pytest.fixture(scope="module")
def clustered():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 16))
    return {i: (centres[i % 20] + 0.6 * rng.standard_normal(16)).tolist() for i in range(3000)}


def test_partitions_find_most_neighbours(spark, clustered, monkeypatch):
    for name, value in {"PART_ROWS": 200, "BLOCK": 150, "QUERY_BLOCK": 40}.items():
        monkeypatch.setattr(vectorsearch, name, value)
    same = {i: clustered[0] for i in range(4000, 5000)}  # a vector that a quarter of the rows share
    rows = clustered | same
    vectors = spark.createDataFrame(list(rows.items()), "vec_id bigint, embedding array<double>")
    got, wanted = found(nearest_vectors(vectors, F.col("vec_id") % 25 == 0)), by_hand(rows, 5, lambda i: i % 25 == 0)
    assert got.keys() == wanted.keys() and all(len(x) == 5 for x in got.values())
    hits = sum(len({j for j, _ in got[i]} & {j for j, _ in wanted[i]}) for i in wanted)
    assert hits / (5 * len(wanted)) >= 0.9
    assert got[4000] == wanted[4000]


def test_parts_are_balanced_and_keep_neighbours_together(clustered):
    graph = neighbour_graph(unit(np.array(list(clustered.values())[:1000])))
    parts = balanced_parts(graph, 3)
    assert np.bincount(parts).tolist() == [125] * 8
    assert np.mean(parts[graph] == parts[:, None]) > 0.6
