"""Seeded sampling: exact counts, laws, and independence from partitioning."""

import math

from pyspark.sql import functions as F

from ordgrove.operators import sampling


def _ids(spark, n, parts):
    return spark.range(1, n + 1, 1, parts).select(F.col("id").alias("key"))


def test_same_draws_on_any_partitioning(spark):
    a = sampling.bootstrap_poisson(_ids(spark, 500, 1), "key", 7, seed=3)
    b = sampling.bootstrap_poisson(_ids(spark, 500, 8).orderBy(F.rand(1)), "key", 7, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    a = sampling.exact_split(_ids(spark, 999, 1), "key", 0.7, seed=5)
    b = sampling.exact_split(_ids(spark, 999, 8), "key", 0.7, seed=5)
    assert sorted(a.collect()) == sorted(b.collect())


def test_exact_split_counts(spark):
    out = sampling.exact_split(_ids(spark, 1001, 4), "key", 0.7, seed=11)
    assert out.where(F.col("part") == "train").count() == math.floor(0.7 * 1001)
    assert out.count() == 1001


def test_bootstrap_exact_laws(spark):
    n, samples = 1200, 20
    out = sampling.bootstrap_exact(_ids(spark, n, 4), "key", samples, seed=2)
    per = out.groupBy("sample_id").agg(F.count(F.lit(1)).alias("c"), F.count_distinct("key").alias("d")).collect()
    assert len(per) == samples and all(r["c"] == n for r in per)
    share = sum(r["d"] for r in per) / (samples * n)
    assert abs(share - (1 - (1 - 1 / n) ** n)) < 0.01
    assert out.join(_ids(spark, n, 1), "key", "left_anti").count() == 0


def test_random_subspace_distinct_features(spark):
    feats = [f"f{i}" for i in range(15)]
    out = sampling.random_subspace(spark, feats, 200, 10, seed=9)
    per_tree = out.groupBy("tree_id").agg(F.count_distinct("feature").alias("d"), F.count(F.lit(1)).alias("c")).collect()
    assert all(r["d"] == 10 and r["c"] == 10 for r in per_tree)
    shares = out.groupBy("feature").count().collect()
    assert all(abs(r["count"] / 200 - 10 / 15) < 0.1 for r in shares)


def test_random_split_share(spark):
    n = 20000
    out = sampling.random_split(_ids(spark, n, 4), "key", 0.7, seed=1)
    share = out.where(F.col("part") == "train").count() / n
    assert abs(share - 0.7) < 4 * math.sqrt(0.21 / n)


def test_shards_are_bounded(spark):
    n = 4000
    shards = sampling.shard_count(n, 200)
    out = sampling.assign_shards(_ids(spark, n, 4), "key", shards, seed=4)
    sizes = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(sizes) == shards
    assert max(sizes) <= 200 + 6 * math.sqrt(200) + 5 * math.log(shards)


def test_first_rows_is_a_total_order(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(50)], "t int, key long")
    out = sampling.first_rows(df, 10, ["t", "key"]).orderBy("position").collect()
    assert [r["key"] for r in out] == sorted(range(0, 50, 3))[:10]


def test_bootstrap_draws_are_not_sorted_to_find_their_ids(spark):
    drawn = sampling.bootstrap_exact(spark.range(1000).withColumnRenamed("id", "key"), "key", 5, seed=1)
    plan = drawn._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
