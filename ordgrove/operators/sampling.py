"""Seeded sampling, splitting and sharding that do not depend on partitioning.

Every draw is a hash of (seed, salt, row key), see ``functions.hashing``, so a
rerun gives the same rows on any cluster layout.  Where an exact count or a
dense index is needed, rows are ranked within buckets of their uniform draw
and the bucket sizes are accumulated, so no window ever holds all rows.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgrove.functions.hashing import normal, poisson1, uniform

ROWS_PER_BUCKET = 200_000


def dense_rank_by_uniform(df: DataFrame, u: Column, tiebreak: str, n_rows: int) -> DataFrame:
    """Add ``idx`` = 0..n-1 in order of (u, tiebreak), with u uniform in [0, 1).

    Rows are bucketed by floor(u * B); each bucket is ranked on its own and
    offset by the sizes of the buckets before it.  B grows with the row count
    so every bucket stays around ``ROWS_PER_BUCKET`` rows.
    """
    n_buckets = max(1, math.ceil(n_rows / ROWS_PER_BUCKET))
    with_u = df.withColumn("_u", u).withColumn(
        "_b", F.least(F.floor(F.col("_u") * n_buckets), F.lit(n_buckets - 1)).cast("long")
    )
    sizes = with_u.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    # one row per bucket: the running total is over a table as small as B
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_b", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    ranked = with_u.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_u", tiebreak))
    )
    return (
        ranked.join(F.broadcast(offsets), "_b")
        .withColumn("idx", (F.col("_offset") + F.col("_rn") - 1).cast("long"))
        .drop("_u", "_b", "_rn", "_offset")
    )


def bootstrap_exact(df: DataFrame, key: str, samples: int, seed: int) -> DataFrame:
    """(sample_id, draw 1..n, key): exactly n draws with replacement per sample."""
    spark = df.sparkSession
    ids = df.select(key).distinct()
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], f"sample_id int, draw bigint, {key} bigint")
    indexed = dense_rank_by_uniform(ids, uniform(seed, "bootstrap-index", key), key, n)
    total = samples * n
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(total / 2_000_000))
    sample_id = (F.col("id") / F.lit(n)).cast("int")
    draw = F.col("id") % F.lit(n) + 1
    drawn = F.least(F.floor(uniform(seed, "bootstrap-draw", sample_id, draw) * F.lit(n)), F.lit(n - 1)).cast("long")
    # only the number of a draw travels, the rest follows from it; and the many draws are not sorted
    indexed = indexed.select("idx", F.col(key).alias("_key")).hint("shuffle_hash")
    found = spark.range(0, total, 1, parts).join(indexed, drawn == F.col("idx"))
    return found.select(sample_id.alias("sample_id"), draw.alias("draw"), F.col("_key").alias(key))


def bootstrap_poisson(df: DataFrame, key: str, samples: int, seed: int) -> DataFrame:
    """(sample_id, key, weight): independent Poisson(1) copy counts, zeros dropped."""
    ids = df.select(key).distinct()
    expanded = ids.select(key, F.explode(F.sequence(F.lit(0), F.lit(samples - 1))).alias("sample_id"))
    weight = poisson1(uniform(seed, "bootstrap-poisson", "sample_id", key))
    return (
        expanded.withColumn("weight", weight)
        .where(F.col("weight") > 0)
        .select(F.col("sample_id").cast("int"), key, "weight")
    )


def random_subspace(spark, features: list[str], trees: int, m: int, seed: int) -> DataFrame:
    """(tree_id, position 1..m, feature): m distinct features drawn per tree."""
    if m > len(features):
        raise ValueError(f"cannot draw {m} of {len(features)} features")
    feats = F.array(*[F.lit(f) for f in features])
    pairs = spark.range(trees).select(
        F.col("id").cast("int").alias("tree_id"), F.explode(feats).alias("feature")
    )
    w = Window.partitionBy("tree_id").orderBy("_u", "feature")
    return (
        pairs.withColumn("_u", uniform(seed, "subspace", "tree_id", "feature"))
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= m)
        .select("tree_id", "position", "feature")
    )


def random_split(df: DataFrame, key: str, train_share: float, seed: int) -> DataFrame:
    """(key, part): 'train' with probability ``train_share`` by a draw on the key."""
    u = uniform(seed, "split", key)
    return df.select(key).distinct().select(
        key, F.when(u < F.lit(train_share), F.lit("train")).otherwise(F.lit("test")).alias("part")
    )


def exact_split(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """(key, part): exactly floor(fraction * n) random keys are 'train'."""
    ids = df.select(key).distinct()
    n = ids.count()
    k = math.floor(Decimal(str(fraction)) * n)  # exact: 0.7 * 90 is 63, not 62.99...
    ranked = dense_rank_by_uniform(ids, uniform(seed, "exact-split", key), key, n)
    return ranked.select(
        key, F.when(F.col("idx") < F.lit(k), F.lit("train")).otherwise(F.lit("test")).alias("part")
    )


def shard_count(n_rows: int, shard_size: int) -> int:
    return max(1, math.ceil(n_rows / shard_size))


def assign_shards(df: DataFrame, key: str, shards: int, seed: int) -> DataFrame:
    """Add ``shard`` in 0..shards-1, uniform by a draw on the key."""
    u = uniform(seed, "shard", key)
    return df.withColumn("shard", F.least(F.floor(u * F.lit(shards)), F.lit(shards - 1)).cast("int"))


def normal_array(seed: int, salt: str, size: int, *keys: Column | str, scale: float = 1.0) -> Column:
    """An array of ``size`` independent normal draws with s.d. ``scale``."""
    return F.array(*[normal(seed, f"{salt}:{k}", *keys) * F.lit(scale) for k in range(size)])


def first_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``position`` 1..n (a top-n report)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
