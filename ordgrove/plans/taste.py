"""How steady raters' tastes are, and which artists appeal to the same taste."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordgrove.operators import ordinal, prepare
from ordgrove.session import new_table_path, write_table
from ordgrove.sources.tables import read_table

#: Artists compared with as many others in one task.
BLOCK = 4096


def rerating_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often a rating level is followed by each other level when a user rates an artist again.

    The share of pairs with equal levels and their quadratically weighted kappa are
    written as a metrics row: no model can be expected to do better.
    """
    levels = prepare.rating_levels(read_table(spark, folder, "song_ratings"))
    in_order = Window.partitionBy("user_id", "artist_id").orderBy("rated_at", "rating_id")
    pairs = levels.select("n_levels", F.col("level").alias("level_before"), F.lead("level").over(in_order).alias("level_after"))
    counts = pairs.groupBy("n_levels", "level_before", "level_after").agg(F.count("*").alias("n"))
    out = new_table_path(spark, "rerating_agreement")
    counts = write_table(counts, os.path.join(out, "counts"))
    every = F.sequence(F.lit(1), F.col("n_levels"))
    grid = counts.select("n_levels").distinct().select(F.explode(every).alias("level_before"), "n_levels").select("level_before", F.explode(every).alias("level_after"))
    keys = ["level_before", "level_after"]
    cells = grid.join(counts.where("level_after IS NOT NULL").drop("n_levels"), keys, "left").fillna(0, ["n"])
    total = F.sum("n").over(Window.partitionBy("level_before"))
    cells = write_table(cells.select(*keys, "n", F.when(total > 0, F.col("n") / total).alias("share")), os.path.join(out, "cells"))
    a, b, n = (F.col(c).cast("double") for c in (*keys, "n"))
    sums = cells.agg(
        F.sum("n").alias("pairs"), F.sum(F.when(a == b, n)).alias("equal"), F.sum(n * (a - b) ** 2).alias("apart"),
        F.sum(n * a).alias("a"), F.sum(n * b).alias("b"), F.sum(n * a * a).alias("aa"), F.sum(n * b * b).alias("bb"),
    )
    by_chance = F.col("aa") + F.col("bb") - 2 * F.col("a") * F.col("b") / F.col("pairs")
    metrics = sums.where("pairs > 0").select("pairs", (F.col("equal") / F.col("pairs")).alias("equal"), F.when(by_chance > 0, 1 - F.col("apart") / by_chance).alias("kappa"))
    write_table(metrics, os.path.join(out, "metrics"))
    return cells


def nearest_points(points: DataFrame, n: int, block: int = BLOCK) -> DataFrame:
    """``id``, ``position``, ``other`` and ``distance`` of the ``n`` nearest other points of every point.

    ``points`` has ``id`` and ``at``, an array.  Blocks of points are compared in pairs,
    each by one task that passes on only the nearest.  Distances are rounded to 9
    decimals, and ties go to the smaller id.
    """
    blocks = max(1, -(-points.count() // block))
    numbered = points.select("id", "at", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("own"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1)))
    left = numbered.select("id", "at", F.col("own").alias("a"), every.alias("b"))
    right = numbered.select(F.col("id").alias("other_id"), F.col("at").alias("other_at"), every.alias("a"), F.col("own").alias("b"))

    def compare(asking: pa.Table, others: pa.Table) -> pa.Table:
        ids, other_ids = asking["id"].to_numpy(), np.sort(others["other_id"].to_numpy())
        rows = {"id": [ids[:0]], "other": [ids[:0]], "distance": [np.zeros(0)]}
        if len(ids) and len(other_ids):
            x = asking["at"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            y = others["other_at"].combine_chunks().flatten().to_numpy().reshape(len(other_ids), -1)[np.argsort(others["other_id"].to_numpy())]
            for i, point in zip(ids, x, strict=True):
                distance = np.round(np.sqrt(((y - point) ** 2).sum(axis=1)), 9)
                distance[other_ids == i] = np.inf
                best = np.argsort(distance, kind="stable")[:n]
                best = best[distance[best] < np.inf]
                rows["id"].append(np.full(len(best), i))
                rows["other"].append(other_ids[best])
                rows["distance"].append(distance[best])
        return pa.table({k: np.concatenate(v) for k, v in rows.items()})

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(compare, "id bigint, other bigint, distance double")
    position = F.row_number().over(Window.partitionBy("id").orderBy("distance", "other"))
    return found.withColumn("position", position).where(F.col("position") <= n)


def similar_artists(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` artists nearest to each artist in the factors of the saved rating model."""
    _, artists, _ = ordinal.usable_params(read_table(spark, folder, "rating_model"))
    known = read_table(spark, folder, "artists").select("artist_id").join(artists, "artist_id")
    found = nearest_points(known.select(F.col("artist_id").alias("id"), F.col("v").alias("at")), n)
    return found.select(F.col("id").alias("artist_id"), "position", F.col("other").alias("similar_id"), "distance")
