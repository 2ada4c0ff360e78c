"""Nearest vectors by cosine, searched in learned partitions of the space.

A sample of at most ``SAMPLE`` vectors fits the partitions and a classifier that routes
vectors to them.  Every vector is stored in its most probable partition.  A query is
compared with all vectors of its most probable partitions.  How many these have to be
is measured: the true neighbours of at most ``TRIALS`` queries are found by
comparison with all vectors, and enough partitions are searched to hold the wanted
share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgrove.llm.partitions import fit_router, ranked_parts, unit
from ordgrove.session import materialize, remove_steps

#: Vectors that the partitions are learned from.
SAMPLE = 4096
#: Queries whose true neighbours set the number of partitions to search.
TRIALS = 256
#: Vectors wanted in a partition; there are at most 2 ** MOST_HALVINGS partitions.
PART_ROWS, MOST_HALVINGS = 2000, 6
#: Vectors and queries that one task compares at a time.
BLOCK, QUERY_BLOCK = 8192, 2048


def usable_vectors(vectors: DataFrame, asked: Column, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` and ``asked`` of the rows that can be compared; see ``nearest_vectors``."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), asked.alias("asked"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return rows.groupBy("id").agg(F.max(F.struct("vector", "asked")).alias("v")).select("id", "v.vector", F.coalesce("v.asked", F.lit(False)).alias("asked"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column as rows of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return unit(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1))


def _sample(rows: DataFrame, n: int) -> pa.Table:
    """At most ``n`` rows, chosen by a hash of their id."""
    return rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(n).toArrow()


def closest(queries: np.ndarray, query_ids: np.ndarray, others: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every query its ``k`` nearest others, as query numbers, row numbers and cosines; ties go to smaller ids.

    A product of matrices may give equal vectors cosines that differ in the last bits.
    So candidates are compared by cosines rounded to 2**-36, less their place in the
    order of ids times 2**-52, and those found get a cosine of their own sum.
    """
    order = np.argsort(ids, kind="stable")
    others, ids = others[order], ids[order]
    near = np.rint((queries @ others.T) * 2.0**36) * 2.0**-36 - np.arange(len(ids)) * 2.0**-52
    at = np.searchsorted(ids, query_ids)
    own = np.flatnonzero(ids[np.minimum(at, len(ids) - 1)] == query_ids)
    near[own, at[own]] = -np.inf
    k = min(k, len(ids))
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    number = np.repeat(np.arange(len(queries)), k)
    found = np.take_along_axis(near, best, axis=1).ravel() > -np.inf
    number, best = number[found], best.ravel()[found]
    return number, order[best], np.clip((queries[number] * others[best]).sum(axis=1), -1, 1)


def _routed(rows: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``part``, the most probable partition."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = ranked_parts(_matrix(batch["vector"]), weights)[:, 0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(parts, pa.int32())], [*batch.schema.names, "part"])

    return rows.mapInArrow(route, rows.withColumn("part", F.lit(0)).schema)


def _parts_to_search(rows: DataFrame, weights: np.ndarray, k: int, recall: float) -> int:
    """How many partitions hold the share ``recall`` of the true neighbours of trial queries."""
    trials = _sample(rows.where("asked"), TRIALS)
    if not trials.num_rows:
        return 1
    queries, query_ids = _matrix(trials["vector"]), trials["id"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, row, score = closest(queries, query_ids, _matrix(batch["vector"]), batch["id"].to_numpy(), k)
                parts = batch["part"].to_numpy()[row]
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(score), pa.array(parts)], ["query", "score", "part"])

    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "part")
    found = rows.mapInArrow(compare, "query bigint, score double, part int").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).toArrow()
    if not found.num_rows:
        return 1
    places = np.argsort(ranked_parts(queries, weights), axis=1)
    needed = places[found["query"].to_numpy(), found["part"].to_numpy()]
    return int(np.quantile(needed, recall, method="higher")) + 1


def nearest_vectors(
    vectors: DataFrame, asked: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.95
) -> DataFrame:
    """Find the ``k`` nearest other vectors of every row for which ``asked`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller id.  A query with fewer than ``k``
    others gets all of them.  About the share ``recall`` of the true neighbours is
    found; with few vectors there is a single partition, and the result is exact.

    Rows without an id take no part, nor do vectors that are null, empty, all zero,
    hold a null or a number that is not finite, or differ in length from most others
    (of two equally frequent lengths, the longer counts).  Of rows that repeat an id the
    one with the largest vector counts.  Further columns are ignored.
    """
    spark = vectors.sparkSession
    rows, path = materialize(usable_vectors(vectors, asked, id_col, vector_col), "vectors")
    steps = [path]
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("vector") == (length["length"] if length else 0))
    n = length["count"] if length else 0
    halvings = min(max(int(np.ceil(np.log2(max(n, 1) / PART_ROWS))), 0), MOST_HALVINGS)
    weights = fit_router(_matrix(_sample(rows, SAMPLE)["vector"]), halvings) if halvings else np.zeros((length["length"] + 1 if n else 1, 1))
    rows, path = materialize(_routed(rows, weights), "routed")
    steps.append(path)
    sizes = np.zeros(1 << halvings, dtype=np.int64)
    for row in rows.groupBy("part").count().collect():  # one row per partition
        sizes[row["part"]] = row["count"]
    searched = _parts_to_search(rows, weights, k, recall) if halvings else 1

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = ranked_parts(_matrix(batch["vector"]), weights)
            seen = np.cumsum(sizes[parts], axis=1)
            until = np.maximum(np.count_nonzero(seen < k + 1, axis=1) + 1, searched)  # enough for k others
            chosen = pa.array([list(p[:u]) for p, u in zip(parts, until, strict=True)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], chosen], ["id", "vector", "parts"])

    # A pair of a partition's block of vectors and a block of queries is one group, of bounded size on both sides.
    blocks = F.array(*[F.lit(int(max(-(-size // BLOCK), 1))) for size in sizes])
    query_blocks = int(max(-(-rows.where("asked").count() // QUERY_BLOCK), 1))
    kind = rows.select("id", "vector").schema.simpleString()[7:-1]
    queries = rows.where("asked").select("id", "vector").mapInArrow(choose, f"{kind}, parts array<int>".replace(":", " "))
    queries = queries.select("id", "vector", F.explode("parts").alias("part"), F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("query_block"))
    queries = queries.select("*", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("part")) - 1)).alias("block"))
    others = rows.select("id", "vector", "part", F.pmod(F.hash("id"), F.get(blocks, F.col("part"))).alias("block"))
    others = others.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(query_blocks - 1))).alias("query_block"))
    key = ["part", "block", "query_block"]

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not (asking.num_rows and held.num_rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids, ids = asking["id"].to_numpy(), held["id"].to_numpy()
        number, row, score = closest(_matrix(asking["vector"]), query_ids, _matrix(held["vector"]), ids, k)
        return pa.table({"query_id": query_ids[number], "vec_id": ids[row], "score": score})

    found = queries.groupBy(*key).cogroup(others.groupBy(*key)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    result, _ = materialize(ranked.select("query_id", "rank", "vec_id", "score"), "nearest")
    remove_steps(spark, steps)
    return result
