"""Near-duplicate groups from SetSketch registers.

A text is the set of its word shingles.  One pass turns every set into a
signature of SetSketch registers: exponentially distributed hashes, of which each
register keeps the smallest on a logarithmic scale.  Texts that agree on a band
of registers become candidates; a joint maximum-likelihood estimate from both
signatures discards the clearly different ones; the rest are compared on their
full shingle sets, so no link rests on an estimate.

Candidates are never expanded to all pairs of a group.  Equal sets form one
class that a single text represents.  In each bucket one pivot meets the other
texts, and only buckets whose texts are still in different groups afterwards go
on, with eight times as many pivots each time until every pair that can still
matter has met.  Two exact bounds rule out most of those pairs before they become
rows: elements that no other candidate has limit what a text can share, and the
bits in which the parity maps of two sets differ are elements that only one has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ordgrove.llm.components import connected_components
from ordgrove.llm.shingles import mix, shingle_sets
from ordgrove.session import materialize, remove_steps

BANDS, BAND_ROWS = 24, 6
REGISTERS = BANDS * BAND_ROWS
#: Register scale: values grow by one as the smallest hash shrinks by this factor.
SCALE = 1.001
#: Rate of the exponential hashes; keeps registers of one-element sets above zero.
RATE = 20.0
TOP = (1 << 16) - 1
#: 64-bit words of a parity map.
PARITY_WORDS = 16

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64))


def registers(elements: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set of 64-bit element hashes.

    Registers of a union are the element-wise maxima of the registers.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(elements), 2048):
        block = _MULTIPLIERS[:, None] * elements[None, i : i + 2048] + _OFFSETS[:, None]
        np.minimum(least, block.min(axis=1), out=least)
    uniform = (least.astype(np.float64) + 1) / 2.0**64
    exponential = -np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, TOP).astype(">u2")


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of signatures of known set sizes.

    ``a`` and ``b`` hold one signature per row.  The likelihood of how many
    registers are larger, smaller and equal is evaluated on a grid of 0.01.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - larger - smaller
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)

    def exceeds(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)

    p, q = exceeds(u - v * grid), exceeds(v - u * grid)

    def log(x):
        return np.log(np.maximum(x, 1e-12))

    likelihood = larger * log(p) + smaller * log(q) + equal * log(1 - p - q)
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


@F.pandas_udf(DoubleType())
def estimated_similarity(a: pd.Series, b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
    """Column form of ``likely_similarity`` for signatures stored as binary."""

    def table(s):
        return np.frombuffer(b"".join(s), dtype=">u2").reshape(-1, REGISTERS)

    return pd.Series(likely_similarity(table(a), table(b), n_a.to_numpy(float), n_b.to_numpy(float)))


def sketch_texts(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs(id, text)``: ``id``, ``n`` shingles, ``set_id`` (a digest of the set), ``registers``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for elements in shingle_sets(batch.column(1), words):
                sizes.append(len(elements))
                full = len(elements) > 0
                digests.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest() if full else None)
                signatures.append(registers(elements).tobytes() if full else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                ["id", "n", "set_id", "registers"],
            )

    return docs.mapInArrow(run, "id bigint, n bigint, set_id binary, registers binary")


def parity_map(elements: np.ndarray) -> np.ndarray:
    """One bit per residue of the hashes: whether an odd number of elements has it."""
    residues = (elements % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(residues, minlength=64 * PARITY_WORDS) & 1).view(np.int64)


def shingle_table(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs(id, text)``: ``id``, the full set as an array of hashes and its ``parity`` map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            columns = [[s.view(np.int64) for s in sets], [parity_map(s) for s in sets]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.list_(pa.int64())) for c in columns)], ["id", "elements", "parity"]
            )

    return docs.mapInArrow(run, "id bigint, elements array<bigint>, parity array<bigint>")


def _similar_enough(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_a + n_b - common)


def _most_common(n_a: Column, n_b: Column, parity_a: Column, parity_b: Column) -> Column:
    """Upper bound of how many elements two sets have in common, from their sizes and parity maps."""
    differing = sum((F.bit_count(parity_a[i].bitwiseXOR(parity_b[i])) for i in range(PARITY_WORDS)), F.lit(0))
    return (n_a + n_b - differing) / 2


def _shared_elements(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """Per text of ``ids``: set size ``n``, ``parity`` map and ``shared``, how many elements other texts of ``ids`` may have too.

    Elements are counted by 32 bits of their hash: a collision can only raise ``shared``.
    """
    chosen = sets.join(ids.distinct(), "id", "left_semi")
    elements = chosen.select("id", F.explode("elements").alias("e")).select("id", F.shiftright("e", 32).cast("int").alias("e"))
    own = elements.groupBy("e").agg(F.min("id").alias("id"), F.count("*").alias("c")).where("c = 1").groupBy("id").agg(F.count("*").alias("own"))
    sizes = chosen.select("id", "parity", F.size("elements").cast("bigint").alias("n"))
    return sizes.join(own, "id", "left").select("id", "n", "parity", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared"))


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, slack: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""

    def side(c):
        return classes.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("registers").alias(f"r_{c}"))

    likely = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .where(_similar_enough(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b"), percent))
        .where(estimated_similarity("r_a", "r_b", "n_a", "n_b") >= percent / 100 - slack)
        .select("a", "b", "n_a", "n_b")
    )
    common = F.size(F.array_intersect("s_a", "s_b"))
    return (
        likely.join(sets.select(F.col("id").alias("b"), F.col("elements").alias("s_b")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("elements").alias("s_a")), "a")
        .where(_similar_enough(common, F.col("n_a"), F.col("n_b"), percent))
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", slack: float = 0.15
) -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (set size),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is the row's own id).  Words are runs of characters other than ASCII
    white space, A-Z in lower case.  Null, empty and blank texts have empty sets and link with
    nothing; a text shorter than a shingle is one shingle.  Repeated rows come
    back repeated.  A row without an id links with nothing, has no component and
    is kept.  Further columns of ``docs`` are ignored.

    ``slack`` is how far the estimate may fall below the threshold before a
    candidate is discarded; 0.15 is five standard errors at the default threshold.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches, sketch_path = materialize(sketch_texts(docs, words), "sketches")
    named = sketches.where("n > 0 AND id IS NOT NULL")
    firsts = named.groupBy("set_id").agg(F.min("id").alias("rep"))
    members, _ = materialize(named.select("id", "n", "set_id").join(firsts, "set_id").select("id", "n", "rep"), "members")
    classes = sketches.join(members.where("id = rep").select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    classes, classes_path = materialize(classes.select("id", "n", "registers"), "classes")

    width = 2 * BAND_ROWS
    banded = classes.select(F.col("id").alias("x"), "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        "x", F.xxhash64("band", F.substring("registers", F.col("band") * width + 1, F.lit(width))).alias("bucket")
    )
    shared = banded.groupBy("bucket").agg(F.min("x").alias("pivot"), F.max("x").alias("top")).where("pivot <> top")
    buckets, bucket_path = materialize(banded.join(shared.drop("top"), "bucket"), "buckets")
    texts = docs.join(buckets.select(F.col("x").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets, sets_path = materialize(shingle_table(texts, words), "sets")

    pairs = buckets.where("x <> pivot").select(F.col("pivot").alias("a"), F.col("x").alias("b")).distinct()
    links, path = materialize(_confirmed(pairs, classes, sets, percent, slack), "links")
    steps = [path]
    groups = connected_components(links)
    buckets, tried = buckets.where("x <> pivot").select("bucket", "x"), 1
    while True:
        grouped = buckets.join(groups.withColumnRenamed("node", "x"), "x", "left").withColumn("component", F.coalesce("component", "x"))
        mixed = grouped.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
        grouped = grouped.join(mixed.select("bucket"), "bucket", "left_semi")
        if tried == 1:
            grouped, path = materialize(grouped, "buckets")
            steps.append(path)
            grouped = grouped.join(_shared_elements(sets, grouped.select(F.col("x").alias("id"))).withColumnRenamed("id", "x"), "x")
        grouped, path = materialize(grouped, "buckets")
        steps.append(path)
        if grouped.isEmpty():
            break
        tried *= 8
        ranked = grouped.withColumn("rank", F.row_number().over(Window.partitionBy("bucket").orderBy("x")))
        pivots = ranked.where(F.col("rank") <= tried).select(
            "bucket",
            F.col("x").alias("pivot"),
            F.col("component").alias("c"),
            F.col("n").alias("n_p"),
            F.col("shared").alias("shared_p"),
            F.col("parity").alias("parity_p"),
        )
        common = F.least("shared", "shared_p", _most_common(F.col("n"), F.col("n_p"), F.col("parity"), F.col("parity_p")))
        can_link = _similar_enough(common, F.col("n"), F.col("n_p"), percent)
        pairs = (
            grouped.alias("g")
            .join(pivots.alias("p"), (F.col("g.bucket") == F.col("p.bucket")) & (F.col("c") != F.col("component")) & can_link)
            .select(F.least("x", "pivot").alias("a"), F.greatest("x", "pivot").alias("b"))
            .distinct()
        )
        more, path = materialize(_confirmed(pairs, classes, sets, percent, slack), "links")
        steps.append(path)
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_components(links)
        buckets = grouped.drop("component").join(pivots.select("bucket", F.col("pivot").alias("x")), ["bucket", "x"], "left_anti")
    linked = members.join(groups.select(F.col("node").alias("rep"), "component"), "rep", "left")
    result = linked.select("id", "n", F.coalesce("component", "rep").alias("component_id")).union(
        sketches.where("n = 0 OR id IS NULL").select("id", "n", "id")
    )
    remove_steps(spark, [classes_path, bucket_path, sets_path, *steps])
    return result.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
