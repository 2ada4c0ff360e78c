"""Text fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs.  For every sample a
word draws two gamma variates and a uniform one from its own hash, so that texts
sharing a word share its draws.  The word with the smallest value, together with
its weight on a word-specific logarithmic grid, is the sample.  Two texts agree on
a sample with a probability equal to their generalised Jaccard similarity: the sum
of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The standard error of a likeness is at most 0.5 / sqrt(SAMPLES), here 0.044.
SAMPLES = 128
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Samples computed side by side; larger sets outgrow what the JVM compiles as one method.
LANES = 4
#: Bits of a hash that choose a cell of a table, and bits that choose a place within a cell.
CELL, WITHIN = 8, 12
CELLS = 1 << CELL


def gamma_quantiles(shares: np.ndarray) -> np.ndarray:
    """Values below which a gamma(2, 1) variate lies with the given probabilities."""
    low, high = np.zeros(len(shares)), np.full(len(shares), 64.0)
    for _ in range(100):
        middle = (low + high) / 2
        below = -np.expm1(-middle) - middle * np.exp(-middle) < shares
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return high


def _table(values: np.ndarray) -> Column:
    """A constant array, written as one short literal, since plans repeat it for every sample."""
    return F.split(F.lit(",".join(f"{v:.5g}" for v in values)), ",").cast("array<double>")


def _tables() -> tuple[Column, Column, Column]:
    """Gamma variates at the middle of each cell; logarithms of others at the start of each cell, and how far it is to the next.

    The logarithms come in two sets of cells, of which the first divides the lowest
    cell of the second: the smallest variates decide which word is sampled.
    """
    edges = np.arange(CELLS + 1) / CELLS
    edges[0], edges[-1] = edges[1] / 2, 1 - edges[1] / 2
    logs = np.log(gamma_quantiles(np.concatenate([edges / CELLS, edges]))).reshape(2, -1)
    steps = gamma_quantiles((np.arange(CELLS) + 0.5) / CELLS)
    return _table(steps), _table(logs[:, :-1].ravel()), _table(np.diff(logs).ravel())


def _bits(draw: Column, start: int, n: int) -> Column:
    return F.shiftrightunsigned(draw, start).bitwiseAND((1 << n) - 1).cast("int")


def _ranked(draw: Column, log_weight: Column, tables: tuple[Column, Column, Column]) -> Column:
    """Order and identity of a word in one sample as one integer: 31 bits of its value, then 16 bits naming word and grid step.

    All variates come from separate bits of ``draw``, a hash of word and sample.
    """
    steps, logs, widths = tables
    step = F.get(steps, _bits(draw, WITHIN + 2 * CELL, CELL))
    shift = _bits(draw, WITHIN + 3 * CELL, WITHIN) * F.lit(2.0**-WITHIN)
    coarse = _bits(draw, WITHIN + CELL, CELL)
    cell = F.when(coarse == 0, _bits(draw, WITHIN, CELL)).otherwise(coarse + CELLS)
    log_cost = F.get(logs, cell) + F.get(widths, cell) * _bits(draw, 0, WITHIN) * F.lit(2.0**-WITHIN)
    level = F.floor(log_weight / step + shift)
    value = log_cost - step * (level - shift + 1)  # between -60 and 4 for any weight below 10**9
    # The highest 16 bits of a hash do not affect the value.
    name = F.shiftrightunsigned(draw, 2 * WITHIN + 3 * CELL).bitwiseXOR(level * 40503).bitwiseAND(0xFFFF)
    return F.shiftleft(((value + 80) * (1 << 24)).cast("bigint"), 32).bitwiseOR(name)


def fingerprint(docs: DataFrame, text_cols: list[str], id_col: str = "doc_id", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint one or more texts per row: ``id_col`` and, per text column ``t``, ``t_fingerprint``.

    A fingerprint is a string of four hex digits per sample.  Words are runs of
    characters other than ASCII white space.  Null, empty and blank texts have the
    empty fingerprint.  There is one result row per id; rows that repeat an id and
    its texts change nothing but the weights' common scale.  ``samples`` is a
    multiple of ``LANES``.

    Everything is grouped by id, so rows that are already distributed by id are not shuffled again.
    """
    if samples % LANES:
        raise ValueError(f"samples must be a multiple of {LANES}")
    texts = F.array(*[F.struct(F.lit(i).alias("which"), F.col(c).alias("text")) for i, c in enumerate(text_cols)])
    words = (
        docs.select(F.col(id_col).alias("id"), F.explode(texts).alias("t"))
        .select("id", "t.which", F.explode(F.split(F.coalesce("t.text", F.lit("")), WHITE_SPACE)).alias("word"))
        .select("id", "which", F.when(F.col("word") != "", F.xxhash64("word")).alias("word"))
    )
    texts_of = range(len(text_cols))
    weighted = words.groupBy("id", "word").agg(*[F.sum((F.col("which") == i).cast("int")).alias(f"n{i}") for i in texts_of])
    # A word that weighs the same in several texts is ranked once for all of them.
    weighted = weighted.select("*", F.explode(F.array_distinct(F.array(*[f"n{i}" for i in texts_of]))).alias("n")).where("n > 0")
    lanes = weighted.select(
        "id",
        "word",
        F.ln(F.col("n").cast("double")).alias("weight"),
        *[(F.col("n") == F.col(f"n{i}")).alias(f"in{i}") for i in texts_of],
        F.explode(F.array(*[F.lit(i * LANES) for i in range(samples // LANES)])).alias("lane"),
    )
    tables = _tables()
    draws = lanes.select("*", *[F.xxhash64("word", F.col("lane") + j).alias(f"draw{j}") for j in range(LANES)])
    ranked = draws.select("id", "lane", "word", *[f"in{i}" for i in texts_of], *[_ranked(F.col(f"draw{j}"), F.col("weight"), tables).alias(f"r{j}") for j in range(LANES)])
    found = ranked.groupBy("id", "lane").agg(
        *[F.min(F.when(F.col(f"in{i}") & F.col("word").isNotNull(), F.col(f"r{j}"))).alias(f"s{i}_{j}") for i in texts_of for j in range(LANES)]
    )

    def digits(i, j):
        return F.lpad(F.hex(F.col(f"s{i}_{j}").bitwiseAND(0xFFFF)), 4, "0")

    parts = found.select("id", "lane", *[F.concat(*[digits(i, j) for j in range(LANES)]).alias(f"p{i}") for i in texts_of])

    def whole(i):
        return F.array_join(F.transform("lanes", lambda x: x[f"p{i}"]), "")  # leaves out the nulls of a text without words

    ordered = parts.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("lane", *[f"p{i}" for i in texts_of]))).alias("lanes"))
    return ordered.select(F.col("id").alias(id_col), *[whole(i).alias(f"{c}_fingerprint") for i, c in enumerate(text_cols)])


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of samples on which two fingerprints agree; two empty ones are alike, an empty and a full one are not."""
    of_a, of_b = (F.regexp_extract_all(x, F.lit("[0-9A-F]{4}"), F.lit(0)) for x in (a, b))
    same = F.size(F.filter(F.zip_with(of_a, of_b, lambda x, y: x == y), lambda x: x))
    return F.when((a == "") | (b == ""), (a == b).cast("double")).otherwise(same / F.lit(float(samples)))
