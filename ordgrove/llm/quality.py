"""Text quality scores from random Fourier features, ridge regression and isotonic calibration.

Statistics of each text are mapped to random cosines, whose inner products
approximate a Gaussian kernel.  Tasks sum their part of the normal equations, so
fitting moves one small matrix however many labelled rows there are.  A monotone
step function, fitted on labelled rows kept out of the regression, turns raw
predictions into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgrove.llm.shingles import mix, text_buffers, word_hashes

#: Kinds of bytes that are counted: capitals, small letters, digits, line ends, stops, calls, bars, other signs, non-ASCII.
_KINDS = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"abcdefghijklmnopqrstuvwxyz",
    b"0123456789",
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"|<>{}[]=",
    b"#$%&*+/@\\^_`~",
    bytes(range(128, 256)),
]
STATISTICS = len(_KINDS) + 8


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text; zeros for null and empty ones."""
    data, offsets = text_buffers(column)
    sizes = np.diff(offsets)
    kind = np.zeros(256, dtype=np.int8)
    for i, signs in enumerate(_KINDS):
        kind[np.frombuffer(signs, np.uint8)] = i + 1
    kinds = kind[data]
    shares = []
    for i in range(len(_KINDS)):
        places = np.flatnonzero(kinds == i + 1)
        shares.append(np.diff(np.searchsorted(places, offsets)) / np.maximum(sizes, 1))
    words, firsts = word_hashes(column)
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(counts)), counts)

    def share_of(condition: np.ndarray, lag: int) -> np.ndarray:
        hits = np.bincount(owner[lag:][condition & (owner[lag:] == owner[: len(owner) - lag])], minlength=len(counts))
        return hits / np.maximum(counts, 1)

    def distinct_share(values: np.ndarray) -> np.ndarray:
        found = [len(np.unique(values[a:b])) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        return np.array(found, dtype=float) / np.maximum(counts, 1)

    pairs = mix(words + np.uint64(3) * np.append(words[1:], np.uint64(0))) if len(words) else words
    more = [
        np.log1p(sizes),
        np.log1p(counts),
        np.minimum(sizes / np.maximum(counts, 1), 40) / 10,
        distinct_share(words),
        distinct_share(pairs),
        share_of(words[1:] == words[:-1], 1) if len(words) else counts * 0.0,
        (np.sqrt(shares[0])),
        (np.sqrt(shares[7] + shares[6])),
    ]
    return np.column_stack([*shares, *more])


@dataclass
class QualityModel:
    """Standardisation, random frequencies, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw_steps: np.ndarray | None = None
    probabilities: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random cosines of standardised statistics, and a constant."""
        angles = ((statistics - self.mean) / self.scale) @ self.frequencies + self.phases
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(angles)
        return np.column_stack([cosines, np.ones(len(cosines))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        """Uncalibrated ridge predictions."""
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        return np.interp(self.raw(statistics), self.raw_steps, self.probabilities)


def isotonic_steps(x: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing rate of ``hits`` per ``counts`` over ascending ``x`` by pooling adjacent violators."""
    pools: list[list[float]] = []
    for value, h, c in zip(x.tolist(), hits.tolist(), counts.tolist(), strict=True):
        pools.append([value * c, h, c])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def statistics_table(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``statistics``; one pass over the texts serves fitting and scoring."""
    names = [c for c in docs.columns if c not in (text_col, "statistics")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = text_statistics(batch.column(0))
            column = pa.ListArray.from_arrays(
                pa.array(np.arange(len(table) + 1, dtype=np.int32) * STATISTICS), pa.array(table.ravel())
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], column], [*names, "statistics"])

    given = docs.select(F.col(text_col).alias("_text_"), *[F.col(f"`{c}`") for c in names])
    schema = given.drop("_text_").withColumn("statistics", F.lit(None).cast("array<double>")).schema
    return given.mapInArrow(run, schema)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def fit_quality(
    labelled: DataFrame, label_col: str, features: int = 192, ridge: float = 1.0, width: float = 0.5, seed: int = 7
) -> QualityModel:
    """Fit on the columns ``statistics`` and ``label_col`` (0 or 1); rows with a null label are left out.

    A fifth of the rows, chosen by a hash of their statistics, calibrates; the
    others fit the ridge weights.  Equal texts fall on the same side.  Without labelled
    rows every text scores 0.5.
    """
    rows = labelled.select("statistics", F.col(label_col).cast("double").alias("y")).where("y IS NOT NULL")
    part = F.pmod(F.xxhash64("statistics"), F.lit(5))
    moments = rows.select(*[F.get("statistics", F.lit(i)).alias(f"s{i}") for i in range(STATISTICS)]).agg(
        F.count("*"), *[f(f"s{i}") for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    )
    found = moments.first()
    if not found[0]:  # nothing is known about any text
        nothing = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros((STATISTICS, features)), np.zeros(features))
        nothing.weights, nothing.raw_steps, nothing.probabilities = np.zeros(features + 1), np.zeros(1), np.full(1, 0.5)
        return nothing
    random = np.random.default_rng(seed)
    scale = np.maximum(np.array(found[1 + STATISTICS :], dtype=float), 1e-9)
    model = QualityModel(
        np.array(found[1 : 1 + STATISTICS], dtype=float),
        scale,
        random.normal(0, width / np.sqrt(STATISTICS), (STATISTICS, features)),
        random.uniform(0, 2 * np.pi, features),
    )
    size = features + 1

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x = model.features(_matrix(batch.column(0)))
            total += x.T @ np.column_stack([x, batch.column(1).to_numpy()])
        if total[-1, -2]:
            flat = pa.array(total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), flat], ["cell", "v"])

    sums = rows.where(part != 0).mapInArrow(equations, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v"))
    table = np.zeros(size * (size + 1))
    for cell, value in sums.collect():  # one value per pair of features, whatever the number of rows
        table[cell] = value
    table = table.reshape(size, size + 1)
    penalty = np.diag(np.append(np.full(features, ridge), 1e-9))
    model.weights = np.linalg.solve(table[:, :-1] + penalty, table[:, -1])

    def predictions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(np.round(model.raw(_matrix(batch.column(0))), 3), -2, 3)
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], ["raw", "y"])

    kept_out = rows.where(part == 0)
    if kept_out.isEmpty():
        kept_out = rows
    steps = kept_out.mapInArrow(predictions, "raw double, y double").groupBy("raw").agg(F.sum("y"), F.count("*")).orderBy("raw")
    x, hits, counts = np.array(steps.collect(), dtype=float).T  # at most 5,001 rounded predictions
    model.raw_steps, model.probabilities = isotonic_steps(x, hits, counts)
    return model


def score_quality(table: DataFrame, model: QualityModel) -> DataFrame:
    """Replace ``statistics`` by ``score``, the probability that the text is good."""
    names = [c for c in table.columns if c not in ("statistics", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.score(_matrix(batch.column(0))))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], [*names, "score"])

    given = table.select("statistics", *[F.col(f"`{c}`") for c in names])
    return given.mapInArrow(run, given.drop("statistics").withColumn("score", F.lit(0.0)).schema)
