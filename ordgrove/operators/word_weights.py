"""An ordinal model with one weight per word, for vocabularies of any size.

Weights, gradients and the optimiser's history are columns of a table with one row per
word.  A limited-memory quasi-Newton step is a weighted sum of those columns, and its
few coefficients follow from their inner products alone (Chen, Wang and Zhou, "Large-scale
L-BFGS using MapReduce", 2014).  So no vector as long as the vocabulary leaves the
cluster.  Vocabularies of at most ``MOST_SHARED`` words skip the tables: their weights are
sent to the tasks and take the same steps, each in a single short job.  The intercept is the weight of an empty word that every text contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgrove.operators import ordinal
from ordgrove.operators.schemes import logistic
from ordgrove.session import materialize, remove_steps

INTERCEPT = ""
#: Steps remembered by the optimiser.
HISTORY = 8
#: Words whose weights are sent to every task; the optimiser then keeps 41 numbers a word in memory.
MOST_SHARED = 1_000_000
SHARED_HISTORY = 20


def step_coefficients(products: np.ndarray) -> np.ndarray:
    """Coefficients of the next step in the basis s_1..s_k, y_1..y_k, g, from the basis' inner products.

    s are past steps, y the changes of the gradient along them and g is the gradient.
    """
    k = len(products) // 2
    step = np.zeros(2 * k + 1)
    step[-1] = -1.0
    along = np.array([products[i, k + i] for i in range(k)])
    shares = np.zeros(k)
    for i in reversed(range(k)):
        shares[i] = products[i] @ step / along[i]
        step[k + i] -= shares[i]
    if k:
        step *= along[-1] / products[2 * k - 1, 2 * k - 1]
    for i in range(k):
        step[i] += shares[i] - products[k + i] @ step / along[i]
    return step


def _fit_shared(pairs: DataFrame, counts: DataFrame, mean: float, ridge: float, tolerance: float, most_passes: int) -> DataFrame:
    """``fit_word_weights`` for a vocabulary whose weights fit into every task."""
    spark = pairs.sparkSession
    table = counts.toArrow().sort_by("word")  # the intercept's empty word comes first
    n = table["n"].to_numpy()
    numbers = spark.createDataFrame(pa.table({"word": table["word"], "number": pa.array(np.arange(len(n)), pa.int32())}))
    numbered = pairs.join(F.broadcast(numbers), "word").groupBy("id", "level", "n_levels").agg(F.collect_list("number").alias("numbers"))
    texts, path = materialize(numbered.drop("id"), "texts")
    penalty = np.where(np.arange(len(n)) > 0, ridge, 0.0)
    scale = np.sqrt(penalty + n / 3)

    def evaluated(w: np.ndarray) -> tuple[float, np.ndarray]:
        shared = spark.sparkContext.broadcast(w)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = shared.value
            sums = np.zeros(len(weights) + 1)  # the last one is the log-likelihood
            for batch in batches:
                level, top = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                words = batch.column(2).flatten().to_numpy()
                text = np.repeat(np.arange(len(level)), pc.list_value_length(batch.column(2)).to_numpy())
                chi = np.bincount(text, weights[words], minlength=len(level))
                upper = np.where(level < top, logistic(level + 0.5 + chi), 1.0)
                lower = np.where(level > 1, logistic(level - 0.5 + chi), 0.0)
                sums[:-1] += np.bincount(words, (1 - upper - lower)[text], minlength=len(weights))
                sums[-1] += np.log(np.maximum(upper - lower, ordinal.PROB_FLOOR)).sum()
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], ["at", "value"])

        found = texts.mapInArrow(run, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        shared.unpersist()
        sums = np.zeros(len(w) + 1)
        sums[found["at"].to_numpy()] = found["value"].to_numpy()
        return (penalty * w * w).sum() / 2 - sums[-1], penalty * w - sums[:-1]

    w = np.where(penalty > 0, 0.0, mean)
    loss, gradient = evaluated(w)
    steps, changes, share = [], [], 1 / 16
    for _ in range(most_passes):
        if np.linalg.norm(gradient) <= ridge * tolerance:
            remove_steps(spark, [path])
            return spark.createDataFrame(pa.table({"word": table["word"], "n": table["n"], "weight": pa.array(w)}))
        basis = np.array([*steps, *changes, gradient / scale])
        move = share * step_coefficients(basis @ basis.T) @ basis
        new_loss, new_gradient = evaluated(w + move / scale)
        if new_loss <= loss + 1e-12 * abs(loss):
            steps, changes = [*steps, move][-SHARED_HISTORY:], [*changes, (new_gradient - gradient) / scale][-SHARED_HISTORY:]
            w, loss, gradient, share = w + move / scale, new_loss, new_gradient, 1.0
        else:
            share /= 4
    raise RuntimeError(f"no maximum within {most_passes} passes; the gradient's length is {np.linalg.norm(gradient)}")


def fit_word_weights(
    texts: DataFrame, ridge: float = 1.0, tolerance: float = 1e-7, most_passes: int = 1000, most_shared: int = MOST_SHARED
) -> DataFrame:
    """Weights that maximise sum ln P(level) - ridge / 2 * (sum of squared weights), the intercept's left out.

    ``texts`` has ``id``, ``level``, ``n_levels`` and ``words``, an array; how often a word
    occurs in a text does not matter.  chi is the intercept plus the weights of the
    text's words, with a logistic link and cut points r + 0.5.  Returns ``word``, ``n``
    (texts with it) and ``weight``; the intercept's word is empty.  The search ends when
    the gradient is shorter than ``ridge * tolerance``, which bounds the error of the weights.
    """
    spark = texts.sparkSession
    words = F.explode(F.array_distinct(F.concat(F.array(F.lit(INTERCEPT)), "words")))
    pairs, pairs_path = materialize(texts.select("id", "level", "n_levels", words.alias("word")), "pairs")
    penalty = F.when(F.col("word") == INTERCEPT, 0.0).otherwise(ridge)
    scale = F.sqrt(penalty + F.col("n") / 3)  # a third is about the curvature that one text adds

    def evaluated(trial: DataFrame) -> tuple[DataFrame, str]:
        """Store the weights with their gradient ``g`` and, in the intercept's row, the log-likelihood."""
        chi = pairs.join(trial.select("word", "w"), "word").groupBy("id", "level", "n_levels").agg(F.sum("w").alias("chi"))
        scored = ordinal.with_log_probability(ordinal.with_score_q(chi, "log"), "log").select("id", "q", "log_p")
        sums = pairs.select("id", "word").join(scored, "id").groupBy("word").agg(F.sum("q").alias("q"), F.sum("log_p").alias("log_p"))
        found = trial.join(sums, "word").withColumn("g", (penalty * F.col("w") - F.col("q")) / scale)
        history = {
            "s": F.when(F.col("move").isNull(), F.col("s")).otherwise(F.concat("s", F.array("move"))),
            "y": F.when(F.col("move").isNull(), F.col("y")).otherwise(F.concat("y", F.array(F.col("g") - F.col("before")))),
        }
        latest = {c: F.slice(v, F.greatest(F.size(v) - HISTORY + 1, F.lit(1)), HISTORY).alias(c) for c, v in history.items()}
        return materialize(found.select("word", "n", "w", "g", "log_p", *latest.values()), "weights")

    def basis(k: int) -> list[Column]:
        return [F.col(c)[i] for c in ("s", "y") for i in range(k)] + [F.col("g")]

    def measured(state: DataFrame, k: int) -> tuple[float, float, np.ndarray]:
        """The loss, the gradient's length and the inner products of the basis."""
        b = basis(k)
        cells = [F.sum(b[i] * b[j]) for i in range(len(b)) for j in range(i + 1)]
        loss = F.sum(penalty * F.col("w") ** 2) / 2 - F.sum(F.when(F.col("word") == INTERCEPT, F.col("log_p")))
        loss, length, *cells = state.agg(loss, F.sqrt(F.sum((F.col("g") * scale) ** 2)), *cells).first()
        products = np.zeros((len(b), len(b)))
        products[np.tril_indices(len(b))] = cells
        return loss, length, products + np.tril(products, -1).T

    none = F.array().cast("array<double>")
    mean = -(texts.agg(F.avg("level")).first()[0] or 0.0)
    counts = pairs.groupBy("word").agg(F.count("*").alias("n"))
    if 0 < counts.count() <= most_shared:
        return _fit_shared(pairs, counts, mean, ridge, tolerance, most_passes)
    start = counts.select(
        "word", "n", F.when(F.col("word") == INTERCEPT, mean).otherwise(0.0).alias("w"), none.alias("s"), none.alias("y"),
        F.lit(None).cast("double").alias("move"), F.lit(None).cast("double").alias("before"),
    )
    state, path = evaluated(start)
    if state.isEmpty():
        return state.select("word", "n", F.col("w").alias("weight"))
    k = 0
    loss, length, products = measured(state, k)
    share = 1 / 16  # of the step; the first one has no history to tell its length
    for _ in range(most_passes):
        if length <= ridge * tolerance:
            remove_steps(spark, [pairs_path])
            return state.select("word", "n", F.col("w").alias("weight"))
        move = sum((F.lit(float(share * c)) * b for c, b in zip(step_coefficients(products), basis(k), strict=True)), F.lit(0.0))
        trial = state.withColumn("move", move).select("word", "n", (F.col("w") + F.col("move") / scale).alias("w"), "s", "y", "move", F.col("g").alias("before"))
        tried, tried_path = evaluated(trial)
        longer = min(k + 1, HISTORY)
        new_loss, new_length, new_products = measured(tried, longer)
        if new_loss <= loss + 1e-12 * abs(loss):
            remove_steps(spark, [path])
            state, path, k, loss, length, products, share = tried, tried_path, longer, new_loss, new_length, new_products, 1.0
        else:
            remove_steps(spark, [tried_path])
            share /= 4
    raise RuntimeError(f"no maximum within {most_passes} passes; the gradient's length is {length}")
