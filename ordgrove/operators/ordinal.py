"""Ordinal latent-factor model: scores, level probabilities, gradients, training.

Model.  For a rating of user i on artist j the latent score is

    chi = u_i . v_j + a_i + b_j + g   (+ w . x_j for the hybrid model)

and the observed level r in 1..R has probability

    P(r) = F(r + 0.5 + chi) - F(r - 0.5 + chi),  F = 0 below level 1 and 1 above R,

so a larger chi means a lower level.  The prediction is 1 plus the number of
cut points r + 0.5 (r = 1..R-1) strictly below -chi.

Parameters live in tables, never in a dense vector: ``users(user_id, u, a)``,
``artists(artist_id, v, b)`` and a one-row ``glob(g)``.  A saved model row is
usable only when it is its entity's single row, has ``rank`` factors and a
bias; anything else scores with zero factors and bias.

Training (``train``) follows parallel SGD with model averaging (Zinkevich et
al., NIPS 2010): each round gives the ratings their current parameters (drawn
from their ids in the first round, joined in later ones), groups the ratings into seeded shards of bounded size, runs row-by-row
gradient ascent inside each shard from the same start (``applyInPandas`` over
the rows of many shards, which move side by side), and averages the
shard deltas per parameter with a keyed aggregate.
"""

from __future__ import annotations

import math
import os
import sys
import time
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordgrove.functions import links
from ordgrove.operators import sampling
from ordgrove.session import cut_lineage

RANK = 2
PROB_FLOOR = 1e-300

# The shard update runs in Python workers; pickling this module's functions by
# value lets executors run it without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# ----------------------------------------------------------------- parameters

def _drawn(entity: str, entity_id: Column | str, rank: int, seed: int, scale: float) -> tuple[Column, Column]:
    """Start factors and bias of a user or an artist."""
    keys = F.lit(entity), entity_id
    return sampling.normal_array(seed, "init-factor", rank, *keys, scale=scale), sampling.normal(seed, "init-bias", *keys) * F.lit(scale)


def _global_start(seed: int, scale: float) -> Column:
    return sampling.normal(seed, "init-bias", F.lit("global"), F.lit(0)) * F.lit(scale)


def _weight_start(seed: int, place: Column) -> Column:
    return sampling.normal(seed, "init-weight", place) * F.lit(0.1)


def with_start(df: DataFrame, rank: int, seed: int, n_features: int = 0, scale: float = 0.1) -> DataFrame:
    """What joining the parameters of ``init_params`` gives, without a join: start values follow from ids alone."""
    u, a = _drawn("user", "user_id", rank, seed, scale)
    v, b = _drawn("artist", "artist_id", rank, seed, scale)
    user, artist = F.col("user_id").isNotNull(), F.col("artist_id").isNotNull()
    start = {"u": F.when(user, u), "a": F.when(user, a).otherwise(0.0), "v": F.when(artist, v), "b": F.when(artist, b).otherwise(0.0)}
    if n_features:
        start["w"] = F.array(*[_weight_start(seed, F.lit(j).cast("long")) for j in range(n_features)])
    return df.withColumns(start | {"g": _global_start(seed, scale)})


def init_params(valid: DataFrame, rank: int, seed: int, scale: float = 0.1) -> DataFrame:
    """(entity, entity_id, factors, bias) drawn N(0, scale^2) for every rated id."""
    spark = valid.sparkSession

    def drawn(entity: str) -> DataFrame:
        factors, bias = _drawn(entity, "entity_id", rank, seed, scale)
        ids = valid.select(F.col(f"{entity}_id").alias("entity_id")).distinct()
        return ids.select(F.lit(entity).alias("entity"), "entity_id", factors.alias("factors"), bias.alias("bias"))

    glob = spark.range(1).select(
        F.lit("global").alias("entity"),
        F.lit(0).cast("long").alias("entity_id"),
        F.lit(None).cast("array<double>").alias("factors"),
        _global_start(seed, scale).alias("bias"),
    )
    return drawn("user").unionByName(drawn("artist")).unionByName(glob)


def usable_params(model: DataFrame, rank: int = RANK) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split a saved model into (users, artists, glob) keeping only usable rows.

    users(user_id, u, a), artists(artist_id, v, b), glob(g) with one row.
    """
    ent = (
        model.where(F.col("entity").isin("user", "artist"))
        .groupBy("entity", "entity_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.first("factors", ignorenulls=False).alias("factors"),
            F.first("bias", ignorenulls=False).alias("bias"),
        )
        .where(
            (F.col("_rows") == 1)
            & F.col("factors").isNotNull()
            & (F.size("factors") == rank)
            & F.col("bias").isNotNull()
        )
    )
    users = ent.where(F.col("entity") == "user").select(
        F.col("entity_id").alias("user_id"), F.col("factors").alias("u"), F.col("bias").alias("a")
    )
    artists = ent.where(F.col("entity") == "artist").select(
        F.col("entity_id").alias("artist_id"), F.col("factors").alias("v"), F.col("bias").alias("b")
    )
    glob = model.where(F.col("entity") == "global").agg(F.coalesce(F.max("bias"), F.lit(0.0)).alias("g"))
    return users, artists, glob


def dot(x: Column, y: Column, rank: int) -> Column:
    """Dot product of two arrays of known length, unrolled for code generation."""
    total = None
    for k in range(rank):
        term = F.coalesce(F.element_at(x, k + 1), F.lit(0.0)) * F.coalesce(F.element_at(y, k + 1), F.lit(0.0))
        total = term if total is None else total + term
    return total


def with_params(df: DataFrame, users: DataFrame, artists: DataFrame, glob: DataFrame) -> DataFrame:
    """Left-join the parameters of each rating's user and artist and the global bias.

    Unknown ids score with zero factors and bias.  The parameter tables grow
    with users and artists, so Spark chooses the join strategy from their size
    (adaptive execution turns small sides into broadcasts and splits skewed
    artist partitions).
    """
    return (
        df.join(users, "user_id", "left")
        .join(artists, "artist_id", "left")
        .crossJoin(F.broadcast(glob))
        .withColumns({"a": F.coalesce("a", F.lit(0.0)), "b": F.coalesce("b", F.lit(0.0))})
    )


def chi(rank: int = RANK, extra: Column | None = None) -> Column:
    score = dot(F.col("u"), F.col("v"), rank) + F.col("a") + F.col("b") + F.col("g")
    return score + extra if extra is not None else score


def predict_level(chi_col: Column, n_levels: Column) -> Column:
    """1 + the number of cut points r + 0.5 (r = 1..R-1) strictly below -chi."""
    within = F.least(F.greatest(-chi_col, F.lit(1.0)), F.greatest(n_levels, F.lit(1)).cast("double"))
    return F.ceil(within - F.lit(0.5)).cast("int")


def bounds(level: Column, n_levels: Column, chi_col: Column) -> tuple[Column, Column]:
    """(lower, upper) arguments of F for a level; null marks an open end."""
    lower = F.when(level > 1, level.cast("double") - F.lit(0.5) + chi_col)
    upper = F.when(level < n_levels, level.cast("double") + F.lit(0.5) + chi_col)
    return lower, upper


def with_level_probability(df: DataFrame, link: str, out: str = "p", level: str = "level") -> DataFrame:
    """Add P(level) under ``link`` as column ``out``; needs n_levels and chi.

    The interval bounds and the link's tails are staged as columns so the
    generated code evaluates each approximation once per row.
    """
    lower, upper = bounds(F.col(level), F.col("n_levels"), F.col("chi"))
    staged = df.withColumns({"_lo": lower, "_hi": upper})
    staged = staged.withColumns(
        {
            "_flo": links.cdf(link, F.col("_lo")),
            "_slo": links.survival(link, F.col("_lo")),
            "_fhi": links.cdf(link, F.col("_hi")),
            "_shi": links.survival(link, F.col("_hi")),
        }
    )
    lo, hi = F.col("_lo"), F.col("_hi")
    p = (
        F.when(lo.isNull() & hi.isNull(), F.lit(1.0))
        .when(lo.isNull(), F.col("_fhi"))
        .when(hi.isNull(), F.col("_slo"))
        .when(lo >= 0, F.col("_slo") - F.col("_shi"))
        .otherwise(F.col("_fhi") - F.col("_flo"))
    )
    return staged.withColumn(out, p).drop("_flo", "_slo", "_fhi", "_shi", "_lo", "_hi")


def with_log_probability(df: DataFrame, link: str, out: str = "log_p") -> DataFrame:
    """Add ln P(level) under ``link`` as column ``out``."""
    tmp = f"_p_{out}"
    return with_level_probability(df, link, tmp).withColumn(
        out, F.log(F.greatest(F.col(tmp), F.lit(PROB_FLOOR)))
    ).drop(tmp)


def with_score_q(df: DataFrame, link: str, out: str = "q") -> DataFrame:
    """Add q = d log P(level) / d chi = (f(upper) - f(lower)) / P as ``out``."""
    lower, upper = bounds(F.col("level"), F.col("n_levels"), F.col("chi"))
    staged = with_level_probability(df, link, "_pq").withColumns({"_lo": lower, "_hi": upper})
    q = (links.bounded_density(link, F.col("_hi")) - links.bounded_density(link, F.col("_lo"))) / F.greatest(
        F.col("_pq"), F.lit(PROB_FLOOR)
    )
    return staged.withColumn(out, q).drop("_pq", "_lo", "_hi")


def scored(levels: DataFrame, model: DataFrame, rank: int = RANK) -> DataFrame:
    """Valid, levelled ratings with u, v, a, b, g joined and ``chi``."""
    users, artists, glob = usable_params(model, rank)
    return with_params(levels, users, artists, glob).withColumn("chi", chi(rank))


def class_probabilities(scored_df: DataFrame, link: str) -> DataFrame:
    """(rating_id, level, p) for every level 1..R of every rating."""
    exploded = scored_df.select(
        "rating_id", "n_levels", "chi", F.explode(F.sequence(F.lit(1), F.col("n_levels"))).alias("lv")
    )
    return with_level_probability(exploded, link, "p", level="lv").select(
        "rating_id", F.col("lv").cast("int").alias("level"), "p"
    )


def factor_gradients(scored_df: DataFrame, rank: int = RANK, link: str = "norm") -> DataFrame:
    """Gradient of the summed log-likelihood per user, artist and the global bias."""
    base = with_score_q(scored_df, link)
    zeros = F.array(*[F.lit(0.0)] * rank)
    v = F.coalesce(F.col("v"), zeros)
    u = F.coalesce(F.col("u"), zeros)

    def grad(ent: str, key: str, other: Column) -> DataFrame:
        parts = base.select(
            F.col(key).alias("entity_id"),
            "q",
            *[(F.col("q") * F.element_at(other, k + 1)).alias(f"_g{k}") for k in range(rank)],
        )
        agg = parts.groupBy("entity_id").agg(
            *[F.sum(f"_g{k}").alias(f"_g{k}") for k in range(rank)], F.sum("q").alias("grad_bias")
        )
        return agg.select(
            F.lit(ent).alias("entity"),
            "entity_id",
            F.array(*[F.col(f"_g{k}") for k in range(rank)]).alias("grad_factors"),
            "grad_bias",
        )

    glob = base.agg(F.coalesce(F.sum("q"), F.lit(0.0)).alias("grad_bias")).select(
        F.lit("global").alias("entity"),
        F.lit(0).cast("long").alias("entity_id"),
        F.lit(None).cast("array<double>").alias("grad_factors"),
        "grad_bias",
    )
    return grad("user", "user_id", v).unionByName(grad("artist", "artist_id", u)).unionByName(glob)


def fit_metrics(scored_df: DataFrame, link: str, by: list[str] | None = None) -> DataFrame:
    """n, accuracy, rmse and summed log-likelihood under ``link``: one row, or one per value of ``by``."""
    pred = predict_level(F.col("chi"), F.col("n_levels"))
    lp = F.col("_lp")
    d = (pred - F.col("level")).cast("double")
    return with_log_probability(scored_df, link, "_lp").groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((pred == F.col("level")).cast("double")).alias("accuracy"),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.sum(lp).alias("loglik"),
    )


# ----------------------------------------------------------------- training

def _tail(link: str, x: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Probability above ``x`` where ``above`` holds, else that below it."""
    if link == "norm":
        z = np.where(above, x, -x) / math.sqrt(2.0)
        return 0.5 * np.fromiter(map(math.erfc, z.tolist()), float, len(z))
    if link == "log":
        return 1.0 / (1.0 + np.exp(np.where(above, x, -x)))
    if link == "gumbel":
        return np.where(above, -np.expm1(-np.exp(-x)), np.exp(-np.exp(-x)))
    return np.where(above, np.exp(-np.exp(x)), -np.expm1(-np.exp(x)))


def _density(link: str, x: np.ndarray) -> np.ndarray:
    z = np.clip(x, -700.0, 700.0)
    if link == "norm":
        f = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    elif link == "log":
        f = 1.0 / (1.0 + np.exp(-z))
        f = f * (1.0 - f)
    else:
        f = np.exp(-z - np.exp(-z)) if link == "gumbel" else np.exp(z - np.exp(z))
    return np.where(np.abs(x) > 700, 0.0, f)


def score_slopes(link: str, level: np.ndarray, n_levels: np.ndarray, chi_value: np.ndarray) -> np.ndarray:
    """d log P(level) / d chi of many ratings (used inside shards)."""
    lo = np.where(level > 1, level - 0.5 + chi_value, -np.inf)
    hi = np.where(level < n_levels, level + 0.5 + chi_value, np.inf)
    with np.errstate(over="ignore"):
        above = (lo >= 0) | np.isposinf(hi)  # the smaller tails lose no digits
        p = np.abs(_tail(link, hi, above) - _tail(link, lo, above))
        return (_density(link, hi) - _density(link, lo)) / np.maximum(p, PROB_FLOOR)


DELTA_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.IntegerType()),
        T.StructField("entity", T.StringType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("d_factors", T.ArrayType(T.DoubleType())),
        T.StructField("d_bias", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class SgdConfig:
    link: str = "norm"
    rank: int = RANK
    step: float = 0.05
    epochs: int = 5
    n_features: int = 0  # hybrid models add w . x with this many artist features


#: Shards that a task moves side by side, about 200,000 ratings; each step costs little more for many shards than for few.
SHARDS_AT_ONCE = 1024


def shard_sgd(config: SgdConfig):
    """The updates of many shards as a function of the pandas frame of their rows.

    Rows arrive with the start parameters joined; those of a shard are visited
    one by one in the order of the seeded ``_order`` key.  Shards do not see each
    other's changes, so the first rows of all shards move together, then the second
    ones, and so on.  u and v are both updated from their pre-step values.  Output
    per shard: one delta row per touched user and artist, the global bias and, for
    hybrid models, one row per feature weight.
    """
    link, rank, step, epochs, nf = config.link, config.rank, config.step, config.epochs, config.n_features

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["shard", "_order", "rating_id"], ignore_index=True)
        turn = pdf.groupby("shard").cumcount().to_numpy()
        pdf = pdf.iloc[np.argsort(turn, kind="stable")].reset_index(drop=True)
        ends = np.cumsum(np.bincount(turn))

        def start(keys: list[str], columns: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Each row's place among the parameters of its shard, their first rows and their values."""
            at = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
            first = np.unique(at, return_index=True)[1]
            return at, first, pdf[columns].to_numpy(dtype=float)[first]

        user, first_user, pu = start(["shard", "user_id"], [*[f"u{k}" for k in range(rank)], "a"])
        artist, first_artist, pv = start(["shard", "artist_id"], [*[f"v{k}" for k in range(rank)], "b"])
        shard, first_shard, shared = start(["shard"], ["g", *[f"w{j}" for j in range(nf)]])
        before = pu.copy(), pv.copy(), shared.copy()
        level, n_levels = pdf["level"].to_numpy(), pdf["n_levels"].to_numpy()
        x = np.column_stack([np.ones(len(pdf)), *[pdf[f"x{j}"].to_numpy(dtype=float) for j in range(nf)]])
        for _ in range(epochs):
            for begin, end in zip([0, *ends[:-1]], ends):  # one row of every shard that has so many
                i, j, s = user[begin:end], artist[begin:end], shard[begin:end]
                u, v, w = pu[i], pv[j], shared[s]
                c = (u[:, :rank] * v[:, :rank]).sum(axis=1) + u[:, rank] + v[:, rank] + (w * x[begin:end]).sum(axis=1)
                q = step * score_slopes(link, level[begin:end], n_levels[begin:end], c)[:, None]
                pu[i] = u + q * np.column_stack([v[:, :rank], np.ones(len(v))])
                pv[j] = v + q * np.column_stack([u[:, :rank], np.ones(len(u))])
                shared[s] = w + q * x[begin:end]

        shards = pdf["shard"].to_numpy()
        parts = []
        for entity, key, first, change in (
            ("user", "user_id", first_user, pu - before[0]),
            ("artist", "artist_id", first_artist, pv - before[1]),
        ):
            ids = pdf[key].iloc[first].to_numpy()
            parts.append({"shard": shards[first], "entity": entity, "entity_id": ids, "d_factors": list(change[:, :rank]), "d_bias": change[:, rank]})
        for j, change in enumerate((shared - before[2]).T):
            entity, place = ("weight", j - 1) if j else ("global", 0)
            parts.append({"shard": shards[first_shard], "entity": entity, "entity_id": place, "d_factors": None, "d_bias": change})
        return pd.concat([pd.DataFrame(p) for p in parts], ignore_index=True)

    return run


def shard_updates(rows: DataFrame, config: SgdConfig) -> DataFrame:
    """Per-shard parameter deltas (shard, entity, entity_id, d_factors, d_bias).

    ``rows`` holds one rating per row with ``shard``, ``_order``, level columns
    and the start parameters u, a, v, b, g (and w, x for hybrid models).
    """
    sizes = {"u": config.rank, "v": config.rank, "w": config.n_features, "x": config.n_features}
    values = [F.coalesce(F.get(c, F.lit(k)), F.lit(0.0)).alias(f"{c}{k}") for c, size in sizes.items() for k in range(size)]
    flat = rows.select("shard", "_order", "rating_id", "user_id", "artist_id", "level", "n_levels", "a", "b", "g", *values)
    together = F.floor(F.col("shard") / SHARDS_AT_ONCE)
    return flat.groupBy(together.alias("together")).applyInPandas(shard_sgd(config), DELTA_SCHEMA)


def average_deltas(deltas: DataFrame, n_shards: int, rank: int, touching: bool = False) -> DataFrame:
    """(entity, entity_id, m_factors, m_bias): shard deltas averaged per parameter.

    The dense mean divides by every shard, as averaging whole parameter
    vectors would; ``touching`` divides by the shards that saw the parameter.
    """
    denom = F.count(F.lit(1)).cast("double") if touching else F.lit(float(n_shards))
    parts = deltas.select(
        "entity",
        "entity_id",
        "d_bias",
        *[F.coalesce(F.element_at("d_factors", k + 1), F.lit(0.0)).alias(f"_d{k}") for k in range(rank)],
    )
    agg = parts.groupBy("entity", "entity_id").agg(
        *[(F.sum(f"_d{k}") / denom).alias(f"_m{k}") for k in range(rank)],
        (F.sum("d_bias") / denom).alias("m_bias"),
    )
    return agg.select(
        "entity",
        "entity_id",
        F.when(F.col("entity").isin("user", "artist"), F.array(*[F.col(f"_m{k}") for k in range(rank)])).alias(
            "m_factors"
        ),
        "m_bias",
    )


def apply_average(params: DataFrame, avg: DataFrame, rank: int) -> DataFrame:
    """params + averaged deltas; parameters no shard touched stay as they are."""
    joined = params.join(avg, ["entity", "entity_id"], "left")
    new_f = F.when(
        F.col("factors").isNull(), F.col("factors")
    ).otherwise(
        F.array(
            *[
                F.element_at("factors", k + 1) + F.coalesce(F.element_at("m_factors", k + 1), F.lit(0.0))
                for k in range(rank)
            ]
        )
    )
    return joined.select(
        "entity",
        "entity_id",
        new_f.alias("factors"),
        (F.col("bias") + F.coalesce("m_bias", F.lit(0.0))).alias("bias"),
    )


def params_as_tables(params: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Model rows (entity, entity_id, factors, bias) as users, artists and glob."""
    users = params.where(F.col("entity") == "user").select(
        F.col("entity_id").alias("user_id"), F.col("factors").alias("u"), F.col("bias").alias("a")
    )
    artists = params.where(F.col("entity") == "artist").select(
        F.col("entity_id").alias("artist_id"), F.col("factors").alias("v"), F.col("bias").alias("b")
    )
    glob = params.where(F.col("entity") == "global").agg(F.coalesce(F.max("bias"), F.lit(0.0)).alias("g"))
    return users, artists, glob


def weights_array(params: DataFrame, n_features: int) -> DataFrame:
    """One row ``w`` with the hybrid feature weights in order."""
    ws = params.where(F.col("entity") == "weight")
    return ws.agg(
        F.array(*[F.max(F.when(F.col("entity_id") == j, F.col("bias"))) for j in range(n_features)]).alias("w")
    )


@dataclass
class TrainResult:
    params: DataFrame
    seconds: float
    rounds_done: int


def train(
    levels: DataFrame,
    config: SgdConfig,
    *,
    seed: int,
    rounds: int = 1,
    shard_size: int = 200,
    touching: bool = True,
    run_dir: str | None = None,
    feature_cols: list[str] | None = None,
) -> TrainResult:
    """Fit the factor model by rounds of shard SGD and model averaging.

    A parameter moves by the mean change of the shards that saw it (of all shards
    without ``touching``, which learns less the more shards there are).

    ``levels`` holds valid ratings with ``level`` and ``n_levels`` (and the
    feature columns for hybrid models).  It is read several times, so it should
    be a stored table.  When ``run_dir`` is given each
    finished round's parameters are written there, and a rerun resumes after
    the last finished round.
    """
    spark = levels.sparkSession
    rank = config.rank
    t0 = time.time()
    n = levels.count()
    n_shards = sampling.shard_count(n, shard_size)
    params = init_params(levels, rank, seed)
    nf = config.n_features
    if nf:
        wrows = spark.range(nf).select(
            F.lit("weight").alias("entity"),
            F.col("id").alias("entity_id"),
            F.lit(None).cast("array<double>").alias("factors"),
            _weight_start(seed, F.col("id")).alias("bias"),
        )
        params = params.unionByName(wrows)
    start_round = 0
    if run_dir:
        done = _finished_rounds(spark, run_dir)
        if done:
            start_round = max(done)
            params = spark.read.parquet(os.path.join(run_dir, f"round={start_round}"))
    base = levels
    if nf:
        base = base.withColumn("x", F.array(*[F.col(c).cast("double") for c in feature_cols]))
    for r in range(start_round, rounds):
        if r == 0:
            rows = with_start(base, rank, seed, nf)
        else:
            rows = with_params(base, *params_as_tables(params))
            if nf:
                rows = rows.crossJoin(F.broadcast(weights_array(params, nf)))
        rows = sampling.assign_shards(rows, "rating_id", n_shards, seed + 7919 * (r + 1)).withColumn(
            "_order", sampling.uniform(seed, f"order-{r}", "rating_id")
        )
        deltas = shard_updates(rows, config)
        avg = average_deltas(deltas, n_shards, rank, touching)
        params = apply_average(params, avg, rank)
        if run_dir:
            path = os.path.join(run_dir, f"round={r + 1}")
            params.write.mode("overwrite").parquet(path)
            params = spark.read.parquet(path)
        else:
            params = cut_lineage(params)
    return TrainResult(params, time.time() - t0, rounds)


def _finished_rounds(spark, run_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(run_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("round=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return out
