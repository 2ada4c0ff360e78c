"""Best unrated artists per user under the ordinal latent-factor model.

Users are dealt into groups and artists into blocks of bounded size.  One task
scores one group against one block, a slice of users at a time, and keeps each
user's best; a window over those few rows per block gives the final order.  A
user's ratings are split by block too, so even someone who rated everything puts
no more than a block's artists into one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordgrove.operators.ordinal import RANK

USERS_PER_GROUP = 8192
ARTISTS_PER_BLOCK = 32768
USERS_PER_SLICE = 128


def best_artists(users: DataFrame, artists: DataFrame, glob: DataFrame, rated: DataFrame, n: int = 10) -> DataFrame:
    """``(user_id, position, artist_id, score)``: the ``n`` best artists per user, highest score first.

    ``users(user_id, u, a)`` and ``artists(artist_id, v, b)`` carry factors and
    biases, null counting as zero; ``rated(user_id, artist_id)`` is left out.
    A high latent score means a low level, so ``score`` is its negative.  Ties
    go to the smaller ``artist_id``.
    """
    groups = max(1, math.ceil(users.count() / USERS_PER_GROUP))
    blocks = max(1, math.ceil(artists.count() / ARTISTS_PER_BLOCK))
    block = F.pmod(F.xxhash64("artist_id"), F.lit(blocks)).alias("block")
    group = F.pmod(F.xxhash64("user_id"), F.lit(groups)).alias("group")

    def parts(c: str) -> list:
        return [F.coalesce(F.element_at(c, k + 1), F.lit(0.0)).alias(f"{c}{k}") for k in range(RANK)]

    seen = rated.groupBy("user_id", block).agg(F.collect_set("artist_id").alias("seen"))
    left = (
        users.select("user_id", group, *parts("u"), F.coalesce("a", F.lit(0.0)).alias("a"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))
        .join(seen, ["user_id", "block"], "left")
        .crossJoin(F.broadcast(glob))  # one row
    )
    right = artists.select("artist_id", block, *parts("v"), F.coalesce("b", F.lit(0.0)).alias("b")).withColumn(
        "group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")))
    )
    names, rank, slice_size = ["user_id", "artist_id", "score"], RANK, USERS_PER_SLICE

    def best_of_block(some_users: pd.DataFrame, some_artists: pd.DataFrame) -> pd.DataFrame:
        some_artists = some_artists.sort_values("artist_id")
        ids = some_artists["artist_id"].to_numpy()
        found = []
        for at in range(0, len(some_users) if len(ids) else 0, slice_size):
            part = some_users.iloc[at : at + slice_size]
            chi = sum(part[f"u{k}"].to_numpy()[:, None] * some_artists[f"v{k}"].to_numpy()[None, :] for k in range(rank))
            chi = chi + part["a"].to_numpy()[:, None] + some_artists["b"].to_numpy()[None, :] + part["g"].to_numpy()[:, None]
            for i, listed in enumerate(part["seen"]):
                if listed is not None:
                    heard = np.asarray(listed)
                    place = np.minimum(np.searchsorted(ids, heard), len(ids) - 1)
                    chi[i, place[ids[place] == heard]] = np.inf
            last = min(n, len(ids)) - 1
            worst = np.partition(chi, last, axis=1)[:, last]
            who, which = np.nonzero((chi <= worst[:, None]) & np.isfinite(chi))
            order = np.lexsort((which, chi[who, which], who))
            who, which = who[order], which[order]
            rank_in_user = np.arange(len(who)) - np.searchsorted(who, who)
            who, which = who[rank_in_user < n], which[rank_in_user < n]
            found.append(pd.DataFrame({"user_id": part["user_id"].to_numpy()[who], "artist_id": ids[which], "score": -chi[who, which]}))
        return pd.concat(found) if found else pd.DataFrame(columns=names)

    best = left.groupBy("group", "block").cogroup(right.groupBy("group", "block"))
    best = best.applyInPandas(best_of_block, "user_id bigint, artist_id bigint, score double")
    position = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "artist_id"))
    return best.withColumn("position", position).where(F.col("position") <= n).select("user_id", "position", "artist_id", "score")
