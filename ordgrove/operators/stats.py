"""Split statistics from one contingency table.

Every statistic here derives from the table of (weighted) counts

    (keys..., position, feature, value, label) -> n

built by exploding each row's features into (feature, value) pairs and summing
weights.  ``keys`` are optional group columns, so the same code scores a whole
table, every branch of a feature, or every node of every tree at once.  The
explode happens before the aggregate, which Spark combines map-side, so the
shuffle carries at most one row per distinct cell per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordgrove.functions.impurity import entropy_from_sums, gini_from_sums, xlog2x

TIE_DECIMALS = 10


def feature_pairs(features: list[str]) -> Column:
    """Array of (position, feature, value-as-text) structs for one row."""
    return F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(name).alias("feature"),
                F.col(name).cast("string").alias("value"),
            )
            for i, name in enumerate(features)
        ]
    )


def long_features(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Unpivot ``features`` into (keep..., position, feature, value); nulls kept."""
    return df.select(*keep, F.inline(feature_pairs(features)))


def cells(
    df: DataFrame,
    features: list[str],
    label: str = "label",
    keys: list[str] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Contingency table (keys..., position, feature, value, label, n)."""
    keys = keys or []
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    base = df.select(*keys, F.col(label).alias("label"), w.alias("_w"), *features)
    long = long_features(base, features, keys + ["label", "_w"])
    return long.groupBy(*keys, "position", "feature", "value", "label").agg(F.sum("_w").alias("n"))


def value_stats(cell_table: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (keys, feature, value): n, label entropy and Gini, purity and majority.

    The majority label is the one with the largest count, ties to the smallest.
    """
    keys = keys or []
    return (
        cell_table.groupBy(*keys, "position", "feature", "value")
        .agg(
            F.sum("n").alias("n"),
            F.sum(xlog2x(F.col("n"))).alias("_s"),
            F.sum(F.col("n") * F.col("n")).alias("_q"),
            F.count("label").alias("n_labels"),
            F.min_by("label", F.struct((-F.col("n")).alias("k"), F.col("label").alias("l"))).alias("majority"),
            F.max("n").alias("n_majority"),
        )
        .withColumns(
            {
                "entropy": entropy_from_sums(F.col("n"), F.col("_s")),
                "gini": gini_from_sums(F.col("n"), F.col("_q")),
            }
        )
    )


def feature_scores(cell_table: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per (keys, feature): information gain (bits) and weighted split Gini.

    gain = H(label) - sum_v (n_v / n) H(label | v) and
    split_gini = sum_v (n_v / n) Gini(label | v), both from sums of counts.
    """
    keys = keys or []
    per_value = cell_table.groupBy(*keys, "position", "feature", "value").agg(
        F.sum("n").alias("nv"),
        F.sum(xlog2x(F.col("n"))).alias("sv"),
        F.sum(F.col("n") * F.col("n")).alias("qv"),
    )
    per_label = (
        cell_table.groupBy(*keys, "position", "feature", "label")
        .agg(F.sum("n").alias("nl"))
        .groupBy(*keys, "position", "feature")
        .agg(F.sum("nl").alias("n"), F.sum(xlog2x(F.col("nl"))).alias("sl"), F.sum(F.col("nl") * F.col("nl")).alias("ql"))
    )
    split = per_value.groupBy(*keys, "position", "feature").agg(
        F.sum(xlog2x(F.col("nv")) - F.col("sv")).alias("cond_s"),
        F.sum(F.col("nv") - F.col("qv") / F.col("nv")).alias("cond_g"),
    )
    scored = per_label.join(split, keys + ["position", "feature"])
    n = F.col("n")
    return scored.select(
        *keys,
        "position",
        "feature",
        n.alias("n"),
        entropy_from_sums(n, F.col("sl")).alias("label_entropy"),
        gini_from_sums(n, F.col("ql")).alias("label_gini"),
        F.greatest(F.lit(0.0), entropy_from_sums(n, F.col("sl")) - F.col("cond_s") / n).alias("gain"),
        F.greatest(F.lit(0.0), F.col("cond_g") / n).alias("split_gini"),
    )


def own_impurity(
    df: DataFrame, features: list[str], keys: list[str] | None = None, weight: str | None = None
) -> DataFrame:
    """Per (keys, feature): entropy and Gini of the feature's own value shares."""
    keys = keys or []
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    long = long_features(df.select(*keys, w.alias("_w"), *features), features, keys + ["_w"])
    counts = long.groupBy(*keys, "position", "feature", "value").agg(F.sum("_w").alias("n"))
    return (
        counts.groupBy(*keys, "position", "feature")
        .agg(F.sum("n").alias("n"), F.sum(xlog2x(F.col("n"))).alias("_s"), F.sum(F.col("n") * F.col("n")).alias("_q"))
        .select(
            *keys,
            "position",
            "feature",
            "n",
            entropy_from_sums(F.col("n"), F.col("_s")).alias("entropy"),
            gini_from_sums(F.col("n"), F.col("_q")).alias("gini"),
        )
    )


def best_feature(scores: DataFrame, keys: list[str], score: str, higher_is_better: bool = True) -> DataFrame:
    """Per group: the feature with the best score rounded to 10 places.

    Ties go to the later feature (larger position).
    """
    s = F.round(F.col(score), TIE_DECIMALS)
    order = s if higher_is_better else -s
    rank_key = F.struct(order.alias("s"), F.col("position").alias("p"))
    return scores.groupBy(*keys).agg(
        F.max_by("feature", rank_key).alias("feature"),
        F.max_by(score, rank_key).alias(score),
        F.max_by("position", rank_key).alias("position"),
    )


def rank_by_score(scores: DataFrame, score: str, higher_is_better: bool = True, keys: list[str] | None = None) -> DataFrame:
    """Add ``rank`` 1..k by the rounded score, ties ranking the later feature first.

    The input is one row per feature (already aggregated), so the window is as
    small as the feature list.
    """
    s = F.round(F.col(score), TIE_DECIMALS)
    w = Window.partitionBy(*(keys or [])).orderBy(s.desc() if higher_is_better else s.asc(), F.col("position").desc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def mutual_information(
    df: DataFrame, features: list[str], keys: list[str] | None = None
) -> DataFrame:
    """Per pair (a, b), a before b: MI = H(a) + H(b) - H(a, b), in bits."""
    keys = keys or []
    pairs = []
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            pairs.append(
                F.struct(
                    F.lit(a).alias("feature_a"),
                    F.lit(b).alias("feature_b"),
                    F.col(a).cast("string").alias("va"),
                    F.col(b).cast("string").alias("vb"),
                )
            )
    joint = (
        df.select(*keys, F.inline(F.array(*pairs)))
        .groupBy(*keys, "feature_a", "feature_b", "va", "vb")
        .count()
        .groupBy(*keys, "feature_a", "feature_b")
        .agg(F.sum("count").alias("n"), F.sum(xlog2x(F.col("count"))).alias("_s"))
        .select(*keys, "feature_a", "feature_b", entropy_from_sums(F.col("n"), F.col("_s")).alias("h_ab"))
    )
    own = own_impurity(df, features, keys).select(*keys, "feature", "entropy")
    ha = own.select(*keys, F.col("feature").alias("feature_a"), F.col("entropy").alias("h_a"))
    hb = own.select(*keys, F.col("feature").alias("feature_b"), F.col("entropy").alias("h_b"))
    return (
        joint.join(ha, keys + ["feature_a"])
        .join(hb, keys + ["feature_b"])
        .select(
            *keys,
            "feature_a",
            "feature_b",
            F.greatest(F.lit(0.0), F.col("h_a") + F.col("h_b") - F.col("h_ab")).alias("mi"),
        )
    )
