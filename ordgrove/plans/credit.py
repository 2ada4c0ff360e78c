"""Credit-application jobs: binning and the split statistics of every feature.

All jobs read ``credit_applications`` once per application (copies collapse on
app_id), read the missing-value mark '?' as null, and replace the six numeric
columns by their equal-width bin, written as text, so that every feature is a
category and null is a value of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.functions import binning
from ordgrove.operators import prepare, stats
from ordgrove.session import new_table_path, write_table
from ordgrove.sources.tables import CREDIT_FEATURES, CREDIT_NUMERIC, read_table

N_EDGES = 10


def credit_features(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(binned applications, bins table) for the credit jobs."""
    apps = prepare.credit_applications(read_table(spark, folder, "credit_applications"))
    bins = prepare.credit_edges(apps, N_EDGES)
    return prepare.credit_binned(apps, bins), bins


def fit_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width edges of the numeric credit columns, saved as a table."""
    apps = prepare.credit_applications(read_table(spark, folder, "credit_applications"))
    bins = prepare.credit_edges(apps, N_EDGES)
    return write_table(bins, new_table_path(spark, "credit_bins"))


def apply_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Each application's six numeric columns as bin numbers."""
    apps = prepare.credit_applications(read_table(spark, folder, "credit_applications"))
    edges = binning.edges_by_feature(prepare.credit_edges(apps, N_EDGES))
    return apps.select(
        "app_id",
        *[binning.bin_index(F.col(c), edges[c]).alias(f"b_{c}") for c in CREDIT_NUMERIC],
        "label",
    )


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    binned, _ = credit_features(spark, folder)
    return stats.cells(binned, CREDIT_FEATURES, "label")


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """The domain of every feature and of the label after binning."""
    binned, _ = credit_features(spark, folder)
    long = stats.long_features(binned, CREDIT_FEATURES + ["label"], [])
    return long.select("feature", "value").distinct()


def value_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of each value of every feature and of the label."""
    binned, _ = credit_features(spark, folder)
    long = stats.long_features(binned, CREDIT_FEATURES + ["label"], [])
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    total = binned.agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.crossJoin(F.broadcast(total)).select(
        "feature", "value", "n", (F.col("n") / F.col("n_rows")).alias("share")
    )


def majority_label(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent label within each value of every feature."""
    v = stats.value_stats(_cells(spark, folder))
    return v.select("feature", "value", "majority", F.col("n_majority").cast("long"), F.col("n").cast("long"))


def label_purity(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each value of every feature holds a single label."""
    v = stats.value_stats(_cells(spark, folder))
    return v.select("feature", "value", F.col("n_labels").cast("long"), (F.col("n_labels") == 1).alias("pure"))


def label_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Label entropy in bits within each value of every feature."""
    v = stats.value_stats(_cells(spark, folder))
    return v.select("feature", "value", F.col("n").cast("long"), "entropy")


def label_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Label Gini impurity within each value of every feature."""
    v = stats.value_stats(_cells(spark, folder))
    return v.select("feature", "value", F.col("n").cast("long"), "gini")


def information_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Information gain of every feature about the label, in bits."""
    return stats.feature_scores(_cells(spark, folder)).select("feature", "gain")


def split_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted Gini impurity of the label after splitting on each feature."""
    return stats.feature_scores(_cells(spark, folder)).select("feature", "split_gini")


def credit_split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every feature as a root split: gain, split Gini and rank by gain."""
    scores = stats.feature_scores(_cells(spark, folder))
    ranked = stats.rank_by_score(scores, "gain", higher_is_better=True)
    return ranked.select("feature", "gain", "split_gini", "rank")


def feature_impurity(spark: SparkSession, folder: str) -> DataFrame:
    """Entropy and Gini of each feature's own value distribution."""
    binned, _ = credit_features(spark, folder)
    return stats.own_impurity(binned, CREDIT_FEATURES).select("feature", "entropy", "gini")


def rank_features(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k features whose own distribution has the lowest Gini impurity."""
    binned, _ = credit_features(spark, folder)
    own = stats.own_impurity(binned, CREDIT_FEATURES)
    ranked = stats.rank_by_score(own, "gini", higher_is_better=False)
    return ranked.where(F.col("rank") <= k).select("rank", "feature", "gini")


def pairwise_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Mutual information between every pair of features."""
    binned, _ = credit_features(spark, folder)
    return stats.mutual_information(binned, CREDIT_FEATURES)


def best_split(spark: SparkSession, folder: str, branch_feature: str = "a9") -> DataFrame:
    """The best next split by information gain within each branch of a feature."""
    binned, _ = credit_features(spark, folder)
    others = [c for c in CREDIT_FEATURES if c != branch_feature]
    grouped = binned.withColumn("branch", F.coalesce(F.col(branch_feature), F.lit(prepare.MISSING_MARK)))
    c = stats.cells(grouped, others, "label", keys=["branch"])
    best = stats.best_feature(stats.feature_scores(c, ["branch"]), ["branch"], "gain")
    values = (
        c.select("branch", "feature", F.coalesce("value", F.lit(prepare.MISSING_MARK)).alias("value"))
        .distinct()
        .groupBy("branch", "feature")
        .agg(F.array_sort(F.collect_list("value")).alias("branch_values"))
    )
    return best.join(values, ["branch", "feature"]).select("branch", "feature", "gain", "branch_values")
