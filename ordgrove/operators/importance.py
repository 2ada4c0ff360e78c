"""How much a forest relies on each feature: its accuracy after that feature's values are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordgrove.operators import trees
from ordgrove.session import materialize


def branch_values(nodes: DataFrame) -> dict[str, list[str]]:
    """Per split feature the values for which some node has a branch; no larger than the forest itself."""
    parents = nodes.where("split_feature IS NOT NULL").select("tree_id", F.col("node_id").alias("parent_id"), "split_feature")
    children = nodes.where("branch_value IS NOT NULL").select("tree_id", "parent_id", "branch_value")
    found = parents.join(children, ["tree_id", "parent_id"], "left").groupBy("split_feature").agg(F.collect_set("branch_value").alias("known"))
    return {r.split_feature: sorted(r.known) for r in found.collect()}


def shuffled_accuracy(rows: DataFrame, nodes: DataFrame, features: list[str], label: str) -> DataFrame:
    """Accuracy of a forest, and its average over all shuffles of one feature's values among the rows, computed exactly.

    Returns ``feature``, ``accuracy``, ``shuffled_accuracy`` and ``rank`` (1 for the
    lowest) for every one of ``features`` on which a node splits.  Values without a
    branch, null among them, lead nowhere alike, so rows are first counted by label
    and branch values.  Each of these profiles then takes every value of every
    feature once, weighted by how many rows have it: no pairs of rows are formed.
    """
    known = branch_values(nodes)
    used = [f for f in features if f in known]
    coded = [F.when(F.col(f).cast("string").isin(known[f]), F.col(f).cast("string")).alias(f) for f in used]
    profiles, _ = materialize(rows.select(F.col(label).alias("label"), *coded).groupBy("label", *used).agg(F.count("*").alias("n")), "profiles")
    values = profiles.select("n", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in used])))
    values = values.groupBy("feature", "value").agg(F.sum("n").alias("copies"))
    as_is = F.array(F.struct(F.lit(None).cast("string").alias("feature"), F.lit(None).cast("string").alias("value"), F.lit(1).cast("bigint").alias("copies")))
    changes = values.agg(F.concat(as_is, F.collect_list(F.struct("feature", "value", "copies"))).alias("changes"))  # one row
    changed = profiles.withColumn("profile", F.monotonically_increasing_id()).crossJoin(F.broadcast(changes)).select("*", F.inline("changes"))
    case = F.struct("profile", "feature", "value", "label", (F.col("n").cast("decimal(19,0)") * F.col("copies").cast("decimal(18,0)")).alias("weight"))
    cases = changed.select(case.alias("case"), *[F.when(F.col("feature") == f, F.col("value")).otherwise(F.col(f)).alias(f) for f in used])
    voted = trees.classify(cases, nodes, used, "case", null_branches=False)
    right = F.when(F.col("prediction") == F.col("case.label"), F.col("case.weight")).otherwise(0)
    sums = voted.groupBy("case.feature").agg(F.sum(right).cast("double").alias("right"), F.sum("case.weight").cast("double").alias("all"))
    # from here on there is one row per feature
    share = sums.select("feature", (F.col("right") / F.col("all")).alias("share"))
    whole = share.select("*", F.max(F.when(F.col("feature").isNull(), F.col("share"))).over(Window.partitionBy()).alias("accuracy"))
    order = Window.orderBy(F.round("shuffled_accuracy", 10), "feature")
    return whole.where("feature IS NOT NULL").select("feature", "accuracy", F.col("share").alias("shuffled_accuracy")).withColumn("rank", F.row_number().over(order))
