"""Merkle manifest of a dataset: one digest for the whole, and a short proof for every row.

Rows are leaves of one tree per group, and the groups' roots are the leaves of a tree
above them.  Eight neighbouring nodes share a parent, the digest of their own digests.
Only every third level of nodes is stored.  A proof needs the siblings on all levels
from a leaf to the root; the missing ones are computed again from the stored nodes
below them, for one aligned subtree at a time, and dropped once its proofs are made.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgrove.session import materialize

#: Children of a node.
FAN_OUT = 8
#: Levels from one stored level to the next, so that a subtree has at most 512 leaves.
STRIDE = 3
SUBTREE = FAN_OUT**STRIDE
STEPS = "array<struct<left:string,right:string>>"


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hex digits."""
    return F.sha2(text, 256)


def leaf(values: list[Column]) -> Column:
    """Digest of a row: every value as its length in bytes, a colon and itself, or a dash if it is missing."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


@dataclass
class Forest:
    """Trees over numbered leaves: the stored levels, lowest first, and the folders that hold them.

    A level has the columns ``tree``, ``at`` (position in its tree), ``width`` (nodes
    of the tree on this level) and ``node``; the lowest one also has ``row``, a
    struct of what the caller attached.
    """

    levels: list[DataFrame]
    paths: list[str] = field(default_factory=list)


def _height(width: Column) -> Column:
    """Levels to climb from one stored level to the next: fewer than ``STRIDE`` where one node remains earlier."""
    return sum(((width > FAN_OUT**i).cast("int") for i in range(STRIDE)), F.lit(0))


def _first(numbers: range, n: Column) -> Column:
    return F.slice(F.array(*[F.lit(i) for i in numbers]), F.lit(1), n)


def _parents(nodes: Column) -> Column:
    """Digests of every ``FAN_OUT`` neighbouring nodes; the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / FAN_OUT).cast("int") - 1)
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(nodes, i * FAN_OUT + 1, FAN_OUT), "")))


def _subtrees(level: DataFrame, *columns: str) -> DataFrame:
    """Gather aligned subtrees: their stored nodes in order as ``members``, and all node levels within them as ``nodes``."""
    groups = level.groupBy("tree", F.floor(F.col("at") / SUBTREE).alias("at")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("at").alias("place"), "node", *columns))).alias("members"), F.max("width").alias("width")
    )
    own = F.array(F.col("members.node")).cast("array<array<string>>")

    def next_level(levels, _):
        return F.concat(levels, F.array(_parents(F.element_at(levels, -1)))).cast("array<array<string>>")

    return groups.withColumn("nodes", F.aggregate(_first(range(1, STRIDE + 1), _height(F.col("width"))), own, next_level))


def _numbered(leaves: DataFrame) -> tuple[DataFrame, str]:
    """Store the leaves sorted by tree and order, and number those of each tree from 0.

    Numbers come from the stored order of rows, so they stay the same when a task is
    repeated.  Every task counts its own rows; only these counts are summed up.
    """
    order = ["tree", "order", "node"]
    dealt = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    stored, path = materialize(dealt, "leaves")
    stored = stored.withColumn("piece", F.shiftright("place", 33))
    pieces = stored.groupBy("tree", "piece").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    a, b = pieces.alias("a"), pieces.select("tree", F.struct("piece", "n").alias("p"))
    earlier = b.groupBy("tree").agg(F.collect_list("p").alias("pieces"))  # one entry per task that sorted rows of the tree
    zero = F.lit(0).cast("bigint")
    before = F.aggregate("pieces", zero, lambda total, p: total + F.when(p.piece < F.col("piece"), p.n).otherwise(zero))
    width = F.aggregate("pieces", zero, lambda total, p: total + p.n)
    starts = a.join(earlier, "tree").select("tree", "piece", (before - F.col("first")).alias("shift"), width.alias("width"))
    return stored.join(starts, ["tree", "piece"]).withColumn("at", F.col("place") + F.col("shift")), path


def grow(leaves: DataFrame) -> Forest:
    """Build the trees over ``leaves``: ``tree`` (text), ``order`` (place in the tree), ``node`` (digest) and ``row``."""
    level, path = _numbered(leaves)
    forest = Forest([level.select("tree", "at", "width", "node", "row")], [path])
    while not forest.levels[-1].where("width > 1").isEmpty():
        below = _subtrees(forest.levels[-1])
        width = F.ceil(F.col("width") / SUBTREE)
        above, path = materialize(below.select("tree", "at", width.alias("width"), F.element_at(F.element_at("nodes", -1), 1).alias("node")), "nodes")
        forest.levels.append(above)
        forest.paths.append(path)
    return forest


def roots(forest: Forest) -> DataFrame:
    """``tree`` and the digest at its top, ``node``."""
    return forest.levels[-1].select("tree", "node")


def prove(forest: Forest, above: DataFrame | None = None) -> DataFrame:
    """The proof of every leaf: ``tree``, ``row``, ``node`` and ``steps``.

    A step holds the joined digests of the siblings to the left and to the right; a
    leaf's steps lead from its own level to the root.  ``above`` has the steps that
    go on from each tree's top (``tree``, ``steps`` and further columns, which every
    leaf of the tree gets).
    """
    if above is None:
        above = roots(forest).select("tree", F.array().cast(STEPS).alias("steps"))
    passed = [c for c in above.columns if c not in ("tree", "steps")]
    above = above.withColumn("at", F.lit(0).cast("bigint"))
    if len(forest.levels) == 1:  # every tree is a single leaf
        return forest.levels[0].join(above.drop("at"), "tree").drop("at", "width")
    for i in reversed(range(len(forest.levels) - 1)):
        carried = ["row"] if i == 0 else []
        subtrees = _subtrees(forest.levels[i], *carried).join(above, ["tree", "at"])

        def siblings(member, level):
            at = F.floor((member.place % SUBTREE) / F.pow(F.lit(FAN_OUT), level)).cast("int")
            nodes = F.get("nodes", level)
            left = F.slice(nodes, at - at % FAN_OUT + 1, at % FAN_OUT)
            return F.struct(F.array_join(left, "").alias("left"), F.array_join(F.slice(nodes, at + 2, FAN_OUT - 1 - at % FAN_OUT), "").alias("right"))

        def proof(member):
            inside = F.transform(_first(range(STRIDE), F.size("nodes") - 1), lambda level: siblings(member, level)).cast(STEPS)
            return F.struct(member.place.alias("at"), member.node.alias("node"), *[member[c].alias(c) for c in carried], F.concat(inside, "steps").alias("steps"))

        above = subtrees.select("tree", *passed, F.explode(F.transform("members", proof)).alias("m")).select("tree", *passed, "m.*")
        above = above.drop("at") if i == 0 else above.drop("node")
    return above


def climb(node: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, node, lambda below, s: digest(F.concat(s.left, below, s.right)))
