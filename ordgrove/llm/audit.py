"""What each text filter removes, alone and in every order in which filters can be applied.

Documents are first reduced to counts per part of the corpus and per set of filters
that they fail.  All answers follow from those counts: a set of filters, a coalition,
removes every document that fails at least one of them.  How much of the removal is
owed to each filter is its Shapley value, taken from the potential of Hart and
Mas-Colell: the potential of a coalition is its own removals plus the potentials of
the coalitions with one filter less, divided by its number of filters.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: The filter that removes a text already seen under a smaller id.
COPIES = "E"


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails the filters A to D; each reads the whole text."""
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """Count documents per part and per set of failed filters.

    ``docs`` has ``doc_id``, ``text`` and ``part_col``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  Returns ``part``, ``failed`` (one bit per filter, A
    the lowest), ``n``, ``good`` and ``toxic`` (how many are labelled so).  Null
    texts and parts are empty ones.  Of equal texts all but one fail filter E: the
    one with the smallest id stays, ids that are missing come last, and of rows that
    repeat an id and its text one stays.  A document with several labels is good or
    toxic if one of them says so.

    Rows are summed before they are shuffled and never joined by text, so a text
    that fills a third of the table costs each task one row.
    """
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(text_failures(text).values())), F.lit(0))
    facts = docs.select("doc_id", F.coalesce(part_col, F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"), failed.alias("failed"))
    marks = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    kind = ["part", "failed", "quality", "toxic"]
    facts = facts.join(marks, "doc_id", "left").fillna(0, ["quality", "toxic"])
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    texts = facts.groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min(place).alias("place"))
    # Count every document as a copy, then move the first one of each text back.
    copies = texts.groupBy(*kind).agg(F.sum("n").alias("n"))
    firsts = texts.groupBy("digest").agg(F.min(F.struct("place", *kind)).alias("first")).groupBy(*[F.col(f"first.{c}").alias(c) for c in kind]).agg(F.count("*").alias("n"))
    is_copy = 1 << (ord(COPIES) - ord("A"))
    changes = (
        copies.withColumn("failed", F.col("failed") + is_copy)
        .unionByName(firsts.withColumn("failed", F.col("failed") + is_copy).withColumn("n", -F.col("n")))
        .unionByName(firsts)
    )
    return changes.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("quality")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def _removed(cells: str, what: str, n_filters: int) -> Column:
    """How many documents each coalition removes, at the index whose bits are its filters."""
    zero = F.lit(0).cast("bigint")

    def of_coalition(coalition):
        return F.aggregate(cells, zero, lambda total, cell: total + F.when(cell.failed.bitwiseAND(coalition) != 0, cell[what]).otherwise(zero))

    return F.transform(F.sequence(F.lit(0), F.lit((1 << n_filters) - 1)), of_coalition)


def _potentials(removed: Column, n_filters: int) -> Column:
    """Potentials of all coalitions, each times the factorial of its number of filters, which keeps them whole numbers."""

    def extend(known, coalition):
        smaller = [F.when(coalition.bitwiseAND(1 << i) != 0, F.get(known, coalition.bitwiseXOR(F.lit(1 << i)))).otherwise(0) for i in range(n_filters)]
        own = F.factorial((F.bit_count(coalition) - 1).cast("int")) * F.get(removed, coalition)
        return F.concat(known, F.array(own + sum(smaller, F.lit(0)))).cast("array<bigint>")

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << n_filters) - 1)), F.array(F.lit(0)).cast("array<bigint>"), extend)


def audit_orders(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """Follow every order of the filters step by step, for each part of ``failure_counts``.

    Returns per part, ``filter_order`` and ``step`` (from 1; its filter is that
    letter of the order): documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter but removed before), ``unique_fails`` (failing
    no other filter), ``good_lost`` and ``toxic_lost`` (labelled so among the
    removed) and ``shapley``, the filter's removals summed over all orders.  There
    are as many rows per part as orders times filters; without documents there are
    none.
    """
    n = len(filters)
    every = (1 << n) - 1
    cells = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"), F.sum("n").alias("total"))
    games = cells.select("part", "total", *[_removed("cells", what, n).alias(what) for what in ("n", "good", "toxic")])
    games = games.withColumn("potentials", _potentials(F.col("n"), n))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = games.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))

    def coalition(letters):
        return sum((F.when(F.contains(letters, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(filters)), F.lit(0))

    steps = steps.select(
        "*",
        coalition(F.substring("filter_order", F.lit(1), F.col("step") - 1)).alias("before"),
        coalition(F.substring("filter_order", F.lit(1), F.col("step"))).alias("after"),
    ).withColumn("own", F.col("after") - F.col("before"))

    def gain(what):
        return F.get(what, F.col("after")) - F.get(what, F.col("before"))

    others = F.lit(every) - F.col("own")
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("n", F.col("after"))).alias("kept"),
        gain("n").alias("removed"),
        (F.get("n", F.col("own")) - gain("n")).alias("redundant"),
        (F.get("n", F.lit(every)) - F.get("n", others)).alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        (F.get("potentials", F.lit(every)) - n * F.get("potentials", others)).alias("shapley"),
    )
