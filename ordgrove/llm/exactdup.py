"""Exact duplicates by block naming: equal texts get equal integers, different texts never do.

Every text is cut into fixed-size blocks and each distinct block gets an integer
name, by way of the first place where it occurs.  Adjacent names are then paired and each distinct pair gets a new name, until
one name stands for the whole text.  No step relies on a hash being free of
collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgrove.session import materialize, remove_steps

#: Stands for a missing id while rows are joined.
NO_ID = -(2**63)
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _named(rows: DataFrame, parts: list[str]) -> DataFrame:
    """Replace the columns ``parts`` of stored rows by ``name``, one integer per distinct combination.

    The name is the smallest row number that holds the combination, found with
    map-side minima, so that frequent combinations never meet in one task.  Stored
    rows keep their numbers when a lost task runs again.
    """
    names = rows.select(*parts, F.monotonically_increasing_id().alias("row")).groupBy(*parts).agg(F.min("row").alias("name"))
    return rows.join(names, parts).drop(*parts)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 4096) -> DataFrame:
    """Find texts that are equal after ``normalised``; the smallest id of each group stays.

    Returns one row per row of ``docs``: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text, a
    checksum for reports only.  Null and empty texts are equal.  Rows that repeat
    an id come back as often, flagged alike.  Rows without an id count towards
    their group and are kept only if nothing in it has an id.  Further columns of
    ``docs`` are ignored.
    """
    spark = docs.sparkSession
    key = ["id", "digest"]
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"), normalised(F.col(text_col)).alias("text"))
    texts = texts.select("id", F.unhex(F.sha2("text", 256)).alias("digest"), F.col("text").cast("binary").alias("bytes"))
    last = F.greatest(F.ceil(F.octet_length("bytes") / block_bytes) - 1, F.lit(0)).cast("int")
    blocks = texts.select(*key, "bytes", F.explode(F.sequence(F.lit(0), last)).alias("at")).select(
        *key, "at", F.substring("bytes", F.col("at") * block_bytes + 1, F.lit(block_bytes)).alias("block")
    )
    places = blocks.groupBy("block").agg(F.min(F.struct(*key, "at")).alias("place"))
    placed, path = materialize(blocks.join(places, "block").drop("block"), "places")
    steps = [path]
    first, path = materialize(_named(placed, ["place"]), "names")
    steps.append(path)
    rows = first.where("at = 0").select(*key)

    level, names, whole = 0, first, None
    while True:
        lengths = names.groupBy(*key).agg(F.max("at").alias("last"))
        done = names.join(lengths.where("last = 0"), key, "left_semi") if level == 0 else names.where("blocks = 1")
        done = done.select(*key, F.lit(level).alias("level"), "name").distinct()
        whole = done if whole is None else whole.union(done)
        if level == 0:
            names = names.join(lengths.where("last > 0").select(*key, (F.col("last") + 1).alias("blocks")), key)
        else:
            names = names.where("blocks > 1")
        if names.isEmpty():
            break
        pairs = names.groupBy(*key, F.ceil(F.col("blocks") / 2).alias("blocks"), F.floor(F.col("at") / 2).alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        pairs, path = materialize(pairs, "pairs")
        steps.append(path)
        names, path = materialize(_named(pairs, ["left", "right"]), "names")
        steps.append(path)
        level += 1
    same = rows.join(whole, key).withColumn("id", F.nullif("id", F.lit(NO_ID)))
    same, _ = materialize(same, "identities")
    remove_steps(spark, steps)
    groups = same.groupBy("level", "name").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return same.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
