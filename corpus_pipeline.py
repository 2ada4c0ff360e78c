"""Turn raw documents into packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.llm.exactdup import exact_duplicates
from ordgrove.llm.language import UNKNOWN, distance_limits, identify_language, learn_profiles
from ordgrove.llm.neardup import near_duplicates
from ordgrove.llm.packing import pack_sequences
from ordgrove.llm.quality import fit_quality, score_quality, statistics_table
from ordgrove.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Documents less likely than this to be good are rejected.
LEAST_QUALITY = 0.5


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Store the documents with a unique ``row``, since ids may be missing or repeated."""
    return materialize(docs.withColumn("row", F.monotonically_increasing_id()), "rows")[0]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model, fitted on all labels, does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    labelled, _ = materialize(statistics_table(docs.select("doc_id", "text")).join(labels, "doc_id"), "statistics")
    model = fit_quality(labelled, "quality")
    # reading the texts a second time takes less than storing them with a key for each row
    judged = score_quality(statistics_table(docs.withColumn("judged", F.col("text")), "judged"), model)
    return judged.where(F.col("score") >= LEAST_QUALITY).select(COLUMNS)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text fits a language that the corpus knows, and fill in missing languages.

    How far a text may be from its language's profile is set on a third of the texts, with profiles of the others.
    """
    held_out = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    limits = distance_limits(docs.where(held_out), learn_profiles(docs.where(~held_out)))
    found = identify_language(docs, learn_profiles(docs), limits=limits).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def keep_first(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row of every group of ``groups(row, group)``: the one with the smallest id, missing ids last."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    firsts = groups.join(docs.select("row", "doc_id"), "row").groupBy("group").agg(F.min_by("row", order).alias("row"))
    return docs.join(firsts, "row", "left_semi").select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents whose texts are equal but for white space."""
    docs = with_row_keys(docs)
    return keep_first(docs, exact_duplicates(docs, id_col="row").select("row", F.col("keep_id").alias("group")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group that shares at least 80 % of its five-word shingles."""
    docs = with_row_keys(docs)
    return keep_first(docs, near_duplicates(docs, id_col="row").select("row", F.col("component_id").alias("group")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place what is left in byte-level training sequences, one position ending each document."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    return pack_sequences(docs.select("doc_id", size.alias("size")), "size")


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder, storing what each returns for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
