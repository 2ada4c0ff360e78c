"""Jobs over the tables of a folder: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.llm.audit import audit_orders, failure_counts
from ordgrove.llm.bpe import decode, encode
from ordgrove.llm.exactdup import exact_duplicates
from ordgrove.llm.language import identify_language, learn_profiles
from ordgrove.llm.manifest import climb, digest, grow, leaf, prove, roots
from ordgrove.llm.neardup import near_duplicates
from ordgrove.llm.packing import pack_sequences
from ordgrove.llm.quality import fit_quality, score_quality, statistics_table
from ordgrove.llm.sharding import assign_shards
from ordgrove.llm.vectorsearch import nearest_vectors
from ordgrove.llm.warc import read_archives, write_archives
from ordgrove.session import materialize, shared_dir

GOOD_SCORE = 0.7
SHARDS = [f"shard-{i:03d}" for i in range(256)]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two of three folds; ``held_out`` marks the third."""
    held_out = fold("doc_id", 3) == 1
    docs = documents(spark, folder)
    profiles = learn_profiles(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).drop("text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read them back and report each record."""
    target = f"{shared_dir(spark)}/archives"
    written, _ = materialize(write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target), "archives")
    return read_archives(written, target).select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labels of three of four folds; ``held_out`` marks the fourth."""
    held_out = fold("doc_id", 4) == 2
    docs = documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    table, _ = materialize(statistics_table(docs), "statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    model = fit_quality(table.where("NOT held_out").join(labels, "doc_id"), "quality")
    return score_quality(table, model).withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(documents(spark, folder), words=3, percent=85)


def tokenised_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document: how many, a digest of their ids and one of the text they decode to.

    ``vocabulary`` is the path of a byte-level BPE file; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encode(documents(spark, folder).select("doc_id", "text"), path).drop("text")
    digest = F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256)
    counted = tokens.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    return decode(counted, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 256."""
    return assign_shards(documents(spark, folder).select("doc_id", "source", "n_chars"), SHARDS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in byte-level training sequences of 2,048 to 8,192 positions, one of them ending the document."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    return pack_sequences(documents(spark, folder).select("doc_id", size.alias("size")), "size")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_duplicates(documents(spark, folder))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of the filters."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return audit_orders(failure_counts(documents(spark, folder), labels))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, with a proof for each that is tried on a partly altered copy.

    There is a tree per language.  The altered copy has the texts of a third of the
    documents in lower case (A-Z), which ``verified`` has to notice.
    """
    altered = fold("doc_id", 3) == 0
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    columns = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents(spark, folder).select(
        # A missing language sorts first.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        F.col("doc_id").alias("order"),
        leaf([F.col(c) for c in [*columns, "text"]]).alias("node"),
        F.struct("doc_id", F.when(altered, leaf([*[F.col(c) for c in columns], lower])).alias("altered")).alias("row"),
    )
    trees = grow(leaves)
    top = grow(roots(trees).select(F.lit("").alias("tree"), F.col("tree").alias("order"), "node", F.struct("tree").alias("row")))
    root = roots(top).select(F.col("node").alias("root"), F.lit("").alias("tree"))
    above = prove(top).join(root, "tree").select("row.tree", F.col("node").alias("subroot"), "root", "steps")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s.left, s.right)), "")
    return (
        prove(trees, above)
        .select(
            "row.doc_id",
            F.col("node").alias("leaf"),
            "subroot",
            "root",
            digest(siblings).alias("proof_sha256"),
            climb(F.coalesce("row.altered", "node"), F.col("steps")).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(embeddings, F.col("vec_id") % 50 == 0)
