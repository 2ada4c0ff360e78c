"""Ingestion jobs: typed, de-duplicated tables with quarantined rows.

Each job reads a source with a declared schema, keeps one row per message
key, routes unusable rows to a quarantine table with a reason, and writes the
clean table.  Output folders are written whole in one job per table, so a
rerun after a stop replaces partial output instead of appending twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordgrove.operators.prepare import MISSING_MARK, indicator_code, one_per_key
from ordgrove.sources.tables import (
    COVER_MEASUREMENTS,
    CREDIT_APPLICATIONS,
    SOIL_FAMILY,
    WILDERNESS_FAMILY,
    family_columns,
)

CREDIT_MISSING_MARK_COLUMNS = ["a1", "a4", "a5", "a6", "a7"]
CREDIT_LABELS = ["+", "-"]


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` in ``fmt`` with a declared schema (no inference)."""
    reader = spark.read.schema(schema).options(**options)
    return reader.format(fmt).load(path)


def read_labeled_csv(spark: SparkSession, path: str, schema: T.StructType, **options) -> DataFrame:
    """Headerless CSV (plain or gzipped) in the column order of ``schema``."""
    return spark.read.schema(schema).option("header", "false").options(**options).csv(path)


def split_quarantine(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``) for a null-or-text reason."""
    tagged = df.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, bad


def write_pair(clean: DataFrame, bad: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean and quarantine tables under ``out_dir``; return the clean one."""
    clean_path = os.path.join(out_dir, "clean")
    clean.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return clean.sparkSession.read.parquet(clean_path)


def clean_song_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per rating_id; null or out-of-range ratings quarantined."""
    msgs = one_per_key(raw, "rating_id")
    reason = (
        F.when(F.col("rating").isNull(), F.lit("null rating"))
        .when((F.col("rating") < 0) | (F.col("rating") > 100), F.lit("out of range"))
    )
    clean, bad = split_quarantine(msgs, reason)
    clean = clean.withColumn("platform", F.lower(F.trim(F.col("platform"))))
    return clean, bad


def clean_credit_applications(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per app_id; '?' read as null; rows with an unknown label quarantined."""
    apps = one_per_key(raw, "app_id").withColumns(
        {c: F.when(F.col(c) == F.lit(MISSING_MARK), F.lit(None)).otherwise(F.col(c)) for c in CREDIT_MISSING_MARK_COLUMNS}
    )
    reason = F.when(~F.coalesce(F.col("label").isin(*CREDIT_LABELS), F.lit(False)), F.lit("unknown label"))
    clean, bad = split_quarantine(apps, reason)
    return clean.select(*[f.name for f in CREDIT_APPLICATIONS.fields]), bad


def clean_cover_plots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per plot_id with indicator families folded into codes.

    A plot whose wilderness or soil indicators do not hold exactly one 1 goes
    to quarantine with the reason.
    """
    plots = one_per_key(raw, "plot_id")
    wa = indicator_code(family_columns(WILDERNESS_FAMILY))
    soil = indicator_code(family_columns(SOIL_FAMILY))
    coded = plots.withColumns({"wilderness_area": wa, "soil_type": soil})
    reason = F.concat_ws(
        "; ",
        F.when(F.col("wilderness_area").isNull(), F.lit("wilderness indicators not exactly one")),
        F.when(F.col("soil_type").isNull(), F.lit("soil indicators not exactly one")),
    )
    reason = F.when(reason != "", reason)
    clean, bad = split_quarantine(coded, reason)
    compact = clean.select("plot_id", *COVER_MEASUREMENTS, "wilderness_area", "soil_type", "cover_type")
    return compact, bad.drop("wilderness_area", "soil_type")
