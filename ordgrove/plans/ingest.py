"""Ingestion and export jobs over the raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.functions import binning
from ordgrove.operators import prepare, stats
from ordgrove.plans.credit import N_EDGES
from ordgrove.session import new_table_path
from ordgrove.sources import export, ingest
from ordgrove.sources.tables import (
    COVER_MEASUREMENTS,
    COVER_PLOTS,
    CREDIT_APPLICATIONS,
    SONG_RATINGS,
    table_path,
)


def ingest_song_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean ratings table (one row per message) plus quarantined ratings."""
    raw = ingest.read_with_schema(spark, table_path(folder, "song_ratings"), SONG_RATINGS)
    clean, bad = ingest.clean_song_ratings(raw)
    return ingest.write_pair(clean, bad, new_table_path(spark, "song_ratings_ingest"))


def ingest_credit_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated applications with '?' read as null."""
    raw = ingest.read_with_schema(spark, table_path(folder, "credit_applications"), CREDIT_APPLICATIONS)
    clean, bad = ingest.clean_credit_applications(raw)
    return ingest.write_pair(clean, bad, new_table_path(spark, "credit_applications_ingest"))


def ingest_cover_plots(spark: SparkSession, folder: str) -> DataFrame:
    """Compact cover table with wilderness and soil codes; malformed plots quarantined."""
    raw = ingest.read_with_schema(spark, table_path(folder, "cover_plots"), COVER_PLOTS)
    clean, bad = ingest.clean_cover_plots(raw)
    return ingest.write_pair(clean, bad, new_table_path(spark, "cover_plots_ingest"))


def export_cover_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write every cover row as JSON Lines and return the folder read back."""
    raw = ingest.read_with_schema(spark, table_path(folder, "cover_plots"), COVER_PLOTS)
    path = os.path.join(new_table_path(spark, "cover_plots_json"), "json")
    export.write_json_lines(raw, path)
    return export.read_json_lines(spark, path, COVER_PLOTS)


def cover_feature_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Cover attributes ranked by information gain about cover type."""
    raw = ingest.read_with_schema(spark, table_path(folder, "cover_plots"), COVER_PLOTS)
    compact = prepare.cover_compact(prepare.one_per_key(raw, "plot_id"))
    edges = binning.edges_by_feature(binning.fit_edges(compact, COVER_MEASUREMENTS, N_EDGES))
    binned = binning.apply_edges(compact, edges)
    features = COVER_MEASUREMENTS + ["wilderness_area", "soil_type"]
    cells = stats.cells(binned, features, "cover_type")
    scores = stats.feature_scores(cells)
    return stats.rank_by_score(scores, "gain").select("feature", "gain", "rank")
