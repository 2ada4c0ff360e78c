"""Streaming jobs over the rating messages, run until the available input is consumed.

Each keeps its results and its progress in the folder ``out``: name the folder of
an earlier run to go on where it stopped; by default a run starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordgrove.session import new_table_path
from ordgrove.sources.tables import read_table, table_path
from ordgrove.streaming import hourly, scoring, upsert


def stream_rating_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each user's current rating of each artist, merged from the message stream."""
    out = out or new_table_path(spark, "current_ratings")
    upsert.run_rating_upsert(spark, table_path(folder, "song_ratings"), out)
    return upsert.current_ratings(spark, out)


def stream_artist_hourly(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hourly counts and mean ratings per artist with a ten-day lateness allowance."""
    out = out or new_table_path(spark, "artist_hourly")
    hourly.run_artist_hourly(spark, table_path(folder, "song_ratings"), out)
    return hourly.artist_hours(spark, out)


def stream_score_ratings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Level, latent score and predicted level for every arriving valid rating."""
    out = out or new_table_path(spark, "stream_scores")
    scoring.run_stream_scoring(spark, table_path(folder, "song_ratings"), read_table(spark, folder, "rating_model"), out)
    return scoring.predictions(spark, out)
