"""Row preparation shared by the jobs: de-duplication, validity, levels, features.

Every table that may hold resent copies is reduced to one row per message key
with a keyed aggregate, which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgrove.functions import binning
from ordgrove.sources.tables import (
    COVER_MEASUREMENTS,
    CREDIT_FEATURES,
    CREDIT_NUMERIC,
    SOIL_FAMILY,
    WILDERNESS_FAMILY,
    family_columns,
)

MISSING_MARK = "?"


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; rows sharing a key are copies, so any one stands."""
    return df.dropDuplicates([key])


# ---------------------------------------------------------------- ratings

def valid_ratings(ratings: DataFrame) -> DataFrame:
    """One row per rating_id with a rating that is not null and within 0-100.

    Ratings are filtered first, so that the scan can skip invalid ones.
    """
    return one_per_key(ratings.where(F.col("rating").between(0, 100)), "rating_id")


def raw_level(rating: Column) -> Column:
    """round-half-to-even((rating - 1) / 20) before the shift to start at 1."""
    return F.bround((rating.cast("double") - F.lit(1.0)) / F.lit(20.0), 0).cast("int")


def rating_levels(ratings: DataFrame) -> DataFrame:
    """Valid ratings with ``level``, ``n_levels`` and ``has_review`` (1 when a review is present).

    ``has_review`` is found before copies are removed, so no review text is shuffled for it.
    """
    valid = ratings.where(F.col("rating").between(0, 100))
    reviewed = valid.withColumn("has_review", F.when(F.col("review").isNotNull(), 1).otherwise(0))
    return with_levels(one_per_key(reviewed, "rating_id"), valid)


def with_levels(valid: DataFrame, scale_of: DataFrame | None = None) -> DataFrame:
    """Add ``level`` (consecutive from 1) and ``n_levels`` (R) to valid ratings.

    The shift and R come from one global aggregate of a single row, joined
    back as a broadcast scalar.  ``scale_of`` may give the same ratings with
    copies still in them, which spares removing the copies twice.
    """
    raw = valid.withColumn("_raw", raw_level(F.col("rating")))
    least_and_most = (F.min(raw_level(F.col("rating"))).alias("_lo"), F.max(raw_level(F.col("rating"))).alias("_hi"))
    extent = (valid if scale_of is None else scale_of).agg(*least_and_most)
    out = raw.crossJoin(F.broadcast(extent))
    return out.withColumns(
        {
            "level": (F.col("_raw") - F.col("_lo") + 1).cast("int"),
            "n_levels": (F.col("_hi") - F.col("_lo") + 1).cast("int"),
        }
    ).drop("_raw", "_lo", "_hi")


def fixed_level(rating: Column) -> Column:
    """The level scale of the full 0-100 range (a rating of 11 or less present)."""
    return (raw_level(rating) + 1).cast("int")


def with_artist_features(levels: DataFrame, artists: DataFrame) -> DataFrame:
    """Join artist popularity to the rows of ``rating_levels``."""
    return levels.join(artists.select("artist_id", "popularity"), "artist_id", "inner")


# ---------------------------------------------------------------- credit

def credit_applications(raw: DataFrame) -> DataFrame:
    """One row per app_id, with the missing-value mark '?' read as null."""
    df = one_per_key(raw, "app_id")
    text_cols = [c for c in CREDIT_FEATURES if c not in CREDIT_NUMERIC]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(MISSING_MARK), F.lit(None)).otherwise(F.col(c)) for c in text_cols}
    )


def credit_edges(apps: DataFrame, n_edges: int = 10, cols: list[str] | None = None) -> DataFrame:
    """Equal-width edges of the numeric credit columns (one row per column)."""
    return binning.fit_edges(apps, cols or CREDIT_NUMERIC, n_edges)


def credit_binned(apps: DataFrame, bins: DataFrame) -> DataFrame:
    """Credit rows with every feature as text, numeric ones replaced by their bin."""
    edges = binning.edges_by_feature(bins)
    out = binning.apply_edges(apps, edges, as_text=True)
    return out.select("app_id", *[F.col(c).cast("string").alias(c) for c in CREDIT_FEATURES], "label")


# ---------------------------------------------------------------- cover

def indicator_code(cols: list[str]) -> Column:
    """k where exactly the k-th indicator is 1 and the others 0, else null."""
    ones = None
    zeros = None
    code = None
    for k, c in enumerate(cols, start=1):
        is_one = F.when(F.col(c) == 1, 1).otherwise(0)
        is_zero = F.when(F.col(c) == 0, 1).otherwise(0)
        ones = is_one if ones is None else ones + is_one
        zeros = is_zero if zeros is None else zeros + is_zero
        term = F.when(F.col(c) == 1, F.lit(k))
        code = term if code is None else F.coalesce(code, term)
    valid = (ones == 1) & (zeros == len(cols) - 1)
    return F.when(valid, code).cast("int")


def cover_compact(plots: DataFrame) -> DataFrame:
    """Cover plots with the indicator families folded into two codes."""
    return plots.select(
        "plot_id",
        *COVER_MEASUREMENTS,
        indicator_code(family_columns(WILDERNESS_FAMILY)).alias("wilderness_area"),
        indicator_code(family_columns(SOIL_FAMILY)).alias("soil_type"),
        "cover_type",
    )


# ---------------------------------------------------------------- generic

def select_features(df: DataFrame, label: str, cols: list[str], keep: list[str] | None = None) -> DataFrame:
    """The chosen features with the label last (and any ``keep`` columns first)."""
    if label in cols:
        raise ValueError("the label cannot be a feature")
    return df.select(*(keep or []), *cols, label)


def rebase_codes(df: DataFrame, cols: list[str], offset: int = 1) -> DataFrame:
    """Shift integer codes, e.g. one-based labels and ids to zero-based."""
    return df.withColumns({c: F.col(c) - F.lit(offset) for c in cols})


def assemble_vectors(df: DataFrame, cols: list[str], label: str, out: str = "features") -> DataFrame:
    """Numeric feature vector and a zero-based double label for Spark ML."""
    from pyspark.ml.feature import StringIndexer, VectorAssembler

    vec = VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)
    indexer = StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="alphabetAsc")
    return indexer.fit(vec).transform(vec)


def filter_branch(df: DataFrame, feature: str, value) -> DataFrame:
    """Rows whose feature equals ``value``; a null value selects the null branch."""
    return df.where(F.col(feature).eqNullSafe(F.lit(value)))
