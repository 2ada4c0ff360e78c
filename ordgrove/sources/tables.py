"""Declared schemas of the modelling tables and a reader for a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SONG_RATINGS = T.StructType(
    [
        T.StructField("rating_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("artist_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("platform", T.StringType()),
        T.StructField("review", T.StringType()),
    ]
)

CREDIT_FEATURES = [f"a{i}" for i in range(1, 16)]
CREDIT_NUMERIC = ["a2", "a3", "a8", "a11", "a14", "a15"]
_CREDIT_TYPES = {
    "a2": T.DoubleType(), "a3": T.DoubleType(), "a8": T.DoubleType(),
    "a11": T.IntegerType(), "a14": T.IntegerType(), "a15": T.IntegerType(),
}
CREDIT_APPLICATIONS = T.StructType(
    [T.StructField("app_id", T.LongType())]
    + [T.StructField(c, _CREDIT_TYPES.get(c, T.StringType())) for c in CREDIT_FEATURES]
    + [T.StructField("label", T.StringType())]
)

COVER_MEASUREMENTS = [
    "elevation", "aspect", "slope", "hdhydro", "vdhydro", "hdroadways",
    "hillshade_9am", "hillshade_noon", "hillshade_3pm", "hdfirepoints",
]
_COVER_INT_MEASUREMENTS = {"hillshade_9am", "hillshade_noon", "hillshade_3pm"}
WILDERNESS_FAMILY = ("wa", 4)
SOIL_FAMILY = ("soil_type", 40)


def family_columns(family: tuple[str, int]) -> list[str]:
    """Column names of a numbered indicator family, e.g. wa_1..wa_4."""
    prefix, size = family
    return [f"{prefix}_{k}" for k in range(1, size + 1)]


def cover_schema() -> T.StructType:
    """The 55-column cover-plot schema, generated from its column families."""
    fields = [T.StructField("plot_id", T.LongType())]
    for c in COVER_MEASUREMENTS:
        kind = T.IntegerType() if c in _COVER_INT_MEASUREMENTS else T.DoubleType()
        fields.append(T.StructField(c, kind))
    for c in family_columns(WILDERNESS_FAMILY) + family_columns(SOIL_FAMILY):
        fields.append(T.StructField(c, T.IntegerType()))
    fields.append(T.StructField("cover_type", T.IntegerType()))
    return T.StructType(fields)


COVER_PLOTS = cover_schema()
COVER_FEATURES = [f.name for f in COVER_PLOTS.fields[1:-1]]

ARTISTS = T.StructType(
    [
        T.StructField("artist_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("debut_year", T.IntegerType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

RATING_MODEL = T.StructType(
    [
        T.StructField("param_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("entity_id", T.LongType()),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
    ]
)

FOREST_NODES = T.StructType(
    [
        T.StructField("node_id", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("branch_value", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("split_feature", T.StringType()),
        T.StructField("prediction", T.StringType()),
    ]
)

BALANCE_FEATURES = ["left_weight", "left_distance", "right_weight", "right_distance"]
BALANCE_TRIALS = T.StructType(
    [T.StructField("trial_id", T.LongType()), T.StructField("label", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in BALANCE_FEATURES]
)

TRAINING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("function", T.StringType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("time_taken", T.StringType()),
        T.StructField("accuracy", T.StringType()),
    ]
)

SCHEMAS = {
    "song_ratings": SONG_RATINGS,
    "artists": ARTISTS,
    "rating_model": RATING_MODEL,
    "credit_applications": CREDIT_APPLICATIONS,
    "forest_nodes": FOREST_NODES,
    "cover_plots": COVER_PLOTS,
    "balance_trials": BALANCE_TRIALS,
    "training_runs": TRAINING_RUNS,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, projected onto its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
