"""Song-rating jobs: profiling, validation, level scale and text features.

Ratings arrive as messages; a resent message repeats its whole row, so every
job first keeps one row per rating_id.  A rating is valid when it is not null
and within 0-100.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.functions.impurity import entropy_from_sums, xlog2x
from ordgrove.operators import prepare
from ordgrove.session import new_table_path, write_table
from ordgrove.sources.tables import read_table

WORD_SPLIT = r"[\s\p{Z}]+"


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_ratings")


def _levels(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.rating_levels(_ratings(spark, folder))


def table_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, messages, users, artists, id spaces, rating range and time span."""
    r = _ratings(spark, folder)
    return r.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("rating_id").alias("n_messages"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("artist_id").alias("n_artists"),
        F.max("user_id").alias("max_user_id"),
        F.max("artist_id").alias("max_artist_id"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def rescale_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """0-100 ratings coarsened into consecutive levels starting at 1."""
    return _levels(spark, folder).select("rating_id", "rating", "level")


def ordinal_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Levels 1..R with their cut points and the number of ratings per level."""
    lv = _levels(spark, folder)
    scale = lv.agg(F.max("n_levels").alias("R"))
    r_value = scale.collect()[0]["R"]
    if r_value is None or r_value < 2:
        raise ValueError(f"an ordinal scale needs at least two levels, found {r_value}")
    counts = lv.groupBy("level").agg(F.count(F.lit(1)).alias("n_ratings"))
    grid = scale.select(F.explode(F.sequence(F.lit(1), F.col("R"))).alias("level"), "R")
    return (
        grid.join(counts, "level", "left")
        .select(
            F.col("level").cast("int"),
            F.when(F.col("level") > 1, F.col("level") - F.lit(0.5)).cast("double").alias("lower"),
            F.when(F.col("level") < F.col("R"), F.col("level") + F.lit(0.5)).cast("double").alias("upper"),
            F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
        )
    )


VALIDATION_CHECKS = [
    "resent_rows",
    "null_rating",
    "out_of_range",
    "unknown_user",
    "unknown_artist",
    "duplicate_model_ids",
    "bad_factor_length",
    "null_bias",
]


def validation_problems(ratings: DataFrame, model: DataFrame, rank: int = 2) -> DataFrame:
    """(check, id) for every offending rating_id or model param_id."""
    msgs = prepare.one_per_key(ratings, "rating_id")
    valid = msgs.where(F.col("rating").between(0, 100))
    users = model.where(F.col("entity") == "user").select(F.col("entity_id").alias("user_id")).distinct()
    artists = model.where(F.col("entity") == "artist").select(F.col("entity_id").alias("artist_id")).distinct()
    dup_keys = model.groupBy("entity", "entity_id").count().where(F.col("count") > 1).drop("count")

    def tag(df: DataFrame, check: str, col: str) -> DataFrame:
        return df.select(F.lit(check).alias("check"), F.col(col).cast("long").alias("id"))

    return (
        tag(msgs.where(F.col("rating").isNull()), "null_rating", "rating_id")
        .unionByName(tag(msgs.where((F.col("rating") < 0) | (F.col("rating") > 100)), "out_of_range", "rating_id"))
        .unionByName(tag(valid.join(users, "user_id", "left_anti"), "unknown_user", "rating_id"))
        .unionByName(tag(valid.join(artists, "artist_id", "left_anti"), "unknown_artist", "rating_id"))
        .unionByName(tag(model.join(dup_keys, ["entity", "entity_id"], "left_semi"), "duplicate_model_ids", "param_id"))
        .unionByName(
            tag(
                model.where(
                    F.col("entity").isin("user", "artist")
                    & (F.col("factors").isNull() | (F.size("factors") != rank))
                ),
                "bad_factor_length",
                "param_id",
            )
        )
        .unionByName(tag(model.where(F.col("bias").isNull()), "null_bias", "param_id"))
    )


def validate_ratings(
    spark: SparkSession, folder: str, max_problems: dict[str, int] | None = None
) -> DataFrame:
    """Count the problems that would corrupt training or scoring.

    Offending ids are written to a side table.  With ``max_problems`` the run
    fails when a check's count exceeds its threshold.
    """
    ratings = _ratings(spark, folder)
    model = read_table(spark, folder, "rating_model")
    problems = write_table(validation_problems(ratings, model), new_table_path(spark, "rating_problems"))
    resent = ratings.agg((F.count(F.lit(1)) - F.count_distinct("rating_id")).alias("n")).select(
        F.lit("resent_rows").alias("check"), F.col("n").cast("long")
    )
    dup_pairs = (
        model.groupBy("entity", "entity_id").count().where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit("duplicate_model_ids").alias("check"), F.col("n").cast("long"))
    )
    per_check = (
        problems.where(F.col("check") != "duplicate_model_ids")
        .groupBy("check").agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    found = resent.unionByName(dup_pairs).unionByName(per_check)
    names = spark.createDataFrame([(c,) for c in VALIDATION_CHECKS], "check string")
    out = names.join(found, "check", "left").select("check", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    if max_problems:
        counts = {r["check"]: r["n"] for r in out.collect()}
        over = {c: counts.get(c, 0) for c, limit in max_problems.items() if counts.get(c, 0) > limit}
        if over:
            raise ValueError(f"rating validation failed: {over}")
    return out


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per rater: valid ratings, distinct artists, mean rating and time span."""
    v = prepare.valid_ratings(_ratings(spark, folder))
    return v.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("artist_id").alias("n_artists"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_at").alias("first_rated"),
        F.max("rated_at").alias("last_rated"),
    )


def artist_genre_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per genre: ratings, distinct raters, mean level and level entropy."""
    lv = _levels(spark, folder)
    genres = read_table(spark, folder, "artists").select(
        "artist_id", F.lower(F.trim(F.col("genre"))).alias("genre")
    )
    joined = lv.join(genres, "artist_id", "left").withColumn(
        "genre", F.when(F.coalesce(F.col("genre"), F.lit("")) == "", F.lit("unknown")).otherwise(F.col("genre"))
    )
    per_level = joined.groupBy("genre", "level").agg(F.count(F.lit(1)).alias("c"))
    ent = per_level.groupBy("genre").agg(F.sum("c").alias("_n"), F.sum(xlog2x(F.col("c"))).alias("_s"))
    base = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("level").alias("mean_level"),
    )
    return base.join(ent, "genre").select(
        "genre", "n_ratings", "n_users", "mean_level",
        entropy_from_sums(F.col("_n"), F.col("_s")).alias("level_entropy"),
    )


def approx_artist_listeners(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Distinct raters per artist by HyperLogLog++ sketches (about 1% error)."""
    v = prepare.valid_ratings(_ratings(spark, folder))
    return v.groupBy("artist_id").agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("listeners"))


def approx_rating_quantiles(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Quartiles of each artist's ratings by mergeable quantile sketches."""
    v = prepare.valid_ratings(_ratings(spark, folder))
    q = v.groupBy("artist_id").agg(
        F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select(
        "artist_id",
        F.col("q")[0].cast("int").alias("q25"),
        F.col("q")[1].cast("int").alias("q50"),
        F.col("q")[2].cast("int").alias("q75"),
    )


def word_features(spark: SparkSession, folder: str) -> DataFrame:
    """Binary, absolute and relative word counts of every review."""
    msgs = prepare.one_per_key(_ratings(spark, folder), "rating_id").where(F.col("review").isNotNull())
    words = msgs.select(
        "rating_id",
        F.filter(F.split(F.lower(F.col("review")), WORD_SPLIT), lambda w: w != "").alias("words"),
    )
    # counted within each review: a table of all words of many reviews would not fit a task
    counts = words.select("rating_id", "words", F.size("words").alias("n_words"), F.explode(F.array_distinct("words")).alias("word")).withColumn(
        "count", F.col("n_words") - F.size(F.array_remove("words", F.col("word")))
    )
    return counts.select(
        "rating_id",
        "word",
        F.lit(1).alias("present"),
        F.col("count").cast("int"),
        (F.col("count") / F.col("n_words")).alias("relative"),
    )


def expand_ordinal(spark: SparkSession, folder: str, scheme: str = "cumulative") -> DataFrame:
    """Binary recoding of each rating level (cumulative, sequential or adjacent)."""
    lv = _levels(spark, folder)
    level, top = F.col("level"), F.col("n_levels")
    if scheme == "cumulative":
        ks = F.when(top >= 2, F.sequence(F.lit(1), top - 1)).otherwise(F.array().cast("array<int>"))
        out = lv.select("rating_id", "level", F.explode(ks).alias("k"))
        return out.select("rating_id", F.col("k").cast("int"), (F.col("level") > F.col("k")).cast("int").alias("y"))
    if scheme == "sequential":
        hi = F.least(level, top - 1)
        ks = F.when(hi >= 1, F.sequence(F.lit(1), hi)).otherwise(F.array().cast("array<int>"))
        out = lv.select("rating_id", "level", F.explode(ks).alias("k"))
        return out.select("rating_id", F.col("k").cast("int"), (F.col("level") > F.col("k")).cast("int").alias("y"))
    if scheme == "adjacent":
        pairs = F.array(
            F.struct((level - 1).alias("k"), F.lit(1).alias("y")),
            F.struct(level.alias("k"), F.lit(0).alias("y")),
        )
        out = lv.select("rating_id", "n_levels", F.inline(pairs))
        return out.where((F.col("k") >= 1) & (F.col("k") <= F.col("n_levels") - 1)).select(
            "rating_id", F.col("k").cast("int"), F.col("y").cast("int")
        )
    raise ValueError(f"unknown scheme {scheme!r}")
