"""Plan checks: JVM-side expressions, pruned scans, no window over input rows."""

from pyspark.sql import functions as F

from ordgrove.operators import ordinal, prepare, stats
from ordgrove.plans import credit, ratings
from ordgrove.sources.tables import CREDIT_FEATURES, read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pushed_filters(scan: str) -> str:
    return scan.split("PushedFilters: [")[1].split("]")[0]


def test_scoring_stays_in_the_jvm_and_prunes_columns(spark, sf_small):
    levels = prepare.rating_levels(read_table(spark, sf_small, "song_ratings"))
    scored = ordinal.with_log_probability(ordinal.scored(levels, read_table(spark, sf_small, "rating_model")), "norm")
    out = scored.select("rating_id", "chi", "log_p")
    plan = plan_of(out)
    assert not any(node in plan for node in PYTHON_NODES)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "rating_id" in line][0]
    assert "review" not in scan and "platform" not in scan


def test_split_statistics_use_no_python_and_no_row_window(spark, sf_small):
    binned, _ = credit.credit_features(spark, sf_small)
    scores = stats.feature_scores(stats.cells(binned, CREDIT_FEATURES))
    plan = plan_of(scores)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "Window" not in plan
    # partial aggregation happens before the shuffle
    assert "partial_sum" in plan


def test_rating_profiles_filter_at_the_scan(spark, sf_small):
    plan = plan_of(ratings.user_activity(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(rating,0)" in pushed_filters(scan)
    assert "review" not in scan


def test_no_review_text_is_shuffled_for_review_flags(spark, sf_small):
    levels = prepare.rating_levels(read_table(spark, sf_small, "song_ratings"))
    plan = plan_of(levels.select("rating_id", "level", "has_review"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert all("GreaterThanOrEqual(rating,0)" in pushed_filters(scan) for scan in scans)
    aggregates = [line for line in plan.splitlines() if "Aggregate" in line]
    assert aggregates and not any("first(review#" in line for line in aggregates)


def test_words_are_counted_within_their_review(spark, sf_small):
    counted = ratings.word_features(spark, sf_small)
    aggregates = [line for line in plan_of(counted).splitlines() if "Aggregate" in line]
    assert aggregates and not any("word#" in line for line in aggregates)  # only copies of ratings are removed
    sums = counted.groupBy("rating_id").agg(F.sum("relative").alias("total"), F.count_distinct("word").alias("n_words"), F.count("*").alias("n"))
    assert sums.where("abs(total - 1) > 1e-9 OR n_words <> n").count() == 0 < sums.count()
