"""Readers and writers: files written here read back to the same rows."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordgrove.operators import evaluate, prepare
from ordgrove.sources import csv, export
from ordgrove.sources.tables import COVER_PLOTS, read_table


def test_labeled_csv_with_label_first_and_gzip(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "balance.csv.gz")
    # made-up balance-scale rows, label first, one quoted
    with gzip.open(path, "wt") as fh:
        fh.write("L,5,5,1,1\n'R',1,1,5,5\nB,2,2,2,2\n")
    schema = T.StructType([T.StructField("label", T.StringType())] + [T.StructField(c, T.IntegerType()) for c in ("lw", "ld", "rw", "rd")])
    df = csv.read_labeled_csv(spark, path, schema)
    assert df.columns[-1] == "label"
    assert sorted(r["label"] for r in df.collect()) == ["B", "L", "R"]


def test_experiment_log_with_decimal_commas(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "runs.csv")
    # a made-up experiment log in the ';' and decimal-comma layout
    with open(path, "w") as fh:
        fh.write("Function;Epochs;Time taken;Accuracy\n Log ;5;12,3456;0,51\nnorm;1;;0.4\ngumbel;2;abc;0,3\n")
    rows = {r["function"]: r for r in csv.read_experiments(spark, path).collect()}
    assert rows["log"]["seconds"] == 12.3456 and rows["log"]["accuracy"] == 0.51
    assert rows["norm"]["seconds"] is None and rows["norm"]["accuracy"] == 0.4
    assert rows["gumbel"]["seconds"] is None


def test_json_lines_round_trip(spark, sf_small):
    plots = read_table(spark, sf_small, "cover_plots")
    path = os.path.join(tempfile.mkdtemp(), "json")
    export.write_json_lines(plots, path)
    back = export.read_json_lines(spark, path, COVER_PLOTS)
    assert back.exceptAll(plots).count() == 0 and plots.exceptAll(back).count() == 0


def test_gzip_csv_ingest_is_splittable_parquet(spark):
    folder = tempfile.mkdtemp()
    src = os.path.join(folder, "ratings.csv.gz")
    # made-up ratings
    with gzip.open(src, "wt") as fh:
        fh.write("".join(f"{u},{i},{(u * i) % 101}\n" for u in range(1, 30) for i in range(1, 20)))
    out = export.ingest_gzip_csv(spark, src, os.path.join(folder, "parquet"), csv.RATINGS_CSV, partitions=4)
    assert out.count() == 29 * 19
    assert out.agg(F.max("rating")).collect()[0][0] <= 100


def test_rebase_and_metrics(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 3, 2), (3, 3, None)], "row_id int, level int, prediction int")
    assert [r["level"] for r in prepare.rebase_codes(df, ["level"]).orderBy("row_id").collect()] == [0, 2, 2]
    acc = evaluate.accuracy(df, "level").collect()[0]
    assert acc["accuracy"] == 1 / 3
    assert abs(evaluate.holdout_error(df, "level").collect()[0]["error"] - 2 / 3) < 1e-12
    assert evaluate.rmse(df.where(F.col("prediction").isNotNull())).collect()[0]["rmse"] == (0.5) ** 0.5


def test_validation_fails_over_threshold(spark, sf_small):
    import pytest

    from ordgrove.plans import ratings

    counts = {r["check"]: r["n"] for r in ratings.validate_ratings(spark, sf_small).collect()}
    assert set(counts) == set(ratings.VALIDATION_CHECKS)
    assert ratings.validate_ratings(spark, sf_small, {"null_rating": counts["null_rating"]}).count() == 8
    with pytest.raises(ValueError):
        ratings.validate_ratings(spark, sf_small, {"null_rating": counts["null_rating"] - 1})
