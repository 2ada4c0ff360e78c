"""Stream jobs give the batch answer whatever the micro-batch cuts, and survive restarts."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordgrove.sources.tables import read_table
from ordgrove.streaming import hourly, scoring, upsert


def split_in_arrival_order(spark, folder, parts=4):
    """Copy the rating messages into ``parts`` files ordered by arrival time."""
    # a test-sized table: one ordered window is fine here
    ratings = read_table(spark, folder, "song_ratings").withColumn(
        "_p", F.ntile(parts).over(Window.orderBy("received_at", "rating_id"))
    )
    root = tempfile.mkdtemp(prefix="ratings-stream-")
    stage = os.path.join(root, "stage")
    ratings.write.partitionBy("_p").parquet(stage)
    src = os.path.join(root, "src")
    os.makedirs(src)
    for k in range(1, parts + 1):
        part_dir = os.path.join(stage, f"_p={k}")
        for j, name in enumerate(sorted(f for f in os.listdir(part_dir) if f.endswith(".parquet"))):
            dst = os.path.join(src, f"part-{k:03d}-{j:03d}.parquet")
            os.rename(os.path.join(part_dir, name), dst)
            os.utime(dst, (1_700_000_000 + k * 100 + j, 1_700_000_000 + k * 100 + j))
    return src


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_independent_of_batch_cuts(spark, sf_small):
    src = split_in_arrival_order(spark, sf_small)
    whole, cut = tempfile.mkdtemp(), tempfile.mkdtemp()
    upsert.run_rating_upsert(spark, src, whole)
    upsert.run_rating_upsert(spark, src, cut, max_files_per_trigger=1)
    a, b = upsert.current_ratings(spark, whole), upsert.current_ratings(spark, cut)
    assert _rows(a) == _rows(b)
    # a restart on the same checkpoint reads nothing twice
    upsert.run_rating_upsert(spark, src, cut, max_files_per_trigger=1)
    assert _rows(upsert.current_ratings(spark, cut)) == _rows(a)


def test_resent_messages_change_nothing(spark, sf_small):
    src = split_in_arrival_order(spark, sf_small, parts=2)
    out = tempfile.mkdtemp()
    upsert.run_rating_upsert(spark, src, out, max_files_per_trigger=1)
    before = _rows(upsert.current_ratings(spark, out))
    # replay every message of the first file as a new, later file
    first = sorted(f for f in os.listdir(src) if f.startswith("part-001"))[0]
    again = os.path.join(src, "part-999-resend.parquet")
    with open(os.path.join(src, first), "rb") as fh, open(again, "wb") as out_fh:
        out_fh.write(fh.read())
    os.utime(again, (1_800_000_000, 1_800_000_000))
    upsert.run_rating_upsert(spark, src, out, max_files_per_trigger=1)
    assert _rows(upsert.current_ratings(spark, out)) == before


def test_hourly_is_independent_of_batch_cuts(spark, sf_small):
    src = split_in_arrival_order(spark, sf_small)
    whole, cut = tempfile.mkdtemp(), tempfile.mkdtemp()
    hourly.run_artist_hourly(spark, src, whole)
    hourly.run_artist_hourly(spark, src, cut, max_files_per_trigger=1)
    assert _rows(hourly.artist_hours(spark, whole)) == _rows(hourly.artist_hours(spark, cut))
    assert hourly.dropped_late(spark, whole) == hourly.dropped_late(spark, cut)


def test_stream_scoring_writes_each_rating_once(spark, sf_small):
    src = split_in_arrival_order(spark, sf_small)
    out = tempfile.mkdtemp()
    model = read_table(spark, sf_small, "rating_model")
    scoring.run_stream_scoring(spark, src, model, out, max_files_per_trigger=1)
    scoring.run_stream_scoring(spark, src, model, out, max_files_per_trigger=1)
    preds = scoring.predictions(spark, out)
    assert preds.count() == preds.select("rating_id").distinct().count()
