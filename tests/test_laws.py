"""Laws that results must obey on tables with nulls, repeated rows and late messages."""

import pytest

from ordgrove.functions.stats_dist import betainc
from ordgrove.operators import sampling
from ordgrove.sources.tables import read_table
from ordgrove.streaming import scoring
from tests.test_streaming import split_in_arrival_order


@pytest.mark.parametrize("n", [10, 90, 470])
def test_exact_split_is_exact(spark, n):
    parts = sampling.exact_split(spark.range(n), "id", 0.7, seed=1)
    assert parts.where("part = 'train'").count() == n * 7 // 10


def test_scores_survive_files_out_of_order(spark, sf_small, tmp_path):
    import os

    src = split_in_arrival_order(spark, sf_small)
    for k, name in enumerate(sorted(os.listdir(src), reverse=True)):  # the latest messages come first
        os.utime(f"{src}/{name}", (1_700_000_000 + k, 1_700_000_000 + k))
    model = read_table(spark, sf_small, "rating_model")
    scoring.run_stream_scoring(spark, src, model, str(tmp_path), max_files_per_trigger=1)
    found = scoring.predictions(spark, str(tmp_path))
    valid = read_table(spark, sf_small, "song_ratings").where("rating BETWEEN 0 AND 100").select("rating_id").distinct()
    assert found.count() == valid.count()
    assert valid.join(found, "rating_id", "left_anti").count() == 0


def test_incomplete_beta_known_values():
    assert betainc(1, 1, 0.3) == pytest.approx(0.3, abs=1e-14)
    assert betainc(2, 3, 0.5) == pytest.approx(11 / 16, abs=1e-14)
    assert betainc(0.5, 0.5, 0.5) == pytest.approx(0.5, abs=1e-12)
