"""Factor training by blocks of parameters that share no rating."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordgrove.operators import prepare
from ordgrove.plans.backtest import backtest_rating_model
from ordgrove.sources.tables import read_table


@pytest.fixture(scope="module")
def levels(spark, sf_small):
    rows = prepare.rating_levels(read_table(spark, sf_small, "song_ratings"))
    return rows.select("rating_id", "user_id", "artist_id", "level", "n_levels").cache()


def test_months_are_predicted_from_earlier_ones(spark, sf_small):
    rows = backtest_rating_model(spark, sf_small).toPandas()
    valid = prepare.valid_ratings(read_table(spark, sf_small, "song_ratings"))
    first = valid.agg(F.min("received_at")).first()[0]
    later = valid.where((F.month("received_at") != first.month) | (F.year("received_at") != first.year)).count()
    assert rows["rating_id"].is_unique and len(rows) == later
    assert rows["level"].between(1, 6).all() and rows["prediction"].between(1, 6).all()
    assert (rows["level"] == rows["prediction"]).mean() > 0.9 * rows["level"].value_counts(normalize=True).max()
