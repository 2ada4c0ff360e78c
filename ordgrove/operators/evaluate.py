"""Evaluation of scored rows: accuracy, error rate and RMSE, optionally per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """Share of rows whose prediction equals the label; a null prediction counts as wrong."""
    hit = F.coalesce(F.col(label) == F.col(prediction), F.lit(False)).cast("double")
    return scored.groupBy(*(by or [])).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def holdout_error(scored: DataFrame, label: str = "label", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """Share of rows whose prediction differs from the label (1 - accuracy)."""
    return accuracy(scored, label, prediction, by).select(
        *(by or []), "n", (F.lit(1.0) - F.col("accuracy")).alias("error")
    )


def rmse(scored: DataFrame, label: str = "level", prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """Root mean squared difference between predicted and observed levels."""
    d = (F.col(prediction) - F.col(label)).cast("double")
    return scored.groupBy(*(by or [])).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(d * d)).alias("rmse"))
