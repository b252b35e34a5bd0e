"""Logged model scores: picking the current score and applying a threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def current_scores(
    predictions: DataFrame,
    key: tuple[str, ...] = ("approval_id", "model_name"),
    time_col: str = "scored_at",
    tie_col: str = "prediction_id",
    score_col: str = "proba",
) -> DataFrame:
    """The latest score per key (ties: the larger ``tie_col``); NULL scores mean unscored.

    One hash aggregation with ``max_by`` instead of a window: partial
    aggregation keeps a single candidate per key on each task before the
    shuffle, so re-scored keys never pile up in one task.
    """
    latest = F.max_by(F.col(score_col), F.struct(F.col(time_col), F.col(tie_col)))
    return (
        predictions.groupBy(*key)
        .agg(latest.alias(score_col))
        .where(F.col(score_col).isNotNull())
    )


def decide(score: Column, threshold: float | Column) -> Column:
    """1 when the score reaches the threshold (equality counts as 1), else 0."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(score >= thr, F.lit(1)).otherwise(F.lit(0))
