"""Calibration jobs for the deployed v2 scores, fitted on the training year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.operators import calibration
from delaylens.plans.study import PermitStudy

CALIBRATED_MODEL = "v2"
# The last two months of the training year are held out to choose a calibrator.
HOLDOUT_START = dt.datetime(2024, 11, 1)


def _train_scored(study: PermitStudy) -> DataFrame:
    return study.scored_logged(study.train_modeling, CALIBRATED_MODEL)


def isotonic_calibration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best non-decreasing map from v2 score to observed delay rate on the training year."""
    study = PermitStudy(spark, data_dir)
    scored = _train_scored(study)
    model = calibration.fit_isotonic(scored)
    groups = calibration.score_groups(scored)
    return calibration.apply_isotonic(model, groups).select("proba", "n", "observed", "calibrated")


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-parameter sigmoid correction of v2 scores, with the Brier score before and after."""
    study = PermitStudy(spark, data_dir)
    scored = _train_scored(study)
    fitted = calibration.fit_sigmoid(scored)
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        calibration.brier(scored, F.col("proba")).alias("brier_raw"),
        calibration.brier(scored, fitted.apply(F.col("proba"))).alias("brier_calibrated"),
    ).select("n", F.lit(fitted.a).alias("a"), F.lit(fitted.b).alias("b"), "brier_raw", "brier_calibrated")


def select_calibrator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose raw, isotonic or sigmoid calibration by Brier score on the training year's last two months.

    Maps are fitted on issue dates before the holdout and scored on it; the
    smallest Brier score wins (ties: raw, then isotonic).
    """
    study = PermitStudy(spark, data_dir)
    scored = _train_scored(study)
    start = F.lit(str(HOLDOUT_START)).cast("timestamp_ntz")
    fit = scored.where(F.col(S.ISSUED) < start)
    holdout = scored.where(F.col(S.ISSUED) >= start)
    iso = calibration.fit_isotonic(fit)
    sig = calibration.fit_sigmoid(fit)
    with_iso = calibration.apply_isotonic(iso, holdout.select("proba", "y"), out="_iso")
    briers = with_iso.agg(
        F.count(F.lit(1)).alias("holdout_n"),
        calibration.brier(with_iso, F.col("proba")).alias("raw"),
        calibration.brier(with_iso, F.col("_iso")).alias("isotonic"),
        calibration.brier(with_iso, sig.apply(F.col("proba"))).alias("sigmoid"),
    )
    methods = ["raw", "isotonic", "sigmoid"]
    long = briers.select(
        "holdout_n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("order"), F.lit(m).alias("method"), F.col(m).alias("brier")) for i, m in enumerate(methods)])).alias("_m"),
    ).select("_m.order", "_m.method", "holdout_n", "_m.brier")
    best = long.orderBy(F.col("brier").asc_nulls_last(), F.col("order").asc()).limit(1).select(F.col("method").alias("_best"))
    return long.join(F.broadcast(best), F.col("method") == F.col("_best"), "left").select(
        "method", "holdout_n", "brier", F.col("_best").isNotNull().alias("chosen")
    )
