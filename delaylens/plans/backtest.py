"""Replaying the test year to see whether regular retraining beats a model that is kept.

Every training period has its own vocabulary, holder counts and model, so nothing issued in
or after a tested quarter reaches the models that score it.  The delay cutoff stays the same.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import encoding
from delaylens.operators import boosting, clean, encoders, metrics, scores
from delaylens.plans.study import PermitStudy
from delaylens.session import job_dir
from delaylens.sources import sinks

#: First days of the tested quarters, and of the one after them.
QUARTERS = [*(date(S.TEST_YEAR, month, 1) for month in (1, 4, 7, 10)), date(S.TEST_YEAR + 1, 1, 1)]


def _scored_by_period(study: PermitStudy, period: tuple[date, date], tests: list[tuple[int, str]], trees: int) -> DataFrame:
    """Rows of the tested (quarter, strategy) pairs, scored by a model that learned from ``period`` alone."""
    past = study.cases.where(clean.issued_between(*period))
    vocabulary = encoders.type_vocabulary(clean.full_rows(past), study.top_k)
    counts = encoders.checkpoint_lookup(encoders.holder_counts(clean.modeling_rows(past)))
    until = QUARTERS[max(i for i, _ in tests) + 1]
    rows = study.labelled(clean.modeling_rows(study.cases.where(clean.issued_between(period[0], until))))
    features = encoding.feature_array(encoding.feature_names(vocabulary), vocabulary)
    rows = study.model_inputs(rows, counts).select(S.ISSUED, "y", features.alias("features"))
    rows = sinks.stored(study.spread(rows), job_dir(study.spark, f"backtest_features_{period[0]}_{period[1]}", study.data_dir))
    train = rows.where(clean.issued_between(*period))
    model = boosting.fit(train, "features", "y", trees=trees)
    train_n = F.lit(train.count()).cast("long").alias("train_n")
    parts = []
    for i, strategy in tests:
        scored = boosting.predict_proba(model, rows.where(clean.issued_between(QUARTERS[i], QUARTERS[i + 1])), "features")
        parts.append(scored.select(F.lit(QUARTERS[i]).alias("test_quarter"), F.lit(strategy).alias("strategy"), train_n, "y", "proba"))
    return functools.reduce(DataFrame.unionByName, parts)


def retrain_backtest(spark: SparkSession, data_dir: str, trees: int = S.GBT_TREES) -> DataFrame:
    """Per test quarter, metrics of the model kept from the training year and of one refitted on the last 12 months."""
    study = PermitStudy(spark, data_dir)
    kept = (date(S.TRAIN_YEAR, 1, 1), date(S.TRAIN_YEAR + 1, 1, 1))
    tests: dict[tuple[date, date], list[tuple[int, str]]] = {}
    for i, quarter in enumerate(QUARTERS[:-1]):
        for strategy, period in (("frozen", kept), ("retrained", (quarter.replace(year=quarter.year - 1), quarter))):
            tests.setdefault(period, []).append((i, strategy))
    study.cutoff  # Computed once, before the threads ask for it.
    with ThreadPoolExecutor(max_workers=boosting.fits_at_once(study.train_modeling, len(tests))) as pool:
        parts = list(pool.map(lambda p: _scored_by_period(study, p, tests[p], trees), tests))
    scored = sinks.stored(functools.reduce(DataFrame.unionByName, parts), job_dir(spark, "backtest_scores", data_dir))
    by = ["test_quarter", "strategy", "train_n"]
    judged = metrics.classification_metrics(scored.withColumn("pred", scores.decide(F.col("proba"), S.THRESHOLD)), by)
    return judged.join(metrics.roc_auc(scored, by).select(*by, "roc_auc"), by).select(
        "test_quarter", "strategy", "train_n", F.col("n").alias("test_n"), ((F.col("tp") + F.col("fn")) / F.col("n")).alias("delay_rate"),
        "accuracy", "precision", "recall", "roc_auc",
    )
