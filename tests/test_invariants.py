"""Invariants: results do not depend on partitioning, and the two encoders agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import encoding
from delaylens.functions import values as V
from delaylens.operators import metrics, rates, scenarios
from delaylens.plans.study import PermitStudy
from tests.conftest import rows_of


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_aggregates_do_not_depend_on_partitioning(spark, sf001, partitions):
    study = PermitStudy(spark, sf001)
    scored = study.test_scored_logged().repartition(partitions)
    baseline = study.test_scored_logged().coalesce(1)
    assert rows_of(metrics.roc_auc(scored, ["model_name"])) == rows_of(metrics.roc_auc(baseline, ["model_name"]))
    assert rows_of(metrics.threshold_sweep(scored, ["model_name"], S.FORM_THRESHOLDS)) == rows_of(
        metrics.threshold_sweep(baseline, ["model_name"], S.FORM_THRESHOLDS)
    )
    train = study.collapsed(study.labelled(study.train_modeling))
    assert rows_of(rates.base_rates(train.repartition(partitions))) == rows_of(rates.base_rates(train.coalesce(1)))


def test_what_if_encoding_equals_the_feature_matrix(spark, sf001):
    study = PermitStudy(spark, sf001)
    names = encoding.feature_names(study.vocabulary)
    inputs = study.model_inputs(study.modeling())
    recorded = inputs.select(S.ID, encoding.feature_array(names, study.vocabulary).alias("features"))
    # The same approvals written as what-if cases: every field given explicitly.
    as_cases = inputs.select(
        F.col(S.ID).alias("scenario_id"),
        F.col(S.TYPE).alias("approval_type"),
        F.month(S.CREATED).alias("submit_month"),
        F.col(S.LAT).alias("latitude"),
        F.col(S.LON).alias("longitude"),
        F.col(S.PROJECT).isNotNull().alias("has_project"),
        F.col(S.TRACK).alias("processing_code"),
        V.parse_amount(S.VALUATION).alias("valuation"),
        F.lit(None).cast("string").alias("scope_text"),
        encoding.IN_HOLDER_VOLUME,
        V.text_length(S.SCOPE).cast("double").alias("scope_len"),
    ).withColumn("holder_permits_per_year", F.col(encoding.IN_HOLDER_VOLUME).cast("int")).drop(encoding.IN_HOLDER_VOLUME)
    encoded = scenarios.raw_inputs(as_cases).select(
        F.col("scenario_id").alias(S.ID), encoding.feature_array(names, study.vocabulary).alias("features")
    )
    assert rows_of(recorded) == rows_of(encoded)
