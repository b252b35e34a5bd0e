"""Physical plans keep the properties the jobs rely on at scale: pruning, pushdown, bounded exchanges."""

from __future__ import annotations

import re

from delaylens.plans import evaluation, profiling, rates
from delaylens.plans.study import PermitStudy


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_training_rates_read_only_needed_columns_and_push_the_period(spark, sf001):
    text = formatted(rates.base_rates(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert schemas and pushed
    for line in schemas:
        assert "approval_scope" not in line and "approval_permit_holder" not in line
    assert all("GreaterThanOrEqual(approval_issue_date" in p and "LessThan(approval_issue_date" in p for p in pushed)


def test_profile_is_one_pass_without_shuffle(spark, sf001):
    plan = plan_of(profiling.null_counts(spark, sf001))
    assert plan.count("Exchange") <= 1
    assert "Expand" not in plan and "Generate explode" not in plan.split("HashAggregate")[-1]


def test_latest_score_uses_hash_aggregation_not_a_window(spark, sf001):
    study = PermitStudy(spark, sf001)
    plan = plan_of(study.current_scores)
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert "Window" not in plan


def test_auc_windows_run_over_aggregated_buckets(spark, sf001):
    plan = plan_of(evaluation.roc_auc_exact(spark, sf001))
    # Every window sits above an aggregation, never directly above a scan of rows.
    for match in re.finditer(r"Window \[", plan):
        below = plan[match.end():]
        first_agg = min((below.find(k) for k in ("HashAggregate", "SortAggregate") if below.find(k) >= 0), default=-1)
        first_scan = below.find("Scan parquet")
        assert first_agg != -1 and (first_scan == -1 or first_agg < first_scan)
