"""Approximate jobs within their error bounds, exact sampling, calibration laws and fitting invariants."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.operators import calibration, deadlines
from delaylens.plans import calibration as calibration_jobs
from delaylens.plans import cleaning, evaluation, profiling, rates
from delaylens.plans.study import PermitStudy


def test_approx_cutoff_rank_error(spark, sf001):
    approx = cleaning.approx_delay_cutoff(spark, sf001).first()
    days = np.array([r[0] for r in PermitStudy(spark, sf001).train_full.select(S.DAYS).collect()])
    lo, hi = (days < approx["cutoff_approx"]).mean(), (days <= approx["cutoff_approx"]).mean()
    assert approx["n"] == len(days)
    assert lo <= 0.751 and hi >= 0.749


def test_approx_distinct_holders_within_five_percent(spark, sf001):
    study = PermitStudy(spark, sf001)
    exact = {
        r["p"]: r["d"]
        for r in study.cases.groupBy(F.col(S.YEAR).cast("string").alias("p")).agg(F.count_distinct(S.HOLDER).alias("d")).collect()
    }
    exact["all"] = study.cases.select(F.count_distinct(S.HOLDER)).first()[0]
    for r in profiling.approx_distinct_holders(spark, sf001).collect():
        assert abs(r["distinct_approx"] - exact[r["period"]]) <= 0.05 * exact[r["period"]]


def test_heavy_hitters_bounds(spark, sf001):
    raw = PermitStudy(spark, sf001).raw
    n = raw.count()
    exact = {r[0]: r[1] for r in raw.groupBy(S.TYPE).count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in profiling.approx_type_heavy_hitters(spark, sf001).collect()}
    assert {t for t, c in exact.items() if c >= 0.02 * n} <= set(got)
    assert all(exact[t] >= 0.01 * n and abs(c - exact[t]) <= 0.005 * n for t, c in got.items())


def test_estimates_hold_their_bounds_on_odd_rows(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    test_approx_cutoff_rank_error(spark, odd)
    test_approx_distinct_holders_within_five_percent(spark, odd)
    test_heavy_hitters_bounds(spark, odd)
    test_approx_valuation_median_rank_error(spark, odd)
    test_binned_auc_close_to_exact(spark, odd)


def test_approx_valuation_median_rank_error(spark, sf001):
    from delaylens.functions import values as V

    study = PermitStudy(spark, sf001)
    amount = V.parse_amount(S.VALUATION)
    rows = study.collapsed(study.train_modeling).where(V.positive_flag(amount)).select("type_grouped", amount.alias("v")).collect()
    by_type: dict[str, list[float]] = {}
    for r in rows:
        by_type.setdefault(r[0], []).append(r[1])
    for r in rates.approx_valuation_median_by_type(spark, sf001).collect():
        v = np.array(by_type[r["type"]])
        assert r["n_positive"] == len(v)
        lo, hi = (v < r["median_approx"]).mean(), (v <= r["median_approx"]).mean()
        assert lo <= 0.51 and hi >= 0.49


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {r["model_name"]: r["roc_auc"] for r in evaluation.roc_auc_exact(spark, sf001).collect()}
    for r in evaluation.approx_roc_auc(spark, sf001).collect():
        assert abs(r["roc_auc_approx"] - exact[r["model_name"]]) <= 0.002


def test_sample_is_exact_repeatable_and_without_replacement(spark, sf001):
    a = evaluation.sample_rows(spark, sf001, n=500)
    b = evaluation.sample_rows(spark, sf001, n=500)
    rows_a = sorted(map(tuple, a.collect()))
    assert len(rows_a) == 500 and rows_a == sorted(map(tuple, b.collect()))
    population = PermitStudy(spark, sf001).test_modeling.count()
    assert evaluation.sample_rows(spark, sf001, n=10 * population).count() == population
    smallest = sorted(r[0] for r in PermitStudy(spark, sf001).test_modeling.select(S.ID).collect())[:500]
    assert sorted(r[0] for r in a.collect()) != smallest


def test_full_sample_returns_every_row_once_repeats_included(spark, data_root):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables")
    population = PermitStudy(spark, odd).test_modeling.select(S.ID, S.DAYS)
    size = population.count()
    drawn = evaluation.sample_rows(spark, odd, n=size)
    assert sorted(map(tuple, drawn.collect())) == sorted(map(tuple, population.collect()))


def pava(values: list[float], weights: list[float]) -> list[float]:
    """Reference weighted pool-adjacent-violators."""
    blocks = []
    for v, w in zip(values, weights):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks.pop()
            blocks.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    out = []
    for v, _, n in blocks:
        out += [v] * n
    return out


def test_isotonic_map_laws(spark, sf001):
    rows = sorted(calibration_jobs.isotonic_calibration_map(spark, sf001).collect(), key=lambda r: r["proba"])
    cal = [r["calibrated"] for r in rows]
    assert all(a <= b + 1e-12 for a, b in zip(cal, cal[1:]))
    n = np.array([r["n"] for r in rows], dtype=float)
    obs = np.array([r["observed"] for r in rows])
    assert (n * np.array(cal)).sum() / n.sum() == pytest.approx((n * obs).sum() / n.sum())
    assert cal == pytest.approx(pava(list(obs), list(n)))


def test_sigmoid_fit_is_a_likelihood_optimum(spark, sf001):
    fitted = calibration_jobs.sigmoid_calibration(spark, sf001).first()
    study = PermitStudy(spark, sf001)
    data = study.scored_logged(study.train_modeling, "v2").select("proba", "y").collect()
    p = np.array([r[0] for r in data])
    y = np.array([r[1] for r in data], dtype=float)
    q = 1 / (1 + np.exp(-(fitted["a"] * p + fitted["b"])))
    assert abs(((q - y) * p).sum()) < 1e-4 * len(p) and abs((q - y).sum()) < 1e-4 * len(p)
    assert fitted["brier_raw"] == pytest.approx(((p - y) ** 2).mean())


def test_risk_curve_is_monotone_and_interpolates(spark):
    grid = [15.0, 30.0, 45.0]
    df = spark.createDataFrame([(0.6, 0.7, 0.2)], "a double, b double, c double")
    curve = deadlines.risk_curve([F.col("a"), F.col("b"), F.col("c")], grid, [10, 30, 40, 200])
    got = [r["risk"] for r in df.select(F.explode(curve).alias("r")).select("r.*").collect()]
    assert got == pytest.approx([0.6, 0.6, 0.6 + (10 / 15) * (0.2 - 0.6), 0.2])
