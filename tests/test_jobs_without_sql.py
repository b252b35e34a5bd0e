"""Calibration, what-if and reporting jobs against plain recomputations of their results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.plans import calibration, eda, explaining, rates, whatif
from delaylens.plans.study import PermitStudy
from delaylens.sources import sinks, tables
from tests.conftest import rows_of


def pooled(x: np.ndarray, y: np.ndarray) -> tuple[list[float], list[float]]:
    """Scores and rates of the best non-decreasing map, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for score in np.unique(x):
        own = y[x == score]
        blocks.append([score, score, len(own), own.sum()])
        while len(blocks) > 1 and blocks[-2][3] / blocks[-2][2] >= blocks[-1][3] / blocks[-1][2]:
            _, last, n, total = blocks.pop()
            blocks[-1][1], blocks[-1][2], blocks[-1][3] = last, blocks[-1][2] + n, blocks[-1][3] + total
    return [v for b in blocks for v in b[:2]], [b[3] / b[2] for b in blocks for _ in "ab"]


def test_the_chosen_calibrator_has_the_least_error(spark, sf001):
    scored = PermitStudy(spark, sf001).scored_logged(PermitStudy(spark, sf001).train_modeling, "v2")
    rows = scored.select("proba", "y", (F.month(S.ISSUED) >= 11).alias("held")).toPandas()
    x, y, held = (rows[c].to_numpy() for c in ("proba", "y", "held"))
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton's steps for the sigmoid
        p = 1 / (1 + np.exp(-(a * x[~held] + b)))
        design = np.column_stack([x[~held], np.ones((~held).sum())])
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]), design.T @ (y[~held] - p))
        a, b = a + step[0], b + step[1]
    maps = {"raw": x[held], "isotonic": np.interp(x[held], *pooled(x[~held], y[~held])), "sigmoid": 1 / (1 + np.exp(-(a * x[held] + b)))}
    expected = {name: float(((p - y[held]) ** 2).mean()) for name, p in maps.items()}
    got = {r["method"]: r for r in calibration.select_calibrator(spark, sf001).collect()}
    assert {k: r["brier"] for k, r in got.items()} == pytest.approx(expected, abs=1e-6)
    assert [k for k, r in got.items() if r["chosen"]] == [min(expected, key=expected.get)]
    assert {r["holdout_n"] for r in got.values()} == {int(held.sum())}


def test_explained_scenarios_agree_with_their_scores_and_rates(spark, sf001):
    got = whatif.score_scenarios_explained(spark, sf001)
    assert rows_of(got.select("scenario_id", "threshold", "proba", "pred")) == rows_of(
        whatif.scenario_scores(spark, sf001).select("scenario_id", "threshold", "proba", "pred")
    )
    kept = ["scenario_id", "proba", "overall_rate", "type_rate", "gap_points", "side"]
    assert rows_of(got.select(*kept)) == rows_of(whatif.base_rate_gap(spark, sf001).select(*kept))
    assert got.count() == tables.scenarios(spark, sf001).count()
    top = {(r["scenario_id"], r["direction"]) for r in whatif.scenario_contributions(spark, sf001, 39).collect()}
    words = got.select("scenario_id", "raised_text", "lowered_text").collect()
    assert any(r["raised_text"] for r in words) and len({r["scenario_id"] for r in words}) == len({i for i, _ in top})


def test_scenario_contributions_are_the_strongest_attributions(spark, sf001):
    from delaylens.operators import shap

    model = PermitStudy(spark, sf001).tree_model("v2")
    rows = shap.with_shap(whatif.scored_scenarios(spark, sf001, with_features=True), model).collect()
    expected = {r["scenario_id"]: sorted((abs(v) for v in r["shap"]), reverse=True)[:10] for r in rows}
    found: dict[int, list[float]] = {}
    for r in whatif.scenario_contributions(spark, sf001).orderBy("scenario_id", "rank").collect():
        found.setdefault(r["scenario_id"], []).append(abs(r["shap"]))
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k][: len(found[k])], abs=1e-12) for k in found)


def test_the_exploratory_report_describes_what_it_wrote(spark, sf001, tmp_path):
    report = {r["section"]: r for r in eda.eda_notebook_report(spark, sf001, str(tmp_path), trees=3).collect()}
    months = sinks.read_table(spark, report["rate_by_month"]["location"])
    assert rows_of(months) == rows_of(rates.delay_rate_by_month(spark, sf001))
    assert all(r["n_rows"] > 0 and r["headline"] for r in report.values()) and len(report) == 9


def test_trained_importance_ranks_mean_attributions(spark, sf001):
    found = explaining.trained_global_importance(spark, sf001, k=5, trees_count=3).orderBy("rank").collect()
    strengths = [r[next(c for c in r.asDict() if "shap" in c)] for r in found]
    assert strengths == sorted(strengths, reverse=True) and len(found) == 5 and strengths[0] > 0
