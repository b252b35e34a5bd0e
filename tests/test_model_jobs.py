"""Jobs without reference SQL, checked against plain-Python recomputations and held-out laws."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from delaylens.plans import explaining
from delaylens.plans import study as study_plan
from delaylens.plans.study import PermitStudy


def expected_value(tree, x, known, node=0):
    n = tree[node]
    if n.is_leaf:
        return n.value
    if n.feature in known:
        return expected_value(tree, x, known, n.left if x[n.feature] <= n.threshold else n.right)
    lc, rc = tree[n.left].cover, tree[n.right].cover
    total = lc + rc
    wl, wr = (lc / total, rc / total) if total > 0 else (0.5, 0.5)
    return wl * expected_value(tree, x, known, n.left) + wr * expected_value(tree, x, known, n.right)


def brute_force_shap(model, x):
    """Shapley values tree by tree over the features each tree uses (the others are dummies)."""
    phi = np.zeros(model.n_features)
    for tree in model.trees:
        used = sorted({n.feature for n in tree.values() if not n.is_leaf})
        m = len(used)
        for i in used:
            others = [f for f in used if f != i]
            for size in range(m):
                for subset in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    known = set(subset)
                    phi[i] += w * (expected_value(tree, x, known | {i}) - expected_value(tree, x, known))
    return phi


@pytest.fixture(scope="module")
def explained(spark, sf001):
    study = PermitStudy(spark, sf001)
    rows = explaining.explained_test_rows(study).collect()
    return study, rows


def test_tree_shap_values_match_brute_force_on_the_fixed_model(spark, sf001, explained):
    study, rows = explained
    model = study.tree_model("v2")
    for r in rows[:4]:
        x = np.array(r["features"], dtype=float)
        assert np.array(r["shap"]) == pytest.approx(brute_force_shap(model, x), abs=1e-9)


def test_tree_shap_long_form_adds_up_to_the_margin(spark, sf001, explained):
    study, rows = explained
    long = explaining.tree_shap_values(spark, sf001)
    sums = long.groupBy("approval_id").agg(F.sum("shap").alias("s"), F.first("base").alias("b"), F.count(F.lit(1)).alias("k"))
    from delaylens.operators import trees

    forest = trees.flat_forest(study.tree_model("v2"))
    margins = {}
    for r in rows:
        margins.setdefault(r["approval_id"], float(forest.margins(np.array([r["features"]], dtype=float))[0]))
    for r in sums.collect():
        repeats = r["k"] // 39
        assert r["k"] % 39 == 0
        assert (r["b"] * repeats + r["s"]) / repeats == pytest.approx(margins[r["approval_id"]], abs=1e-9)


def test_top_contributions_and_sentences_follow_the_rules(spark, sf001, explained):
    study, rows = explained
    model = study.tree_model("v2")
    on, off = explaining.model_phrases(spark, sf001, model)
    top = {}
    for r in explaining.top_contributions(spark, sf001).collect():
        top.setdefault(r["approval_id"], set()).add((r["rank"], r["feature_index"], round(r["shap"], 12), r["direction"]))
    texts = {}
    for r in explaining.explanation_text(spark, sf001).collect():
        texts.setdefault(r["approval_id"], set()).add((r["raised_text"], r["lowered_text"]))

    def join(items):
        if not items:
            return None
        if len(items) == 1:
            return items[0]
        if len(items) == 2:
            return f"{items[0]} and {items[1]}"
        return f"{items[0]}, {items[1]}, and {items[2]}"

    for r in rows[:50]:
        phi, x = r["shap"], r["features"]
        order = sorted(range(len(phi)), key=lambda i: (-abs(phi[i]), i))[:10]
        expected = {(k + 1, i, round(phi[i], 12), "raised" if phi[i] > 0 else "lowered") for k, i in enumerate(order)}
        assert expected <= top[r["approval_id"]]
        floor = 0.1 * max(abs(v) for v in phi)

        def words(keep):
            out = []
            for i in order:
                if keep(phi[i]) and abs(phi[i]) >= floor:
                    w = on[i] if x[i] != 0 else off[i]
                    if w is not None and w not in out:
                        out.append(w)
            return join(out[:3])

        assert (words(lambda s: s > 0), words(lambda s: s <= 0)) in texts[r["approval_id"]]


def test_global_importance_matches_the_long_attributions(spark, sf001):
    long = explaining.tree_shap_values(spark, sf001).collect()
    sums: dict[int, list[float]] = {}
    for r in long:
        sums.setdefault(r["feature_index"], []).append(abs(r["shap"]))
    means = {i: sum(v) / len(v) for i, v in sums.items()}
    order = sorted(means, key=lambda i: (-means[i], i))[:15]
    got = explaining.global_importance(spark, sf001).orderBy("rank").collect()
    assert [r["feature_index"] for r in got] == order
    assert [r["mean_abs_shap"] for r in got] == pytest.approx([means[i] for i in order])


def test_a_task_writes_the_model_rows_of_a_small_part_of_a_large_file(spark, sf001, monkeypatch):
    size = 4 << 30
    monkeypatch.setattr(study_plan.tables, "file_version", lambda *_: ("approvals", size, 1, 0))
    parts = PermitStudy(spark, sf001).spread(spark.range(10)).rdd.getNumPartitions()
    assert size / parts <= 40 << 20
