"""Tree scoring and exact Shapley attributions on small hand-written node tables."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from delaylens import schema
from delaylens.operators import shap, trees

FEATURES = ["f0", "f1", "f2", "f3"]

# Two made-up trees: the first splits on f0 twice along one path, f3 is never used.
NODES = [
    ("m", 0, 0, 0, 0.5, 1, 2, None, 100),
    ("m", 0, 1, 1, 2.0, 3, 4, None, 60),
    ("m", 0, 2, None, None, None, None, 0.7, 40),
    ("m", 0, 3, 0, 0.2, 5, 6, None, 35),
    ("m", 0, 4, None, None, None, None, -0.4, 25),
    ("m", 0, 5, None, None, None, None, 0.1, 20),
    ("m", 0, 6, None, None, None, None, -0.2, 15),
    ("m", 1, 0, 2, 1.0, 1, 2, None, 100),
    ("m", 1, 1, None, None, None, None, 0.3, 70),
    ("m", 1, 2, 1, -1.0, 3, 4, None, 30),
    ("m", 1, 3, None, None, None, None, -0.5, 10),
    ("m", 1, 4, None, None, None, None, 0.25, 20),
]


@pytest.fixture(scope="module")
def model(spark):
    dm = spark.createDataFrame([("m", -0.3, 2, 4, None)], schema.DELAY_MODELS)
    mf = spark.createDataFrame([("m", i, n) for i, n in enumerate(FEATURES)], schema.MODEL_FEATURES)
    tn = spark.createDataFrame(NODES, schema.TREE_NODES)
    return trees.load_tree_model(dm, mf, tn, "m")


def walk(tree, x, node=0):
    n = tree[node]
    if n.is_leaf:
        return n.value
    return walk(tree, x, n.left if x[n.feature] <= n.threshold else n.right)


def expected(tree, x, known, node=0):
    n = tree[node]
    if n.is_leaf:
        return n.value
    if n.feature in known:
        return expected(tree, x, known, n.left if x[n.feature] <= n.threshold else n.right)
    lc, rc = tree[n.left].cover, tree[n.right].cover
    return (lc * expected(tree, x, known, n.left) + rc * expected(tree, x, known, n.right)) / (lc + rc)


def brute_force(model, x):
    m = model.n_features
    phi = np.zeros(m)
    for tree in model.trees:
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for size in range(m):
                for subset in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    phi[i] += w * (expected(tree, x, set(subset) | {i}) - expected(tree, x, set(subset)))
    return phi


ROWS = [
    [0.1, 1.0, 0.0, 5.0],
    [0.3, 3.0, 2.0, 0.0],
    [0.6, -2.0, 2.0, 1.0],
    [0.5, 2.0, 1.0, 1.0],
    [0.0, 0.0, 1.5, -1.0],
]


def test_margin_matches_a_plain_walk(spark, model):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(ROWS)], "id long, features array<double>")
    got = {r["id"]: r["margin"] for r in trees.with_margins(df, [model], ["features"], ["margin"]).collect()}
    for i, x in enumerate(ROWS):
        assert got[i] == pytest.approx(model.init_margin + sum(walk(t, x) for t in model.trees))


def test_expression_and_kernel_agree(spark, model):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(ROWS)], "id long, _f0 double, _f1 double, _f2 double, _f3 double")
    expr = {r["id"]: r["m"] for r in df.select("id", trees.margin_expr(model).alias("m")).collect()}
    arr = df.select("id", trees.feature_array_of(model).alias("features"))
    kern = {r["id"]: r["margin"] for r in trees.with_margins(arr, [model], ["features"], ["margin"]).collect()}
    assert expr == pytest.approx(kern)


def test_shapley_values_match_brute_force_and_add_up(spark, model):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(ROWS)], "id long, features array<double>")
    out = {r["id"]: r for r in shap.with_shap(df, model).collect()}
    for i, x in enumerate(ROWS):
        phi = np.array(out[i]["shap"])
        assert phi == pytest.approx(brute_force(model, x), abs=1e-12)
        margin = model.init_margin + sum(walk(t, x) for t in model.trees)
        assert out[i]["base"] + phi.sum() == pytest.approx(margin, abs=1e-12)
        assert phi[3] == 0.0


def test_malformed_nodes_follow_the_stored_walk(spark):
    # Made-up broken tree: a split without a threshold, a missing child and a leaf without a value.
    broken = [
        ("b", 0, 0, 0, None, 1, 2, None, 10),
        ("b", 0, 2, 1, 0.5, 3, 9, None, 6),
        ("b", 0, 3, None, None, None, None, None, 2),
    ]
    dm = spark.createDataFrame([("b", 0.0, 1, 2, None)], schema.DELAY_MODELS)
    mf = spark.createDataFrame([("b", 0, "f0"), ("b", 1, "f1")], schema.MODEL_FEATURES)
    m = trees.load_tree_model(dm, mf, spark.createDataFrame(broken, schema.TREE_NODES), "b")
    df = spark.createDataFrame([(0, [0.0, 0.0]), (1, [0.0, 1.0])], "id long, features array<double>")
    margins = {r["id"]: r["margin"] for r in trees.with_margins(df, [m], ["features"], ["margin"]).collect()}
    assert margins == {0: 0.0, 1: 0.0}
    explained = shap.with_shap(df, m).collect()
    for r in explained:
        assert r["base"] + sum(r["shap"]) == pytest.approx(margins[r["id"]])


def test_repeated_node_rows_are_copies(spark, model):
    dm = spark.createDataFrame([("m", -0.3, 2, 4, None)], schema.DELAY_MODELS)
    mf = spark.createDataFrame([("m", i, n) for i, n in enumerate(FEATURES)] * 2, schema.MODEL_FEATURES)
    tn = spark.createDataFrame(NODES + NODES[:3], schema.TREE_NODES)
    again = trees.load_tree_model(dm, mf, tn, "m")
    assert again.feature_names == model.feature_names and len(again.trees) == 2


def test_global_importance_ranks_mean_absolute_attribution(spark, model):
    from delaylens.operators import explain

    df = spark.createDataFrame([(i, r) for i, r in enumerate(ROWS)], "id long, features array<double>")
    explained = shap.with_shap(df, model)
    phi = np.array([r["shap"] for r in explained.collect()])
    means = np.abs(phi).mean(axis=0)
    order = sorted(range(len(FEATURES)), key=lambda i: (-means[i], i))[:3]
    got = explain.global_importance(explained, FEATURES, k=3).orderBy("rank").collect()
    assert [r["feature_index"] for r in got] == order
    assert [r["mean_abs_shap"] for r in got] == pytest.approx([means[i] for i in order])
    assert [r["rank"] for r in got] == [1, 2, 3]
