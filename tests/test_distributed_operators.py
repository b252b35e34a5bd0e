"""Operators that split their work over groups of bounded size, against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from delaylens.operators import calibration, history, metrics, nearest, rates, shap
from delaylens.operators.trees import Node, TreeModel


def deep_model(depth: int) -> TreeModel:
    """One tree whose longest path tests a different feature at every split."""
    rng, nodes = random.Random(2), {}
    for i in range(depth):
        nodes[2 * i] = Node(i, 0.5, 2 * i + 1, 2 * i + 2, None, float(2 ** (depth - i)))
        nodes[2 * i + 1] = Node(None, None, None, None, rng.uniform(-1, 1), rng.uniform(0.2, 0.8) * 2 ** (depth - i))
    nodes[2 * depth] = Node(None, None, None, None, 1.0, 1.0)
    return TreeModel("deep", 0.1, [f"f{i}" for i in range(depth)], [nodes])


def expected_value(tree: dict[int, Node], node: int, x: list[float], known: int) -> float:
    n = tree[node]
    if n.is_leaf:
        return n.value
    if known >> n.feature & 1:
        return expected_value(tree, n.left if x[n.feature] <= n.threshold else n.right, x, known)
    a, b = tree[n.left].cover, tree[n.right].cover
    return (a * expected_value(tree, n.left, x, known) + b * expected_value(tree, n.right, x, known)) / (a + b)


@pytest.mark.parametrize("depth", [4, 12])
def test_attributions_of_deep_trees_match_all_subsets(spark, depth):
    model, rng = deep_model(depth), np.random.default_rng(3)
    rows = [[float(v) for v in rng.integers(0, 2, depth)] for _ in range(3)] + [[1.0] * depth]
    got = shap.with_shap(spark.createDataFrame([(r,) for r in rows], "features array<double>"), model).collect()
    weights = [math.factorial(s) * math.factorial(depth - s - 1) / math.factorial(depth) for s in range(depth)]
    for r in got:
        value = [expected_value(model.trees[0], 0, r["features"], known) for known in range(1 << depth)]
        for i in range(depth):
            phi = sum(weights[s.bit_count()] * (value[s | 1 << i] - value[s]) for s in range(1 << depth) if not s >> i & 1)
            assert r["shap"][i] == pytest.approx(phi, abs=1e-12)
        assert r["base"] + sum(r["shap"]) == pytest.approx(0.1 + value[-1], abs=1e-12)


def test_history_counts_a_busy_key_by_day(spark):
    """Events at the edges of the span, repeated times and a key with most of the rows."""
    start, rng = dt.datetime(2024, 1, 1), random.Random(4)
    events = [(rng.choice(["busy", "busy", "busy", "rare"]), start + dt.timedelta(hours=rng.randrange(900)), rng.randrange(50)) for _ in range(400)]
    moments = [(k, start + dt.timedelta(hours=h)) for k in ("busy", "rare", "new") for h in range(0, 1100, 37)] + [(None, start), ("busy", None)]
    known = spark.createDataFrame(events + [(None, start, 1)], "k string, happened timestamp_ntz, value long")
    asked = spark.createDataFrame(moments + moments[:3], "k string, at timestamp_ntz")
    got = {(r["k"], r["at"]): (r["n"], r["total"], r["latest"]) for r in history.history_before(asked, known, "k", 10).collect()}
    assert len(got) == len(moments) - 2
    for (k, at), (n, total, latest) in got.items():
        own = [(t, v) for key, t, v in events if key == k and at - dt.timedelta(days=10) <= t < at]
        assert (n, total) == (len(own), sum(v for _, v in own))
        assert not own or latest == max(t for t, _ in own)


def test_open_spans_match_a_count_of_every_pair(spark):
    """Spans that open or close at the moment itself, end as they begin, or last for years."""
    start, rng = dt.datetime(2024, 1, 1), random.Random(5)
    spans = []
    for _ in range(300):
        opened = start + dt.timedelta(hours=rng.randrange(-200, 600))
        spans.append((rng.choice(["busy", "busy", "rare"]), opened, opened + dt.timedelta(hours=rng.choice([0, 1, 24, 100, 30000]))))
    spans += [(None, start, start + dt.timedelta(days=9)), ("busy", None, start), ("busy", start, None)]
    moments = [(k, start + dt.timedelta(hours=h)) for k in ("busy", "rare", "new") for h in range(0, 800, 12)]
    known = spark.createDataFrame(spans, "k string, opened timestamp_ntz, closed timestamp_ntz")
    asked = spark.createDataFrame(moments + moments[:5] + [(None, start)], "k string, at timestamp_ntz")
    got = {(r["k"], r["at"]): (r["n"], r["waited"]) for r in history.open_at(asked, known, "k").collect()}
    expected = {}
    for k, at in moments:
        own = [(at - o) // dt.timedelta(microseconds=1) for key, o, c in spans if key == k and o and c and o < at < c]
        expected[k, at] = (len(own), float(sum(own)))
    assert got == expected


def test_gain_between_two_rankings_matches_all_pairs(spark):
    rng = random.Random(6)
    rows = [(y, rng.choice([0.5, rng.random()]), min(1.0, rng.randrange(8) / 10 + 0.3 * y)) for y in (rng.randrange(2) for _ in range(300))]
    frame = "y int, one double, other double"
    got = metrics.auc_gain(spark.createDataFrame(rows, frame), "one", "other").first()

    def beaten(a: float, b: float) -> float:
        return (a > b) + (a == b) / 2

    late, punctual = ([r for r in rows if r[0] == y] for y in (1, 0))
    up = [[statistics.fmean(beaten(r[i], s[i]) for s in punctual) for r in late] for i in (1, 2)]
    down = [[statistics.fmean(beaten(r[i], s[i]) for r in late) for s in punctual] for i in (1, 2)]
    gain = statistics.fmean(up[1]) - statistics.fmean(up[0])
    spread = [statistics.variance(b - a for a, b in zip(*side)) / len(side[0]) for side in (up, down)]
    half = 1.96 * math.sqrt(sum(spread))
    expected = [len(late), len(punctual), statistics.fmean(up[0]), statistics.fmean(up[1]), gain, gain - half, gain + half]
    assert list(got) == pytest.approx(expected, abs=1e-12)
    # Only the order of the scores counts.
    bent = spark.createDataFrame([(y, a**3, b / 2) for y, a, b in rows], frame)
    assert list(metrics.auc_gain(bent, "one", "other").first()) == pytest.approx(expected, abs=1e-12)
    one_class = metrics.auc_gain(spark.createDataFrame(late, frame), "one", "other").first()
    assert list(one_class) == [len(late), 0, None, None, None, None, None]
    assert list(metrics.auc_gain(spark.createDataFrame([], frame), "one", "other").first()) == [0, 0, None, None, None, None, None]


def test_nearest_rows_match_all_distances(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CELL_ROWS", 1)  # small cells, so that several rings are searched
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    rows = [(i, rng.choice("ab"), start + dt.timedelta(days=rng.randrange(100)), 35 + round(rng.random(), 2), -97 + round(rng.random(), 2), i % 7) for i in range(600)]
    rows += [(601, "a", start, 0.0, 0.0, 1), (602, "b", start, -89.9, 179.9, 1), (603, "a", start, None, 1.0, 1), (604, None, start, 35.0, -97.0, 1), rows[0][:5] + (9,)]
    places = [(35.5, -96.5), (0.0, 0.1), (80.0, -179.9), (35.01, -96.99)]
    asked = [(i, g, start + dt.timedelta(days=d), *p) for i, (g, d, p) in enumerate((g, d, p) for g in ("a", "b", "c", None) for d in (0, 3, 60, 200) for p in places)]
    queries = spark.createDataFrame(asked, "query int, grp string, at timestamp_ntz, lat double, lon double")
    table = spark.createDataFrame(rows, "id int, grp string, at timestamp_ntz, lat double, lon double, value int")
    got = sorted((r["query"], r["rank"], r["id"], r["value"]) for r in nearest.nearest_before(queries, table, 4).collect())

    def km(a: float, b: float, c: float, d: float) -> float:
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2))

    expected = []
    for q, g, at, lat, lon in asked:
        own = [(round(km(lat, lon, r[3], r[4]), 9), r[0], r[5]) for r in rows if g and r[1] == g and r[2] < at and r[3] is not None]
        expected += [(q, rank, i, v) for rank, (_, i, v) in enumerate(sorted(own)[:4], 1)]
    assert got == expected


def test_gain_and_drift_of_hand_computed_counts(spark):
    rows = [("t", "a", 1)] * 2 + [("t", None, 0)] * 2 + [("u", "a", 1), ("u", "a", 0)]
    got = {r["k"]: tuple(r)[1:] for r in rates.information_gain(spark.createDataFrame(rows, "k string, grp string, y int"), ["k"]).collect()}
    assert got == {"t": (4, 2, 0.5, 1.0), "u": (2, 1, 0.5, 0.0)}
    counts = spark.createDataFrame([(None, "f", "x", 3), (1, "f", "x", 1), (1, "f", "new", 1)], "m int, f string, grp string, n long")
    (row,) = rates.stability_index(counts, "m", "f").collect()
    # Shares 1.5/3 each in the period; 3.5/4 and 0.5/4 in the baseline.
    psi = (0.5 - 0.875) * math.log(0.5 / 0.875) + (0.5 - 0.125) * math.log(0.5 / 0.125)
    assert (row["m"], row["f"], row["n"]) == (1, "f", 2) and row["psi"] == pytest.approx(psi)


@pytest.mark.parametrize("most_blocks", [calibration.MOST_BLOCKS, 7])
def test_isotonic_map_does_not_depend_on_the_ranges(spark, most_blocks):
    rng = np.random.default_rng(6)
    x = np.round(rng.random(600), 2)
    y = (rng.random(600) < x).astype(int)
    x, y = np.append(x, [0.995] * 3), np.append(y, [0, 0, 0])  # falls at the end
    df = spark.createDataFrame(list(zip(x.tolist(), y.tolist())) + [(None, 1)], "proba double, y int")
    blocks = calibration.fit_isotonic(df, most_blocks=most_blocks)
    values = np.unique(x)
    sums = [(y[x == v].sum(), (x == v).sum()) for v in values]
    # The best map at a score: the greatest over starts of the least mean of a run that holds it.
    def mean(i: int, j: int) -> float:
        return sum(a for a, _ in sums[i : j + 1]) / sum(b for _, b in sums[i : j + 1])

    best = [max(min(mean(i, j) for j in range(k, len(values))) for i in range(k + 1)) for k in range(len(values))]
    asked = [*values.tolist(), 0.0, 1.0, 0.12345, 0.5004, None]
    got = calibration.apply_isotonic(blocks, spark.createDataFrame([(v,) for v in asked], "proba double")).collect()
    assert len(got) == len(asked)
    for r in got:
        assert r["calibrated"] == (None if r["proba"] is None else pytest.approx(np.interp(r["proba"], values, best), abs=1e-12))
