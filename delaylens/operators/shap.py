"""Exact path-dependent Shapley attributions (TreeSHAP) for node-table ensembles.

For one tree and a set S of features "known" to the explainer, v(S) follows
the row's branch at splits on features in S and otherwise averages both
children weighted by their share of the two children's covers (which add
up to the parent's cover).  Per leaf L with
value v_L and distinct path features P (|P| = M), v(S) is a sum over leaves
of v_L x prod_{j in P} (o_j if j in S else z_j), where o_j says whether the
row satisfies every split on j along the path and z_j is the product of the
cover ratios of those splits.  Shapley values are linear in v, so feature i
in P receives from leaf L

    v_L (o_i - z_i) sum_{S subset P minus i} |S|! (M - |S| - 1)! / M!
                    prod_{j in S} o_j prod_{j not in S, j != i} z_j

(Lundberg, Erion and Lee, 2018).  The weights are integrals of x^|S| (1 - x)^(M - |S| - 1)
over 0..1, so the bracket is the integral of a polynomial in x,

    prod_{j in P minus i} (o_j x + z_j (1 - x)),

which Gauss-Legendre points give exactly: half as many as the path has features, instead
of a sum over all subsets.  Rows are evaluated for whole Arrow batches, in ``mapInArrow``
on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylens.operators import kernels
from delaylens.operators import trees
from delaylens.operators.trees import Node, TreeModel

def _paths(tree: dict[int, Node]) -> Iterator[tuple[Node, list[tuple[int, float, bool, float]]]]:
    """Every leaf with its path of (feature, threshold, goes_left, child/parent cover)."""
    stack = [(0, [])]
    while stack:
        node_id, path = stack.pop()
        node = tree[node_id]
        if node.is_leaf:
            yield node, path
            continue
        total = tree[node.left].cover + tree[node.right].cover
        for child, left in ((node.left, True), (node.right, False)):
            ratio = tree[child].cover / total if total > 0 else 0.5
            stack.append((child, path + [(node.feature, float(node.threshold), left, ratio)]))


def leaf_tables(model: TreeModel) -> tuple[kernels.LeafTables, float]:
    """The conditions and cover shares of every leaf, and the base value (expected margin)."""
    leaves = []
    base = model.init_margin
    for tree in model.trees:
        for leaf, path in _paths(tree):
            value = float(leaf.value or 0.0)
            order: list[int] = []
            ratios: dict[int, float] = {}
            splits: dict[int, list[tuple[float, bool]]] = {}
            for feat, thr, left, ratio in path:
                if feat not in ratios:
                    order.append(feat)
                    ratios[feat] = 1.0
                    splits[feat] = []
                ratios[feat] *= ratio
                splits[feat].append((thr, left))
            z = np.array([ratios[f] for f in order])
            base += value * float(np.prod(z)) if len(z) else value
            if not order:
                continue
            leaves.append((np.array(order), [splits[f] for f in order], z, value))
    return kernels.LeafTables(leaves), base


def with_shap(df: DataFrame, model: TreeModel, features: str = "features", out: str = "shap") -> DataFrame:
    """Add an ``array<double>`` of per-feature attributions and the model's ``base`` value.

    ``features`` holds the model's features in order.  Rows are processed in
    Arrow batches on the executors; base plus a row's attributions equals its
    margin.
    """
    tables, base = leaf_tables(model)
    n = model.n_features
    df = trees.spread_for_kernel(df)
    field = df.schema.fieldNames().index(features)
    out_schema = T.StructType(df.schema.fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    return df.mapInArrow(kernels.shap_batches(tables, field, n, out), out_schema).withColumn("base", F.lit(base))
