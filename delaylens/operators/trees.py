"""Boosted-tree ensembles stored as node tables, and scoring with them.

A model is three small tables: one row per model (starting margin), its
ordered feature names, and one row per tree node.  The node table is bounded
by the model (trees x 2^depth), so after a size check it is brought to the
driver.  Scoring is narrow (no shuffle): features are one projection, and
the trees are walked for whole Arrow batches at a time (see
:func:`with_margins`).  :func:`margin_expr` gives the same margin as a Spark
expression, for small ensembles and for checking.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylens.functions import encoding
from delaylens.operators import kernels

# Most node rows a model may have before it is refused (a guard, not a cap on
# data: a real ensemble of this family is a few thousand nodes).
MAX_MODEL_NODES = 1_000_000


@dataclass
class Node:
    feature: int | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None
    cover: float

    @property
    def is_leaf(self) -> bool:
        return self.left is None or self.feature is None


@dataclass
class TreeModel:
    """A fitted ensemble whose margin is ``init_margin`` plus one leaf value per tree."""

    name: str
    init_margin: float
    feature_names: list[str]
    trees: list[dict[int, Node]] = field(default_factory=list)

    @property
    def n_features(self) -> int:
        return len(self.feature_names)

    def type_vocabulary(self) -> list[str]:
        return encoding.types_of(self.feature_names)


def load_tree_model(
    delay_models: DataFrame,
    model_features: DataFrame,
    tree_nodes: DataFrame,
    name: str,
    max_nodes: int = MAX_MODEL_NODES,
) -> TreeModel:
    """Collect one model's tables after checking the node count."""
    models = load_models(delay_models, model_features, tree_nodes, [name], max_nodes)
    if not models:
        raise ValueError(f"unknown model {name!r}")
    return models[0]


def load_models(
    delay_models: DataFrame,
    model_features: DataFrame,
    tree_nodes: DataFrame,
    names: Sequence[str] | None = None,
    max_nodes: int = MAX_MODEL_NODES,
) -> list[TreeModel]:
    """Collect the named models (all when ``names`` is None), in name order.

    The node count is checked before anything is collected.  Repeated rows of
    the feature and node tables are copies and are dropped.
    """
    heads = delay_models if names is None else delay_models.where(F.col("model_name").isin(list(names)))
    starts = {r["model_name"]: float(r["init_margin"]) for r in heads.select("model_name", "init_margin").collect()}
    wanted = sorted(starts)
    nodes = tree_nodes.where(F.col("model_name").isin(wanted)).dropDuplicates(["model_name", "tree", "node"])
    n_nodes = nodes.count()
    if n_nodes > max_nodes * max(len(wanted), 1):
        raise ValueError(f"models {wanted} have {n_nodes} nodes, above the limit of {max_nodes} per model")
    feats = (
        model_features.where(F.col("model_name").isin(wanted))
        .dropDuplicates(["model_name", "feature_index"])
        .orderBy("model_name", "feature_index")
        .collect()
    )
    by_model: dict[str, dict[int, dict[int, Node]]] = {m: {} for m in wanted}
    for r in nodes.collect():
        by_model[r["model_name"]].setdefault(r["tree"], {})[r["node"]] = Node(
            feature=r["feature_index"],
            threshold=r["threshold"],
            left=r["left_node"],
            right=r["right_node"],
            value=r["leaf_value"],
            cover=float(r["cover"]),
        )
    models = []
    for m in wanted:
        rows = [r for r in feats if r["model_name"] == m]
        names_m = [r["feature_name"] for r in rows]
        if [r["feature_index"] for r in rows] != list(range(len(names_m))):
            raise ValueError(f"model {m!r}: feature indexes are not 0..n-1")
        trees = [normalise_tree(t, len(names_m)) for _, t in sorted(by_model[m].items())]
        models.append(TreeModel(name=m, init_margin=starts[m], feature_names=names_m, trees=trees))
    return models


def normalise_tree(raw: dict[int, Node], n_features: int, max_depth: int = 64) -> dict[int, Node]:
    """Rewrite a stored tree so every node is a clean leaf or a clean split.

    The rules follow how a row walks a stored tree: a node with a value is a
    leaf; a node without a value or children is a leaf worth 0; a split
    whose test cannot be made (no feature, unknown feature or no threshold)
    sends every row right, so it is replaced by its right child; a missing
    child is a leaf worth 0.  Covers are kept for the averaging of
    attributions, with a missing child's cover taken as the parent's cover
    minus its sibling's.
    """
    out: dict[int, Node] = {}
    next_id = [max(raw, default=0) + 1]

    def fresh() -> int:
        next_id[0] += 1
        return next_id[0]

    def build(node_id: int | None, cover: float, depth: int) -> int:
        if depth > max_depth:
            raise ValueError("tree deeper than the limit, or with a cycle")
        node = raw.get(node_id) if node_id is not None else None
        if node is None:
            new = fresh()
            out[new] = Node(None, None, None, None, 0.0, max(cover, 0.0))
            return new
        if node.value is not None:
            out[node_id] = Node(None, None, None, None, float(node.value), node.cover)
            return node_id
        if node.left is None and node.right is None:
            out[node_id] = Node(None, None, None, None, 0.0, node.cover)
            return node_id
        testable = (
            node.feature is not None and 0 <= node.feature < n_features
            and node.threshold is not None and node.threshold == node.threshold
        )
        if not testable:
            return build(node.right, node.cover, depth + 1)
        left_cover = raw[node.left].cover if node.left in raw else node.cover - (raw[node.right].cover if node.right in raw else 0.0)
        right_cover = raw[node.right].cover if node.right in raw else node.cover - left_cover
        left = build(node.left, left_cover, depth + 1)
        right = build(node.right, right_cover, depth + 1)
        out[node_id] = Node(node.feature, float(node.threshold), left, right, None, node.cover)
        return node_id

    root = build(0, raw[0].cover if 0 in raw else 0.0, 0)
    if root != 0:
        out[0] = out[root]
    return out


def feature_alias(index: int, prefix: str = "_f") -> str:
    return f"{prefix}{index}"


def _tree_expr(tree: dict[int, Node], node_id: int, prefix: str, depth: int = 0) -> Column:
    node = tree[node_id]
    if node.is_leaf:
        return F.lit(float(node.value if node.value is not None else 0.0))
    if depth > 64:
        raise ValueError("tree deeper than 64 levels")
    goes_left = F.col(feature_alias(node.feature, prefix)) <= F.lit(float(node.threshold))
    return F.when(goes_left, _tree_expr(tree, node.left, prefix, depth + 1)).otherwise(
        _tree_expr(tree, node.right, prefix, depth + 1)
    )


def margin_expr(model: TreeModel, prefix: str = "_f") -> Column:
    """Margin over the feature columns named by :func:`feature_alias`.

    A row goes left when its value is <= the threshold; a missing value fails
    the test and goes right.
    """
    total = F.lit(model.init_margin)
    for tree in model.trees:
        total = total + _tree_expr(tree, 0, prefix)
    return total


def feature_columns(model: TreeModel, prefix: str = "_f") -> dict[str, Column]:
    """The model's features over the canonical inputs, one aliased column each."""
    vocab = model.type_vocabulary()
    return {feature_alias(i, prefix): encoding.feature_column(n, vocab) for i, n in enumerate(model.feature_names)}


def feature_array_of(model: TreeModel, prefix: str = "_f") -> Column:
    return F.array(*[F.col(feature_alias(i, prefix)) for i in range(model.n_features)])


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def flat_forest(model: TreeModel) -> kernels.FlatForest:
    """The model's trees as flat node arrays for the vectorised walk."""
    feature, threshold, left, right, value, roots = [], [], [], [], [], []
    depth = 0
    for tree in model.trees:
        base = len(feature)
        roots.append(base)
        ids = sorted(tree)
        pos = {node_id: base + i for i, node_id in enumerate(ids)}
        for node_id in ids:
            node = tree[node_id]
            if node.is_leaf:
                feature.append(0)
                threshold.append(float("inf"))
                left.append(pos[node_id])
                right.append(pos[node_id])
                value.append(float(node.value or 0.0))
            else:
                feature.append(node.feature)
                threshold.append(float(node.threshold))
                left.append(pos[node.left])
                right.append(pos[node.right])
                value.append(0.0)
        depth = max(depth, _depth(tree, 0))
    return kernels.FlatForest(feature, threshold, left, right, value, roots, depth, model.init_margin)


def _depth(tree: dict[int, Node], node_id: int) -> int:
    node = tree[node_id]
    if node.is_leaf:
        return 0
    return 1 + max(_depth(tree, node.left), _depth(tree, node.right))


def spread_for_kernel(df: DataFrame) -> DataFrame:
    """Spread rows over every core before a Python kernel when the input uses few of them.

    An input of many files is left alone; one of few files (or row groups)
    could otherwise run the kernel in a few tasks.  Only file names are looked
    at, so that no job runs just to plan.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) * 2 <= cores:
        return df.repartition(cores)
    return df


def with_margins(df: DataFrame, models: Sequence[TreeModel], feature_cols: Sequence[str], margin_cols: Sequence[str]) -> DataFrame:
    """Add one margin column per model, walking all its trees for every row.

    ``feature_cols[k]`` holds model k's features as ``array<double>`` in
    order.  A fused CASE expression over a hundred trees outgrows the JVM's
    64 KB method limit and drops out of code generation, so the walk runs
    as a vectorised NumPy kernel over Arrow batches instead: every (row,
    tree) pair advances one level per step, ``depth`` steps in all.
    """
    df = spread_for_kernel(df)
    fields = [df.schema.fieldNames().index(c) for c in feature_cols]
    out_schema = T.StructType(df.schema.fields + [T.StructField(c, T.DoubleType()) for c in margin_cols])
    run = kernels.margin_batches(
        [flat_forest(m) for m in models], fields, [m.n_features for m in models], list(margin_cols)
    )
    return df.mapInArrow(run, out_schema)


def score(
    inputs: DataFrame, model: TreeModel, keep: Sequence[str], threshold: float | Column = 0.5, with_features: bool = False
) -> DataFrame:
    """Score rows of canonical inputs: ``margin``, ``proba`` = 1/(1+exp(-margin)), ``pred``.

    Only ``keep`` and the feature array travel to the Python workers.
    ``pred`` is 1 when proba >= threshold (a number or a column of ``keep``).
    """
    featured = inputs.withColumns(feature_columns(model)).select(*keep, feature_array_of(model).alias("features"))
    scored = with_margins(featured, [model], ["features"], ["margin"]).withColumn("proba", sigmoid(F.col("margin")))
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    scored = scored.withColumn("pred", F.when(F.col("proba") >= thr, F.lit(1)).otherwise(F.lit(0)))
    return scored if with_features else scored.drop("features")


def score_models(inputs: DataFrame, models: Sequence[TreeModel], keep: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Score every row with every model in one pass, one output row per (row, model)."""
    cols: dict[str, Column] = {}
    for m_i, model in enumerate(models):
        cols.update(feature_columns(model, f"_m{m_i}f"))
    featured = inputs.withColumns(cols).select(
        *keep, *[feature_array_of(m, f"_m{i}f").alias(f"_x{i}") for i, m in enumerate(models)]
    )
    arrays = [f"_x{i}" for i in range(len(models))]
    margins = [f"_margin{i}" for i in range(len(models))]
    walked = with_margins(featured, models, arrays, margins)
    pairs = F.array(
        *[F.struct(F.lit(m.name).alias("model_name"), F.col(margins[i]).alias("margin")) for i, m in enumerate(models)]
    )
    exploded = walked.select(*keep, F.explode(pairs).alias("_s")).select(*keep, "_s.model_name", "_s.margin")
    return exploded.withColumn("proba", sigmoid(F.col("margin"))).withColumn(
        "pred", F.when(F.col("proba") >= F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0))
    )
