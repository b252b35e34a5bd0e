"""NumPy kernels that run inside Arrow batch functions on the executors.

They depend only on NumPy and PyArrow.  The module is registered with
cloudpickle to travel by value with the functions that use it, so executors
run them without this package being installed there.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def matrix_of(arr: pa.Array, n: int) -> np.ndarray:
    """A list<double> column of fixed width ``n`` as a rows x n float matrix (NULL as NaN)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(-1, n) if n else np.zeros((len(arr), 0))


def list_array(mat: np.ndarray) -> pa.Array:
    """A rows x n matrix as a list<double> column."""
    n_rows, n = mat.shape
    offsets = pa.array(np.arange(0, (n_rows + 1) * n, n, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1), type=pa.float64()))


class FlatForest:
    """All trees of an ensemble as flat node arrays, walked for every row at once.

    Leaves point to themselves, so walking ``depth`` steps from every root
    lands each (row, tree) pair on its leaf whatever the tree's depth.
    """

    def __init__(self, feature, threshold, left, right, value, roots, depth: int, init_margin: float):
        self.feature = np.asarray(feature, dtype=np.int64)
        self.threshold = np.asarray(threshold, dtype=float)
        self.left = np.asarray(left, dtype=np.int64)
        self.right = np.asarray(right, dtype=np.int64)
        self.value = np.asarray(value, dtype=float)
        self.roots = np.asarray(roots, dtype=np.int64)
        self.depth = depth
        self.init_margin = init_margin

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Margin of each row: starting margin plus the reached leaf of every tree.

        A row goes left when its value is <= the threshold; NaN (missing)
        fails the test and goes right.
        """
        idx = np.repeat(self.roots[None, :], x.shape[0], axis=0)
        rows = np.arange(x.shape[0])[:, None]
        with np.errstate(invalid="ignore"):
            for _ in range(self.depth):
                goes_left = x[rows, self.feature[idx]] <= self.threshold[idx]
                idx = np.where(goes_left, self.left[idx], self.right[idx])
        return self.init_margin + self.value[idx].sum(axis=1)


def margin_batches(forests: list[FlatForest], fields: list[int], widths: list[int], names: list[str]) -> callable:
    """A ``mapInArrow`` function adding one margin column per forest.

    Forest k reads its features from list column ``fields[k]`` (width
    ``widths[k]``) and writes column ``names[k]``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for forest, field, n in zip(forests, fields, widths):
                x = matrix_of(batch.column(field), n)
                added.append(pa.array(forest.margins(x) if len(x) else np.zeros(0), type=pa.float64()))
            yield pa.RecordBatch.from_arrays(list(batch.columns) + added, names=list(batch.schema.names) + names)

    return run


def path_contributions(holds: np.ndarray, shares: np.ndarray, values: np.ndarray) -> np.ndarray:
    """What each feature of each leaf's path contributes (see :mod:`delaylens.operators.shap`).

    ``holds`` (..., leaves, features) says whether a row meets the path's conditions on a
    feature; ``shares`` (leaves, features) are the cover shares and ``values`` the leaves'.
    """
    points, weights = np.polynomial.legendre.leggauss((shares.shape[1] + 1) // 2)
    integral = np.zeros(holds.shape)
    for x, weight in zip((points + 1) / 2, weights / 2):
        factors = holds * x + shares * (1 - x)
        others = np.ones(holds.shape)
        others[..., 1:] = np.cumprod(factors[..., :-1], axis=-1)
        others[..., :-1] *= np.cumprod(factors[..., :0:-1], axis=-1)[..., ::-1]
        integral += weight * others
    return values[:, None] * (holds - shares) * integral


class LeafBlock:
    """Leaves whose contributions are computed together.

    Unused places of a path always hold and have share 1, so they change nothing.  Short
    paths have few patterns of conditions; their contributions are tabulated once.
    """

    TABLE_FEATURES = 6
    #: Conditions tested at once.
    TESTED = 5_000_000

    def __init__(self, leaves: list[tuple[np.ndarray, list[list[tuple[float, bool]]], np.ndarray, float]]):
        n, m = len(leaves), max(len(f) for f, *_ in leaves)
        most_splits = max(sum(map(len, splits)) for _, splits, *_ in leaves)
        self.split_feature = np.zeros((n, most_splits), dtype=np.int64)
        self.split_threshold = np.zeros((n, most_splits))
        self.split_left = np.zeros((n, most_splits), dtype=bool)
        self.split_slot = np.full((n, most_splits), -1, dtype=np.int64)
        self.shares = np.ones((n, m))
        self.values = np.array([value for *_, value in leaves])
        slot_feature = np.zeros((n, m), dtype=np.int64)
        for i, (features, splits, shares, _) in enumerate(leaves):
            slot_feature[i, : len(features)] = features
            self.shares[i, : len(features)] = shares
            tests = [(feature, t, left, j) for j, (feature, own) in enumerate(zip(features, splits)) for t, left in own]
            for k, (feature, threshold, left, j) in enumerate(tests):
                self.split_feature[i, k], self.split_threshold[i, k] = feature, threshold
                self.split_left[i, k], self.split_slot[i, k] = left, j
        self.order = np.argsort(slot_feature, axis=None, kind="stable")
        self.features, self.starts = np.unique(slot_feature.reshape(-1)[self.order], return_index=True)
        self.table = None
        if m <= self.TABLE_FEATURES:
            patterns = (np.arange(1 << m)[:, None, None] >> np.arange(m)) & 1
            self.table = path_contributions(np.repeat(patterns, n, axis=1), self.shares, self.values)
        self.rows = max(1, self.TESTED // (n * most_splits))

    def add(self, x: np.ndarray, out: np.ndarray) -> None:
        """Add the contributions for the rows ``x`` to ``out``."""
        n, m = self.shares.shape
        below = x[:, self.split_feature] <= self.split_threshold
        fails = below != self.split_left
        holds = np.stack([~(fails & (self.split_slot == j)).any(axis=2) for j in range(m)], axis=2)
        if self.table is None:
            found = path_contributions(holds, self.shares, self.values)
        else:
            found = self.table[holds @ (1 << np.arange(m)), np.arange(n)]
        out[:, self.features] += np.add.reduceat(found.reshape(len(x), -1)[:, self.order], self.starts, axis=1)


class LeafTables:
    """All leaves of an ensemble, in blocks of similar path length."""

    BLOCK = 4096

    def __init__(self, leaves: list[tuple[np.ndarray, list[list[tuple[float, bool]]], np.ndarray, float]]):
        leaves = sorted(leaves, key=lambda leaf: len(leaf[0]))
        self.blocks = [LeafBlock(leaves[i : i + self.BLOCK]) for i in range(0, len(leaves), self.BLOCK)]

    def attributions(self, x: np.ndarray, n_features: int) -> np.ndarray:
        out = np.zeros((x.shape[0], n_features))
        with np.errstate(invalid="ignore"):
            for block in self.blocks:
                for start in range(0, len(x), block.rows):
                    part = slice(start, start + block.rows)
                    block.add(x[part], out[part])
        return out


def shap_batches(tables: LeafTables, field: int, n: int, out: str) -> callable:
    """A ``mapInArrow`` function adding a list column ``out`` of attributions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix_of(batch.column(field), n)
            phi = tables.attributions(x, n) if len(x) else np.zeros((0, n))
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [list_array(phi)], names=list(batch.schema.names) + [out]
            )

    return run


def pool_falling(low: np.ndarray, high: np.ndarray, n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Blocks (low, high, n, total) in order, neighbours pooled until their means total / n rise."""
    blocks: list[list[float]] = []
    for block in zip(low.tolist(), high.tolist(), n.tolist(), total.tolist()):
        blocks.append(list(block))
        while len(blocks) > 1 and blocks[-2][3] * blocks[-1][2] >= blocks[-1][3] * blocks[-2][2]:
            _, last, count, added = blocks.pop()
            blocks[-1][1:] = [last, blocks[-1][2] + count, blocks[-1][3] + added]
    return np.array(blocks).reshape(-1, 4)


def pooling_batches() -> callable:
    """A ``mapInArrow`` function that pools the blocks of a sorted partition and numbers them by partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches) or [pa.record_batch([pa.array([], pa.float64())] * 4, names=["low", "high", "n", "total"])])
        pooled = pool_falling(*(table.column(c).to_numpy() for c in ("low", "high", "n", "total")))
        part = pa.array(np.full(len(pooled), TaskContext.get().partitionId(), np.int32))
        yield pa.record_batch([part, *(pa.array(c) for c in pooled.T)], names=["part", "low", "high", "n", "total"])

    return run
