"""Exact top-k inner products by block-at-a-time pruning.

Vectors are cut into blocks by ranges of their id.  Each block keeps its forward
index (the vectors themselves) and, per dimension, its largest and smallest value.
For a group of queries the summed best products bound what a block can reach; a
task scores its blocks in falling order of that bound and stops for a query once
the bound is below the k-th score found.  Queries meet the vectors in groups, one
joined row per group and range of blocks.

Vectors that are null or hold null or non-finite values take no part.  Shorter
vectors count as ending in zeros.  Ties go to the smaller id; a null id counts as
the largest and is no query.  Repeated rows are candidates and queries each on
their own.  With no more than k other vectors all are returned; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.llm.storage import stored

BLOCK = 512
#: Vectors in one range of blocks, the unit that queries are joined with.
RANGE = 16_384
QUERY_GROUP = 512
_NO_ID = np.iinfo(np.int64).max

PACKED = "part long, n int, width int, ids binary, vectors binary"
HITS = ["part", "query", "query_id", "self_score", "vec_id", "score"]


def _packed(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack rows of (id, integer vector), neither of them null, into one row per ``size`` vectors."""

    def emit(rows: pa.Table, number: int) -> pa.RecordBatch:
        ids, lists = (column.combine_chunks() for column in rows.columns)
        lengths = np.diff(lists.offsets.to_numpy())
        matrix = np.zeros((len(lists), lengths.max(initial=0)), "<i8")
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        small = np.abs(matrix).max(initial=0) < 1 << 15
        data = matrix.astype("<i2").tobytes() if small else matrix.tobytes()
        return pa.record_batch(
            [pa.array([number]), *(pa.array([n], pa.int32()) for n in matrix.shape), pa.array([ids.to_numpy().tobytes()]), pa.array([data])],
            names=["part", "n", "width", "ids", "vectors"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            held.append(batch)
            while sum(b.num_rows for b in held) >= size:
                rows = pa.Table.from_batches(held)
                yield emit(rows.slice(0, size), number)
                held, number = rows.slice(size).to_batches(), number + 1
        if any(b.num_rows for b in held):
            yield emit(pa.Table.from_batches(held), number)

    return pack


def _matrix(row: dict, name: str) -> np.ndarray:
    data, n = row[f"{name}vectors"], row[f"{name}n"]
    kind = "<i2" if len(data) == 2 * n * row[f"{name}width"] else "<i8"
    return np.frombuffer(data, kind).reshape(n, row[f"{name}width"])


def _exact_type(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type in which every sum of products is exact."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    return np.float32 if top < 1 << 24 else np.float64 if top < 1 << 53 else np.int64


def block_top_k(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, vector id, score) of each query's k best vectors, blocks in order of their bounds."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, vectors))
    kind = _exact_type(queries, vectors)
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
    kth = np.full(len(queries), -np.inf)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        at = order[active, step]
        # Blocks are in falling order, so a query whose next bound is below its k-th score is finished.
        active, at = (x[bounds[active, at] >= kth[active]] for x in (active, at))
        if not len(active):
            break
        for block in np.unique(at):
            who = active[at == block]
            part = slice(starts[block], starts[block] + BLOCK)
            scores = queries[who] @ vectors[part].T
            # Later blocks have nothing better for most queries.
            better = scores.max(axis=1) >= kth[who]
            for q, row in zip(who[better].tolist(), scores[better]):
                near = np.flatnonzero(row >= kth[q])
                s, i = np.concatenate([best[q][0], row[near].astype(np.int64)]), np.concatenate([best[q][1], ids[part][near]])
                keep = np.lexsort((i, -s))[:k]
                best[q] = (s[keep], i[keep])
                if len(keep) == k:
                    kth[q] = s[keep[-1]]
    number = np.repeat(np.arange(len(best)), [len(s) for s, _ in best])
    return number, np.concatenate([i for _, i in best]), np.concatenate([s for s, _ in best])


def search(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The k best other vectors of every query: query_id, rank, vec_id, score.

    ``vector_col`` holds arrays of whole numbers; ``is_query`` marks the queries
    among the rows of ``vectors``.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"), is_query.alias("q")
    ).where(F.col("v").isNotNull() & ~F.exists("v", lambda x: x.isNull()))
    by_range = rows.select("id", "v").repartitionByRange("id").sortWithinPartitions("id")
    by_range = by_range.withColumn("id", F.coalesce("id", F.lit(_NO_ID)))
    ranges = stored(by_range.mapInArrow(_packed(RANGE), PACKED), "vector-ranges")
    groups = stored(rows.where("q and id is not null").select("id", "v").mapInArrow(_packed(QUERY_GROUP), PACKED), "query-groups")
    # Every group of queries has to meet every range, so the pairs are made without a key that could gather many in one task.
    pairs = ranges.crossJoin(groups.select(*(F.col(c).alias(f"q_{c}") for c in groups.columns)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                queries, own = _matrix(row, "q_"), np.frombuffer(row["q_ids"], "<i8")
                itself = (queries.astype(np.int64) ** 2).sum(axis=1)
                # One more than k, as the query itself is among the vectors.
                q, ids, scores = block_top_k(queries, np.frombuffer(row["ids"], "<i8"), _matrix(row, ""), k + 1)
                columns = [np.full(len(q), row["q_part"]), q, own[q], itself[q], ids, scores]
                yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=HITS)

    best = Window.partitionBy("part", "query").orderBy(F.desc("score"), "vec_id")
    hits = pairs.mapInArrow(score, ", ".join(f"{c} long" for c in HITS))
    hits = hits.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    # Of the rows equal to the query in id and score, the first stands for the query itself.
    same = ((F.col("vec_id") == F.col("query_id")) & (F.col("score") == F.col("self_score"))).cast("int")
    hits = hits.withColumn("same", same).withColumn("seen", F.sum("same").over(best))
    return (
        hits.where("not (same = 1 and seen = 1)")
        .withColumn("rank", F.col("place") - F.least("seen", F.lit(1)).cast("int"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.nullif("vec_id", F.lit(_NO_ID)).alias("vec_id"), "score")
    )
