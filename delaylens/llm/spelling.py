"""Grouping spelling variants: rare words and the common word they are one edit away from.

Two words are near if exactly one inserted, deleted or replaced character tells them apart.
Such words have letter counts at a squared distance of at most two, and their lengths are
equal or neighbours.  One product of a block's letter-count matrix gives all distances in
the block; the few pairs within two are then verified character by character.

A single edit leaves either the first or the last half of the shorter word as it is, so
only words of neighbouring lengths that share such a half meet in a block.  A half that
many words share is cut into tiles, and every two tiles meet in a block of their own.  So
no near pair is lost, and blocks have a bounded size.

Null and too short words take no part.  Of equally common near words the smallest counts.
An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.storage import stored

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A word is a variant of one that is at least so many times as common.
TIMES = 10
#: Words on each side of a block.
TILE = 1024
#: Words that one call compares, about; small blocks are put together up to ``SIDE`` words.
GROUP = 8192
SIDE = 256
#: Letters are counted in so many columns; letters that share one only make distances smaller.
COLUMNS = 64
#: Characters compared at once.
_CHARACTERS = 1 << 22


def _one_edit(short: np.ndarray, long: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Whether one edit leads from each row of characters to the other; ``n`` says by how many ``long`` is longer."""
    length = short.shape[1] - 1
    replaced = (short != long).sum(axis=1) == 1
    start = np.cumprod(short[:, :length] == long[:, :length], axis=1).sum(axis=1)
    end = np.cumprod(short[:, :length][:, ::-1] == long[:, 1:][:, ::-1], axis=1).sum(axis=1)
    return np.where(n == 0, replaced, start + end >= length)


def _near_pairs(words: np.ndarray, length: int, block: np.ndarray, tile: np.ndarray, apart: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Near words of a chunk, by number: words of ``length`` or one character more, in the same block."""
    codes = words.astype(f"<U{length + 1}").view("<u4").reshape(len(words), length + 1)
    longer = (codes[:, -1] != 0).astype(np.int64)
    letters = np.arange(len(words))[:, None] * COLUMNS + codes % COLUMNS
    counts = np.bincount(letters[codes != 0], minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)
    squares = (counts**2).sum(axis=1)
    found = []
    for at in range(0, len(words), TILE):
        rows = slice(at, at + TILE)
        distance = squares[rows, None] + squares[None, :] - 2 * (counts[rows] @ counts.T)
        close = (distance <= 2.5) & (block[rows, None] == block[None, :]) & ((tile[rows, None] != tile[None, :]) == apart[rows, None])
        x, y = np.nonzero(close)
        x += at
        chosen = (x < y) & (longer[x] + longer[y] < 2)
        found.append((x[chosen], y[chosen]))
    x, y = (np.concatenate(side) for side in zip(*found))
    x, y = np.where(longer[x] > 0, y, x), np.where(longer[x] > 0, x, y)
    keep = np.zeros(len(x), bool)
    step = max(1, _CHARACTERS // (length + 1))
    for at in range(0, len(x), step):
        a, b = codes[x[at : at + step]], codes[y[at : at + step]]
        # Words that share both halves meet twice, and count where the first one is shared.
        same_start = (a[:, : length // 2] == b[:, : length // 2]).all(axis=1)
        keep[at : at + step] = _one_edit(a, b, longer[y[at : at + step]]) & (same_start == first[x[at : at + step]])
    return x[keep], y[keep]


def _near_words(table: pa.Table) -> pa.Table:
    """For every word with near ones in these blocks: how many, and the most common."""
    table = table.sort_by([("length", "ascending"), ("block", "ascending")])
    words = np.array(table.column("word").to_pylist(), object)
    length, block, tile, apart, first, n = (table.column(c).to_numpy() for c in ("length", "block", "tile", "apart", "first", "n"))
    starts = np.append(np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (length[1:] != length[:-1]))), len(words))
    pairs, at = [], 0
    while at < len(starts) - 1:
        # Whole blocks of one length, up to SIDE words or a single larger block.
        same = int(np.searchsorted(length[starts[:-1]], length[starts[at]], "right"))
        to = min(same, max(at + 1, int(np.searchsorted(starts, starts[at] + SIDE, "right")) - 1))
        part = slice(starts[at], starts[to])
        x, y = _near_pairs(words[part], int(length[starts[at]]), *(v[part] for v in (block, tile, apart, first)))
        pairs.append((x + starts[at], y + starts[at]))
        at = to
    x, y = (np.concatenate(side) for side in zip(*pairs))
    x, y = np.concatenate([x, y]), np.concatenate([y, x])
    # A word may stand in several rows, one for each half and block.
    names, number = np.unique(words.astype(str), return_inverse=True)
    x, other = number[x], number[y]
    order = np.lexsort((other, -n[y], x))
    best = order[np.flatnonzero(np.append(True, np.diff(x[order]) != 0)[: len(order)])]
    return pa.table(
        {
            "word": pa.array(names[x[best]].tolist(), pa.string()),
            "n_near": pa.array(np.bincount(x, minlength=1)[x[best]].astype(np.int64)),
            "form": pa.array(names[other[best]].tolist(), pa.string()),
            "form_n": pa.array(n[y[best]].astype(np.int64)),
        }
    )


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) for the words (word, n) that have near ones; ``form`` is the most common of these."""
    shorter = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length")
    half = F.floor(F.col("length") / 2).cast("int")
    rows = words.where("length(word) > 1").select("word", "n", shorter).withColumn("first", F.explode(F.array(F.lit(True), F.lit(False))))
    part = F.when(F.col("first"), F.left("word", half)).otherwise(F.right("word", F.col("length") - half))
    rows = rows.withColumn("key", F.xxhash64("length", "first", part))
    tiles = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key", F.ceil(F.col("size") / TILE).alias("tiles"))
    rows = rows.join(tiles, "key").withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    low, high = F.least("tile", "other"), F.greatest("tile", "other")
    rows = rows.select("word", "n", "length", "first", "tile", (low != high).alias("apart"), F.xxhash64("key", low, high).alias("block"))
    rows = stored(rows, "spelling-blocks")
    groups = max(1, rows.count() // GROUP)
    found = rows.groupBy(F.pmod("block", F.lit(groups)).alias("group")).applyInArrow(_near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms (word, form) lead, one after another.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        if roots.where("next is not null").isEmpty():
            return roots.drop("next")
        roots = roots.drop("next")


def spelling_variants(occurrences: DataFrame, word_col: str = "word") -> DataFrame:
    """Every word of at least ``LEAST_LENGTH`` characters and ``LEAST_COUNT`` occurrences: word, form, root, n, n_near, form_n.

    ``occurrences`` has a row for each time a word occurs.  ``form`` is the most common near
    word if it is ``TIMES`` as common, else null; ``root`` is the last of a chain of forms.
    """
    words = occurrences.where(F.length(word_col) >= LEAST_LENGTH).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    words = stored(words.where(F.col("n") >= LEAST_COUNT), "spelling-words")
    joined = words.join(near_words(words), "word", "left")
    common = F.col("form_n") >= TIMES * F.col("n")
    found = joined.select(
        "word",
        F.when(common, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n"),
    )
    found = stored(found, "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
