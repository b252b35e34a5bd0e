"""Encoders learned on the training period: type vocabulary and holder volumes.

The vocabulary is small by construction (k values) and is brought to the
driver.  The holder table grows with the data, so it stays a DataFrame and
is attached with :func:`lookup_join`, which broadcasts it only after
checking its size and otherwise broadcasts the few busiest holders only, so
that none of them lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.operators import approx
from delaylens.session import shared_dir

# Largest lookup table attached by broadcast (a key and a count per row, about
# 25 MB at this size); beyond it the join shuffles all but the busiest keys.
MAX_BROADCAST_ROWS = 500_000
# Share of the rows from which a key of a shuffled lookup join counts as busy.
BUSY_SHARE = 1 / 1000
# Tasks over which the rows of busy and missing keys are spread.
LOOKUP_SALTS = 32


def ranked_counts(df: DataFrame, col: str, exclude: list[str] | None = None) -> DataFrame:
    """Rows per non-null value, with rank 1 for the largest count (ties: value ascending).

    The count is a partial-then-final aggregation, so a value holding a third
    of the rows is pre-aggregated on every task before the shuffle; the rank
    window runs over the distinct values only.
    """
    values = df.where(F.col(col).isNotNull())
    if exclude:
        values = values.where(~F.col(col).isin(exclude))
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    order = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(col).asc()))
    return counts.withColumn("rank", order.cast("int"))


def top_values(df: DataFrame, col: str, k: int, exclude: list[str] | None = None) -> list[str]:
    """The k commonest non-null values, count descending then value ascending.

    Only k values reach the driver (``TakeOrderedAndProject``).
    """
    values = df.where(F.col(col).isNotNull())
    if exclude:
        values = values.where(~F.col(col).isin(exclude))
    rows = (
        values.groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(col).asc())
        .limit(k)
        .collect()
    )
    return [r[col] for r in rows]


def type_vocabulary(full_train: DataFrame, k: int = S.TOP_TYPES, col: str = S.TYPE) -> list[str]:
    """Approval types that keep their own feature column.

    A real value named like the catch-all is merged into it, so it is never
    ranked on its own.
    """
    return top_values(full_train, col, k, exclude=[S.OTHER])


def collapse(col: str | Column, vocabulary: list[str]) -> Column:
    """The value when it is in the vocabulary, else the catch-all (NULL included)."""
    c = F.col(col) if isinstance(col, str) else col
    if not vocabulary:
        return F.lit(S.OTHER)
    return F.when(c.isin(vocabulary), c).otherwise(F.lit(S.OTHER))


def holder_counts(modeling_train: DataFrame, col: str = S.HOLDER) -> DataFrame:
    """Training cases per exact holder text; NULL holders get no row."""
    return modeling_train.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def checkpoint_lookup(lookup: DataFrame) -> DataFrame:
    """Write a lookup table to the session's checkpoint folder and read it from there."""
    shared_dir(lookup.sparkSession)
    return lookup.checkpoint(eager=True)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value_cols: list[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salts: int = LOOKUP_SALTS,
    checkpointed: bool = False,
) -> DataFrame:
    """Left-join a table unique on ``key`` onto ``df``, keeping every ``df`` row.

    The lookup is first checkpointed to the session's checkpoint folder, so
    its size check and the join read one written copy instead of computing
    it twice.  Small lookups (size checked by a count) are broadcast.  From a larger
    one, only the few keys that are busy in ``df`` are broadcast; all other
    rows join once on their key.  Rows with a busy or missing key match
    nothing there and are spread over ``salts`` tasks by a hash of their
    columns, which a recomputed task repeats.
    """
    lookup = lookup.select(key, *value_cols)
    if not checkpointed:
        lookup = checkpoint_lookup(lookup)
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), on=key, how="left")
    busy = [r[key] for r in approx.heavy_hitters(df, key, BUSY_SHARE).select(key).collect()]
    is_busy = F.col(key).isin(busy) if busy else F.lit(False)
    own, part = "_lookup_key", "_lookup_part"
    rest = lookup.where(~is_busy).select(F.col(key).alias(own), F.lit(0).alias(part), *(F.col(c).alias(f"_rest_{c}") for c in value_cols))
    few = lookup.where(is_busy).select(key, *(F.col(c).alias(f"_busy_{c}") for c in value_cols))
    alone = F.col(key).isNotNull() & ~is_busy
    keyed = df.withColumns({own: F.when(alone, F.col(key)), part: F.when(alone, 0).otherwise(F.pmod(F.hash(*df.columns), F.lit(salts)))})
    joined = keyed.join(rest, on=[own, part], how="left").join(F.broadcast(few), on=key, how="left")
    return joined.select(*df.columns, *(F.coalesce(f"_busy_{c}", f"_rest_{c}").alias(c) for c in value_cols))
