"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast, so this is a projection of ``df``, never a
    pairing of two large inputs.
    """
    return df.crossJoin(F.broadcast(one_row))


def gathered(df: DataFrame) -> DataFrame:
    """Compute a table of a few rows once; later uses read its rows instead of its inputs.

    Only for tables whose size is bounded by how they are made, such as one row
    per kept type.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of a whole row, by which identical rows are found without moving their texts."""
    # Hashing leaves nulls out, so where they stand is hashed as well.
    return F.xxhash64(*(F.col(c) for c in df.columns), *(F.col(c).isNull() for c in df.columns))
