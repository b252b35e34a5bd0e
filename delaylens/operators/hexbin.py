"""Hexagonal map cells: mean of a value per cell of a hexagonal grid over two coordinates.

The grid follows the usual two-lattice construction: the data's bounds are
scaled to ``nx`` by ``ny`` units, and each point takes the nearer of two
candidate centres, one on the integer lattice and one on the half-offset
lattice (distance measured as dx^2 + 3 dy^2).  Cell ids are plain integer
arithmetic on each row, so binning is a projection plus one aggregation; the
bounds are a one-row aggregate attached by broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.operators.frames import with_scalars


def _padded(lo: str, hi: str):
    """Bounds widened by 1e-9 of the range; a zero range first becomes +-0.1."""
    zero = F.col(hi) == F.col(lo)
    lo2 = F.when(zero, F.col(lo) - 0.1).otherwise(F.col(lo))
    hi2 = F.when(zero, F.col(hi) + 0.1).otherwise(F.col(hi))
    pad = F.lit(1e-9) * (hi2 - lo2)
    return lo2 - pad, hi2 + pad


def hex_cells(
    df: DataFrame, x: str, y: str, value: str, gridsize: int = 40, min_count: int = 15
) -> DataFrame:
    """Mean ``value`` per hexagonal cell with at least ``min_count`` rows.

    Output: lattice ('a' integer centres, 'b' half-offset centres), ix, iy,
    n and the mean of ``value`` (``delay_rate``).
    """
    nx = gridsize
    ny = int(math.floor(nx / math.sqrt(3)))
    points = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    bounds = points.agg(
        F.min(x).alias("_x0"), F.max(x).alias("_x1"), F.min(y).alias("_y0"), F.max(y).alias("_y1")
    )
    x0, x1 = _padded("_x0", "_x1")
    y0, y1 = _padded("_y0", "_y1")
    bounds = bounds.select(
        x0.alias("_xmin"), ((x1 - x0) / nx).alias("_sx"), y0.alias("_ymin"), ((y1 - y0) / ny).alias("_sy")
    )
    u = (F.col(x) - F.col("_xmin")) / F.col("_sx")
    v = (F.col(y) - F.col("_ymin")) / F.col("_sy")
    placed = with_scalars(points, bounds).select(u.alias("_u"), v.alias("_v"), F.col(value).alias("_val"))
    a_x, a_y = F.bround(F.col("_u"), 0), F.bround(F.col("_v"), 0)
    b_x, b_y = F.floor(F.col("_u")), F.floor(F.col("_v"))
    d_a = F.pow(F.col("_u") - a_x, 2) + 3 * F.pow(F.col("_v") - a_y, 2)
    d_b = F.pow(F.col("_u") - b_x - 0.5, 2) + 3 * F.pow(F.col("_v") - b_y - 0.5, 2)
    take_a = d_a < d_b
    cells = placed.select(
        F.when(take_a, F.lit("a")).otherwise(F.lit("b")).alias("lattice"),
        F.when(take_a, a_x).otherwise(b_x).cast("int").alias("ix"),
        F.when(take_a, a_y).otherwise(b_y).cast("int").alias("iy"),
        "_val",
    )
    out = cells.groupBy("lattice", "ix", "iy").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("_val").cast("double")).alias("delay_rate")
    )
    return out.where(F.col("n") >= min_count)
