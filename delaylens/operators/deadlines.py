"""Risk of missing a deadline, from a grid of per-deadline classifiers.

Each grid model gives P(duration > d) at its deadline d.  Those values must
not rise with d, so they are made monotone with a running minimum, then read
at any requested deadline by linear interpolation between grid points,
clamped to the end points.  All of it is fixed arithmetic over a few columns
of the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_min(cols: Sequence[Column]) -> list[Column]:
    """m_k = min(c_0, ..., c_k) for each k."""
    out = []
    for k in range(len(cols)):
        out.append(cols[0] if k == 0 else F.least(*cols[: k + 1]))
    return out


def interpolate(grid: Sequence[float], values: Sequence[Column], at: float) -> Column:
    """The piecewise-linear curve through (grid[k], values[k]) read at ``at``, flat beyond the ends."""
    if at <= grid[0]:
        return values[0]
    if at >= grid[-1]:
        return values[-1]
    for k in range(len(grid) - 1):
        lo, hi = grid[k], grid[k + 1]
        if at == lo:
            return values[k]
        if lo < at < hi:
            w = (at - lo) / (hi - lo)
            return values[k] + F.lit(w) * (values[k + 1] - values[k])
    return values[-1]


def risk_curve(probas: Sequence[Column], grid: Sequence[float], requested: Sequence[int]) -> Column:
    """An array of (deadline_days, risk) structs, one per requested deadline."""
    monotone = running_min(list(probas))
    return F.array(
        *[
            F.struct(F.lit(int(d)).alias("deadline_days"), interpolate(grid, monotone, float(d)).alias("risk"))
            for d in requested
        ]
    )
