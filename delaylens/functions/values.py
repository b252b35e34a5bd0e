"""Scalar expressions for typed-in values: amounts, text lengths, bins, choices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clean number: optional sign, digits, optional fraction, optional exponent.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: str | Column) -> Column:
    """Typed amount text to a double; anything but a clean finite number is NULL.

    A plain ``try_cast`` would accept ``1d``, ``NaN`` and ``Infinity``; the
    pattern guard rejects them, and an exponent that overflows is dropped.
    """
    c = _col(c)
    value = F.when(c.rlike(AMOUNT_PATTERN), c.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def positive_flag(amount: str | Column) -> Column:
    """True when the amount is present and above zero; never NULL."""
    return F.coalesce(_col(amount) > 0, F.lit(False))


def log_positive(amount: str | Column) -> Column:
    """ln(1 + amount) for a positive amount, else 0."""
    a = _col(amount)
    return F.when(positive_flag(a), F.log1p(a)).otherwise(F.lit(0.0))


def text_length(c: str | Column) -> Column:
    """Length in code points, untrimmed; missing text has length 0."""
    return F.length(F.coalesce(_col(c), F.lit("")))


def log_length(c: str | Column) -> Column:
    return F.log1p(text_length(c).cast("double"))


def indicator(condition: Column) -> Column:
    """1.0 when the condition holds, else 0.0 (NULL counts as not holding)."""
    return F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0))


def nearest_choice(c: str | Column, choices: Sequence[float]) -> Column:
    """The choice closest to the value, ties to the smaller choice; NULL stays NULL.

    Built as the minimum of (distance, choice) pairs, so it stays a single
    vectorised expression.
    """
    c = _col(c)
    pairs = F.array(*[F.struct(F.abs(c - F.lit(v)).alias("d"), F.lit(v).alias("v")) for v in choices])
    return F.when(c.isNotNull(), F.array_min(pairs)["v"])


def right_closed_bucket(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the right-closed bin (edges[i], edges[i+1]] holding the value; NULL outside.

    ``Bucketizer`` is left-closed, so the bins are written as a ``when`` chain.
    """
    c = _col(c)
    out = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
