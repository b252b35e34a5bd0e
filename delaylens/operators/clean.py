"""Cleaning, splitting and labelling of case tables.

A case table has a start date, an end date and some attributes.  The chain is

    durations -> full rows (duration >= 0) -> modeling rows (both coordinates)
    -> cutoff (quantile of training durations, before the coordinate drop)
    -> labels (duration > cutoff, strictly)

Every step is a lazy projection or filter; only the cutoff is a scalar
aggregate brought to the driver (one number).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import dates


def with_durations(
    df: DataFrame,
    start: str = S.CREATED,
    end: str = S.ISSUED,
    lat: str = S.LAT,
    lon: str = S.LON,
) -> DataFrame:
    """Add whole-day duration, issue year and the modeling flag.

    ``days_to_approval`` is NULL when either date is missing; ``in_modeling``
    is true when both coordinates are present (0.0 counts as present).
    """
    return df.withColumns(
        {
            S.DAYS: dates.floor_days(start, end),
            S.YEAR: dates.year_of(end),
            S.IN_MODELING: F.col(lat).isNotNull() & F.col(lon).isNotNull(),
        }
    )


def is_full() -> Column:
    """Valid duration: present and not negative (NULL is not valid)."""
    return F.coalesce(F.col(S.DAYS) >= 0, F.lit(False))


def is_modeling() -> Column:
    return is_full() & F.col(S.IN_MODELING)


def full_rows(cases: DataFrame) -> DataFrame:
    return cases.where(is_full())


def modeling_rows(cases: DataFrame) -> DataFrame:
    return cases.where(is_modeling())


def issued_in(year: int, end: str = S.ISSUED) -> Column:
    """End date within the calendar year, as a range the Parquet reader can push down.

    Equivalent to ``year(end) = year``, but written on the stored column so
    row groups (and year partitions) outside the range are skipped.
    """
    return issued_between(f"{year}-01-01", f"{year + 1}-01-01", end)


def issued_between(first: date | str, stop: date | str, end: str = S.ISSUED) -> Column:
    """End date from the day ``first`` up to, but not in, the day ``stop``."""
    # Text literals, as a Python datetime would pass through the session's time zone.
    start, stop = (F.lit(f"{day} 00:00:00").cast("timestamp_ntz") for day in (first, stop))
    return (F.col(end) >= start) & (F.col(end) < stop)


def in_year(cases: DataFrame, year: int) -> DataFrame:
    return cases.where(issued_in(year))


def split_name(train_year: int = S.TRAIN_YEAR, test_year: int = S.TEST_YEAR) -> Column:
    """'train' for the training year, 'test' for the test year, else NULL."""
    return F.when(F.col(S.YEAR) == train_year, F.lit("train")).when(
        F.col(S.YEAR) == test_year, F.lit("test")
    )


def quantile(df: DataFrame, col: str, q: float) -> float | None:
    """Exact, linearly interpolated quantile of a column, as a double.

    Spark's ``percentile`` keeps a count per distinct value and merges
    partial aggregates, so for whole-day durations its memory is bounded by
    the number of distinct durations, not by the number of rows.
    """
    row = df.agg(F.percentile(F.col(col), F.lit(q)).alias("q")).first()
    return None if row is None or row["q"] is None else float(row["q"])


def delay_cutoff(cases: DataFrame, train_year: int = S.TRAIN_YEAR, q: float = S.DELAY_QUANTILE) -> float:
    """The delay cutoff: quantile ``q`` of training-year full durations.

    Rows without coordinates still count; test rows never do, so changing the
    test period never moves the cutoff.
    """
    value = quantile(full_rows(in_year(cases, train_year)), S.DAYS, q)
    if value is None:
        raise ValueError("no training rows with a valid duration")
    return value


def delayed(cutoff: float, days: str = S.DAYS) -> Column:
    """1 when the duration is strictly above the cutoff, else 0."""
    return F.when(F.col(days) > F.lit(cutoff), F.lit(1)).otherwise(F.lit(0))


def label_delayed(df: DataFrame, cutoff: float, name: str = "delayed") -> DataFrame:
    return df.withColumn(name, delayed(cutoff))


# Cleaning rules in order, with the condition that removes a row at each step.
FUNNEL_RULES = ["raw", "missing_date", "negative_duration", "missing_coordinates"]


def cleaning_funnel(cases: DataFrame, period: Column) -> DataFrame:
    """Rows removed and remaining after each cleaning rule, per period, in one scan.

    Steps: 1 raw, 2 missing_date, 3 negative_duration, 4 missing_coordinates.
    """
    missing_date = F.col(S.CREATED).isNull() | F.col(S.ISSUED).isNull()
    negative = ~missing_date & (F.col(S.DAYS) < 0)
    no_coords = ~missing_date & (F.col(S.DAYS) >= 0) & ~F.col(S.IN_MODELING)
    counts = cases.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("_raw"),
        F.count_if(missing_date).alias("_r2"),
        F.count_if(negative).alias("_r3"),
        F.count_if(no_coords).alias("_r4"),
    )
    removed = [F.lit(0).cast("long"), F.col("_r2"), F.col("_r3"), F.col("_r4")]
    steps = []
    remaining = F.col("_raw")
    for i, (rule, rem) in enumerate(zip(FUNNEL_RULES, removed), start=1):
        remaining = remaining - rem
        steps.append(
            F.struct(F.lit(i).alias("step"), F.lit(rule).alias("rule"), rem.alias("removed"), remaining.alias("remaining"))
        )
    return counts.select("period", F.explode(F.array(*steps)).alias("s")).select(
        "period", "s.step", "s.rule", "s.removed", "s.remaining"
    )


def reject_reason() -> Column:
    """Why a row fails the date checks: 'missing_date', 'negative_duration', or NULL when valid."""
    return F.when(F.col(S.CREATED).isNull() | F.col(S.ISSUED).isNull(), F.lit("missing_date")).when(
        F.col(S.DAYS) < 0, F.lit("negative_duration")
    )
