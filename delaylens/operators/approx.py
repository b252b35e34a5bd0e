"""Bounded-memory estimates for the aggregates that are costly to compute exactly at scale.

Each returns the exact row count beside the estimate, so a reader can judge
the error bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_sketch(df: DataFrame, col: str, q: float, accuracy: int = 10_000, by: Sequence[str] = ()) -> DataFrame:
    """n and an approximate ``q`` quantile per group (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per
    group, so memory is bounded by the accuracy, not by the rows.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(col).cast("double"), F.lit(q), F.lit(accuracy)).cast("double").alias("value"),
    )


def distinct_sketch(df: DataFrame, col: str, period: Column, all_label: str = "all", rsd: float = 0.01) -> DataFrame:
    """Exact rows and an estimated number of distinct non-null values, per period and overall.

    One pass: the per-period and overall rows come from one grouping-sets
    aggregation of HyperLogLog++ sketches (relative error about ``rsd``).
    Rows whose period is NULL count only towards the overall row.
    """
    keyed = df.select(period.alias("_p"), F.col(col))
    agg = keyed.groupingSets([["_p"], []], "_p").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.col(col), rsd).cast("double").alias("distinct_approx"),
        F.grouping("_p").alias("_g"),
    )
    agg = agg.where((F.col("_g") == 1) | F.col("_p").isNotNull())
    return agg.select(
        F.when(F.col("_g") == 1, F.lit(all_label)).otherwise(F.col("_p").cast("string")).alias("period"),
        "n_rows",
        "distinct_approx",
    )


def heavy_hitters(df: DataFrame, col: str, support: float, tracked: int = 10_000) -> DataFrame:
    """Values holding at least ``support`` of all rows, with estimated counts.

    One pass with a mergeable frequent-items sketch: a task holds at most
    ``tracked`` counters however many distinct values there are.  Counts err by a few
    ``1 / tracked`` of the rows at most, and never downwards, so no value is missed.
    """
    most = math.ceil(1 / support) + 1
    found = df.agg(F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(`{col}`, {2 * most}, {tracked})").alias("_top"))
    hits = found.select("_total", F.inline("_top"))
    hits = hits.where(F.col("item").isNotNull() & (F.col("count") >= support * F.col("_total")))
    return hits.select(F.col("item").alias(col), F.col("count").alias("count_approx"))
