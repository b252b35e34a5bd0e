"""Profiling operators: table overview, missing values, coverage, summary statistics.

Each profile is one aggregation over the table (all columns at once), then an
unpivot of the single result row, so profiling a wide table is still one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot(row_df: DataFrame, items: list[Column]) -> DataFrame:
    return row_df.select(F.explode(F.array(*items)).alias("_i")).select("_i.*")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type, non-null count and total rows.

    NaN counts as a value (non-null), as do empty strings.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").alias("non_null"),
            F.col("_total").alias("total_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _unpivot(counts, items)


def first_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` (a top-n, so each task keeps at most n rows)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def null_counts(df: DataFrame, row_sets: dict[str, Column], columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per (row set, column) for several row sets in one scan.

    ``row_sets`` maps a name to the condition selecting its rows; a row may
    belong to several sets.  Every count is a conditional count in one global
    aggregation, so rows are neither copied nor shuffled.  Output: row_set,
    column_name, n_null, n_rows.
    """
    columns = list(columns) if columns is not None else df.columns
    names = list(row_sets)
    aggs = []
    for s, name in enumerate(names):
        member = F.coalesce(row_sets[name], F.lit(False))
        aggs.append(F.count_if(member).alias(f"_rows{s}"))
        aggs += [F.count_if(member & F.col(c).isNull()).alias(f"_n{s}_{i}") for i, c in enumerate(columns)]
    counts = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(name).alias("row_set"),
            F.lit(c).alias("column_name"),
            F.col(f"_n{s}_{i}").alias("n_null"),
            F.col(f"_rows{s}").alias("n_rows"),
        )
        for s, name in enumerate(names)
        for i, c in enumerate(columns)
    ]
    return _unpivot(counts, items)


def coverage_profile(df: DataFrame, columns: Sequence[str], key: str, width: int = 60) -> DataFrame:
    """Per column: share of rows where it is filled, and the value on the filled row with the smallest key.

    The example is the value as text (ties on the key: the smallest text),
    cut to ``width`` code points; NULL when no row is filled.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, c in enumerate(columns):
        text = F.col(c).cast("string")
        aggs.append(F.count(F.col(c)).alias(f"_f{i}"))
        aggs.append(F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(key).alias("k"), text.alias("v")))).alias(f"_e{i}"))
    row = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.try_divide(F.col(f"_f{i}").cast("double"), F.col("_total").cast("double")).alias("coverage"),
            F.substring(F.col(f"_e{i}.v"), 1, width).alias("example"),
        )
        for i, c in enumerate(columns)
    ]
    return _unpivot(row, items)


def describe_numeric(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per group.

    Quartiles come from one exact ``percentile`` aggregate (memory bounded by
    the distinct values of the column per group), not from the approximate
    ``summary()``.
    """
    x = F.col(col)
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = df.where(x.isNotNull()).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x.cast("double")).alias("mean"),
        F.stddev_samp(x.cast("double")).alias("stddev"),
        F.min(x).alias("min"),
        q.alias("_q"),
        F.max(x).alias("max"),
    )
    return out.select(
        *by, "n", "mean", "stddev", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )
