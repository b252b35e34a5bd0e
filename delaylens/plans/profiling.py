"""Profiling jobs over the raw and cleaned approvals: shapes, gaps, type frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import schema
from delaylens import settings as S
from delaylens.operators import approx, clean, encoders, frames, profile
from delaylens.plans.study import CASES_SQL, VOCAB_SQL, PermitStudy, with_sql

# Training full rows (issue year 2024, duration >= 0) as a DuckDB view.
TRAIN_FULL_SQL = """train_full AS (SELECT * FROM cases WHERE issue_year = 2024 AND days_to_approval >= 0)"""


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, name, type and non-null count, with the total row count."""
    return profile.table_overview(PermitStudy(spark, data_dir).raw)


TABLE_OVERVIEW_SQL = "\nUNION ALL ".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null, count(*) AS total_rows FROM approvals"
    for i, f in enumerate(schema.APPROVALS.fields)
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw approvals and of the cleaned training set, in one scan."""
    study = PermitStudy(spark, data_dir)
    train_modeling = (F.col(S.YEAR) == study.train_year) & clean.is_modeling()
    return profile.null_counts(
        study.cases, {"raw": F.lit(True), "modeling_train": train_modeling}, columns=study.raw.columns
    )


NULL_COUNTS_SQL = with_sql(
    CASES_SQL,
    select="\nUNION ALL ".join(
        f"SELECT 'raw' AS row_set, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL) AS n_null, "
        f"count(*) AS n_rows FROM cases\nUNION ALL SELECT 'modeling_train', '{f.name}', "
        f"count(*) FILTER (WHERE {f.name} IS NULL), count(*) FROM cases "
        "WHERE issue_year = 2024 AND days_to_approval >= 0 AND in_modeling"
        for f in schema.APPROVALS.fields
    ),
)


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of training modeling rows where each candidate column is filled, with an example value."""
    study = PermitStudy(spark, data_dir)
    return profile.coverage_profile(study.train_modeling, S.COVERAGE_CANDIDATES, S.ID)


COVERAGE_PROFILE_SQL = with_sql(
    CASES_SQL,
    """tm AS (SELECT * FROM cases WHERE issue_year = 2024 AND days_to_approval >= 0 AND in_modeling)""",
    """u AS (
  SELECT 'project_id' AS column_name, approval_id AS k, CAST(project_id AS VARCHAR) AS v FROM tm
  UNION ALL SELECT 'approval_processing_code', approval_id, approval_processing_code FROM tm
  UNION ALL SELECT 'approval_valuation', approval_id, approval_valuation FROM tm
  UNION ALL SELECT 'approval_scope', approval_id, approval_scope FROM tm
  UNION ALL SELECT 'approval_permit_holder', approval_id, approval_permit_holder FROM tm
  UNION ALL SELECT 'job_bc_code_description', approval_id, job_bc_code_description FROM tm)""",
    select="""SELECT column_name, count(v) / (SELECT count(*) FROM tm) AS coverage,
  substring(arg_min(v, (k, v)) FILTER (WHERE v IS NOT NULL), 1, 60) AS example
FROM u GROUP BY column_name""",
)


def describe_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of durations per issue year."""
    study = PermitStudy(spark, data_dir)
    rows = study.cases.where(F.col(S.YEAR).isNotNull() & F.col(S.DAYS).isNotNull())
    return profile.describe_numeric(rows, S.DAYS, [S.YEAR])


DESCRIBE_DURATIONS_SQL = with_sql(
    CASES_SQL,
    select="""SELECT issue_year, count(*) AS n, avg(days_to_approval) AS mean, stddev_samp(days_to_approval) AS stddev,
  min(days_to_approval) AS min, quantile_cont(days_to_approval, 0.25) AS p25, quantile_cont(days_to_approval, 0.5) AS p50,
  quantile_cont(days_to_approval, 0.75) AS p75, max(days_to_approval) AS max
FROM cases WHERE issue_year IS NOT NULL AND days_to_approval IS NOT NULL GROUP BY issue_year""",
)


def type_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and rank of each approval type in the training year."""
    study = PermitStudy(spark, data_dir)
    return encoders.ranked_counts(study.train_full, S.TYPE).select(S.TYPE, "n", "rank")


TYPE_VALUE_COUNTS_SQL = with_sql(
    CASES_SQL,
    TRAIN_FULL_SQL,
    select="""SELECT approval_type, count(*) AS n,
  CAST(row_number() OVER (ORDER BY count(*) DESC, approval_type) AS INTEGER) AS rank
FROM train_full WHERE approval_type IS NOT NULL GROUP BY approval_type""",
)


def distinct_type_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct approval types per issue year and overall, in one grouping-sets pass."""
    study = PermitStudy(spark, data_dir)
    keyed = study.cases.select(F.col(S.YEAR).cast("string").alias("_p"), S.TYPE)
    agg = keyed.groupingSets([["_p"], []], "_p").agg(
        F.count_distinct(F.col(S.TYPE)).alias("n_types"), F.count(F.lit(1)).alias("n_rows"), F.grouping("_p").alias("_g")
    )
    agg = agg.where((F.col("_g") == 1) | F.col("_p").isNotNull())
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("_p")).alias("period"), "n_types", "n_rows"
    )


DISTINCT_TYPE_COUNT_SQL = with_sql(
    CASES_SQL,
    select="""SELECT CAST(issue_year AS VARCHAR) AS period, count(DISTINCT approval_type) AS n_types, count(*) AS n_rows
FROM cases WHERE issue_year IS NOT NULL GROUP BY issue_year
UNION ALL SELECT 'all', count(DISTINCT approval_type), count(*) FROM cases""",
)


def top_type_coverage(spark: SparkSession, data_dir: str, k: int = S.TOP_TYPES) -> DataFrame:
    """Share of training full rows covered by the k commonest approval types."""
    study = PermitStudy(spark, data_dir)
    ranked = encoders.ranked_counts(study.train_full, S.TYPE)
    covered = ranked.where(F.col("rank") <= k).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("covered"))
    total = study.train_full.agg(F.count(F.lit(1)).alias("total"))
    return frames.with_scalars(covered, total).select(
        F.lit(k).alias("k"), "covered", "total", F.try_divide(F.col("covered").cast("double"), F.col("total")).alias("share")
    )


TOP_TYPE_COVERAGE_SQL = with_sql(
    CASES_SQL,
    TRAIN_FULL_SQL,
    """top AS (SELECT approval_type, count(*) AS n FROM train_full WHERE approval_type IS NOT NULL
  GROUP BY approval_type ORDER BY count(*) DESC, approval_type LIMIT 15)""",
    select="""SELECT 15 AS k, CAST((SELECT coalesce(sum(n), 0) FROM top) AS BIGINT) AS covered,
  (SELECT count(*) FROM train_full) AS total,
  (SELECT coalesce(sum(n), 0) FROM top) / (SELECT count(*) FROM train_full) AS share""",
)


def rarest_types(spark: SparkSession, data_dir: str, k: int = S.TOP_TYPES) -> DataFrame:
    """The k rarest approval types of the training year (ties: value ascending)."""
    study = PermitStudy(spark, data_dir)
    counts = study.train_full.where(F.col(S.TYPE).isNotNull()).groupBy(S.TYPE).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").asc(), F.col(S.TYPE).asc()).limit(k)


RAREST_TYPES_SQL = with_sql(
    CASES_SQL,
    TRAIN_FULL_SQL,
    select="""SELECT approval_type, count(*) AS n FROM train_full WHERE approval_type IS NOT NULL
GROUP BY approval_type ORDER BY n, approval_type LIMIT 15""",
)


def type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept approval types, rank 1..k with their counts, then the catch-all row.

    The catch-all row holds every other training full row: rarer types, NULL
    types and a real type spelled like the catch-all.
    """
    study = PermitStudy(spark, data_dir)
    vocab = study.vocabulary
    grouped = study.train_full.select(encoders.collapse(S.TYPE, vocab).alias(S.TYPE))
    counts = grouped.groupBy(S.TYPE).agg(F.count(F.lit(1)).alias("n"))
    ranks = F.create_map(*[x for i, t in enumerate(vocab) for x in (F.lit(t), F.lit(i + 1))]) if vocab else None
    rank = F.coalesce(ranks[F.col(S.TYPE)], F.lit(len(vocab) + 1)) if ranks is not None else F.lit(1)
    return counts.select(rank.cast("int").alias("rank"), S.TYPE, "n")


TYPE_VOCABULARY_SQL = with_sql(
    CASES_SQL,
    VOCAB_SQL,
    TRAIN_FULL_SQL,
    """ranked AS (SELECT t, CAST(row_number() OVER (ORDER BY vn DESC, t) AS INTEGER) AS r FROM vocab)""",
    select="""SELECT coalesce(r, 16) AS rank, coalesce(t, 'Other') AS approval_type, count(*) AS n
FROM train_full LEFT JOIN ranked ON train_full.approval_type = ranked.t
GROUP BY 1, 2""",
)


def collapse_rare_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every approval's type mapped to its kept category or the catch-all, both years."""
    study = PermitStudy(spark, data_dir)
    return study.collapsed(study.raw).select(S.ID, S.TYPE, "type_grouped")


COLLAPSE_RARE_TYPES_SQL = with_sql(
    CASES_SQL,
    VOCAB_SQL,
    select="""SELECT approval_id, approval_type,
  CASE WHEN approval_type IN (SELECT t FROM vocab) THEN approval_type ELSE 'Other' END AS type_grouped
FROM cases""",
)


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct permit holders per issue year and overall (HyperLogLog++)."""
    study = PermitStudy(spark, data_dir)
    return approx.distinct_sketch(study.cases, S.HOLDER, F.col(S.YEAR).cast("string"))


def approx_type_heavy_hitters(spark: SparkSession, data_dir: str, support: float = 0.02) -> DataFrame:
    """Approval types holding at least ``support`` of all records, in one pass."""
    study = PermitStudy(spark, data_dir)
    return approx.heavy_hitters(study.raw, S.TYPE, support)
