"""Feature jobs: valuation parsing, the holder-volume lookup and the full feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaylens import settings as S
from delaylens.functions import encoding
from delaylens.functions import values as V
from delaylens.plans.study import CASES_SQL, VOCAB_SQL, PermitStudy, with_sql

# DuckDB form of the clean-number rule and of the holder-count lookup.
AMOUNT_SQL = (
    "CASE WHEN regexp_full_match(approval_valuation, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(approval_valuation AS DOUBLE) END"
)
HOLDER_COUNTS_SQL = """holder_counts AS (
  SELECT approval_permit_holder AS h, count(*) AS hn FROM cases
  WHERE issue_year = 2024 AND days_to_approval >= 0 AND in_modeling AND approval_permit_holder IS NOT NULL
  GROUP BY approval_permit_holder)"""


def parse_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valuation text to a number, a positive flag and its log; unclean text is absent."""
    study = PermitStudy(spark, data_dir)
    value = V.parse_amount(S.VALUATION)
    return study.raw.select(
        S.ID,
        S.VALUATION,
        value.alias("value"),
        V.positive_flag(value).cast("int").alias("has_valuation"),
        V.log_positive(value).alias("log_valuation"),
    )


PARSE_VALUATION_SQL = f"""SELECT approval_id, approval_valuation, v AS value,
  CASE WHEN v > 0 THEN 1 ELSE 0 END AS has_valuation, CASE WHEN v > 0 THEN ln(1 + v) ELSE 0.0 END AS log_valuation
FROM (SELECT *, {AMOUNT_SQL} AS v FROM approvals)"""


def holder_volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training modeling cases per exact permit-holder text."""
    study = PermitStudy(spark, data_dir)
    return study.holder_counts.select(S.HOLDER, "n")


HOLDER_VOLUME_TABLE_SQL = with_sql(
    CASES_SQL, HOLDER_COUNTS_SQL, select="SELECT h AS approval_permit_holder, hn AS n FROM holder_counts"
)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered model features of every modeling row of both years.

    Encoders (type vocabulary, holder counts) are learned on the training
    year only.  One projection after a size-checked lookup join.
    """
    study = PermitStudy(spark, data_dir)
    names = encoding.feature_names(study.vocabulary)
    inputs = study.model_inputs(study.modeling())
    return inputs.select(S.ID, "split", encoding.feature_array(names, study.vocabulary).alias("features"))


def _feature_list_sql() -> str:
    types = [f"CASE WHEN approval_type = (SELECT t FROM ranked WHERE r = {i}) THEN 1.0 ELSE 0.0 END" for i in range(1, 16)]
    other = "CASE WHEN approval_type IS NULL OR approval_type NOT IN (SELECT t FROM ranked) THEN 1.0 ELSE 0.0 END"
    months = [f"CASE WHEN month(approval_create_date) = {m} THEN 1.0 ELSE 0.0 END" for m in range(1, 13)]
    tracks = [f"CASE WHEN approval_processing_code = '{t}' THEN 1.0 ELSE 0.0 END" for t in S.TRACKS]
    extras = [
        "CASE WHEN project_id IS NOT NULL THEN 1.0 ELSE 0.0 END",
        *tracks,
        "CASE WHEN amount > 0 THEN 1.0 ELSE 0.0 END",
        "CASE WHEN amount > 0 THEN ln(1 + amount) ELSE 0.0 END",
        "ln(1 + length(coalesce(approval_scope, '')))",
        "ln(1 + coalesce(hn, 0))",
    ]
    return "[" + ", ".join(["gis_latitude", "gis_longitude", *types, other, *months, *extras]) + "]"


FEATURE_MATRIX_SQL = with_sql(
    CASES_SQL,
    VOCAB_SQL,
    HOLDER_COUNTS_SQL,
    """ranked AS (SELECT t, row_number() OVER (ORDER BY vn DESC, t) AS r FROM vocab)""",
    f"""m AS (SELECT cases.*, {AMOUNT_SQL} AS amount, hn FROM cases
  LEFT JOIN holder_counts ON cases.approval_permit_holder = holder_counts.h
  WHERE days_to_approval >= 0 AND in_modeling AND issue_year IN (2024, 2025))""",
    select=f"""SELECT approval_id, CASE issue_year WHEN 2024 THEN 'train' ELSE 'test' END AS split,
  {_feature_list_sql()} AS features FROM m""",
)
