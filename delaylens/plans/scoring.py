"""Jobs that score approvals with the fixed boosted-tree models and report their errors."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import dates
from delaylens.operators import encoders, hexbin, metrics, trees
from delaylens.plans import evaluation
from delaylens.plans.features import AMOUNT_SQL, HOLDER_COUNTS_SQL
from delaylens.plans.study import CASES_SQL, CUTOFF_SQL, PermitStudy, with_sql
from delaylens.session import job_dir
from delaylens.sources import sinks, tables

SCORED_TEST_COLUMNS = [
    S.ID, S.CREATED, S.LAT, S.LON, S.DAYS, "y", "proba", "pred", "type_grouped",
]


def score_with_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every approval with both coordinates by every fixed model, and write the scores.

    Features come from the canonical encoder (holder counts from the
    training year); all models are applied in one projection.  Returns the
    written table.
    """
    study = PermitStudy(spark, data_dir)
    models = study.tree_models()
    located = study.cases.where(F.col(S.IN_MODELING))
    scored = trees.score_models(study.model_inputs(located), models, keep=[S.ID])
    out_dir = out_dir or job_dir(spark, "score_with_model", data_dir)
    sinks.write_table(scored, out_dir, partition_by=["model_name"])
    return sinks.read_table(spark, out_dir).select(S.ID, "model_name", "margin", "proba", "pred")


def scored_test_rows(study: PermitStudy, model_name: str = "v2") -> DataFrame:
    """Test modeling rows with label, fixed-model probability, decision and collapsed type.

    The collapsed type uses the model's own type features, so it always
    matches the columns the model was trained with.
    """
    model = study.tree_model(model_name)
    rows = study.labelled(study.test_modeling)
    keep = [S.ID, S.TYPE, S.CREATED, S.LAT, S.LON, S.DAYS, "y"]
    scored = trees.score(study.model_inputs(rows), model, keep)
    return scored.withColumn("type_grouped", encoders.collapse(S.TYPE, model.type_vocabulary()))


def scored_test_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scored test-year table, partitioned by create month, built once per version of its inputs.

    The table is stored under a key made of the input files' versions
    (approvals and the three model tables); when a complete copy for the
    current inputs exists it is read, otherwise the test year is scored and
    written.  Error analyses read this table instead of scoring again.
    """
    study = PermitStudy(spark, data_dir)
    root = out_dir or job_dir(spark, "scored_test_table", data_dir)
    return current_scored_table(study, root)


def inputs_stamp(study: PermitStudy) -> str:
    """A short digest of the versions of the files the scored table is built from."""
    versions = [
        tables.file_version(study.spark, tables.table_path(study.data_dir, name))
        for name in ("approvals", "delay_models", "model_features", "tree_nodes")
    ]
    return hashlib.sha1(repr(versions).encode()).hexdigest()[:16]


def current_scored_table(study: PermitStudy, root: str) -> DataFrame:
    table = f"{root.rstrip('/')}/inputs={inputs_stamp(study)}"
    if sinks.latest_version(study.spark, table) is None:
        scored = scored_test_rows(study).select(*SCORED_TEST_COLUMNS).withColumn(
            "create_month", dates.month_of(S.CREATED)
        )
        sinks.write_table(scored, table, partition_by=["create_month"])
    return sinks.read_table(study.spark, table).select(*SCORED_TEST_COLUMNS)


def error_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where the fixed v2 model is wrong on the test year, written as rounded tables.

    Reads the scored test-year table (building it once if the current
    inputs have none), then writes from it: metrics per collapsed type,
    errors per filing month, miss severity, hexagonal map cells with 15 or
    more rows, and the points of correct rows and missed delays.  Ratios are
    rounded to 3 decimals, half to even.  Returns the per-type table.
    """
    study = PermitStudy(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "error_report", data_dir)
    scored = current_scored_table(study, job_dir(spark, "scored_test_table", data_dir))
    write_error_tables(scored, out_dir)
    sinks.write_table(_rounded(hexbin.hex_cells(scored, S.LON, S.LAT, "y")), f"{out_dir}/hex_cells")
    sinks.write_table(evaluation.outcome_points_of(scored), f"{out_dir}/outcome_points")
    return sinks.read_table(spark, f"{out_dir}/by_type")


def write_error_tables(scored: DataFrame, out_dir: str) -> None:
    """Write metrics per collapsed type, errors per filing month and miss severity of scored rows."""
    by_type = _rounded(metrics.group_metrics(scored.withColumnRenamed("type_grouped", "type"), ["type"]))
    y, pred = F.col("y"), F.col("pred")
    by_month = scored.groupBy(dates.month_of(S.CREATED).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y.cast("double")).alias("delay_rate"),
        F.avg((y != pred).cast("double")).alias("error_rate"),
        F.avg(((y == 1) & (pred == 0)).cast("double")).alias("fn_rate"),
    )
    sinks.write_table(by_type, f"{out_dir}/by_type")
    sinks.write_table(_rounded(by_month), f"{out_dir}/by_month")
    sinks.write_table(_rounded(evaluation.miss_severity_of(scored)), f"{out_dir}/miss_severity")


def _rounded(df: DataFrame, digits: int = 3) -> DataFrame:
    """Round every double column half to even (reports only; inputs stay exact)."""
    return df.select(
        *[F.bround(F.col(f.name), digits).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in df.schema.fields]
    )


# DuckDB reference for scoring: features by name for every model, then a
# three-step walk down every tree (depth is at most 3), then the leaf sum.
MODEL_FEATURE_VALUES_SQL = f"""fv AS (
  SELECT r.rid, mf.model_name, mf.feature_index,
    CASE
      WHEN mf.feature_name = 'gis_latitude' THEN r.gis_latitude
      WHEN mf.feature_name = 'gis_longitude' THEN r.gis_longitude
      WHEN mf.feature_name = 'type_Other' THEN CASE WHEN r.approval_type IS NULL OR r.approval_type NOT IN (
          SELECT substr(m2.feature_name, 6) FROM model_features m2
          WHERE m2.model_name = mf.model_name AND m2.feature_name LIKE 'type%' AND m2.feature_name <> 'type_Other')
        THEN 1.0 ELSE 0.0 END
      WHEN starts_with(mf.feature_name, 'type_') THEN CASE WHEN r.approval_type = substr(mf.feature_name, 6) THEN 1.0 ELSE 0.0 END
      WHEN starts_with(mf.feature_name, 'month_') THEN
        CASE WHEN month(r.approval_create_date) = CAST(substr(mf.feature_name, 7) AS INTEGER) THEN 1.0 ELSE 0.0 END
      WHEN mf.feature_name = 'has_project' THEN CASE WHEN r.project_id IS NOT NULL THEN 1.0 ELSE 0.0 END
      WHEN starts_with(mf.feature_name, 'proc_') THEN
        CASE WHEN r.approval_processing_code = replace(substr(mf.feature_name, 6), '_', ' ') THEN 1.0 ELSE 0.0 END
      WHEN mf.feature_name = 'has_valuation' THEN CASE WHEN r.amount > 0 THEN 1.0 ELSE 0.0 END
      WHEN mf.feature_name = 'log_valuation' THEN CASE WHEN r.amount > 0 THEN ln(1 + r.amount) ELSE 0.0 END
      WHEN mf.feature_name = 'log_scope_len' THEN ln(1 + length(coalesce(r.approval_scope, '')))
      WHEN mf.feature_name = 'log_holder_volume' THEN ln(1 + coalesce(r.hn, 0))
    END AS value
  FROM rows_in r, (SELECT DISTINCT * FROM model_features) mf)"""
WALK_STEPS = 8


def _walk_step(i: int) -> str:
    return f"""s{i} AS (
  SELECT s.rid, s.model_name, s.tree, CASE WHEN n.leaf_value IS NOT NULL THEN s.node
    WHEN fv.value <= n.threshold THEN n.left_node ELSE n.right_node END AS node
  FROM s{i - 1} s JOIN nodes n ON s.model_name = n.model_name AND s.tree = n.tree AND s.node = n.node
  LEFT JOIN fv ON fv.rid = s.rid AND fv.model_name = s.model_name AND fv.feature_index = n.feature_index)"""


# A walk that reaches a missing node stops there and the tree adds nothing.
TREE_WALK_SQL = (
    """nodes AS (SELECT DISTINCT * FROM tree_nodes)""",
    """s0 AS (
  SELECT DISTINCT r.rid, n.model_name, n.tree, 0 AS node FROM rows_in r, nodes n
  WHERE n.model_name IN (SELECT DISTINCT model_name FROM fv))""",
    *[_walk_step(i) for i in range(1, WALK_STEPS + 1)],
    f"""leaves AS (
  SELECT s.rid, s.model_name, sum(n.leaf_value) AS total
  FROM s{WALK_STEPS} s JOIN nodes n ON s.model_name = n.model_name AND s.tree = n.tree AND s.node = n.node GROUP BY 1, 2)""",
    """margins AS (
  SELECT k.rid, k.model_name, d.init_margin + coalesce(l.total, 0.0) AS margin
  FROM (SELECT DISTINCT rid, model_name FROM fv) k JOIN delay_models d ON d.model_name = k.model_name
  LEFT JOIN leaves l ON l.rid = k.rid AND l.model_name = k.model_name)""",
)

ROWS_IN_SQL = f"""rows_in AS (
  SELECT row_number() OVER () AS rid, c.*, {AMOUNT_SQL} AS amount, hn FROM cases c
  LEFT JOIN holder_counts ON c.approval_permit_holder = holder_counts.h
  WHERE c.in_modeling)"""

SCORE_WITH_MODEL_SQL = with_sql(
    CASES_SQL,
    HOLDER_COUNTS_SQL,
    ROWS_IN_SQL,
    MODEL_FEATURE_VALUES_SQL,
    *TREE_WALK_SQL,
    select="""SELECT r.approval_id, m.model_name, m.margin, 1 / (1 + exp(-m.margin)) AS proba,
  CASE WHEN 1 / (1 + exp(-m.margin)) >= 0.5 THEN 1 ELSE 0 END AS pred
FROM margins m JOIN rows_in r ON m.rid = r.rid""",
)

SCORED_TEST_TABLE_SQL = with_sql(
    CASES_SQL,
    CUTOFF_SQL,
    HOLDER_COUNTS_SQL,
    ROWS_IN_SQL.replace("WHERE c.in_modeling", "WHERE c.in_modeling AND c.issue_year = 2025 AND c.days_to_approval >= 0"),
    MODEL_FEATURE_VALUES_SQL.replace("FROM rows_in r, (SELECT DISTINCT * FROM model_features) mf",
                                     "FROM rows_in r, (SELECT DISTINCT * FROM model_features WHERE model_name = 'v2') mf"),
    *TREE_WALK_SQL,
    select="""SELECT r.approval_id, r.approval_create_date, r.gis_latitude, r.gis_longitude, r.days_to_approval,
  CASE WHEN r.days_to_approval > (SELECT c FROM cutoff) THEN 1 ELSE 0 END AS y,
  1 / (1 + exp(-m.margin)) AS proba, CASE WHEN 1 / (1 + exp(-m.margin)) >= 0.5 THEN 1 ELSE 0 END AS pred,
  CASE WHEN r.approval_type IN (SELECT substr(feature_name, 6) FROM model_features
                                WHERE model_name = 'v2' AND feature_name LIKE 'type%' AND feature_name <> 'type_Other')
       THEN r.approval_type ELSE 'Other' END AS type_grouped
FROM margins m JOIN rows_in r ON m.rid = r.rid""",
)

ERROR_REPORT_SQL = with_sql(
    CASES_SQL,
    CUTOFF_SQL,
    HOLDER_COUNTS_SQL,
    ROWS_IN_SQL.replace("WHERE c.in_modeling", "WHERE c.in_modeling AND c.issue_year = 2025 AND c.days_to_approval >= 0"),
    MODEL_FEATURE_VALUES_SQL.replace("FROM rows_in r, (SELECT DISTINCT * FROM model_features) mf",
                                     "FROM rows_in r, (SELECT DISTINCT * FROM model_features WHERE model_name = 'v2') mf"),
    *TREE_WALK_SQL,
    """st AS (SELECT CASE WHEN r.approval_type IN (SELECT substr(feature_name, 6) FROM model_features
                                WHERE model_name = 'v2' AND feature_name LIKE 'type%' AND feature_name <> 'type_Other')
       THEN r.approval_type ELSE 'Other' END AS type,
    CASE WHEN r.days_to_approval > (SELECT c FROM cutoff) THEN 1 ELSE 0 END AS y,
    CASE WHEN 1 / (1 + exp(-m.margin)) >= 0.5 THEN 1 ELSE 0 END AS pred
  FROM margins m JOIN rows_in r ON m.rid = r.rid)""",
    select="""SELECT type, count(*) AS n, round_even(avg(y), 3) AS delay_rate,
  round_even(avg(CASE WHEN y = pred THEN 1.0 ELSE 0.0 END), 3) AS accuracy,
  round_even(count(*) FILTER (WHERE y = 1 AND pred = 1) / nullif(count(*) FILTER (WHERE pred = 1), 0), 3) AS precision,
  round_even(count(*) FILTER (WHERE y = 1 AND pred = 1) / nullif(count(*) FILTER (WHERE y = 1), 0), 3) AS recall
FROM st GROUP BY type""",
)
