"""What-if jobs: batch scoring of partly filled hypothetical cases with the fixed v2 model.

The interactive form of a single case becomes a table of scenarios: fill the
blanks from the type's training profile, encode exactly like recorded
approvals, score, threshold at each scenario's own threshold, anchor against
the type's observed delay rate, and explain in words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.operators import explain, scenarios, shap, trees
from delaylens.plans import explaining
from delaylens.plans.rates import BASE_RATES_SQL, TYPE_DEFAULTS_SQL, base_rates, type_defaults
from delaylens.plans.scoring import TREE_WALK_SQL
from delaylens.plans.study import PermitStudy
from delaylens.sources import tables

SCORING_MODEL = "v2"
#: Fields that an applicant may still choose, and their choices.
ALTERNATIVES = {"submit_month": range(1, 13), "processing_code": [*S.TRACKS, "Not sure"]}


def snap_holder_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's holder volume moved to the nearest of the form's choices 1, 5, 50, 300."""
    frame = tables.scenarios(spark, data_dir)
    return frame.select(
        "scenario_id", "holder_permits_per_year", scenarios.snap_volume("holder_permits_per_year").cast("int").alias("snapped")
    )


SNAP_HOLDER_VOLUME_SQL = """SELECT scenario_id, holder_permits_per_year,
  CASE WHEN holder_permits_per_year IS NULL THEN NULL
       WHEN abs(holder_permits_per_year - 1) <= abs(holder_permits_per_year - 5) THEN 1
       WHEN abs(holder_permits_per_year - 5) <= abs(holder_permits_per_year - 50) THEN 5
       WHEN abs(holder_permits_per_year - 50) <= abs(holder_permits_per_year - 300) THEN 50 ELSE 300 END AS snapped
FROM scenarios"""


def filled_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenarios completed from the training-year type profiles (approval_type kept)."""
    return scenarios.fill_defaults(tables.scenarios(spark, data_dir), type_defaults(spark, data_dir))


def fill_scenario_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each what-if case; blank fields take its type's typical profile."""
    return filled_scenarios(spark, data_dir).drop("approval_type")


def encode_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's own inputs as the v2 model's ordered features (no defaults filled)."""
    study = PermitStudy(spark, data_dir)
    model = study.tree_model(SCORING_MODEL)
    inputs = scenarios.raw_inputs(tables.scenarios(spark, data_dir))
    return inputs.withColumns(trees.feature_columns(model)).select(
        "scenario_id", trees.feature_array_of(model).alias("features")
    )


def scored_scenarios(spark: SparkSession, data_dir: str, with_features: bool = False) -> DataFrame:
    """Completed scenarios scored by the v2 model at their own threshold."""
    study = PermitStudy(spark, data_dir)
    model = study.tree_model(SCORING_MODEL)
    inputs = scenarios.filled_inputs(filled_scenarios(spark, data_dir))
    keep = ["scenario_id", "approval_type", "default_type", "threshold"]
    return trees.score(inputs, model, keep, threshold=F.col("threshold"), with_features=with_features)


def scenario_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of delay and the yes/no decision of every completed what-if case."""
    return scored_scenarios(spark, data_dir).select("scenario_id", "threshold", "margin", "proba", "pred")


def base_rate_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each what-if probability against the observed training delay rate of its type."""
    scored = scored_scenarios(spark, data_dir)
    gap = scenarios.base_rate_gap(scored, base_rates(spark, data_dir))
    return gap.select("scenario_id", "proba", "overall_rate", "type_rate", "gap_points", "side")


def score_scenarios_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole what-if form in batch: fill, encode, score, threshold, anchor and explain.

    One row per scenario with the profile used, the decision at its own
    threshold, the gap to its type's observed rate, and one 'raised' and one
    'lowered' sentence naming up to three drivers each.
    """
    study = PermitStudy(spark, data_dir)
    model = study.tree_model(SCORING_MODEL)
    scored = scored_scenarios(spark, data_dir, with_features=True)
    explained = shap.with_shap(scored, model)
    on, off = explaining.model_phrases(spark, data_dir, model)
    worded = explain.with_driver_sentences(explained, on, off).select(
        "scenario_id", "approval_type", "default_type", "threshold", "proba", "pred", "raised_text", "lowered_text"
    )
    anchored = scenarios.base_rate_gap(worded, base_rates(spark, data_dir))
    return anchored.select(
        "scenario_id", "approval_type", "default_type", "threshold", "proba", "pred",
        "overall_rate", "type_rate", "gap_points", "side", "raised_text", "lowered_text",
    )


# DuckDB reference SQL: scenario inputs encoded by feature name (as the model
# tables spell them), the completed-scenario rules, and the tree walk.
SCENARIO_FEATURE_VALUES_SQL = """fv AS (
  SELECT r.rid, mf.model_name, mf.feature_index,
    CASE
      WHEN mf.feature_name = 'gis_latitude' THEN r.latitude
      WHEN mf.feature_name = 'gis_longitude' THEN r.longitude
      WHEN mf.feature_name = 'type_Other' THEN CASE WHEN r.approval_type IS NULL OR r.approval_type NOT IN (
          SELECT substr(m2.feature_name, 6) FROM model_features m2
          WHERE m2.model_name = mf.model_name AND m2.feature_name LIKE 'type%' AND m2.feature_name <> 'type_Other')
        THEN 1.0 ELSE 0.0 END
      WHEN starts_with(mf.feature_name, 'type_') THEN CASE WHEN r.approval_type = substr(mf.feature_name, 6) THEN 1.0 ELSE 0.0 END
      WHEN starts_with(mf.feature_name, 'month_') THEN
        CASE WHEN r.submit_month = CAST(substr(mf.feature_name, 7) AS INTEGER) THEN 1.0 ELSE 0.0 END
      WHEN mf.feature_name = 'has_project' THEN CASE WHEN r.has_project THEN 1.0 ELSE 0.0 END
      WHEN starts_with(mf.feature_name, 'proc_') THEN
        CASE WHEN r.processing_code = replace(substr(mf.feature_name, 6), '_', ' ') THEN 1.0 ELSE 0.0 END
      WHEN mf.feature_name = 'has_valuation' THEN CASE WHEN r.valuation > 0 THEN 1.0 ELSE 0.0 END
      WHEN mf.feature_name = 'log_valuation' THEN CASE WHEN r.valuation > 0 THEN ln(1 + r.valuation) ELSE 0.0 END
      WHEN mf.feature_name = 'log_scope_len' THEN ln(1 + coalesce(r.scope_len_eff, 0))
      WHEN mf.feature_name = 'log_holder_volume' THEN ln(1 + coalesce(r.holder, 0))
    END AS value
  FROM rows_in r, (SELECT DISTINCT * FROM model_features WHERE model_name = 'v2') mf)"""

ENCODE_SCENARIOS_SQL = f"""WITH rows_in AS (
  SELECT scenario_id AS rid, approval_type, submit_month, latitude, longitude, has_project, processing_code, valuation,
    coalesce(scope_len, length(coalesce(scope_text, ''))::DOUBLE) AS scope_len_eff,
    holder_permits_per_year::DOUBLE AS holder FROM scenarios),
{SCENARIO_FEATURE_VALUES_SQL}
SELECT rid AS scenario_id, list(value ORDER BY feature_index) AS features FROM fv GROUP BY rid"""


def _snap_sql(v: str) -> str:
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN abs({v} - 1) <= abs({v} - 5) THEN 1 "
        f"WHEN abs({v} - 5) <= abs({v} - 50) THEN 5 WHEN abs({v} - 50) <= abs({v} - 300) THEN 50 ELSE 300 END"
    )


FILLED_SQL = f"""defaults AS ({TYPE_DEFAULTS_SQL}),
typed AS (SELECT sc.*, CASE WHEN sc.approval_type IN (SELECT type FROM defaults) THEN sc.approval_type ELSE 'Other' END
    AS default_type FROM scenarios sc),
filled AS (
  SELECT t.scenario_id, t.default_type, t.approval_type, coalesce(t.has_project, d.has_project) AS has_project,
    coalesce(t.processing_code, CASE WHEN d.processing_code IN ('Standard', 'Express', 'Expedite', 'Not Required')
                                     THEN d.processing_code END) AS processing_code,
    coalesce(t.valuation, d.valuation) AS valuation,
    CASE WHEN t.scope_len IS NOT NULL THEN t.scope_len
         WHEN t.scope_text IS NULL OR t.scope_text = '' THEN d.scope_len
         ELSE length(t.scope_text)::DOUBLE END AS scope_len,
    coalesce(t.holder_permits_per_year::DOUBLE, ({_snap_sql('d.holder_volume')})::DOUBLE) AS holder_volume,
    t.submit_month, coalesce(t.latitude, 35.775) AS latitude, coalesce(t.longitude, -97.45) AS longitude,
    coalesce(t.threshold, 0.5) AS threshold
  FROM typed t LEFT JOIN defaults d ON d.type = t.default_type)"""

FILL_SCENARIO_DEFAULTS_SQL = f"""WITH {FILLED_SQL}
SELECT scenario_id, default_type, has_project, processing_code, valuation, scope_len, holder_volume, submit_month,
  latitude, longitude, threshold FROM filled"""

SCORED_SCENARIOS_SQL = f"""{FILLED_SQL},
rows_in AS (
  SELECT scenario_id AS rid, approval_type, submit_month, latitude, longitude, has_project, processing_code, valuation,
    scope_len AS scope_len_eff, holder_volume AS holder FROM filled),
{SCENARIO_FEATURE_VALUES_SQL},
{",".join(TREE_WALK_SQL)},
scored AS (
  SELECT f.scenario_id, f.approval_type, f.threshold, m.margin, 1 / (1 + exp(-m.margin)) AS proba
  FROM margins m JOIN filled f ON f.scenario_id = m.rid)"""

SCENARIO_SCORES_SQL = f"""WITH {SCORED_SCENARIOS_SQL}
SELECT scenario_id, threshold, margin, proba, CASE WHEN proba >= threshold THEN 1 ELSE 0 END AS pred FROM scored"""

BASE_RATE_GAP_SQL = f"""WITH {SCORED_SCENARIOS_SQL},
rates AS ({BASE_RATES_SQL})
SELECT s.scenario_id, s.proba, (SELECT rate FROM rates WHERE level = 'overall') AS overall_rate, r.rate AS type_rate,
  (s.proba - r.rate) * 100 AS gap_points,
  CASE WHEN r.rate IS NULL THEN NULL WHEN (s.proba - r.rate) * 100 > 0 THEN 'above' ELSE 'below' END AS side
FROM scored s LEFT JOIN (SELECT * FROM rates WHERE level = 'type') r ON r.type = s.approval_type"""


def scenario_contributions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each completed scenario's k strongest attributions under the v2 model, with direction.

    The data behind the what-if form's bar chart, for a whole table of cases.
    """
    study = PermitStudy(spark, data_dir)
    model = study.tree_model(SCORING_MODEL)
    explained = shap.with_shap(scored_scenarios(spark, data_dir, with_features=True), model)
    return explain.top_contributions(explained, ["scenario_id"], model.feature_names, k)


def scenario_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each completed case's estimate changes if only its filing month or only its track were different."""
    model = PermitStudy(spark, data_dir).tree_model(SCORING_MODEL)
    filled = filled_scenarios(spark, data_dir)
    base = trees.score(scenarios.filled_inputs(filled), model, filled.columns).withColumnRenamed("proba", "base_proba")
    varied = scenarios.filled_inputs(scenarios.with_alternatives(base, ALTERNATIVES))
    keep = ["scenario_id", "field", "value", "base_proba", "threshold"]
    scored = trees.score(varied, model, keep, threshold=F.col("threshold"))
    return scored.select("scenario_id", "field", "value", "proba", "base_proba", "pred")


SCENARIO_ALTERNATIVES_SQL = f"""WITH {FILLED_SQL},
choices AS (SELECT 0 AS k, '' AS field, '' AS value
  UNION ALL SELECT m, 'submit_month', CAST(m AS VARCHAR) FROM range(1, 13) r(m)
  UNION ALL SELECT 12 + i, 'processing_code', (['Standard', 'Express', 'Expedite', 'Not Required', 'Not sure'])[i] FROM range(1, 6) r(i)),
varied AS (SELECT f.* REPLACE (
    CASE WHEN field = 'submit_month' THEN TRY_CAST(value AS INTEGER) ELSE submit_month END AS submit_month,
    CASE WHEN field = 'processing_code' THEN value ELSE processing_code END AS processing_code),
  field, value, k, scenario_id * 18 + k AS rid FROM filled f, choices),
rows_in AS (
  SELECT rid, approval_type, submit_month, latitude, longitude, has_project, processing_code, valuation,
    scope_len AS scope_len_eff, holder_volume AS holder FROM varied),
{SCENARIO_FEATURE_VALUES_SQL},
{",".join(TREE_WALK_SQL)},
scored AS (SELECT v.*, 1 / (1 + exp(-m.margin)) AS proba FROM margins m JOIN varied v ON v.rid = m.rid)
SELECT s.scenario_id, s.field, s.value, s.proba, b.proba AS base_proba, CASE WHEN s.proba >= s.threshold THEN 1 ELSE 0 END AS pred
FROM scored s JOIN scored b ON b.scenario_id = s.scenario_id AND b.k = 0 WHERE s.k > 0"""
