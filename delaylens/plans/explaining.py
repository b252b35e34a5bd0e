"""Explanation jobs: Shapley attributions of the fixed v2 model and their plain-language forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import text
from delaylens.operators import explain, mllib_trees, shap, trees
from delaylens.plans import training
from delaylens.plans.study import PermitStudy
from delaylens.session import job_dir
from delaylens.sources import artifacts, sinks, tables

EXPLAINED_MODEL = "v2"


def explained_test_rows(study: PermitStudy, model_name: str = EXPLAINED_MODEL) -> DataFrame:
    """Test modeling rows (repeats kept) with the model's features and attributions as arrays."""
    model = study.tree_model(model_name)
    inputs = study.model_inputs(study.test_modeling)
    featured = inputs.withColumns(trees.feature_columns(model)).select(
        S.ID, trees.feature_array_of(model).alias("features")
    )
    return shap.with_shap(featured, model)


def tree_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row, per-feature Shapley attributions of the fixed v2 model's margin.

    Base plus a row's attributions equals the row's margin; features the
    model never splits on get 0.
    """
    study = PermitStudy(spark, data_dir)
    model = study.tree_model(EXPLAINED_MODEL)
    explained = explained_test_rows(study)
    return explain.long_attributions(explained, [S.ID, "base"], model.feature_names).select(
        S.ID, "feature_index", "feature_name", "value", "shap", "base"
    )


def global_importance(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The v2 model's features ranked by mean absolute attribution over the test year."""
    study = PermitStudy(spark, data_dir)
    model = study.tree_model(EXPLAINED_MODEL)
    return explain.global_importance(explained_test_rows(study), model.feature_names, k)


def top_contributions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each test row's k strongest attributions with their direction."""
    study = PermitStudy(spark, data_dir)
    model = study.tree_model(EXPLAINED_MODEL)
    return explain.top_contributions(explained_test_rows(study), [S.ID], model.feature_names, k)


def feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable chart label of every model feature, and a shortened form for chart margins."""
    _, features, _ = tables.model_tables(spark, data_dir)
    label = text.feature_label(F.col("feature_name"))
    return (
        features.dropDuplicates(["model_name", "feature_index"])
        .withColumn("label", label)
        .select("model_name", "feature_index", "feature_name", "label", text.short_label(F.col("label")).alias("short_label"))
    )


_MONTHS_SQL = "['" + "', '".join(S.MONTH_NAMES) + "']"

FEATURE_LABELS_SQL = f"""SELECT model_name, feature_index, feature_name, label,
  CASE WHEN length(label) <= 34 THEN label ELSE substring(label, 1, 33) || '…' END AS short_label
FROM (SELECT DISTINCT *, CASE
    WHEN starts_with(feature_name, 'type_') THEN 'Permit Type: ' || substr(feature_name, 6)
    WHEN starts_with(feature_name, 'month_') THEN 'Submitted in ' || {_MONTHS_SQL}[CAST(substr(feature_name, 7) AS INTEGER)]
    WHEN starts_with(feature_name, 'proc_') THEN 'Processing: ' || replace(substr(feature_name, 6), '_', ' ')
    WHEN feature_name = 'gis_latitude' THEN 'Latitude'
    WHEN feature_name = 'gis_longitude' THEN 'Longitude'
    WHEN feature_name = 'has_project' THEN 'Part of a larger project'
    WHEN feature_name = 'has_valuation' THEN 'Declared a project valuation'
    WHEN feature_name = 'log_valuation' THEN 'Project valuation (log $)'
    WHEN feature_name = 'log_scope_len' THEN 'Length of scope description'
    WHEN feature_name = 'log_holder_volume' THEN 'Permit holder''s annual volume'
    ELSE feature_name END AS label FROM model_features)"""


def feature_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-language phrase of every model feature, for when it is on and when it is off."""
    _, features, _ = tables.model_tables(spark, data_dir)
    name = F.col("feature_name")
    return features.dropDuplicates(["model_name", "feature_index"]).select(
        "model_name", "feature_index", "feature_name", text.phrase_on(name).alias("phrase_on"), text.phrase_off(name).alias("phrase_off")
    )


FEATURE_PHRASES_SQL = f"""SELECT DISTINCT model_name, feature_index, feature_name,
  CASE WHEN starts_with(feature_name, 'type_') THEN 'the permit type (' || substr(feature_name, 6) || ')'
    WHEN starts_with(feature_name, 'month_') THEN 'submitting in ' || {_MONTHS_SQL}[CAST(substr(feature_name, 7) AS INTEGER)]
    WHEN starts_with(feature_name, 'proc_') THEN 'the ' || replace(substr(feature_name, 6), '_', ' ') || ' processing track'
    WHEN feature_name = 'has_project' THEN 'being part of a larger development project'
    WHEN feature_name = 'has_valuation' THEN 'having a declared project valuation'
    WHEN feature_name IN ('gis_latitude', 'gis_longitude') THEN 'the project location'
    WHEN feature_name = 'log_valuation' THEN 'the declared project valuation'
    WHEN feature_name = 'log_scope_len' THEN 'the length of the scope description'
    WHEN feature_name = 'log_holder_volume' THEN 'the permit holder''s annual permit volume'
    ELSE feature_name END AS phrase_on,
  CASE WHEN starts_with(feature_name, 'type_') OR starts_with(feature_name, 'month_') THEN NULL
    WHEN starts_with(feature_name, 'proc_') THEN 'not being on the ' || replace(substr(feature_name, 6), '_', ' ') || ' track'
    WHEN feature_name = 'has_project' THEN 'being a standalone permit, not tied to a larger project'
    WHEN feature_name = 'has_valuation' THEN 'having no declared project valuation'
    WHEN feature_name IN ('gis_latitude', 'gis_longitude') THEN 'the project location'
    WHEN feature_name = 'log_valuation' THEN 'the declared project valuation'
    WHEN feature_name = 'log_scope_len' THEN 'the length of the scope description'
    WHEN feature_name = 'log_holder_volume' THEN 'the permit holder''s annual permit volume'
    ELSE feature_name END AS phrase_off
FROM model_features"""


def model_phrases(spark: SparkSession, data_dir: str, model: trees.TreeModel) -> tuple[list, list]:
    """The model's on- and off-phrases in feature order (bounded by the model's feature count)."""
    rows = (
        feature_phrases(spark, data_dir)
        .where(F.col("model_name") == model.name)
        .orderBy("feature_index")
        .collect()
    )
    return [r["phrase_on"] for r in rows], [r["phrase_off"] for r in rows]


def explanation_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'raised' and one 'lowered' sentence per test prediction, from its strongest drivers."""
    study = PermitStudy(spark, data_dir)
    model = study.tree_model(EXPLAINED_MODEL)
    on, off = model_phrases(spark, data_dir, model)
    worded = explain.with_driver_sentences(explained_test_rows(study), on, off)
    return worded.select(S.ID, "raised_text", "lowered_text")


def trained_global_importance(spark: SparkSession, data_dir: str, k: int = 15, trees_count: int = S.GBT_TREES) -> DataFrame:
    """The trained enriched classifier's features ranked by mean absolute attribution on the test year.

    The classifier fitted by the training jobs is saved, its trees are read
    back from the saved model as node tables, and exact Shapley attributions
    are computed for every test modeling row (no sample), then averaged per
    feature.
    """
    study = PermitStudy(spark, data_dir)
    data, names = training.featured(study)
    model = training.feature_set_models(study, trees_count, ["v2"])["v2"]
    root = job_dir(spark, "trained_global_importance", data_dir)

    def save() -> str:
        artifacts.save_model(spark, model, "v2", names, root)
        return sinks.latest_version(spark, f"{root}/models/v2")

    saved = study.fitted(f"saved_v2_model/{trees_count}", save)
    tree_model = trees.load_tree_model(*mllib_trees.node_tables(spark, saved, "v2", names), "v2")
    explained = shap.with_shap(data.where(F.col("split") == "test").select(S.ID, "features"), tree_model)
    return explain.global_importance(explained, names, k)
