"""Declared schemas of the input tables. Tables are read with these, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

_APPROVAL_FIELDS = [
    T.StructField("approval_type", T.StringType()),
    T.StructField("approval_create_date", T.TimestampNTZType()),
    T.StructField("approval_issue_date", T.TimestampNTZType()),
    T.StructField("approval_close_date", T.TimestampNTZType()),
    T.StructField("approval_status", T.StringType()),
    T.StructField("gis_latitude", T.DoubleType()),
    T.StructField("gis_longitude", T.DoubleType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("approval_processing_code", T.StringType()),
    T.StructField("approval_valuation", T.StringType()),
    T.StructField("approval_scope", T.StringType()),
    T.StructField("approval_permit_holder", T.StringType()),
    T.StructField("job_bc_code_description", T.StringType()),
]

APPROVALS = T.StructType([T.StructField("approval_id", T.LongType())] + _APPROVAL_FIELDS)

APPROVAL_UPDATES = T.StructType(
    [
        T.StructField("approval_id", T.LongType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
    + _APPROVAL_FIELDS
)

PREDICTIONS = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("approval_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("proba", T.DoubleType()),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("approval_type", T.StringType()),
        T.StructField("submit_month", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("has_project", T.BooleanType()),
        T.StructField("processing_code", T.StringType()),
        T.StructField("valuation", T.DoubleType()),
        T.StructField("scope_text", T.StringType()),
        T.StructField("holder_permits_per_year", T.IntegerType()),
        T.StructField("scope_len", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)

DELAY_MODELS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("init_margin", T.DoubleType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("n_features", T.IntegerType()),
        T.StructField("trained_at", T.TimestampNTZType()),
    ]
)

MODEL_FEATURES = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("feature_name", T.StringType()),
    ]
)

TREE_NODES = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature_index", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_node", T.IntegerType()),
        T.StructField("right_node", T.IntegerType()),
        T.StructField("leaf_value", T.DoubleType()),
        T.StructField("cover", T.LongType()),
    ]
)

TABLES = {
    "approvals": APPROVALS,
    "approval_updates": APPROVAL_UPDATES,
    "predictions": PREDICTIONS,
    "scenarios": SCENARIOS,
    "delay_models": DELAY_MODELS,
    "model_features": MODEL_FEATURES,
    "tree_nodes": TREE_NODES,
}
