"""The exploratory profiling run, end to end, written as one set of tables.

Runs the profiles a first look at a case table needs (overview, missing
values, negative durations, the cleaning funnel, type frequencies, class
balance, delay rates by month and quarter) and a first boosted-tree model on
type, month and location only, writes each result as a table and returns a
table of contents with one headline per section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.operators import boosting, metrics, scores
from delaylens.plans import cleaning, profiling, rates, training
from delaylens.plans.study import PermitStudy
from delaylens.session import job_dir
from delaylens.sources import sinks


def first_model(study: PermitStudy, trees: int = S.GBT_TREES) -> DataFrame:
    """Test-year metrics of a classifier on coordinates, type and month only (the baseline feature set)."""
    data, names = training.featured(study)
    model = training.feature_set_models(study, trees, ["v1"])["v1"]
    scored = boosting.predict_proba(model, data.where(F.col("split") == "test"), training.set_features("v1", names))
    scored = scored.withColumn("pred", scores.decide(F.col("proba"), S.THRESHOLD)).withColumn("model", F.lit("first"))
    cls = metrics.classification_metrics(scored, ["model"])
    auc = metrics.roc_auc(scored, ["model"]).select("model", "roc_auc")
    return cls.join(auc, "model")


def eda_notebook_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, trees: int = S.GBT_TREES) -> DataFrame:
    """Run every exploratory section, write its table, and return one row per section."""
    out_dir = out_dir or job_dir(spark, "eda_notebook_report", data_dir)
    sections = {
        "overview": profiling.table_overview(spark, data_dir),
        "null_counts": profiling.null_counts(spark, data_dir),
        "negative_durations": cleaning.negative_duration_rows(spark, data_dir),
        "cleaning_funnel": cleaning.cleaning_funnel(spark, data_dir),
        "type_frequencies": profiling.type_value_counts(spark, data_dir),
        "class_balance": cleaning.class_balance_by_split(spark, data_dir),
        "rate_by_month": rates.delay_rate_by_month(spark, data_dir),
        "rate_by_quarter": rates.delay_rate_by_quarter(spark, data_dir),
        "first_model": first_model(PermitStudy(spark, data_dir), trees),
    }
    contents = []
    for name, frame in sections.items():
        path = f"{out_dir}/{name}"
        sinks.write_table(frame.coalesce(1), path)
        written = sinks.read_table(spark, path)
        contents.append((name, written.count(), path, _headline(name, written)))
    return spark.createDataFrame(contents, "section string, n_rows long, location string, headline string")


def _headline(name: str, written: DataFrame) -> str:
    """A one-line summary of a written section (each is a small table)."""
    if name == "overview":
        row = written.agg(F.count(F.lit(1)).alias("c"), F.max("total_rows").alias("r")).first()
        return f"{row['r']} rows, {row['c']} columns"
    if name == "null_counts":
        row = written.where(F.col("row_set") == "raw").orderBy(F.col("n_null").desc()).first()
        return f"most missing: {row['column_name']} ({row['n_null']} of {row['n_rows']})" if row else ""
    if name == "negative_durations":
        row = written.first()
        return f"{row['n_negative'] if row else 0} rows issued before they were filed"
    if name == "first_model":
        row = written.first()
        return f"accuracy {row['accuracy']:.3f}, ROC AUC {row['roc_auc']:.3f}" if row else ""
    return f"{written.count()} rows"
