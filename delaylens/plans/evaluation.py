"""Evaluation jobs over the deployed models' logged scores on the test year.

Each approval row of the test year is matched with its current logged score
per model (latest ``scored_at``, ties to the larger ``prediction_id``; a NULL
score there means unscored) and labelled against the training cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import dates
from delaylens.operators import clean, metrics, scores
from delaylens.operators.frames import with_scalars
from delaylens.plans.study import (
    CASES_SQL,
    CURRENT_SQL,
    CUTOFF_SQL,
    LABELLED_SQL,
    TEST_SCORED_SQL,
    VOCAB_SQL,
    PermitStudy,
    with_sql,
)
from delaylens.session import job_dir
from delaylens.sources import sinks

SCORED_PARTS = (CASES_SQL, CUTOFF_SQL, LABELLED_SQL, CURRENT_SQL, TEST_SCORED_SQL)
V2_SQL = """v2 AS (SELECT * FROM test_scored WHERE model_name = 'v2')"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision and recall per deployed model at threshold 0.5."""
    study = PermitStudy(spark, data_dir)
    return metrics.classification_metrics(study.test_scored_logged(), ["model_name"])


CLASSIFICATION_METRICS_SQL = with_sql(
    *SCORED_PARTS,
    """c AS (SELECT model_name, count(*) AS n,
    count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
    count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn
  FROM test_scored GROUP BY model_name)""",
    select="""SELECT *, (tp + tn) / n AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c""",
)


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the logged scores per deployed model, ties counting half."""
    study = PermitStudy(spark, data_dir)
    return metrics.roc_auc(study.test_scored_logged(), ["model_name"])


AUC_SQL = """per AS (SELECT model_name, proba, sum(y) AS pos, sum(1 - y) AS neg FROM test_scored GROUP BY 1, 2)""", """cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name ORDER BY proba
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM per)"""

ROC_AUC_EXACT_SQL = with_sql(
    *SCORED_PARTS,
    *AUC_SQL,
    select="""SELECT model_name, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM cum GROUP BY model_name""",
)


def compare_deployed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether v2 really ranks delays better than v1: both on the same test rows, with a confidence interval for the gain.

    Rows that only one of the models has scored are left out, as a difference in rows would
    pass for one in skill.
    """
    study = PermitStudy(spark, data_dir)
    models = ("v1", "v2")
    both = study.current_scores.where(F.col("model_name").isin(*models)).groupBy(S.ID).agg(
        *(F.max(F.when(F.col("model_name") == m, F.col("proba"))).alias(m) for m in models)
    )
    rows = study.labelled(study.test_modeling).select(S.ID, "y").join(both.dropna(), S.ID).select("y", *models)
    rows = sinks.stored(rows, job_dir(spark, "compare_deployed_models", data_dir))
    right = {m: scores.decide(F.col(m), S.THRESHOLD) == F.col("y") for m in models}
    alone = rows.agg(F.count_if(right["v1"] & ~right["v2"]).alias("only_v1_right"), F.count_if(right["v2"] & ~right["v1"]).alias("only_v2_right"))
    return with_scalars(metrics.auc_gain(rows, *models), alone).select(
        F.col("n_pos").alias("n_late"), F.col("n_neg").alias("n_punctual"), F.col("auc_one").alias("auc_v1"), F.col("auc_other").alias("auc_v2"),
        "gain", "low", "high", "only_v1_right", "only_v2_right",
    )


def _place_sql(score: str, cls: str) -> str:
    """Rows of a class with a lower score, ties counting half."""
    return f"sum({cls}) OVER (ORDER BY {score}) - sum({cls}) OVER (PARTITION BY {score}) / 2.0"


COMPARE_DEPLOYED_MODELS_SQL = with_sql(
    CASES_SQL, CUTOFF_SQL, LABELLED_SQL, CURRENT_SQL,
    """rows_ AS (SELECT y, a.proba AS p1, b.proba AS p2 FROM labelled l
  JOIN current_scores a ON a.approval_id = l.approval_id AND a.model_name = 'v1'
  JOIN current_scores b ON b.approval_id = l.approval_id AND b.model_name = 'v2' WHERE issue_year = 2025)""",
    f"""placed AS (SELECT *, sum(y) OVER () AS pos, sum(1 - y) OVER () AS neg,
    {_place_sql('p1', '1 - y')} AS n1, {_place_sql('p2', '1 - y')} AS n2, {_place_sql('p1', 'y')} AS o1, {_place_sql('p2', 'y')} AS o2 FROM rows_)""",
    """s AS (SELECT count(*) FILTER (WHERE y = 1) AS n_late, count(*) FILTER (WHERE y = 0) AS n_punctual,
    avg(n1 / nullif(neg, 0)) FILTER (WHERE y = 1) AS auc_v1, avg(n2 / nullif(neg, 0)) FILTER (WHERE y = 1) AS auc_v2,
    sqrt(var_samp(n2 / nullif(neg, 0) - n1 / nullif(neg, 0)) FILTER (WHERE y = 1) / nullif(count(*) FILTER (WHERE y = 1), 0)
      + var_samp(o2 / nullif(pos, 0) - o1 / nullif(pos, 0)) FILTER (WHERE y = 0) / nullif(count(*) FILTER (WHERE y = 0), 0)) AS se,
    count(*) FILTER (WHERE (p1 >= 0.5) = (y = 1) AND (p2 >= 0.5) <> (y = 1)) AS only_v1_right,
    count(*) FILTER (WHERE (p2 >= 0.5) = (y = 1) AND (p1 >= 0.5) <> (y = 1)) AS only_v2_right FROM placed)""",
    select="""SELECT n_late, n_punctual, auc_v1, auc_v2, auc_v2 - auc_v1 AS gain, auc_v2 - auc_v1 - 1.96 * se AS low,
  auc_v2 - auc_v1 + 1.96 * se AS high, only_v1_right, only_v2_right FROM s""",
)


def approx_roc_auc(spark: SparkSession, data_dir: str, bins: int = 10_000) -> DataFrame:
    """ROC AUC per deployed model from a fixed grid of score bins (bounded state)."""
    study = PermitStudy(spark, data_dir)
    return metrics.roc_auc_binned(study.test_scored_logged(), ["model_name"], bins=bins)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at every threshold the what-if form offers."""
    study = PermitStudy(spark, data_dir)
    return metrics.threshold_sweep(study.test_scored_logged(), ["model_name"], S.FORM_THRESHOLDS)


THRESHOLD_SWEEP_SQL = with_sql(
    *SCORED_PARTS,
    """th AS (SELECT CAST(round(0.10 + 0.05 * i, 2) AS DOUBLE) AS threshold FROM range(17) t(i))""",
    """c AS (SELECT model_name, threshold,
    count(*) FILTER (WHERE y = 1 AND proba >= threshold) AS tp, count(*) FILTER (WHERE y = 0 AND proba >= threshold) AS fp,
    count(*) FILTER (WHERE y = 1 AND proba < threshold) AS fn, count(*) FILTER (WHERE y = 0 AND proba < threshold) AS tn
  FROM test_scored, th GROUP BY 1, 2)""",
    select="""SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c""",
)


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of the logged probabilities per deployed model."""
    study = PermitStudy(spark, data_dir)
    return metrics.brier(study.test_scored_logged(), ["model_name"])


BRIER_SCORE_SQL = with_sql(
    *SCORED_PARTS, select="SELECT model_name, count(*) AS n, avg((proba - y) ^ 2) AS brier FROM test_scored GROUP BY 1"
)


def calibration_error(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability bins and expected calibration error of the logged probabilities per model."""
    study = PermitStudy(spark, data_dir)
    return metrics.calibration_bins(study.test_scored_logged(), ["model_name"], bins=bins)


CALIBRATION_ERROR_SQL = with_sql(
    *SCORED_PARTS,
    """b AS (SELECT model_name, CAST(least(floor(10 * proba), 9) AS INTEGER) AS bin, count(*) AS n,
    avg(proba) AS mean_proba, avg(y) AS delay_rate FROM test_scored GROUP BY 1, 2)""",
    select="""SELECT *, sum(n * abs(mean_proba - delay_rate)) OVER (PARTITION BY model_name)
  / sum(n) OVER (PARTITION BY model_name) AS ece FROM b""",
)


def metrics_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, delay rate, accuracy, precision and recall of the deployed v2 model per collapsed type."""
    study = PermitStudy(spark, data_dir)
    scored = study.collapsed(study.test_scored_logged("v2"), "type")
    return metrics.group_metrics(scored, ["type"])


GROUP_METRICS_SQL = """SELECT count(*) AS n, avg(y) AS delay_rate, avg(CASE WHEN y = pred THEN 1.0 ELSE 0.0 END) AS accuracy,
  CASE WHEN count(*) FILTER (WHERE pred = 1) > 0
       THEN count(*) FILTER (WHERE y = 1 AND pred = 1) / count(*) FILTER (WHERE pred = 1) END AS precision,
  CASE WHEN count(*) FILTER (WHERE y = 1) > 0
       THEN count(*) FILTER (WHERE y = 1 AND pred = 1) / count(*) FILTER (WHERE y = 1) END AS recall"""

METRICS_BY_TYPE_SQL = with_sql(
    *SCORED_PARTS,
    VOCAB_SQL,
    V2_SQL,
    select=f"""SELECT CASE WHEN approval_type IN (SELECT t FROM vocab) THEN approval_type ELSE 'Other' END AS type,
  {GROUP_METRICS_SQL.replace('SELECT ', '', 1)} FROM v2 GROUP BY 1""",
)


def errors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed v2 model's error and missed-delay rates by filing month.

    ``fn_rate`` divides the missed delays by all rows of the month.
    """
    study = PermitStudy(spark, data_dir)
    scored = study.test_scored_logged("v2")
    y, pred = F.col("y"), F.col("pred")
    return scored.groupBy(dates.month_of(S.CREATED).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y.cast("double")).alias("delay_rate"),
        F.avg((y != pred).cast("double")).alias("error_rate"),
        F.avg(((y == 1) & (pred == 0)).cast("double")).alias("fn_rate"),
    )


ERRORS_BY_MONTH_SQL = with_sql(
    *SCORED_PARTS,
    V2_SQL,
    select="""SELECT CAST(month(approval_create_date) AS INTEGER) AS month, count(*) AS n, avg(y) AS delay_rate,
  avg(CASE WHEN y <> pred THEN 1.0 ELSE 0.0 END) AS error_rate,
  avg(CASE WHEN y = 1 AND pred = 0 THEN 1.0 ELSE 0.0 END) AS fn_rate FROM v2 GROUP BY 1""",
)


def miss_severity_of(scored: DataFrame) -> DataFrame:
    """Missed delays (y = 1, pred = 0): count, share of max(1, delays), median and worst duration."""
    missed = (F.col("y") == 1) & (F.col("pred") == 0)
    days = F.col(S.DAYS)
    out = scored.agg(
        F.count_if(missed).alias("n_missed"),
        F.count_if(F.col("y") == 1).alias("_pos"),
        F.median(F.when(missed, days)).alias("median_missed_days"),
        F.max(F.when(missed, days)).alias("max_missed_days"),
        F.median(F.when(F.col("y") == 1, days)).alias("median_delayed_days"),
    )
    return out.select(
        "n_missed",
        (F.col("n_missed") / F.greatest(F.col("_pos"), F.lit(1))).alias("missed_share"),
        F.col("median_missed_days").cast("double"),
        F.col("max_missed_days").cast("int"),
        F.col("median_delayed_days").cast("double"),
    )


def miss_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many delays the deployed v2 model missed and how long those approvals took."""
    study = PermitStudy(spark, data_dir)
    return miss_severity_of(study.test_scored_logged("v2"))


MISS_SEVERITY_SQL = with_sql(
    *SCORED_PARTS,
    V2_SQL,
    select="""SELECT count(*) FILTER (WHERE y = 1 AND pred = 0) AS n_missed,
  count(*) FILTER (WHERE y = 1 AND pred = 0) / greatest(count(*) FILTER (WHERE y = 1), 1) AS missed_share,
  median(days_to_approval) FILTER (WHERE y = 1 AND pred = 0)::DOUBLE AS median_missed_days,
  max(days_to_approval) FILTER (WHERE y = 1 AND pred = 0) AS max_missed_days,
  median(days_to_approval) FILTER (WHERE y = 1)::DOUBLE AS median_delayed_days FROM v2""",
)


def outcome_points_of(scored: DataFrame) -> DataFrame:
    """Coordinates of correct rows and of missed delays; false positives are left out."""
    outcome = F.when(F.col("y") == F.col("pred"), F.lit("correct")).when(
        (F.col("y") == 1) & (F.col("pred") == 0), F.lit("missed")
    )
    return scored.select(S.ID, outcome.alias("outcome"), S.LAT, S.LON).where(F.col("outcome").isNotNull())


def outcome_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the deployed v2 model is right and where it misses delays, as map points."""
    study = PermitStudy(spark, data_dir)
    return outcome_points_of(study.test_scored_logged("v2"))


OUTCOME_POINTS_SQL = with_sql(
    *SCORED_PARTS,
    V2_SQL,
    select="""SELECT approval_id, CASE WHEN y = pred THEN 'correct' ELSE 'missed' END AS outcome, gis_latitude, gis_longitude
FROM v2 WHERE y = pred OR (y = 1 AND pred = 0)""",
)


def metrics_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One metrics document per deployed model from logged scores, with the data block.

    Writes the document as JSON lines: one object per model with its
    metrics and a nested ``data`` object (sizes, cutoff, training delay rate).
    """
    study = PermitStudy(spark, data_dir)
    scored = study.test_scored_logged()
    rates = metrics.classification_metrics(scored, ["model_name"]).select("model_name", "accuracy", "precision", "recall")
    auc = metrics.roc_auc(scored, ["model_name"]).select("model_name", "roc_auc")
    models = study.table("predictions").select("model_name").distinct()
    data = data_block(study)
    report = with_scalars(models.join(rates, "model_name", "left").join(auc, "model_name", "left"), data)
    out_dir = out_dir or job_dir(spark, "metrics_report", data_dir)
    document = report.select(
        "model_name", "accuracy", "precision", "recall", "roc_auc",
        F.struct("train_n", "test_n", "cutoff_days", "train_delay_rate").alias("data"),
    )
    sinks.write_json(document, out_dir)
    return report


def data_block(study: PermitStudy) -> DataFrame:
    """Training and test modeling sizes, the floored cutoff and the training delay rate."""
    train = study.labelled(study.train_modeling)
    sizes = train.agg(F.count(F.lit(1)).alias("train_n"), F.avg(F.col("y").cast("double")).alias("train_delay_rate"))
    test = study.test_modeling.agg(F.count(F.lit(1)).alias("test_n"))
    return with_scalars(sizes, test).select(
        "train_n", "test_n", F.lit(int(study.cutoff // 1)).alias("cutoff_days"), "train_delay_rate"
    )


METRICS_REPORT_SQL = with_sql(
    *SCORED_PARTS,
    *AUC_SQL,
    """m AS (SELECT model_name, avg(CASE WHEN y = pred THEN 1.0 ELSE 0.0 END) AS accuracy,
    coalesce(count(*) FILTER (WHERE y = 1 AND pred = 1) / nullif(count(*) FILTER (WHERE pred = 1), 0), 0.0) AS precision,
    coalesce(count(*) FILTER (WHERE y = 1 AND pred = 1) / nullif(count(*) FILTER (WHERE y = 1), 0), 0.0) AS recall
  FROM test_scored GROUP BY 1)""",
    """a AS (SELECT model_name, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
    THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS roc_auc FROM cum GROUP BY 1)""",
    select="""SELECT names.model_name, accuracy, precision, recall, roc_auc,
  (SELECT count(*) FROM labelled WHERE issue_year = 2024) AS train_n,
  (SELECT count(*) FROM labelled WHERE issue_year = 2025) AS test_n,
  CAST(floor((SELECT c FROM cutoff)) AS INTEGER) AS cutoff_days,
  (SELECT avg(y) FROM labelled WHERE issue_year = 2024) AS train_delay_rate
FROM (SELECT DISTINCT model_name FROM predictions) names
LEFT JOIN m ON names.model_name = m.model_name LEFT JOIN a ON names.model_name = a.model_name""",
)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = S.SEED) -> DataFrame:
    """Exactly min(n, population) test modeling rows, drawn without replacement.

    Each input row, repeats included, is identified by its file name and row
    position in that file (Parquet ``_metadata``), which does not depend on
    how the scan is split.  Rows are ordered by a seeded hash of that
    identity and the first ``n`` kept: every row has the same chance, id
    order plays no part, and ``TakeOrderedAndProject`` keeps at most ``n``
    rows per task.
    """
    study = PermitStudy(spark, data_dir)
    located = study.raw.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    cases = clean.modeling_rows(clean.in_year(clean.with_durations(located), study.test_year))
    key = F.xxhash64(F.lit(seed), F.col("_file"), F.col("_row"))
    return cases.orderBy(key, F.col("_file"), F.col("_row")).limit(n).select(S.ID, S.DAYS)
