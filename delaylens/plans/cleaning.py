"""Jobs that clean, validate and label the raw approvals.

Each job takes a session and the folder holding the input tables and returns
a DataFrame; jobs that persist tables write below the session's shared folder
(see :mod:`delaylens.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import schema
from delaylens import settings as S
from delaylens.operators import approx, clean, frames
from delaylens.plans.study import CASES_SQL, CUTOFF_SQL, PermitStudy, with_sql
from delaylens.session import job_dir
from delaylens.sources import csv, sinks

CLEAN_COLUMNS = [
    S.ID, S.TYPE, S.CREATED, S.ISSUED, S.LAT, S.LON, S.PROJECT, S.TRACK,
    S.VALUATION, S.SCOPE, S.HOLDER, S.DAYS, S.YEAR, S.IN_MODELING,
]


def load_and_clean_approvals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read approvals with the declared schema and produce the cleaned row sets.

    Writes ``full`` (valid duration) and ``modeling`` (also both coordinates)
    partitioned by issue year, and the cleaning funnel (rows removed by each
    rule).  Returns the full rows, read back from the written table.
    """
    study = PermitStudy(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "load_and_clean_approvals", data_dir)
    full = clean.full_rows(study.cases).select(*CLEAN_COLUMNS)
    sinks.write_table(full, f"{out_dir}/full", partition_by=[S.YEAR])
    written = sinks.read_table(spark, f"{out_dir}/full")
    sinks.write_table(written.where(F.col(S.IN_MODELING)), f"{out_dir}/modeling", partition_by=[S.YEAR])
    funnel = clean.cleaning_funnel(study.cases, _period())
    sinks.write_table(funnel, f"{out_dir}/funnel")
    return written.select(*CLEAN_COLUMNS)


def _period():
    return F.coalesce(F.col(S.YEAR).cast("string"), F.lit("unknown"))


LOAD_AND_CLEAN_APPROVALS_SQL = with_sql(
    CASES_SQL,
    select="""SELECT approval_id, approval_type, approval_create_date, approval_issue_date, gis_latitude,
  gis_longitude, project_id, approval_processing_code, approval_valuation, approval_scope,
  approval_permit_holder, days_to_approval, issue_year, in_modeling
FROM cases WHERE days_to_approval >= 0""",
)


def clean_csv_exports(spark: SparkSession, exports: str, infer: bool = False) -> DataFrame:
    """Approvals with a valid duration from headed CSV exports at ``exports`` (a path or pattern).

    Missing-value spellings become NULL and a malformed date or number fails
    the job.  ``infer`` takes the column types from the values instead of
    the declared schema.
    """
    raw = csv.scan_csv(spark, exports, None if infer else schema.APPROVALS)
    kept = [c for c in schema.APPROVALS.names if c not in (S.CLOSED, S.STATUS)]
    return clean.full_rows(clean.with_durations(raw)).select(*kept, S.DAYS)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and remaining after each cleaning rule, per issue year."""
    study = PermitStudy(spark, data_dir)
    return clean.cleaning_funnel(study.cases, _period())


CLEANING_FUNNEL_SQL = with_sql(
    CASES_SQL,
    """g AS (
  SELECT coalesce(CAST(issue_year AS VARCHAR), 'unknown') AS period, count(*) AS raw,
    count(*) FILTER (WHERE approval_create_date IS NULL OR approval_issue_date IS NULL) AS r2,
    count(*) FILTER (WHERE days_to_approval < 0) AS r3,
    count(*) FILTER (WHERE days_to_approval >= 0 AND NOT in_modeling) AS r4
  FROM cases GROUP BY 1)""",
    select="""SELECT period, 1 AS step, 'raw' AS rule, CAST(0 AS BIGINT) AS removed, raw AS remaining FROM g
UNION ALL SELECT period, 2, 'missing_date', r2, raw - r2 FROM g
UNION ALL SELECT period, 3, 'negative_duration', r3, raw - r2 - r3 FROM g
UNION ALL SELECT period, 4, 'missing_coordinates', r4, raw - r2 - r3 - r4 FROM g""",
)


def ingest_validated_approvals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, delivery: str = "approvals"
) -> DataFrame:
    """Land one delivery of raw approvals: valid rows to a curated table, others to quarantine.

    Each delivery has its own curated table (partitioned by issue year) and
    quarantine table (partitioned by reason), written as a new version; a
    rerun of the delivery supersedes its previous version instead of
    appending to it, and other deliveries stay untouched.  Returns one row
    per input row with its issue year and reject reason (NULL when valid),
    read back from the two tables.
    """
    study = PermitStudy(spark, data_dir)
    out_dir = out_dir or job_dir(spark, "ingest_validated_approvals", data_dir)
    checked = study.cases.withColumn("reject_reason", clean.reject_reason())
    raw_cols = list(study.raw.columns)
    curated = checked.where(F.col("reject_reason").isNull()).select(*raw_cols, S.YEAR)
    quarantine = checked.where(F.col("reject_reason").isNotNull()).select(*raw_cols, S.YEAR, "reject_reason")
    sinks.write_table(curated, f"{out_dir}/curated/delivery={delivery}", partition_by=[S.YEAR])
    sinks.write_table(quarantine, f"{out_dir}/quarantine/delivery={delivery}", partition_by=["reject_reason"])
    cur = sinks.read_table(spark, f"{out_dir}/curated/delivery={delivery}", curated.schema)
    qua = sinks.read_table(spark, f"{out_dir}/quarantine/delivery={delivery}", quarantine.schema)
    return cur.select(S.ID, F.col(S.YEAR).cast("int").alias(S.YEAR), F.lit(None).cast("string").alias("reject_reason")).unionByName(
        qua.select(S.ID, F.col(S.YEAR).cast("int").alias(S.YEAR), "reject_reason")
    )


def curated_approvals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The curated table over all deliveries: the current version of each, with its delivery name.

    The current version folders are found by listing, then read in one scan
    with the delivery and issue year taken from the folder names.
    """
    root = f"{out_dir}/curated"
    paths = [
        path
        for name in sinks.subfolders(spark, root)
        if name.startswith("delivery=")
        for path in [sinks.latest_version(spark, f"{root}/{name}")]
        if path is not None
    ]
    if not paths:
        raise FileNotFoundError(f"no curated deliveries below {out_dir}")
    return spark.read.option("basePath", root).parquet(*paths).drop("v")


INGEST_VALIDATED_APPROVALS_SQL = with_sql(
    CASES_SQL,
    select="""SELECT approval_id, issue_year,
  CASE WHEN approval_create_date IS NULL OR approval_issue_date IS NULL THEN 'missing_date'
       WHEN days_to_approval < 0 THEN 'negative_duration' END AS reject_reason
FROM cases""",
)


def negative_duration_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by id whose issue date precedes the create date, with the total count."""
    study = PermitStudy(spark, data_dir)
    negative = study.cases.where(F.col(S.DAYS) < 0)
    total = negative.agg(F.count(F.lit(1)).alias("n_negative"))
    first = negative.orderBy(F.col(S.ID).asc(), F.col(S.CREATED).asc()).limit(n)
    return frames.with_scalars(first, total).select(S.ID, S.TYPE, S.CREATED, S.ISSUED, S.DAYS, "n_negative")


NEGATIVE_DURATION_ROWS_SQL = with_sql(
    CASES_SQL,
    select="""SELECT approval_id, approval_type, approval_create_date, approval_issue_date, days_to_approval,
  (SELECT count(*) FROM cases WHERE days_to_approval < 0) AS n_negative
FROM cases WHERE days_to_approval < 0 ORDER BY approval_id, approval_create_date LIMIT 10""",
)


def delay_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delay threshold in days: the training year's 75th percentile of durations.

    Taken over full rows (coordinates not required), interpolated linearly and
    kept as a double.
    """
    study = PermitStudy(spark, data_dir)
    return study.train_full.agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col(S.DAYS), F.lit(study.quantile)).alias("cutoff")
    )


DELAY_CUTOFF_SQL = with_sql(
    CASES_SQL,
    select="""SELECT count(*) AS n, quantile_cont(days_to_approval, 0.75) AS cutoff
FROM cases WHERE issue_year = 2024 AND days_to_approval >= 0""",
)


def approx_delay_cutoff(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """The delay cutoff from a bounded-memory quantile sketch (rank error about 1/accuracy)."""
    study = PermitStudy(spark, data_dir)
    return approx.quantile_sketch(study.train_full, S.DAYS, study.quantile, accuracy).select(
        "n", F.col("value").alias("cutoff_approx")
    )


def delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modeling row of both years, labelled against the training cutoff."""
    study = PermitStudy(spark, data_dir)
    return study.labelled(study.modeling(), "delayed").select(S.ID, "split", S.DAYS, "delayed")


DELAY_LABELS_SQL = with_sql(
    CASES_SQL,
    CUTOFF_SQL,
    select="""SELECT approval_id, CASE issue_year WHEN 2024 THEN 'train' ELSE 'test' END AS split, days_to_approval,
  CASE WHEN days_to_approval > (SELECT c FROM cutoff) THEN 1 ELSE 0 END AS delayed
FROM cases WHERE days_to_approval >= 0 AND in_modeling AND issue_year IN (2024, 2025)""",
)


def class_balance_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and share of delayed and on-time modeling rows in each split."""
    from pyspark.sql import Window

    study = PermitStudy(spark, data_dir)
    counts = study.labelled(study.modeling(), "delayed").groupBy("split", "delayed").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


CLASS_BALANCE_BY_SPLIT_SQL = with_sql(
    CASES_SQL,
    CUTOFF_SQL,
    """lab AS (
  SELECT CASE issue_year WHEN 2024 THEN 'train' ELSE 'test' END AS split,
    CASE WHEN days_to_approval > (SELECT c FROM cutoff) THEN 1 ELSE 0 END AS delayed
  FROM cases WHERE days_to_approval >= 0 AND in_modeling AND issue_year IN (2024, 2025))""",
    select="""SELECT split, delayed, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM lab GROUP BY split, delayed""",
)


def naive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting on time, on test full and test modeling rows."""
    study = PermitStudy(spark, data_dir)
    labelled = study.labelled(study.test_full)
    modeling = F.col(S.IN_MODELING)
    counts = labelled.agg(
        F.count(F.lit(1)).alias("n_full"),
        F.sum("y").alias("late_full"),
        F.count_if(modeling).alias("n_modeling"),
        F.count_if(modeling & (F.col("y") == 1)).alias("late_modeling"),
    )
    sets = [("test_full", "n_full", "late_full"), ("test_modeling", "n_modeling", "late_modeling")]
    rows = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("row_set"),
                        F.col(n).alias("n"),
                        F.try_divide(F.col(late).cast("double"), F.col(n).cast("double")).alias("delay_rate"),
                    )
                    for name, n, late in sets
                ]
            )
        ).alias("_s")
    ).select("_s.*")
    return rows.withColumn("naive_accuracy", F.lit(1.0) - F.col("delay_rate"))


NAIVE_BASELINE_SQL = with_sql(
    CASES_SQL,
    CUTOFF_SQL,
    """t AS (SELECT in_modeling, CASE WHEN days_to_approval > (SELECT c FROM cutoff) THEN 1 ELSE 0 END AS y
  FROM cases WHERE issue_year = 2025 AND days_to_approval >= 0)""",
    select="""SELECT 'test_full' AS row_set, count(*) AS n, avg(y) AS delay_rate, 1 - avg(y) AS naive_accuracy FROM t
UNION ALL SELECT 'test_modeling', count(*), avg(y), 1 - avg(y) FROM t WHERE in_modeling""",
)
