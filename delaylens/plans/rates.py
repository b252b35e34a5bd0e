"""Delay-rate jobs: seasonality, types, base rates, type profiles, screening and map cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import dates
from delaylens.functions import values as V
from delaylens.operators import approx, hexbin, rates
from delaylens.plans.features import AMOUNT_SQL, HOLDER_COUNTS_SQL
from delaylens.plans.study import CASES_SQL, CUTOFF_SQL, LABELLED_SQL, VOCAB_SQL, PermitStudy, with_sql

TRAIN_LABELLED_SQL = """tl AS (SELECT * FROM labelled WHERE issue_year = 2024)"""


def _train_labelled(study: PermitStudy) -> DataFrame:
    return study.labelled(study.train_modeling)


def delay_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training delay rate by filing month."""
    study = PermitStudy(spark, data_dir)
    return rates.rate_by(_train_labelled(study), dates.month_of(S.CREATED).alias("month"))


DELAY_RATE_BY_MONTH_SQL = with_sql(
    CASES_SQL, CUTOFF_SQL, LABELLED_SQL, TRAIN_LABELLED_SQL,
    select="""SELECT CAST(month(approval_create_date) AS INTEGER) AS month, count(*) AS n, avg(y) AS delay_rate
FROM tl GROUP BY 1""",
)


def delay_rate_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training delay rate by calendar quarter of filing."""
    study = PermitStudy(spark, data_dir)
    return rates.rate_by(_train_labelled(study), dates.quarter_of(S.CREATED).alias("quarter"))


DELAY_RATE_BY_QUARTER_SQL = with_sql(
    CASES_SQL, CUTOFF_SQL, LABELLED_SQL, TRAIN_LABELLED_SQL,
    select="""SELECT CAST(quarter(approval_create_date) AS INTEGER) AS quarter, count(*) AS n, avg(y) AS delay_rate
FROM tl GROUP BY 1""",
)


def month_quarter_rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the training delay rate varies across filing months versus quarters."""
    study = PermitStudy(spark, data_dir)
    return rates.rate_spread(
        _train_labelled(study), {"month": dates.month_of(S.CREATED), "quarter": dates.quarter_of(S.CREATED)}
    )


MONTH_QUARTER_RATE_SPREAD_SQL = with_sql(
    CASES_SQL, CUTOFF_SQL, LABELLED_SQL, TRAIN_LABELLED_SQL,
    """g AS (SELECT 'month' AS grouping, month(approval_create_date) AS k, avg(y) AS r FROM tl GROUP BY 2
  UNION ALL SELECT 'quarter', quarter(approval_create_date), avg(y) FROM tl GROUP BY 2)""",
    select="""SELECT grouping, CAST(count(*) AS INTEGER) AS n_groups, min(r) AS min_rate, max(r) AS max_rate,
  max(r) - min(r) AS spread FROM g GROUP BY grouping""",
)


def delay_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, delay rate and size rank of every raw approval type in the training year."""
    study = PermitStudy(spark, data_dir)
    return rates.rate_by_category(_train_labelled(study), S.TYPE)


DELAY_RATE_BY_TYPE_SQL = with_sql(
    CASES_SQL, CUTOFF_SQL, LABELLED_SQL, TRAIN_LABELLED_SQL,
    select="""SELECT coalesce(approval_type, '(missing)') AS approval_type, count(*) AS n, avg(y) AS delay_rate,
  CAST(row_number() OVER (ORDER BY count(*) DESC, coalesce(approval_type, '(missing)')) AS INTEGER) AS rank
FROM tl GROUP BY 1""",
)


def base_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed training delay rate overall and per collapsed approval type."""
    study = PermitStudy(spark, data_dir)
    return rates.base_rates(study.collapsed(_train_labelled(study)))


COLLAPSED_SQL = "CASE WHEN approval_type IN (SELECT t FROM vocab) THEN approval_type ELSE 'Other' END"

BASE_RATES_SQL = with_sql(
    CASES_SQL, CUTOFF_SQL, VOCAB_SQL, LABELLED_SQL, TRAIN_LABELLED_SQL,
    select=f"""SELECT 'type' AS level, {COLLAPSED_SQL} AS type, count(*) AS n, avg(y) AS rate FROM tl GROUP BY 2
UNION ALL SELECT 'overall', NULL, count(*), avg(y) FROM tl""",
)


def type_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical profile of each collapsed approval type, for filling blank what-if inputs."""
    study = PermitStudy(spark, data_dir)
    train = rates.attach_holder_volume(study.collapsed(study.train_modeling), study.holder_counts)
    return rates.type_defaults(train)


TYPE_DEFAULTS_SQL = with_sql(
    CASES_SQL, VOCAB_SQL, HOLDER_COUNTS_SQL,
    f"""tm AS (SELECT *, {COLLAPSED_SQL} AS tg, {AMOUNT_SQL} AS amount, coalesce(hn, 0) AS hv
  FROM cases LEFT JOIN holder_counts ON cases.approval_permit_holder = holder_counts.h
  WHERE issue_year = 2024 AND days_to_approval >= 0 AND in_modeling)""",
    """modes AS (SELECT tg, code FROM (
    SELECT tg, coalesce(approval_processing_code, '(none)') AS code,
      row_number() OVER (PARTITION BY tg ORDER BY count(*) DESC, coalesce(approval_processing_code, '(none)')) AS rn
    FROM tm GROUP BY 1, 2) WHERE rn = 1)""",
    select="""SELECT tm.tg AS type, avg(CASE WHEN project_id IS NOT NULL THEN 1.0 ELSE 0.0 END) >= 0.5 AS has_project,
  nullif(any_value(modes.code), '(none)') AS processing_code,
  CASE WHEN avg(CASE WHEN amount > 0 THEN 1.0 ELSE 0.0 END) >= 0.5
       THEN median(amount) FILTER (WHERE amount > 0) ELSE 0.0 END AS valuation,
  median(length(coalesce(approval_scope, ''))::DOUBLE) AS scope_len, median(hv::DOUBLE) AS holder_volume
FROM tm JOIN modes ON tm.tg = modes.tg GROUP BY tm.tg""",
)


def approx_valuation_median_by_type(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of positive declared valuations per collapsed type (bounded memory)."""
    study = PermitStudy(spark, data_dir)
    amount = V.parse_amount(S.VALUATION)
    positive = study.collapsed(study.train_modeling).where(V.positive_flag(amount)).withColumn("_v", amount)
    return approx.quantile_sketch(positive, "_v", 0.5, accuracy, by=["type_grouped"]).select(
        F.col("type_grouped").alias("type"), F.col("n").alias("n_positive"), F.col("value").alias("median_approx")
    )


def screening_groups() -> dict[str, Column]:
    """The groups of the screened columns, for rows with a ``holder_volume``."""
    return {
        "project": F.col(S.PROJECT).isNotNull().cast("string"),
        "track": F.coalesce(F.col(S.TRACK), F.lit(rates.MISSING)),
        "valuation": V.positive_flag(V.parse_amount(S.VALUATION)).cast("int").cast("string"),
        "holder_volume": rates.volume_bucket(F.col("holder_volume")),
    }


def feature_screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the training delay rate splits on project presence, track, valuation and holder volume."""
    study = PermitStudy(spark, data_dir)
    train = rates.attach_holder_volume(_train_labelled(study), study.holder_counts)
    return rates.screen(train, screening_groups()).where(F.col("grp").isNotNull())


FEATURE_SCREENING_REPORT_SQL = with_sql(
    CASES_SQL, CUTOFF_SQL, LABELLED_SQL, TRAIN_LABELLED_SQL, HOLDER_COUNTS_SQL,
    f"""t AS (SELECT tl.*, {AMOUNT_SQL.replace('approval_valuation', 'tl.approval_valuation')} AS amount,
    coalesce(hn, 0) AS hv
  FROM tl LEFT JOIN holder_counts ON tl.approval_permit_holder = holder_counts.h)""",
    """g AS (
  SELECT 'project' AS candidate, CASE WHEN project_id IS NOT NULL THEN 'true' ELSE 'false' END AS grp, y FROM t
  UNION ALL SELECT 'track', coalesce(approval_processing_code, '(missing)'), y FROM t
  UNION ALL SELECT 'valuation', CASE WHEN amount > 0 THEN '1' ELSE '0' END, y FROM t
  UNION ALL SELECT 'holder_volume', CASE WHEN hv > -1 AND hv <= 1 THEN '1' WHEN hv > 1 AND hv <= 10 THEN '2-10'
    WHEN hv > 10 AND hv <= 100 THEN '11-100' WHEN hv > 100 AND hv <= 1000000 THEN '>100' END, y FROM t)""",
    select="SELECT candidate, grp, count(*) AS n, avg(y) AS delay_rate FROM g WHERE grp IS NOT NULL GROUP BY 1, 2",
)


def hex_delay_rate(spark: SparkSession, data_dir: str, gridsize: int = 40, min_count: int = 15) -> DataFrame:
    """Observed test-year delay rate per hexagonal map cell with at least ``min_count`` approvals."""
    study = PermitStudy(spark, data_dir)
    test = study.labelled(study.test_modeling)
    return hexbin.hex_cells(test, S.LON, S.LAT, "y", gridsize, min_count)


HEX_DELAY_RATE_SQL = with_sql(
    CASES_SQL, CUTOFF_SQL, LABELLED_SQL,
    """t AS (SELECT * FROM labelled WHERE issue_year = 2025)""",
    """b0 AS (SELECT min(gis_longitude) x0, max(gis_longitude) x1, min(gis_latitude) y0, max(gis_latitude) y1 FROM t)""",
    """b1 AS (SELECT CASE WHEN x0 = x1 THEN x0 - 0.1 ELSE x0 END x0, CASE WHEN x0 = x1 THEN x1 + 0.1 ELSE x1 END x1,
    CASE WHEN y0 = y1 THEN y0 - 0.1 ELSE y0 END y0, CASE WHEN y0 = y1 THEN y1 + 0.1 ELSE y1 END y1 FROM b0)""",
    """b AS (SELECT x0 - 1e-9 * (x1 - x0) AS xmin, ((x1 + 1e-9 * (x1 - x0)) - (x0 - 1e-9 * (x1 - x0))) / 40 AS sx,
    y0 - 1e-9 * (y1 - y0) AS ymin, ((y1 + 1e-9 * (y1 - y0)) - (y0 - 1e-9 * (y1 - y0))) / 23 AS sy FROM b1)""",
    """p AS (SELECT (gis_longitude - xmin) / sx AS u, (gis_latitude - ymin) / sy AS v, y FROM t, b)""",
    """c AS (SELECT *, round_even(u, 0) AS ax, round_even(v, 0) AS ay, floor(u) AS bx, floor(v) AS by_ FROM p)""",
    """d AS (SELECT *, (u - ax) ^ 2 + 3 * (v - ay) ^ 2 < (u - bx - 0.5) ^ 2 + 3 * (v - by_ - 0.5) ^ 2 AS take_a FROM c)""",
    select="""SELECT CASE WHEN take_a THEN 'a' ELSE 'b' END AS lattice,
  CAST(CASE WHEN take_a THEN ax ELSE bx END AS INTEGER) AS ix, CAST(CASE WHEN take_a THEN ay ELSE by_ END AS INTEGER) AS iy,
  count(*) AS n, avg(y) AS delay_rate FROM d GROUP BY 1, 2, 3 HAVING count(*) >= 15""",
)
