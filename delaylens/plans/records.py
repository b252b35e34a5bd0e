"""Jobs that look up other records: a holder's history and the queue on filing, and comparable approvals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import dates
from delaylens.operators import clean, history, nearest
from delaylens.operators.frames import row_hash
from delaylens.plans.study import CASES_SQL, PermitStudy, with_sql
from delaylens.sources import tables

HISTORY_DAYS = 365
COMPARABLES = 10
#: Approvals issued before this day are not in the table, so earlier queues are unknown.
FIRST_KNOWN_DAY = "2024-01-01"


def _distinct_records(study: PermitStudy) -> DataFrame:
    """Valid records with identical repeated rows once; only what the lookups need is kept."""
    kept = [S.ID, S.TYPE, S.HOLDER, S.CREATED, S.ISSUED, S.LAT, S.LON, S.DAYS]
    raw = clean.full_rows(clean.with_durations(study.raw.withColumn("_row", row_hash(study.raw))))
    return raw.select(*kept, "_row").distinct().drop("_row")


def holder_history_at_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approval with its holder's approvals of the year before it was filed.

    Counting a holder's permits over the whole year would let later ones leak into
    earlier rows; here only what was issued before the filing counts.
    """
    study = PermitStudy(spark, data_dir)
    filed = study.modeling().select(S.ID, S.CREATED, S.HOLDER)
    records = _distinct_records(study).select(S.HOLDER, F.col(S.ISSUED).alias("happened"), F.col(S.DAYS).cast("long").alias("value"))
    known = history.history_before(filed.select(S.HOLDER, F.col(S.CREATED).alias("at")), records, S.HOLDER, HISTORY_DAYS)
    some = F.col("n") > 0
    return filed.join(known.withColumnRenamed("at", S.CREATED), [S.HOLDER, S.CREATED], "left").select(
        S.ID,
        S.CREATED,
        F.coalesce("n", F.lit(0)).cast("long").alias("history_n"),
        F.when(some, F.col("total") / F.col("n")).alias("mean_days"),
        F.when(some, dates.floor_days("latest", S.CREATED)).alias("days_since_last"),
    )


HOLDER_HISTORY_AT_FILING_SQL = with_sql(
    CASES_SQL,
    """filed AS (SELECT row_number() OVER () AS r, * FROM cases
  WHERE issue_year IN (2024, 2025) AND days_to_approval >= 0 AND in_modeling)""",
    """records AS (SELECT DISTINCT * FROM cases WHERE days_to_approval >= 0)""",
    select="""SELECT f.approval_id, f.approval_create_date, count(p.approval_id) AS history_n,
  avg(p.days_to_approval) AS mean_days,
  CAST(floor((epoch_us(f.approval_create_date) - epoch_us(max(p.approval_issue_date))) / 86400000000.0::DOUBLE) AS INTEGER)
    AS days_since_last
FROM filed f LEFT JOIN records p ON p.approval_permit_holder = f.approval_permit_holder
  AND p.approval_issue_date < f.approval_create_date
  AND p.approval_issue_date >= f.approval_create_date - INTERVAL 8760 HOUR
GROUP BY f.r, f.approval_id, f.approval_create_date""",
)


def queue_at_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approval with the approvals of its type that were waiting when it was filed.

    A busy office is a likely cause of delays.  What waits on a day is known on that day:
    neither how long the queued ones still take nor what is filed later matters.  The queue
    is null where the type is missing or the filing lies before the first issues known.
    """
    study = PermitStudy(spark, data_dir)
    filed = study.modeling().select(S.ID, S.CREATED, S.TYPE)
    known = F.col(S.CREATED) >= F.lit(f"{FIRST_KNOWN_DAY} 00:00:00").cast("timestamp_ntz")
    spans = _distinct_records(study).select(S.TYPE, F.col(S.CREATED).alias("opened"), F.col(S.ISSUED).alias("closed"))
    queues = history.open_at(filed.where(known).select(S.TYPE, F.col(S.CREATED).alias("at")), spans, S.TYPE)
    return filed.join(queues.withColumnRenamed("at", S.CREATED), [S.TYPE, S.CREATED], "left").select(
        S.ID, S.CREATED, F.col("n").cast("long").alias("queue_n"),
        F.try_divide("waited", F.col("n") * F.lit(float(dates.MICROS_PER_DAY))).alias("mean_wait_days"),
    )


QUEUE_AT_FILING_SQL = with_sql(
    CASES_SQL,
    """filed AS (SELECT row_number() OVER () AS r, * FROM cases
  WHERE issue_year IN (2024, 2025) AND days_to_approval >= 0 AND in_modeling)""",
    """records AS (SELECT DISTINCT * FROM cases WHERE days_to_approval >= 0)""",
    """q AS (SELECT f.r, f.approval_id, f.approval_create_date, count(p.approval_id) AS n,
    CAST(sum(epoch_us(f.approval_create_date) - epoch_us(p.approval_create_date)) AS DOUBLE) / (n * 86400000000.0::DOUBLE) AS waited,
    f.approval_type IS NOT NULL AND f.approval_create_date >= TIMESTAMP '2024-01-01' AS known
  FROM filed f LEFT JOIN records p ON p.approval_type = f.approval_type
    AND p.approval_create_date < f.approval_create_date AND p.approval_issue_date > f.approval_create_date
  GROUP BY f.r, f.approval_id, f.approval_create_date, f.approval_type)""",
    select="""SELECT approval_id, approval_create_date, CASE WHEN known THEN n END AS queue_n,
  CASE WHEN known THEN waited END AS mean_wait_days FROM q""",
)


def comparable_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest earlier approvals of each what-if case's type, and how long they took."""
    study = PermitStudy(spark, data_dir)
    given = (F.coalesce(F.col(c), F.lit(x)).alias(n) for c, x, n in zip(("latitude", "longitude"), S.DEFAULT_LOCATION, ("lat", "lon")))
    cases = tables.scenarios(spark, data_dir).select(
        F.col("scenario_id").alias("query"), F.col("approval_type").alias("grp"), F.col("requested_at").alias("at"), *given
    )
    records = _distinct_records(study).select(
        F.col(S.ID).alias("id"), F.col(S.TYPE).alias("grp"), F.col(S.ISSUED).alias("at"),
        F.col(S.LAT).alias("lat"), F.col(S.LON).alias("lon"), F.col(S.DAYS).alias("value"),
    )
    found = nearest.nearest_before(cases, records, COMPARABLES)
    return found.select(
        F.col("query").alias("scenario_id"), "rank", F.col("id").alias(S.ID), "distance_km", F.col("value").alias(S.DAYS)
    )


COMPARABLE_APPROVALS_SQL = with_sql(
    CASES_SQL,
    """records AS (SELECT DISTINCT * FROM cases WHERE days_to_approval >= 0 AND in_modeling)""",
    """s AS (SELECT scenario_id, approval_type AS t, requested_at, radians(coalesce(latitude, 35.775)) AS la,
    radians(coalesce(longitude, -97.45)) AS lo FROM scenarios)""",
    """d AS (SELECT scenario_id, approval_id, days_to_approval, 2 * 6371 * asin(least(1.0, sqrt(
      sin((radians(gis_latitude) - la) / 2) ^ 2 + cos(la) * cos(radians(gis_latitude)) * sin((radians(gis_longitude) - lo) / 2) ^ 2))) AS distance_km
  FROM s JOIN records r ON r.approval_type = s.t AND r.approval_issue_date < s.requested_at)""",
    """o AS (SELECT *, CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY round(distance_km, 9), approval_id, days_to_approval) AS INTEGER)
    AS rank FROM d)""",
    select="SELECT scenario_id, rank, approval_id, distance_km, days_to_approval FROM o WHERE rank <= 10",
)
