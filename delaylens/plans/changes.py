"""Change-feed job: merge the weekly approval updates into the current approvals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens import schema
from delaylens import settings as S
from delaylens.session import job_dir
from delaylens.sources import tables
from delaylens.sources.merge import ChangeFeedTable
from delaylens.sources.versions import VersionedTable, row_lifetimes

APPROVAL_COLUMNS = [f.name for f in schema.APPROVALS.fields]


def approvals_table(spark: SparkSession, root: str) -> ChangeFeedTable:
    return ChangeFeedTable(spark, root, S.ID, schema.APPROVALS)


def upsert_approval_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the persistent approvals table; the newest version wins.

    Initial rows are older than every update.  Only buckets of the table with newer
    versions are written again, so running the job over the same tables changes nothing.
    Returns one row per live approval with its columns and the ``loaded_at`` of the winning
    version (NULL when it came from the initial load).
    """
    table = approvals_table(spark, out_dir or job_dir(spark, "merged_approvals", data_dir))
    table.merge(tables.approvals(spark, data_dir), tables.approval_updates(spark, data_dir))
    return table.current().select(*APPROVAL_COLUMNS, F.col("loaded_at").alias("last_loaded_at"))


_COLS = ", ".join(APPROVAL_COLUMNS)

UPSERT_APPROVAL_UPDATES_SQL = f"""WITH versions AS (
  SELECT {_COLS}, CAST(NULL AS TIMESTAMP) AS loaded_at, 'initial' AS change_type, 0 AS src FROM approvals
  UNION ALL SELECT {_COLS}, loaded_at, change_type, 1 FROM approval_updates),
ranked AS (SELECT *, row_number() OVER (PARTITION BY approval_id ORDER BY src DESC, loaded_at DESC) AS rn FROM versions)
SELECT {_COLS}, loaded_at AS last_loaded_at FROM ranked WHERE rn = 1 AND change_type <> 'delete'"""


def approval_versions(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[VersionedTable, list[int]]:
    """The merged approvals after every delivery of the feed, and the deliveries in order."""
    updates = tables.approval_updates(spark, data_dir).where(F.col("batch_id").isNotNull())
    batches = [r[0] for r in updates.select("batch_id").distinct().orderBy("batch_id").collect()]
    initial = tables.approvals(spark, data_dir).where(F.col(S.ID).isNotNull()).select(*APPROVAL_COLUMNS)
    lifetimes = row_lifetimes(initial, updates.where(F.col(S.ID).isNotNull()), batches, S.ID)
    return VersionedTable(spark, out_dir, lifetimes, len(batches) + 1), batches


def expire_table_versions(spark: SparkSession, data_dir: str, out_dir: str | None = None, keep: int = 8) -> DataFrame:
    """Keep one version of the merged approvals per weekly delivery, and only the newest ``keep`` readable.

    Rows that no readable version has are deleted from storage; every kept
    version is then read back and its rows compared with those before.  Returns one row per
    version ever made.
    """
    table, batches = approval_versions(spark, data_dir, out_dir or job_dir(spark, "expire_table_versions", data_dir))
    made = table.row_counts()
    before = table.contents([v for v in made if v >= table.versions - keep])
    table.expire(keep)
    kept = table.contents(range(table.oldest, table.versions))
    if changed := [v for v, rows in kept.items() if rows != before[v] or rows[0] != made[v]]:
        raise RuntimeError(f"versions {changed} changed when older ones expired")
    rows = [(v, b, made[v], v in kept) for v, b in enumerate([None, *batches])]
    return spark.createDataFrame(rows, "version int, batch_id bigint, n_rows bigint, readable boolean")


EXPIRE_TABLE_VERSIONS_SQL = """WITH versions AS (
  SELECT 0 AS version, CAST(NULL AS BIGINT) AS batch_id
  UNION ALL SELECT row_number() OVER (ORDER BY batch_id), batch_id
  FROM (SELECT DISTINCT batch_id FROM approval_updates WHERE batch_id IS NOT NULL)),
candidates AS (
  SELECT approval_id, 0 AS since, CAST(NULL AS TIMESTAMP) AS loaded_at, 0 AS deleted FROM approvals
  UNION ALL SELECT u.approval_id, v.version, u.loaded_at, CASE WHEN u.change_type = 'delete' THEN 1 ELSE 0 END
  FROM approval_updates u JOIN versions v ON u.batch_id = v.batch_id),
ranked AS (
  SELECT v.version, c.deleted, row_number() OVER (PARTITION BY v.version, c.approval_id
    ORDER BY c.since > 0 DESC, c.loaded_at DESC NULLS LAST, c.deleted DESC) AS rn
  FROM versions v JOIN candidates c ON c.since <= v.version WHERE c.approval_id IS NOT NULL)
SELECT CAST(v.version AS INTEGER) AS version, v.batch_id,
  (SELECT count(*) FROM ranked r WHERE r.version = v.version AND r.rn = 1 AND r.deleted = 0) AS n_rows,
  v.version > (SELECT max(version) FROM versions) - 8 AS readable
FROM versions v"""
