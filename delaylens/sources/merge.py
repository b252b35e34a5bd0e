"""Merging a change feed into a persistent table keyed by record id.

Rows lie in buckets by a hash of their key.  A merge finds the versions that are newer
than what the table holds and writes a new snapshot ``v=<n>`` of the buckets they touch;
all other buckets stay where an earlier snapshot has them.  So a merge costs as much as
what it changes, one that changes nothing writes nothing, and a reader never sees a
half-written bucket.

The newest version of a record is the one with the greatest ``loaded_at``;
rows of the initial load have none and lose to any update.  Because that
rule only compares ``loaded_at``, merging several batches at once gives the
same table as applying them one by one in batch order, a late batch still
lands by its ``loaded_at``, and re-applying a batch changes nothing.
Deleted records are kept as tombstones (so an older, late update cannot
bring them back) and left out when the table is read.  Buckets of earlier
snapshots are left to whoever owns the folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaylens.sources import sinks


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Snapshot numbers present below ``root`` (empty when the table does not exist)."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                versions.append(int(name[2:]))
    return sorted(versions)


def version_rank(columns: Sequence[str], prefix: str = "") -> Column:
    """What decides between versions of a record: ``loaded_at``, then a hash of the row, so that ties end alike every time."""
    return F.struct(
        F.col(f"{prefix}loaded_at").isNotNull().alias("has"),
        F.col(f"{prefix}loaded_at").alias("at"),
        F.xxhash64(*[F.col(f"{prefix}{c}") for c in columns]).alias("h"),
    )


def winner(versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the version with the greatest rank.

    ``max_by`` keeps one candidate per key on each task before the shuffle,
    so a key with very many versions is reduced where it is read.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in columns if c != key]), version_rank(columns))
    return versions.groupBy(key).agg(best.alias("_w")).select(key, "_w.*")


class ChangeFeedTable:
    """A persistent, keyed table that change-feed batches are merged into.

    ``buckets`` is fixed when the table is made; choose it so that one bucket is a
    reasonable amount to rewrite.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, columns: T.StructType, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.columns = columns.names
        self.schema = T.StructType([*columns.fields, *T.StructType.fromDDL("loaded_at timestamp_ntz, change_type string, batch_id bigint").fields])
        self.buckets = buckets

    def _newest(self) -> dict[int, str]:
        """The newest folder of each bucket."""
        found: dict[int, str] = {}
        for version in snapshot_versions(self.spark, self.root):
            folder = f"{self.root}/v={version}"
            found |= {int(n[7:]): f"{folder}/{n}" for n in sinks.subfolders(self.spark, folder) if n.startswith("bucket=")}
        return found

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def snapshot(self) -> DataFrame:
        """The newest stored row of every record, tombstones included."""
        return self._read([*self._newest().values()])

    def _write(self, rows: DataFrame) -> None:
        """Write the next snapshot, numbered after every snapshot folder present (complete or not)."""
        taken = [int(n[2:]) for n in sinks.subfolders(self.spark, self.root) if n.startswith("v=") and n[2:].isdigit()]
        version = max(taken, default=-1) + 1
        rows.hint("rebalance", F.col("bucket")).write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/v={version}")

    def merge(self, initial: DataFrame | None = None, updates: DataFrame | None = None) -> int:
        """Merge every version that is newer than what the table holds; returns how many batches (the initial load being one) had any.

        Versions are compared one by one, so later rows of a batch seen before are merged too.
        """
        names = self.schema.names
        parts = [] if updates is None else [updates.select(*names)]
        if initial is not None:
            missing = {f.name: F.lit(None).cast(f.dataType) for f in self.schema.fields[len(self.columns) :]}
            parts.append(initial.select(*self.columns).withColumns(missing))
        versions = reduce(DataFrame.unionByName, parts)
        newest = self._newest()
        stored = self._read([*newest.values()])
        held = stored.select(F.col(self.key).alias("_key"), version_rank(names).alias("_held"))
        same = F.col(self.key).eqNullSafe(F.col("_key")) & (F.col("_held") >= version_rank(names))
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")
        newer = versions.join(held, same, "left_anti").select("*", bucket) if newest else versions.select("*", bucket)
        touched = newer.groupBy("bucket", "batch_id").agg(F.count("*")).collect()
        if not touched:
            return 0
        changed = {r["bucket"] for r in touched}
        kept = self._read([f for b, f in newest.items() if b in changed])
        self._write(winner(kept.unionByName(newer.drop("bucket")), self.key, names).select("*", bucket))
        return len({r["batch_id"] for r in touched})

    def current(self, live: Column | None = None) -> DataFrame:
        """The table as users see it: one row per live record, deletions left out."""
        alive = F.coalesce(F.col("change_type") != F.lit("delete"), F.lit(True))
        return self.snapshot().where(alive if live is None else live)
