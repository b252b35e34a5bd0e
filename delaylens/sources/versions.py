"""A keyed table kept in one version per feed delivery, with old versions expired.

Rows are not copied from version to version.  Each is stored once, with the first
version that has it (``since``) and the first that no longer has it (``until``), in a
folder per ``until``.  A version is read back by comparing both numbers, and once the
oldest versions expire, the folders of rows that left before are deleted whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaylens.sources import sinks

#: ``until`` of rows that the newest version still has.
LIVE = 2**31 - 1


def row_lifetimes(initial: DataFrame, updates: DataFrame, batches: Sequence[int], key: str) -> DataFrame:
    """Every row that any version holds, with ``since`` and ``until``.

    Version 0 is ``initial`` with one row per key; version n adds the n-th of
    ``batches``.  The greatest ``loaded_at`` wins, a delete wins a tie and removes
    the key.  Each delivery is reduced to one candidate per key before the window,
    so a key has at most as many rows there as there are deliveries.
    """
    columns = initial.columns
    numbers = updates.sparkSession.createDataFrame([(b, i) for i, b in enumerate(batches, 1)], "batch_id bigint, since int")
    first = initial.withColumns(
        {"loaded_at": F.lit(None).cast("timestamp_ntz"), "deleted": F.lit(False), "since": F.lit(0)}
    )
    later = updates.join(F.broadcast(numbers), "batch_id").withColumn("deleted", F.coalesce(F.col("change_type") == "delete", F.lit(False)))
    rows = first.unionByName(later.select(*first.columns))
    rank = F.struct(F.col("since") > 0, "loaded_at", "deleted", F.xxhash64(*columns))
    best = rows.groupBy(key, "since").agg(
        F.max(rank).alias("rank"), F.max_by(F.struct(*(c for c in columns if c != key), "deleted"), rank).alias("row")
    )
    in_order = Window.partitionBy(key).orderBy("since")
    before = F.max("rank").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    winners = best.withColumn("before", before).where(F.col("before").isNull() | (F.col("rank") > F.col("before")))
    winners = winners.withColumn("until", F.coalesce(F.lead("since").over(in_order), F.lit(LIVE)))
    return winners.select(key, "row.*", "since", "until").where(~F.col("deleted")).select(*columns, "since", "until")


class VersionedTable:
    """The versions written by one run, in a new folder below ``root``."""

    def __init__(self, spark: SparkSession, root: str, lifetimes: DataFrame, versions: int):
        self.spark, self.versions, self.oldest = spark, versions, 0
        self.schema = lifetimes.schema
        self.path = sinks.new_version(root)
        lifetimes.hint("rebalance", F.col("until")).write.partitionBy("until").parquet(self.path)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read(self, version: int, last: int | None = None) -> DataFrame:
        """The rows of one readable version.

        With ``last``, every row that any version from ``version`` to ``last`` has,
        once each and with its ``since`` and ``until``.
        """
        newest = version if last is None else last
        for v in (version, newest):
            if not self.oldest <= v < self.versions:
                raise ValueError(f"version {v} is not readable; {self.oldest} to {self.versions - 1} are")
        rows = self._stored().where((F.col("since") <= newest) & (F.col("until") > version))
        return rows.drop("since", "until") if last is None else rows

    def row_counts(self) -> dict[int, int]:
        """Rows of every readable version, counted in one pass over what is stored.

        A version has the rows that came up to it less those that left; only one
        number per pair of versions reaches the driver.
        """
        pairs = self._stored().groupBy("since", "until").count().collect()
        return {v: sum(r["count"] for r in pairs if r["since"] <= v < r["until"]) for v in range(self.oldest, self.versions)}

    def contents(self, versions: Sequence[int]) -> dict[int, tuple[int, int]]:
        """Number of rows and sum of the hashes of whole rows, of each version as read back.

        Most rows are in many versions, so all versions are read in one pass, and
        the sums of the rows that came and left together are added up for each.
        """
        if not versions:
            return {}
        hashes = F.sum(F.xxhash64(*(c for c in self.schema.names if c not in ("since", "until"))).cast("decimal(20,0)"))
        pairs = self.read(min(versions), max(versions)).groupBy("since", "until").agg(F.count("*").alias("n"), hashes.alias("total")).collect()
        held = {v: [r for r in pairs if r["since"] <= v < r["until"]] for v in versions}
        return {v: (sum(r["n"] for r in rows), sum(int(r["total"]) for r in rows)) for v, rows in held.items()}

    def expire(self, keep: int) -> None:
        """Keep the ``keep`` newest versions readable and delete the rows that none of them has."""
        self.oldest = max(self.oldest, self.versions - keep)
        for name in sinks.subfolders(self.spark, self.path):
            if name.startswith("until=") and int(name.removeprefix("until=")) <= self.oldest:
                sinks.delete_folder(self.spark, f"{self.path}/{name}")
