"""Restart safety of the streaming jobs and idempotence of the change-feed merge."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from delaylens import schema
from delaylens.plans.changes import approvals_table
from delaylens.sources import sinks, tables
from delaylens.sources.merge import snapshot_versions
from tests.conftest import rows_of


def deliveries(sf001: str, name: str, parts: int):
    """Yield a writer per delivery: each call lands the next slice of the table as a new file."""
    table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    for k in range(parts):
        yield lambda folder, k=k: pq.write_table(table.slice(k * step, step), os.path.join(folder, f"{name}_{k:03d}.parquet"))


def test_merge_is_idempotent_and_order_free(spark, sf001):
    updates = tables.approval_updates(spark, sf001)
    batches = sorted(r[0] for r in updates.select("batch_id").distinct().collect())
    late, early = batches[: len(batches) // 2], batches[len(batches) // 2:]
    root = tempfile.mkdtemp(prefix="merge-")
    table = approvals_table(spark, f"{root}/t")
    initial = tables.approvals(spark, sf001)
    assert table.merge(initial.where("approval_id % 2 = 0")) == 1
    assert table.merge(updates=updates.where(F.col("batch_id").isin(early))) == len(early)
    # Older batches and initial rows arriving late still land by loaded_at.
    assert table.merge(updates=updates.where(F.col("batch_id").isin(late))) == len(late)
    assert table.merge(initial) == 1
    versions = snapshot_versions(spark, table.root)
    assert table.merge(initial, updates) == 0 and snapshot_versions(spark, table.root) == versions
    once = approvals_table(spark, f"{root}/u")
    once.merge(initial, updates)
    assert rows_of(table.current()) == rows_of(once.current())


def test_merge_writes_only_the_buckets_it_changes(spark):
    """Also with two versions of one loaded_at, of which one loses for good."""
    table = approvals_table(spark, tempfile.mkdtemp(prefix="merge-") + "/t")
    table.merge(spark.createDataFrame([(i, "A") + (None,) * 12 for i in range(100)] + [(None, "no id") + (None,) * 12], schema.APPROVALS))
    at = dt.datetime(2024, 5, 1)
    tied = spark.createDataFrame([(7, "update", at, 1, name) + (None,) * 12 for name in ("B", "C")], schema.APPROVAL_UPDATES)
    assert table.merge(updates=tied) == 1 and table.merge(updates=tied) == 0
    assert snapshot_versions(spark, table.root) == [0, 1]
    assert len(sinks.subfolders(spark, f"{table.root}/v=1")) == 1
    assert table.current().count() == 101 and table.current().where("approval_type in ('B', 'C')").count() == 1


def test_merge_keeps_deletes_against_older_updates(spark):
    table = approvals_table(spark, tempfile.mkdtemp(prefix="merge-") + "/t")
    base = [(1, "A") + (None,) * 12, (2, "B") + (None,) * 12]
    table.merge(spark.createDataFrame(base, schema.APPROVALS))
    t1, t2 = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    upd = [(1, "delete", t2, 2, "A") + (None,) * 12, (1, "update", t1, 1, "A2") + (None,) * 12]
    frame = spark.createDataFrame(upd, schema.APPROVAL_UPDATES)
    table.merge(updates=frame.where(F.col("batch_id") == 2))
    table.merge(updates=frame.where(F.col("batch_id") == 1))
    assert sorted(r["approval_id"] for r in table.current().collect()) == [2]
