"""Versions of a keyed table: what each holds, and what expiry deletes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from delaylens.plans.changes import expire_table_versions
from delaylens.session import job_dir
from delaylens.sources.versions import VersionedTable, row_lifetimes

ROWS = "id string, status string"
FEED = f"{ROWS}, loaded_at timestamp_ntz, change_type string, batch_id bigint"


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n)


@pytest.fixture
def table(spark):
    initial = spark.createDataFrame([("a", "new"), ("b", "new"), ("b", "new"), ("c", None)], ROWS)
    feed = [
        ("a", "open", day(5), "update", 3),
        ("a", "open", day(5), "update", 7),  # delivered again
        ("b", None, day(6), "delete", 7),
        ("b", "late", day(2), "update", 9),  # older than the delete
        ("a", "shut", day(8), "update", 9),
        ("d", "tied", day(9), "update", 9),
        ("d", "tied", day(9), "delete", 9),  # a delete wins a tie
    ]
    lifetimes = row_lifetimes(initial, spark.createDataFrame(feed, FEED), [3, 7, 9], "id")
    return VersionedTable(spark, job_dir(spark, "versions-test"), lifetimes, 4)


def test_versions_follow_the_deliveries(table):
    held = [sorted(map(tuple, table.read(v).collect()), key=str) for v in range(4)]
    assert held == [
        [("a", "new"), ("b", "new"), ("c", None)],
        [("a", "open"), ("b", "new"), ("c", None)],
        [("a", "open"), ("c", None)],
        [("a", "shut"), ("c", None)],
    ]
    assert table.row_counts() == {0: 3, 1: 3, 2: 2, 3: 2}


def test_expiry_deletes_only_what_no_kept_version_has(table):
    kept = [sorted(map(tuple, table.read(v).collect()), key=str) for v in (2, 3)]
    table.expire(2)
    assert [sorted(map(tuple, table.read(v).collect()), key=str) for v in (2, 3)] == kept
    assert table.row_counts() == {2: 2, 3: 2}
    folders = {name for name in os.listdir(table.path) if name.startswith("until=")}
    assert folders == {"until=3", "until=2147483647"}
    with pytest.raises(ValueError):
        table.read(1)


def test_versions_are_compared_in_one_pass(table, monkeypatch):
    hashes = F.sum(F.xxhash64("id", "status").cast("decimal(20,0)"))
    alone = {v: tuple(table.read(v).agg(F.count("*"), hashes).first()) for v in range(4)}
    stored, passes = VersionedTable._stored, []
    monkeypatch.setattr(VersionedTable, "_stored", lambda t: passes.append(1) or stored(t))
    assert table.contents(range(4)) == alone
    assert len(passes) == 1
    table.expire(2)
    assert table.contents([2, 3]) == {v: alone[v] for v in (2, 3)}
    assert table.contents([]) == {}
    with pytest.raises(ValueError):
        table.contents([1, 2])


def test_version_without_rows_has_empty_contents(spark):
    # The only row is deleted by the first delivery.
    feed = spark.createDataFrame([("a", None, day(5), "delete", 1)], FEED)
    lifetimes = row_lifetimes(spark.createDataFrame([("a", "new")], ROWS), feed, [1], "id")
    table = VersionedTable(spark, job_dir(spark, "versions-test"), lifetimes, 2)
    assert table.contents([0, 1])[1] == (0, 0)
    assert table.row_counts() == {0: 1, 1: 0}


def test_expiry_reports_damaged_rows(spark, data_root, monkeypatch):
    stored, expire = VersionedTable._stored, VersionedTable.expire

    def damaging(table, keep):
        expire(table, keep)
        # Made-up damage: every row stays, one column is lost.
        monkeypatch.setattr(VersionedTable, "_stored", lambda t: stored(t).withColumn("approval_status", F.lit("damaged")))

    monkeypatch.setattr(VersionedTable, "expire", damaging)
    with pytest.raises(RuntimeError, match="changed"):
        expire_table_versions(spark, os.path.join(data_root, "sf0.001"), job_dir(spark, "damaged-versions-test"))
