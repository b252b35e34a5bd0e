"""Period limits, amounts and empty deliveries that depend on a session or an input's form."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from delaylens.functions import values
from delaylens.operators import clean
from delaylens.plans import cleaning


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_year_limits_do_not_move_with_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = ["2023-12-31 23:59:59", "2024-01-01 00:00:00", "2024-12-31 23:59:59", "2025-01-01 00:00:00"]
        rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", F.col("t").cast("timestamp_ntz").alias("end"))
        assert sorted(r.t for r in rows.where(clean.issued_in(2024, "end")).collect()) == times[1:3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_an_amount_ending_in_a_line_feed_is_no_number(spark):
    rows = spark.createDataFrame([("125000\n",), ("125000",)], "a string")
    assert [r[0] for r in rows.select(values.parse_amount("a")).collect()] == [None, 125000.0]


@pytest.mark.parametrize("keep", ["valid", "rejected"])
def test_a_delivery_of_one_kind_returns_every_row(spark, sf001, tmp_path, keep):
    reason = clean.reject_reason().isNull()
    cases = clean.with_durations(spark.read.parquet(f"{sf001}/approvals.parquet"))
    rows = cases.where(reason if keep == "valid" else ~reason).drop("days_to_approval", "issue_year", "in_modeling")
    rows.write.parquet(f"{tmp_path}/approvals.parquet")
    got = cleaning.ingest_validated_approvals(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert got.count() == rows.count() > 0
