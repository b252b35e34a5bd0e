"""The replay of the test year: what reaches a model, and what its metrics mean."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from delaylens.plans import backtest


def test_later_rows_never_reach_a_model(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    rows = {(r.test_quarter, r.strategy): r for r in backtest.retrain_backtest(spark, folder, trees=2).collect()}
    assert len(rows) == 8
    first = date(2025, 1, 1)
    assert rows[first, "frozen"][2:] == pytest.approx(rows[first, "retrained"][2:])
    assert len({r.train_n for (_, strategy), r in rows.items() if strategy == "frozen"}) == 1
    assert all(0 <= x <= 1 for r in rows.values() for x in r[4:] if x is not None)

    # Made up for the test: from July on, every approval has another type and holder.
    later = F.col("approval_issue_date") >= F.lit("2025-07-01").cast("timestamp_ntz")
    changed = {c: F.when(later, F.lit("changed")).otherwise(F.col(c)) for c in ("approval_type", "approval_permit_holder")}
    spark.read.parquet(f"{folder}/approvals.parquet").withColumns(changed).write.parquet(f"{tmp_path}/approvals.parquet")
    again = {(r.test_quarter, r.strategy): r for r in backtest.retrain_backtest(spark, str(tmp_path), trees=2).collect()}
    for key in rows:
        if key[0] < date(2025, 7, 1):
            assert again[key][2:] == pytest.approx(rows[key][2:])
