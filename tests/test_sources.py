"""Sources and sinks: CSV round trips, quoted multi-line fields, missing tokens, JSON documents."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from delaylens import schema
from delaylens.plans import cleaning
from delaylens.sources import csv, sinks, tables
from tests.conftest import rows_of


def test_csv_round_trip_of_approvals(spark, sf001):
    original = tables.approvals(spark, sf001)
    folder = tempfile.mkdtemp(prefix="csv-")
    csv.write_csv(original, f"{folder}/approvals")
    back = csv.scan_csv(spark, f"{folder}/approvals", schema.APPROVALS)
    tokens = csv.MISSING_TOKENS
    expected = original.select(
        *[
            F.when(F.col(f.name).isin(tokens), F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if f.dataType.typeName() == "string"
            else F.col(f.name)
            for f in schema.APPROVALS.fields
        ]
    )
    assert rows_of(back) == rows_of(expected)


def test_quoted_newlines_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "t.csv")
    # Made-up export: a scope with a newline and doubled quotes, and several missing spellings.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('id,scope,valuation\n1,"line one\nsaid ""two""",N/A\n2,NA,125000\n3,,null\n')
    declared = schema.T.StructType(
        [
            schema.T.StructField("id", schema.T.LongType()),
            schema.T.StructField("scope", schema.T.StringType()),
            schema.T.StructField("valuation", schema.T.StringType()),
        ]
    )
    rows = {r["id"]: r for r in csv.scan_csv(spark, path, declared).collect()}
    assert rows[1]["scope"] == 'line one\nsaid "two"' and rows[1]["valuation"] is None
    assert rows[2]["scope"] is None and rows[2]["valuation"] == "125000"
    assert rows[3]["scope"] is None and rows[3]["valuation"] is None


def _export(folder: str, rows: list[tuple[str, ...]]) -> str:
    path = os.path.join(folder, "export.csv")
    names = schema.APPROVALS.names
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(names) + "\n")
        for issued, scope in rows:
            values = {"approval_id": "7", "approval_create_date": "2024-01-01 10:00:00.000001", "approval_issue_date": issued}
            values |= {"approval_scope": scope, "gis_latitude": "30.25", "approval_type": "N/A"}
            fh.write(",".join('"' + values.get(n, "").replace('"', '""') + '"' for n in names) + "\n")
    return path


def test_cleaned_exports_keep_texts_and_types(spark):
    # Made-up scope with quotes, backslashes, both kinds of line break and outer spaces.
    scope = ' a "b", \\ c\\"\r\nd\ne '
    path = _export(tempfile.mkdtemp(prefix="csv-"), [("2024-01-03 09:00:00", scope), ("2023-12-01 00:00:00", "early"), ("", "open")])
    for infer in (False, True):
        rows = cleaning.clean_csv_exports(spark, path, infer).collect()
        assert [(r["approval_id"], r["approval_scope"], r["days_to_approval"], r["gis_latitude"]) for r in rows] == [(7, scope, 1, 30.25)]
        assert rows[0]["approval_type"] is None and rows[0]["approval_create_date"].microsecond == 1


def test_a_malformed_date_fails_the_import(spark):
    path = _export(tempfile.mkdtemp(prefix="csv-"), [("2024-13-45", "made-up bad date")])
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        cleaning.clean_csv_exports(spark, path).collect()


def test_csv_to_parquet_keeps_rows(spark, sf001):
    folder = tempfile.mkdtemp(prefix="csv-")
    original = tables.scenarios(spark, sf001)
    csv.write_csv(original, f"{folder}/scenarios")
    converted = csv.csv_to_parquet(spark, f"{folder}/scenarios", f"{folder}/scenarios_parquet", schema.SCENARIOS)
    assert converted.count() == original.count()


def test_ingest_reruns_supersede_and_deliveries_add_up(spark, sf001):
    from delaylens.plans import cleaning

    out = tempfile.mkdtemp(prefix="ingest-")
    first = cleaning.ingest_validated_approvals(spark, sf001, out_dir=out, delivery="week1")
    again = cleaning.ingest_validated_approvals(spark, sf001, out_dir=out, delivery="week1")
    assert rows_of(first) == rows_of(again)
    cleaning.ingest_validated_approvals(spark, sf001, out_dir=out, delivery="week2")
    curated = cleaning.curated_approvals(spark, out)
    valid = first.where(F.col("reject_reason").isNull()).count()
    assert curated.count() == 2 * valid
    assert sorted(r[0] for r in curated.select("delivery").distinct().collect()) == ["week1", "week2"]


def test_timestamp_parsing_keeps_missing_and_rejects_malformed(spark):
    from delaylens.functions import dates

    good = spark.createDataFrame([("2024-03-01 23:00:00",), (None,)], "t string")
    assert [r[0] is None for r in good.select(dates.parse_timestamp("t")).collect()] == [False, True]
    bad = spark.createDataFrame([("yesterday",)], "t string")
    with pytest.raises(Exception):
        bad.select(dates.parse_timestamp("t")).collect()


def test_metrics_document_is_written_per_model(spark, sf001):
    from delaylens.plans import evaluation

    out = tempfile.mkdtemp(prefix="metrics-")
    report = {r["model_name"]: r for r in evaluation.metrics_report(spark, sf001, out_dir=out).collect()}
    written = {r["model_name"]: r for r in sinks.read_json(spark, out).collect()}
    assert set(written) == set(report)
    for name, doc in written.items():
        assert doc["accuracy"] == pytest.approx(report[name]["accuracy"])
        assert doc["data"]["train_n"] == report[name]["train_n"] and doc["data"]["cutoff_days"] == report[name]["cutoff_days"]


def test_json_document_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    doc = spark.createDataFrame([("v1", 0.8, (10, 0.25))], "model string, accuracy double, data struct<n:long,rate:double>")
    sinks.write_json(doc, f"{folder}/m")
    back = sinks.read_json(spark, f"{folder}/m", doc.schema)
    assert rows_of(back) == rows_of(doc)
