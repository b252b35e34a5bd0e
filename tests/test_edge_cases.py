"""Edge cases of the cleaning, encoding, rate and explanation operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from delaylens import schema
from delaylens.functions import dates, encoding
from delaylens.functions import values as V
from delaylens.operators import clean, encoders, explain, hexbin, metrics, rates, scenarios, scores


def approvals(spark, rows):
    """Approval rows from dicts; unspecified columns are NULL."""
    names = schema.APPROVALS.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema.APPROVALS)


def ts(*args):
    return dt.datetime(*args)


def test_durations_floor_whole_days(spark):
    df = approvals(
        spark,
        [
            {"approval_id": 1, "approval_create_date": ts(2024, 3, 1, 23), "approval_issue_date": ts(2024, 3, 2, 1)},
            {"approval_id": 2, "approval_create_date": ts(2024, 3, 2, 1), "approval_issue_date": ts(2024, 3, 1, 23)},
            {"approval_id": 3, "approval_create_date": ts(2024, 3, 2, 1), "approval_issue_date": None},
            {"approval_id": 4, "approval_create_date": ts(2024, 1, 1), "approval_issue_date": ts(2024, 3, 1)},
        ],
    )
    out = {r["approval_id"]: r["days_to_approval"] for r in clean.with_durations(df).collect()}
    assert out == {1: 0, 2: -1, 3: None, 4: 60}
    kept = sorted(r["approval_id"] for r in clean.full_rows(clean.with_durations(df)).collect())
    assert kept == [1, 4]


def test_cutoff_interpolates_and_ignores_coordinates(spark):
    base = ts(2024, 1, 1)
    rows = [
        {"approval_id": i, "approval_create_date": base, "approval_issue_date": base + dt.timedelta(days=d),
         "gis_latitude": None if i == 0 else 1.0, "gis_longitude": 2.0}
        for i, d in enumerate([0, 1, 10, 100])
    ]
    cases = clean.with_durations(approvals(spark, rows))
    assert clean.delay_cutoff(cases, 2024, 0.75) == pytest.approx(32.5)


def test_labels_are_strict(spark):
    df = spark.createDataFrame([(66,), (67,)], "days_to_approval int")
    assert [r["delayed"] for r in clean.label_delayed(df, 66.0).orderBy("days_to_approval").collect()] == [0, 1]


def test_vocabulary_ties_take_smaller_value_and_skip_catch_all(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), ("Other",), ("Other",), ("Other",), (None,)], "approval_type string")
    assert encoders.type_vocabulary(df, 2) == ["c", "a"]


def test_collapse_sends_unseen_and_missing_to_other(spark):
    df = spark.createDataFrame([("a",), ("z",), (None,), ("Other",)], "t string")
    out = [r[0] for r in df.select(encoders.collapse("t", ["a"])).collect()]
    assert out == ["a", "Other", "Other", "Other"]


def test_track_indicators_are_exact(spark):
    df = spark.createDataFrame([(None,), ("standard",), ("Undefined",), ("Not Required",)], f"{encoding.IN_TRACK} string")
    names = [encoding.track_feature_name(t) for t in ["Standard", "Express", "Expedite", "Not Required"]]
    got = [list(r) for r in df.select(*[encoding.feature_column(n, []) for n in names]).collect()]
    assert got == [[0.0] * 4, [0.0] * 4, [0.0] * 4, [0.0, 0.0, 0.0, 1.0]]


@pytest.mark.parametrize(
    "text_value,value,flag",
    [("0", 0.0, 0), ("-5", -5.0, 0), ("1,000", None, 0), ("NaN", None, 0), ("1d", None, 0), (None, None, 0),
     ("tbd", None, 0), ("", None, 0), (" 12", None, 0), ("125000.50", 125000.5, 1), ("133.7e3", 133700.0, 1)],
)
def test_amount_parsing(spark, text_value, value, flag):
    df = spark.createDataFrame([(text_value,)], "v string")
    row = df.select(V.parse_amount("v").alias("x")).select(
        "x", V.positive_flag("x").cast("int").alias("f"), V.log_positive("x").alias("l")
    ).first()
    assert row["x"] == value and row["f"] == flag
    assert row["l"] == (pytest.approx(math.log1p(value)) if flag else 0.0)


def test_text_length_counts_code_points(spark):
    # Made-up scope text with an emoji (one code point, two UTF-16 units) and a trailing space.
    df = spark.createDataFrame([(None,), ("a\U0001F600 ",)], "s string")
    assert [r[0] for r in df.select(V.log_length("s")).collect()] == [0.0, pytest.approx(math.log1p(3))]


def test_unseen_holder_gets_zero(spark):
    counts = spark.createDataFrame([("H1", 3)], "approval_permit_holder string, n long")
    df = spark.createDataFrame([(1, "H1"), (2, "H2"), (3, None)], "approval_id long, approval_permit_holder string")
    out = {r[0]: r[1] for r in rates.attach_holder_volume(df, counts).select("approval_id", "holder_volume").collect()}
    assert out == {1: 3, 2: 0, 3: 0}


def test_salted_lookup_join_keeps_every_row(spark):
    lookup = spark.createDataFrame([("H1", 3), ("H2", 5)], "k string, n long")
    df = spark.createDataFrame([(i, "H1" if i % 3 else None) for i in range(200)], "id long, k string")
    joined = encoders.lookup_join(df, lookup, "k", ["n"], max_broadcast_rows=0, salts=4)
    assert joined.count() == 200
    assert joined.where(F.col("n") == 3).count() == len([i for i in range(200) if i % 3])


def test_hot_key_stays_whole_through_salted_join_and_latest_version(spark):
    from delaylens.sources.merge import winner

    n = 3000
    rows = [(i, "HOT" if i % 3 == 0 else f"H{i % 50}") for i in range(n)]
    df = spark.createDataFrame(rows, "id long, k string").repartition(8)
    lookup = spark.createDataFrame([("HOT", 1000)] + [(f"H{j}", j) for j in range(50)], "k string, n long")
    joined = encoders.lookup_join(df, lookup, "k", ["n"], max_broadcast_rows=0, salts=16)
    assert joined.count() == n
    assert joined.where(F.col("k") == "HOT").agg(F.sum("n")).first()[0] == 1000 * (n // 3)
    # Busy keys from a large table: rare keys and missing ones join as well.
    rare = df.unionByName(spark.range(20_000).select("id", F.lit("HOT").alias("k"))).unionByName(spark.createDataFrame([(1, None), (2, "none")], df.schema))
    found = {r["k"]: r["n"] for r in encoders.lookup_join(rare, lookup, "k", ["n"], max_broadcast_rows=0).distinct().collect()}
    assert found == {"HOT": 1000, None: None, "none": None} | {f"H{j}": j for j in range(50)}
    # One key with very many versions: the newest loaded_at wins.
    versions = spark.createDataFrame(
        [(1, f"v{i}", ts(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(n)] + [(2, "only", None)],
        "approval_id long, approval_type string, loaded_at timestamp_ntz",
    )
    won = {r["approval_id"]: r["approval_type"] for r in winner(versions, "approval_id", versions.columns).collect()}
    assert won == {1: f"v{n - 1}", 2: "only"}


def test_volume_buckets_are_right_closed(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 10, 11, 100, 101, 1000001]], "c long")
    got = [r[0] for r in df.select(rates.volume_bucket(F.col("c"))).collect()]
    assert got == ["1", "1", "2-10", "11-100", "11-100", ">100", None]


def test_type_defaults_edge_rules(spark):
    rows = [
        ("T", None, "5", "Standard", None, 0),
        ("T", None, None, None, "abc", 0),
        ("T", 7, None, "Express", "", 2),
    ]
    df = spark.createDataFrame(
        rows,
        "type_grouped string, project_id long, approval_valuation string, approval_processing_code string, "
        "approval_scope string, holder_volume long",
    )
    r = rates.type_defaults(df).first()
    assert r["valuation"] == 0.0
    assert r["processing_code"] is None
    assert r["has_project"] is False
    assert r["scope_len"] == 0.0 and r["holder_volume"] == 0.0


def test_hex_cells_keep_only_full_cells(spark):
    pts = [(0.0, 0.0, 1)] * 14 + [(10.0, 10.0, 0)] * 15
    df = spark.createDataFrame(pts, "x double, y double, v int")
    cells = hexbin.hex_cells(df, "x", "y", "v", gridsize=4, min_count=15).collect()
    assert len(cells) == 1 and cells[0]["n"] == 15 and cells[0]["delay_rate"] == 0.0


def test_hex_cells_with_a_single_location(spark):
    df = spark.createDataFrame([(-117.1, 32.7, i % 2) for i in range(20)], "x double, y double, v int")
    cells = hexbin.hex_cells(df, "x", "y", "v", gridsize=40, min_count=15).collect()
    assert len(cells) == 1 and cells[0]["n"] == 20 and cells[0]["delay_rate"] == 0.5


def test_threshold_equality_counts_as_positive(spark):
    df = spark.createDataFrame([(0.5,), (0.49,)], "p double")
    assert [r[0] for r in df.select(scores.decide(F.col("p"), 0.5)).collect()] == [1, 0]


@pytest.mark.parametrize(
    "model,tp,fp,fn,tn,accuracy,precision,recall",
    [
        ("v1", 9117, 4770, 3055, 35648, 0.8512, 0.6565, 0.7490),
        ("v2", 9814, 4342, 2358, 36076, 0.8726, 0.6933, 0.8063),
    ],
)
def test_metrics_reproduce_published_figures(spark, model, tp, fp, fn, tn, accuracy, precision, recall):
    cells = spark.createDataFrame([(1, 1, tp), (0, 1, fp), (1, 0, fn), (0, 0, tn)], "y int, pred int, k long")
    rows = cells.select("y", "pred", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("_i")).withColumn("m", F.lit(model))
    r = metrics.classification_metrics(rows, ["m"]).first()
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, tn)
    assert round(r["accuracy"], 4) == accuracy and round(r["precision"], 4) == precision and round(r["recall"], 4) == recall


def test_group_metrics_undefined_ratios(spark):
    df = spark.createDataFrame([("a", 1, 0), ("a", 0, 0)], "g string, y int, pred int")
    r = metrics.group_metrics(df, ["g"]).first()
    assert r["precision"] is None and r["recall"] == 0.0


def test_current_score_null_latest_means_unscored(spark):
    t0, t1 = ts(2024, 1, 1), ts(2024, 2, 1)
    preds = spark.createDataFrame(
        [(1, 10, "v2", t0, 0.3), (2, 10, "v2", t1, None), (3, 11, "v2", t0, 0.2), (4, 11, "v2", t0, 0.9)],
        schema.PREDICTIONS,
    )
    out = {r["approval_id"]: r["proba"] for r in scores.current_scores(preds).collect()}
    assert out == {11: 0.9}


def test_roc_auc_ties_count_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "y int, proba double")
    r = metrics.roc_auc(df, []).first()
    # Pairs: (0.9 vs 0.5) win, (0.9 vs 0.1) win, (0.5 vs 0.5) half, (0.5 vs 0.1) win.
    assert r["roc_auc"] == pytest.approx(3.5 / 4)


def test_roc_auc_matches_pair_count_across_buckets(spark):
    import random

    rng = random.Random(7)
    rows = [(rng.random() < 0.3, round(rng.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame([(int(y), p) for y, p in rows], "y int, proba double")
    pos = [p for y, p in rows if y]
    neg = [p for y, p in rows if not y]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    got = metrics.roc_auc(df, [], buckets=16).first()["roc_auc"]
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_drivers_deduplicate_location_and_keep_zero_as_lowered(spark):
    shap = [0.5, 0.4, 0.0, -0.3]
    values = [1.0, 1.0, 0.0, 1.0]
    on = ["the project location", "the project location", "x on", "y on"]
    off = ["the project location", "the project location", "x off", "y off"]
    df = spark.createDataFrame([(shap, values)], "shap array<double>, features array<double>")
    r = explain.with_driver_sentences(df, on, off).first()
    assert r["raised_text"] == "the project location"
    assert r["lowered_text"] == "y on"


def test_snap_volume(spark):
    df = spark.createDataFrame([(v,) for v in [0, 3, 20, 175, 176, None]], "h int")
    assert [r[0] for r in df.select(scenarios.snap_volume("h")).collect()] == [1, 1, 5, 50, 300, None]


def test_scenario_encoding_rules(spark):
    df = spark.createDataFrame(
        [(None, None, "A", 13, 1.0, 2.0, None, "Not sure", 0.0, "abc", None, 0.0, None)], schema.SCENARIOS
    )
    names = encoding.feature_names(["A"])
    row = scenarios.raw_inputs(df).select(encoding.feature_array(names, ["A"]).alias("f")).first()["f"]
    feats = dict(zip(names, row))
    assert feats["type_A"] == 1.0 and feats["type_Other"] == 0.0
    assert all(feats[f"month_{m}"] == 0.0 for m in range(1, 13))
    assert feats["log_scope_len"] == 0.0 and feats["has_project"] == 0.0
    assert all(feats[n] == 0.0 for n in names if n.startswith("proc_"))


def test_base_rate_gap_equality_is_below(spark):
    scored = spark.createDataFrame([(1, "A", 0.25), (2, "zzz", 0.4)], "scenario_id long, approval_type string, proba double")
    rates_df = spark.createDataFrame([("type", "A", 4, 0.25), ("overall", None, 10, 0.3)], "level string, type string, n long, rate double")
    rows = {r["scenario_id"]: r for r in scenarios.base_rate_gap(scored, rates_df).collect()}
    assert rows[1]["gap_points"] == 0.0 and rows[1]["side"] == "below" and rows[1]["overall_rate"] == 0.3
    assert rows[2]["type_rate"] is None and rows[2]["side"] is None


def test_month_start_is_a_date(spark):
    df = spark.createDataFrame([(ts(2024, 5, 17, 13),)], "t timestamp_ntz")
    assert df.select(dates.month_start("t")).first()[0] == dt.date(2024, 5, 1)


def test_first_rows_by_key(spark):
    from delaylens.operators import profile

    df = spark.createDataFrame([(k,) for k in [5, None, 3, 9, 1]], "k long")
    assert [r[0] for r in profile.first_rows(df, "k", 3).collect()] == [1, 3, 5]
