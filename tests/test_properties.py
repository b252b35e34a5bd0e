"""Property checks of the scalar expressions against plain-Python definitions."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from delaylens.functions import dates
from delaylens.functions import values as V
from delaylens.operators import rates

BASE = dt.datetime(2024, 1, 1)
moments = st.integers(min_value=-10**14, max_value=10**14).map(lambda us: BASE + dt.timedelta(microseconds=us))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(moments, moments), min_size=1, max_size=60))
def test_floor_days_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(dates.floor_days("s", "e")).collect()]
    assert got == [(e - s).days for s, e in pairs]


clean_numbers = st.from_regex(r"\A[+-]?[0-9]{1,9}(\.[0-9]{1,4})?([eE][+-]?[0-9]{1,2})?\Z")
noise = st.text(alphabet="0123456789.,eE+- dNaN", max_size=10)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(clean_numbers, noise, st.none()), min_size=1, max_size=80))
def test_amount_parsing_matches_python(spark, texts):
    pattern = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")

    def expected(t):
        if t is None or not pattern.match(t):
            return None
        v = float(t)
        return v if math.isfinite(v) else None

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(V.parse_amount("t")).collect()]
    assert got == [expected(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.integers(min_value=-50, max_value=2000), st.none()), min_size=1, max_size=80))
def test_snapping_and_buckets_match_python(spark, counts):
    choices = [1, 5, 50, 300]

    def nearest(v):
        return None if v is None else min(choices, key=lambda c: (abs(v - c), c))

    def bucket(v):
        for lo, hi, label in zip(rates.VOLUME_EDGES[:-1], rates.VOLUME_EDGES[1:], rates.VOLUME_LABELS):
            if v is not None and lo < v <= hi:
                return label
        return None

    df = spark.createDataFrame([(c,) for c in counts], "c int")
    got = df.select(V.nearest_choice("c", choices).alias("n"), rates.volume_bucket(F.col("c")).alias("b")).collect()
    assert [r["n"] for r in got] == [nearest(c) for c in counts]
    assert [r["b"] for r in got] == [bucket(c) for c in counts]
