"""What-if scenarios: partly filled cases completed from type profiles, then encoded.

A scenario table has one row per hypothetical case; NULL means "not given".
Blank fields take the typical profile of the case's type; explicit values,
including 0 and false, always win.  The profile table has one row per kept
type plus the catch-all, so it is bounded by the vocabulary and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import encoding
from delaylens.functions import values as V
from delaylens.operators.frames import gathered, with_scalars


def snap_volume(c: str | Column) -> Column:
    """A yearly count moved to the nearest form choice (ties to the smaller); NULL stays NULL."""
    return V.nearest_choice(c, S.HOLDER_VOLUME_CHOICES)


def fill_defaults(scenarios: DataFrame, defaults: DataFrame) -> DataFrame:
    """Complete each scenario from the profile of its type, or of the catch-all.

    Output: scenario_id, default_type, has_project, processing_code,
    valuation, scope_len, holder_volume, submit_month, latitude, longitude,
    threshold, plus approval_type as given.
    """
    defaults = gathered(defaults)
    known = [r["type"] for r in defaults.select("type").collect()]
    profile = defaults.select(
        F.col("type").alias("default_type"),
        F.col("has_project").alias("_d_project"),
        F.col("processing_code").alias("_d_track"),
        F.col("valuation").alias("_d_valuation"),
        F.col("scope_len").alias("_d_scope_len"),
        F.col("holder_volume").alias("_d_volume"),
    )
    typed = scenarios.withColumn(
        "default_type", F.when(F.col("approval_type").isin(known), F.col("approval_type")).otherwise(F.lit(S.OTHER))
    )
    joined = typed.join(F.broadcast(profile), on="default_type", how="left")
    blank_text = F.col("scope_text").isNull() | (F.col("scope_text") == "")
    default_track = F.when(F.col("_d_track").isin(S.TRACKS), F.col("_d_track"))
    lat, lon = S.DEFAULT_LOCATION
    return joined.select(
        "scenario_id",
        "default_type",
        F.coalesce(F.col("has_project"), F.col("_d_project")).alias("has_project"),
        F.coalesce(F.col("processing_code"), default_track).alias("processing_code"),
        F.coalesce(F.col("valuation"), F.col("_d_valuation")).alias("valuation"),
        F.when(F.col("scope_len").isNotNull(), F.col("scope_len"))
        .when(blank_text, F.col("_d_scope_len"))
        .otherwise(V.text_length("scope_text").cast("double"))
        .alias("scope_len"),
        F.coalesce(F.col("holder_permits_per_year").cast("double"), snap_volume(F.col("_d_volume")).cast("double")).alias(
            "holder_volume"
        ),
        "submit_month",
        F.coalesce(F.col("latitude"), F.lit(lat)).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(lon)).alias("longitude"),
        F.coalesce(F.col("threshold"), F.lit(S.THRESHOLD)).alias("threshold"),
        "approval_type",
    )


def raw_inputs(scenarios: DataFrame) -> DataFrame:
    """Canonical encoder inputs straight from the scenario's own fields (nothing filled).

    ``scope_len`` overrides the text's length when given, even when 0.
    """
    length = F.coalesce(F.col("scope_len"), V.text_length("scope_text").cast("double"))
    return scenarios.withColumns(
        {
            encoding.IN_TYPE: F.col("approval_type"),
            encoding.IN_MONTH: F.col("submit_month"),
            encoding.IN_LAT: F.col("latitude"),
            encoding.IN_LON: F.col("longitude"),
            encoding.IN_PROJECT: F.col("has_project"),
            encoding.IN_TRACK: F.col("processing_code"),
            encoding.IN_AMOUNT: F.col("valuation"),
            encoding.IN_SCOPE_LEN: length,
            encoding.IN_HOLDER_VOLUME: F.col("holder_permits_per_year").cast("double"),
        }
    )


def filled_inputs(filled: DataFrame) -> DataFrame:
    """Canonical encoder inputs from completed scenarios (see :func:`fill_defaults`)."""
    return filled.withColumns(
        {
            encoding.IN_TYPE: F.col("approval_type"),
            encoding.IN_MONTH: F.col("submit_month"),
            encoding.IN_LAT: F.col("latitude"),
            encoding.IN_LON: F.col("longitude"),
            encoding.IN_PROJECT: F.col("has_project"),
            encoding.IN_TRACK: F.col("processing_code"),
            encoding.IN_AMOUNT: F.col("valuation"),
            encoding.IN_SCOPE_LEN: F.col("scope_len"),
            encoding.IN_HOLDER_VOLUME: F.col("holder_volume"),
        }
    )


def with_alternatives(cases: DataFrame, choices: dict[str, Iterable]) -> DataFrame:
    """One row per case, ``field`` and ``value``: that field takes the value, all others stay as they are."""
    options = F.array(*(F.struct(F.lit(f).alias("field"), F.lit(str(v)).alias("value")) for f, vs in choices.items() for v in vs))
    rows = cases.select("*", F.inline(options))
    taken = {f: F.col("value").try_cast(cases.schema[f].dataType) for f in choices}
    return rows.withColumns({f: F.when(F.col("field") == f, v).otherwise(F.col(f)) for f, v in taken.items()})


def base_rate_gap(scored: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach the overall and same-type training delay rates and the gap in points.

    The type rate matches the scenario's type exactly; without one, the rate,
    gap and side are NULL.  gap_points = (proba - type_rate) x 100; side is
    'above' when the gap is positive, else 'below'.
    """
    rates = gathered(rates)
    overall = rates.where(F.col("level") == "overall").select(F.col("rate").alias("overall_rate"))
    by_type = rates.where(F.col("level") == "type").select(
        F.col("type").alias("_rate_type"), F.col("rate").alias("type_rate")
    )
    joined = scored.join(F.broadcast(by_type), scored["approval_type"] == by_type["_rate_type"], "left").drop("_rate_type")
    joined = with_scalars(joined, overall)
    gap = (F.col("proba") - F.col("type_rate")) * F.lit(100.0)
    return joined.withColumn("gap_points", gap).withColumn(
        "side", F.when(F.col("type_rate").isNull(), F.lit(None).cast("string")).when(gap > 0, F.lit("above")).otherwise(F.lit("below"))
    )
