"""Model features as column expressions over one canonical set of case inputs.

Recorded approvals and what-if scenarios are both first projected to the same
nine input columns (``INPUTS``); every model feature is then one expression
over those inputs, so training, batch scoring and what-if scoring encode a case
alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import values as V

# Canonical input columns of the encoder.
IN_TYPE = "in_type"  # approval type text, exact
IN_MONTH = "in_month"  # filing month, 1-12 (anything else sets no month)
IN_LAT = "in_lat"
IN_LON = "in_lon"
IN_PROJECT = "in_project"  # boolean: part of a larger project
IN_TRACK = "in_track"  # processing track text, exact
IN_AMOUNT = "in_amount"  # declared value as a double
IN_SCOPE_LEN = "in_scope_len"  # scope length in code points
IN_HOLDER_VOLUME = "in_holder_volume"  # holder's training-year case count
INPUTS = [IN_TYPE, IN_MONTH, IN_LAT, IN_LON, IN_PROJECT, IN_TRACK, IN_AMOUNT, IN_SCOPE_LEN, IN_HOLDER_VOLUME]


def track_feature_name(track: str) -> str:
    return "proc_" + track.replace(" ", "_")


def feature_names(type_vocabulary: Sequence[str], enriched: bool = True) -> list[str]:
    """Ordered feature names: coordinates, type indicators, months, then extras."""
    names = ["gis_latitude", "gis_longitude"]
    names += [f"type_{t}" for t in type_vocabulary] + [f"type_{S.OTHER}"]
    names += [f"month_{m}" for m in range(1, 13)]
    if enriched:
        names += S.EXTRA_FEATURES
    return names


def types_of(names: Sequence[str]) -> list[str]:
    """The type vocabulary implied by a model's feature names."""
    other = f"type_{S.OTHER}"
    return [n[len("type_"):] for n in names if n.startswith("type_") and n != other]


def feature_column(name: str, type_vocabulary: Sequence[str]) -> Column:
    """Expression for one named feature over the canonical inputs, as a double."""
    t = F.col(IN_TYPE)
    if name == "gis_latitude":
        return F.col(IN_LAT).cast("double")
    if name == "gis_longitude":
        return F.col(IN_LON).cast("double")
    if name == f"type_{S.OTHER}":
        known = t.isin(list(type_vocabulary)) if type_vocabulary else F.lit(False)
        return V.indicator(t.isNull() | ~known)
    if name.startswith("type_"):
        return V.indicator(t.eqNullSafe(name[len("type_"):]))
    if name.startswith("month_"):
        return V.indicator(F.col(IN_MONTH).eqNullSafe(int(name[len("month_"):])))
    if name == "has_project":
        return V.indicator(F.coalesce(F.col(IN_PROJECT), F.lit(False)))
    if name.startswith("proc_"):
        return V.indicator(F.col(IN_TRACK).eqNullSafe(name[len("proc_"):].replace("_", " ")))
    if name == "has_valuation":
        return V.indicator(V.positive_flag(IN_AMOUNT))
    if name == "log_valuation":
        return V.log_positive(IN_AMOUNT)
    if name == "log_scope_len":
        return F.log1p(F.coalesce(F.col(IN_SCOPE_LEN).cast("double"), F.lit(0.0)))
    if name == "log_holder_volume":
        return F.log1p(F.coalesce(F.col(IN_HOLDER_VOLUME).cast("double"), F.lit(0.0)))
    raise ValueError(f"unknown feature {name!r}")


def feature_array(names: Sequence[str], type_vocabulary: Sequence[str] | None = None) -> Column:
    """All named features, in order, as one ``array<double>``."""
    vocab = list(type_vocabulary) if type_vocabulary is not None else types_of(names)
    return F.array(*[feature_column(n, vocab) for n in names])
