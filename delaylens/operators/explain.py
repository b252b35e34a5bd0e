"""Explanations built from per-row attribution arrays.

Rows carry ``shap`` and ``features`` as arrays in feature order; per-row work
(top contributions, drivers, sentences) uses array functions on each row, so
it needs no row key and no regrouping.  Only the global ranking aggregates
over rows, with partial aggregation per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions import text


def long_attributions(df: DataFrame, keep: Sequence[str], names: Sequence[str]) -> DataFrame:
    """One row per (row, feature): feature_index, feature_name, value, shap."""
    name_arr = F.array(*[F.lit(n) for n in names])
    zipped = F.arrays_zip(F.col("features").alias("value"), F.col("shap").alias("shap"))
    return df.select(*keep, F.posexplode(zipped).alias("feature_index", "_z")).select(
        *keep,
        F.col("feature_index").cast("int").alias("feature_index"),
        F.element_at(name_arr, F.col("feature_index") + 1).alias("feature_name"),
        F.col("_z.value").alias("value"),
        F.col("_z.shap").alias("shap"),
    )


def global_importance(df: DataFrame, names: Sequence[str], k: int = 15) -> DataFrame:
    """Features ranked by mean |attribution| over rows; the top k (ties: smaller index).

    One global aggregation with one average per feature, so the row arrays
    are never exploded; only the per-feature results (one per feature) are
    ranked.
    """
    means = df.agg(*[F.avg(F.abs(F.col("shap")[i])).alias(f"_m{i}") for i in range(len(names))])
    per_feature = means.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("feature_index"), F.lit(n).alias("feature_name"), F.col(f"_m{i}").alias("mean_abs_shap"))
                    for i, n in enumerate(names)
                ]
            )
        ).alias("_f")
    ).select("_f.*")
    rank = F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature_index").asc()))
    return per_feature.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "rank", "feature_index", "feature_name", "mean_abs_shap"
    )


def ranked_contributions(shap: Column, features: Column, k: int) -> Column:
    """The row's k largest attributions by magnitude (ties: smaller index), as structs.

    Each struct holds i (feature index), s (attribution) and v (feature value).
    """
    items = F.transform(
        shap,
        lambda s, i: F.struct(
            (-F.abs(s)).alias("k"), i.alias("i"), s.alias("s"), features[i].alias("v")
        ),
    )
    return F.slice(F.sort_array(items), 1, k)


def top_contributions(df: DataFrame, keep: Sequence[str], names: Sequence[str], k: int = 10) -> DataFrame:
    """One row per (row, kept feature): rank 1..k, index, name, attribution and direction."""
    name_arr = F.array(*[F.lit(n) for n in names])
    top = ranked_contributions(F.col("shap"), F.col("features"), k)
    exploded = df.select(*keep, F.posexplode(top).alias("_r", "_c"))
    return exploded.select(
        *keep,
        (F.col("_r") + 1).cast("int").alias("rank"),
        F.col("_c.i").cast("int").alias("feature_index"),
        F.element_at(name_arr, F.col("_c.i") + 1).alias("feature_name"),
        F.col("_c.s").alias("shap"),
        F.when(F.col("_c.s") > 0, F.lit("raised")).otherwise(F.lit("lowered")).alias("direction"),
    )


def with_driver_sentences(
    df: DataFrame,
    phrases_on: Sequence[str | None],
    phrases_off: Sequence[str | None],
    k: int = 10,
    floor_share: float = 0.1,
    n: int = 3,
    shap: str = "shap",
    features: str = "features",
) -> DataFrame:
    """Add ``raised_text`` and ``lowered_text``: each row's drivers in words.

    Candidates are the row's k strongest attributions.  A candidate counts if
    its magnitude is at least ``floor_share`` of the row's largest one;
    positive ones raised the estimate, zero or negative ones lowered it.  Each
    takes its on- or off-phrase by the feature value; missing phrases and
    repeats are skipped, and at most ``n`` are kept.

    The steps are separate projections, so each intermediate array is
    computed once per row rather than once per reference.
    """
    on = F.array(*[F.lit(p).cast("string") for p in phrases_on])
    off = F.array(*[F.lit(p).cast("string") for p in phrases_off])
    staged = df.withColumns(
        {
            "_top": ranked_contributions(F.col(shap), F.col(features), k),
            "_floor": F.lit(floor_share) * F.array_max(F.transform(F.col(shap), lambda s: F.abs(s))),
        }
    )

    def words(keep_sign) -> Column:
        chosen = F.filter(F.col("_top"), lambda c: keep_sign(c["s"]) & (F.abs(c["s"]) >= F.col("_floor")))
        phrased = F.transform(chosen, lambda c: F.when(c["v"] != 0, on[c["i"]]).otherwise(off[c["i"]]))
        return F.slice(F.array_distinct(F.filter(phrased, lambda w: w.isNotNull())), 1, n)

    listed = staged.withColumns({"_raised": words(lambda s: s > 0), "_lowered": words(lambda s: s <= 0)})
    return listed.withColumns(
        {"raised_text": text.join_phrases(F.col("_raised")), "lowered_text": text.join_phrases(F.col("_lowered"))}
    ).drop("_top", "_floor", "_raised", "_lowered")
