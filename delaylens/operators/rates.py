"""Delay rates by group, type profiles and the holder-volume screen.

All share one core, :func:`rate_by`: n and the mean label per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens import settings as S
from delaylens.functions import values as V
from delaylens.operators import encoders, medians

MISSING = "(missing)"
NO_TRACK = "(none)"

# Right-closed holder-volume bins and their labels.
VOLUME_EDGES = [-1, 1, 10, 100, 1_000_000]
VOLUME_LABELS = ["1", "2-10", "11-100", ">100"]


def rate_by(df: DataFrame, key: Column | str, label: str = "y", rate_name: str = "delay_rate") -> DataFrame:
    """n and the share of ``label`` = 1 per value of ``key``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias(rate_name)
    )


def rate_by_category(df: DataFrame, col: str, label: str = "y") -> DataFrame:
    """Rate per exact value with missing values as their own group, ranked by size."""
    key = F.coalesce(F.col(col), F.lit(MISSING)).alias(col)
    rated = rate_by(df, key, label)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(col).asc()))
    return rated.withColumn("rank", rank.cast("int"))


def rate_spread(df: DataFrame, groupings: dict[str, Column], label: str = "y") -> DataFrame:
    """For each named grouping: groups present, min and max group rate and their spread.

    All groupings are computed in one aggregation with grouping sets.
    """
    names = list(groupings)
    keyed = df.select(*[groupings[n].alias(n) for n in names], F.col(label))
    per_group = keyed.groupingSets([[n] for n in names], *names).agg(
        F.avg(F.col(label).cast("double")).alias("rate"),
        *[F.grouping(n).alias(f"_g_{n}") for n in names],
    )
    which = None
    for n in names:
        cond = F.col(f"_g_{n}") == 0
        which = F.when(cond, F.lit(n)) if which is None else which.when(cond, F.lit(n))
    out = per_group.withColumn("grouping", which).groupBy("grouping").agg(
        F.count(F.lit(1)).cast("int").alias("n_groups"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    return out.withColumn("spread", F.col("max_rate") - F.col("min_rate"))


def base_rates(train: DataFrame, group: str = "type_grouped", label: str = "y") -> DataFrame:
    """Delay rate per group and overall, in one rollup.

    Output: level ('type' or 'overall'), type (NULL on the overall row), n, rate.
    """
    rolled = train.rollup(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(label).cast("double")).alias("rate"),
        F.grouping(group).alias("_g"),
    )
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("overall")).otherwise(F.lit("type")).alias("level"),
        F.when(F.col("_g") == 0, F.col(group)).alias("type"),
        "n",
        "rate",
    )


def type_defaults(train: DataFrame, group: str = "type_grouped", holder_volume: str = "holder_volume") -> DataFrame:
    """Typical profile of each group, used to fill blank what-if inputs.

    - has_project: share of rows with a project >= 0.5 (missing counts as no).
    - processing_code: the commonest track text, missing counted as a value,
      ties to the smallest text; a winning "missing" is returned as NULL.
    - valuation: median of positive parsed amounts when at least half of all
      rows are positive, else 0.
    - scope_len, holder_volume: medians with missing as 0.

    The medians are exact, and no task holds all amounts of a type (see
    :mod:`delaylens.operators.medians`).
    """
    amount = V.parse_amount(S.VALUATION)
    positive = V.positive_flag(amount)
    agg = train.groupBy(group).agg(
        F.avg(F.col(S.PROJECT).isNotNull().cast("double")).alias("_project_share"),
        F.mode(F.coalesce(F.col(S.TRACK), F.lit(NO_TRACK)), True).alias("_track"),
        F.avg(positive.cast("double")).alias("_positive_share"),
    )
    middles = medians.exact_medians(
        train,
        group,
        {
            "_val_median": F.when(positive, amount),
            "scope_len": V.text_length(S.SCOPE),
            "_volume": F.coalesce(F.col(holder_volume), F.lit(0)),
        },
    )
    return agg.join(middles, group).select(
        F.col(group).alias("type"),
        (F.col("_project_share") >= 0.5).alias("has_project"),
        F.nullif(F.col("_track"), F.lit(NO_TRACK)).alias("processing_code"),
        F.when(F.col("_positive_share") >= 0.5, F.col("_val_median")).otherwise(F.lit(0.0)).alias("valuation"),
        "scope_len",
        F.col("_volume").alias("holder_volume"),
    )


def volume_bucket(count: Column) -> Column:
    return V.right_closed_bucket(count, VOLUME_EDGES, VOLUME_LABELS)


def screen(
    df: DataFrame, candidates: dict[str, Column], label: str = "y"
) -> DataFrame:
    """n and delay rate per (candidate, group), one aggregation for all candidates.

    Each candidate maps to a column giving the row's group as text.
    """
    stacked = df.select(
        F.col(label),
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("candidate"), grp.cast("string").alias("grp")) for name, grp in candidates.items()])
        ).alias("_c"),
    ).select("_c.candidate", "_c.grp", label)
    return stacked.groupBy("candidate", "grp").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("delay_rate")
    )


def _entropy(rate: Column) -> Column:
    """Binary entropy in bits, 0 where a rate is 0 or 1."""
    return F.when((rate > 0) & (rate < 1), -rate * F.log2(rate) - (1 - rate) * F.log2(1 - rate)).otherwise(0.0)


def information_gain(rows: DataFrame, by: list[str], group: str = "grp", label: str = "y") -> DataFrame:
    """How many bits about the label the group gives away: n, n_groups, delay_rate and gain per ``by``.

    Rows are reduced to counts once; a missing group is a group.  Gains below 1e-9 are 0.
    """
    counts = rows.groupBy(*by, group).agg(F.count("*").alias("_n"), F.sum(F.col(label).cast("long")).alias("_late"))
    inside = F.sum(F.col("_n") * _entropy(F.col("_late") / F.col("_n"))) / F.sum("_n")
    found = counts.groupBy(*by).agg(
        F.sum("_n").alias("n"), F.count("*").alias("n_groups"), (F.sum("_late") / F.sum("_n")).alias("delay_rate"), inside.alias("_inside")
    )
    gain = _entropy(F.col("delay_rate")) - F.col("_inside")
    return found.select(*by, "n", "n_groups", "delay_rate", F.when(gain < 1e-9, 0.0).otherwise(gain).alias("gain"))


def stability_index(counts: DataFrame, period: str, feature: str) -> DataFrame:
    """How far each period's groups have moved from the baseline: n and psi per period and feature.

    ``counts`` has (period, feature, grp, n); a null period marks the baseline.  Every
    group seen in either counts half a row more on both sides, so a group missing on one
    side has a finite share.
    """
    periods = counts.where(F.col(period).isNotNull())
    baseline = counts.where(F.col(period).isNull()).drop(period)
    per_period = periods.select(period, feature).distinct().join(baseline, feature).withColumns({"_q": F.col("n"), "_p": F.lit(0).cast("long")})
    both = periods.withColumns({"_q": F.lit(0).cast("long"), "_p": F.col("n")}).unionByName(per_period)
    groups = both.groupBy(period, feature, "grp").agg(F.sum("_p").alias("_p"), F.sum("_q").alias("_q"))
    whole = Window.partitionBy(period, feature)
    shares = {c: (F.col(c) + 0.5) / (F.sum(c).over(whole) + F.count("*").over(whole) / 2) for c in ("_p", "_q")}
    shared = groups.select(period, feature, F.col("_p").alias("n"), shares["_p"].alias("_p"), shares["_q"].alias("_q"))
    return shared.groupBy(period, feature).agg(
        F.sum("n").alias("n"), F.sum((F.col("_p") - F.col("_q")) * F.log(F.col("_p") / F.col("_q"))).alias("psi")
    )


def attach_holder_volume(df: DataFrame, counts: DataFrame, name: str = "holder_volume", checkpointed: bool = False) -> DataFrame:
    """The training count of each row's exact holder; 0 when missing or unseen."""
    renamed = counts.withColumnRenamed("n", "_hv")
    joined = encoders.lookup_join(df, renamed, S.HOLDER, ["_hv"], checkpointed=checkpointed)
    return joined.withColumn(name, F.coalesce(F.col("_hv"), F.lit(0)).cast("long")).drop("_hv")



def word_signals(df: DataFrame, by: str, y: str = "y", words: str = "words") -> DataFrame:
    """Per group and word: rows with the word, their delay rate, and the log odds ratio against rows without it.

    ``words`` holds each row's distinct words, null for none.  Half a row is added to each of the
    four counts, so words that occur in one class only have a finite ratio.  Rows are
    counted by word before the shuffle; only one total per group is joined to the words.
    """
    counts = [F.count_if(F.col(y) == v).alias(name) for v, name in ((1, "late"), (0, "punctual"))]
    totals = df.groupBy(by).agg(*counts).withColumnsRenamed({"late": "_all_late", "punctual": "_all_punctual"})
    found = df.select(by, y, F.explode(words).alias("word")).groupBy(by, "word").agg(*counts).join(totals, by)
    a, b, c, d = (x + F.lit(0.5) for x in (F.col("late"), F.col("punctual"), F.col("_all_late") - F.col("late"), F.col("_all_punctual") - F.col("punctual")))
    n, ratio = F.col("late") + F.col("punctual"), F.log(a * d / (b * c))
    return found.select(by, "word", n.alias("n"), (F.col("late") / n).alias("delay_rate"), ratio.alias("log_odds"), (ratio / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).alias("z"))
