"""Classification metrics over scored rows: confusion counts, ROC AUC, Brier, calibration.

Every operator takes the label, score and decision columns by name and groups
by any key columns, so the same code serves one model, many models or many
thresholds.  Ratios use ``try_divide``: an undefined ratio is NULL, and the
callers that want 0 instead coalesce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score buckets of the exact AUC; probabilities are cut into this many equal
# slices so the running sums never run over all distinct scores in one task.
AUC_BUCKETS = 1024


def confusion(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """n, tp, fp, fn, tn per group."""
    yc, pc = F.col(y), F.col(pred)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((yc == 1) & (pc == 1)).alias("tp"),
        F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"),
        F.count_if((yc == 0) & (pc == 0)).alias("tn"),
    )


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def with_rates(counts: DataFrame, zero_when_undefined: bool) -> DataFrame:
    """Accuracy, precision and recall from confusion counts."""
    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    if zero_when_undefined:
        precision = F.coalesce(precision, F.lit(0.0))
        recall = F.coalesce(recall, F.lit(0.0))
    return counts.withColumns(
        {
            "accuracy": ratio(F.col("tp") + F.col("tn"), F.col("n")),
            "precision": precision,
            "recall": recall,
        }
    )


def classification_metrics(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """Counts plus accuracy, precision and recall of class 1; undefined ratios are 0."""
    return with_rates(confusion(df, by, y, pred), zero_when_undefined=True)


def group_metrics(df: DataFrame, by: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """n, delay rate, accuracy, precision, recall per group; undefined ratios are NULL."""
    yc, pc = F.col(y), F.col(pred)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(yc.cast("double")).alias("delay_rate"),
        F.avg((yc == pc).cast("double")).alias("accuracy"),
        F.count_if((yc == 1) & (pc == 1)).alias("tp"),
        F.count_if((yc == 0) & (pc == 1)).alias("fp"),
        F.count_if((yc == 1) & (pc == 0)).alias("fn"),
    )
    return agg.select(
        *by,
        "n",
        "delay_rate",
        "accuracy",
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )


def score_ranks(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "proba", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Per group and distinct score: how many rows of each class score lower, ties counting half.

    Output: group columns, the score, pos_rank and neg_rank.  As in ``roc_auc``, running sums
    are kept within slices of the score range and added up over the slices.
    """
    by = list(by)
    classes = {"pos": 1, "neg": 0}
    per_score = df.groupBy(*by, score).agg(*(F.count_if(F.col(y) == v).alias(k) for k, v in classes.items()))
    per_score = per_score.withColumn("_b", F.least(F.greatest(F.floor(F.col(score) * buckets), F.lit(0)), F.lit(buckets - 1)))
    slices = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_score.groupBy(*by, "_b").agg(*(F.sum(k).alias(k) for k in classes))
    offsets = offsets.select(*by, "_b", *(F.coalesce(F.sum(k).over(slices), F.lit(0)).alias(f"_{k}") for k in classes))
    inside = Window.partitionBy(*by, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_score.select("*", *(F.sum(k).over(inside).alias(f"_{k}_to") for k in classes)).join(offsets, [*by, "_b"])
    return ranked.select(*by, score, *((F.col(f"_{k}") + F.col(f"_{k}_to") - F.col(k) / F.lit(2.0)).alias(f"{k}_rank") for k in classes))


def auc_gain(df: DataFrame, one: str, other: str, y: str = "y", deviations: float = 1.96) -> DataFrame:
    """One row: the ROC AUC of two score columns of the same rows, and their difference with its confidence interval.

    Both scores judge the same rows, so their errors go together; the interval comes from how
    far each single row moves between the two rankings.  A positive row's place is the number of
    negatives below it, a negative row's the number of positives below it.  Output: n_pos, n_neg,
    auc_one, auc_other, gain, low, high; NULL where a class has too few rows.
    """
    long = df.select(y, F.explode(F.array(*(F.struct(F.lit(c).alias("_by"), F.col(c).alias("_score")) for c in (one, other)))).alias("_s"))
    ranks = score_ranks(long.select(y, "_s.*"), ["_by"], y, "_score")
    placed = df.select(y, one, other)
    for c in (one, other):
        own = ranks.where(F.col("_by") == c).select(F.col("_score").alias(c), *(F.col(f"{k}_rank").alias(f"_{k}_{c}") for k in ("pos", "neg")))
        placed = placed.join(own, c)
    late = F.col(y) == 1
    moved = {k: F.col(f"_{k}_{other}") - F.col(f"_{k}_{one}") for k in ("pos", "neg")}
    sums = placed.agg(
        F.count_if(late).alias("n_pos"),
        F.count_if(~late).alias("n_neg"),
        F.avg(F.when(late, F.col(f"_neg_{one}"))).alias("_one"),
        F.avg(F.when(late, F.col(f"_neg_{other}"))).alias("_other"),
        F.var_samp(F.when(late, moved["neg"])).alias("_var_pos"),
        F.var_samp(F.when(~late, moved["pos"])).alias("_var_neg"),
    )
    pos, neg = F.col("n_pos").cast("double"), F.col("n_neg").cast("double")
    # Places count rows of the other class; divided by its size they are shares.
    error = F.sqrt(F.try_divide("_var_pos", neg * neg * pos) + F.try_divide("_var_neg", pos * pos * neg))
    rated = sums.select("n_pos", "n_neg", F.try_divide("_one", neg).alias("auc_one"), F.try_divide("_other", neg).alias("auc_other"), error.alias("_error"))
    rated = rated.withColumn("gain", F.col("auc_other") - F.col("auc_one"))
    low, high = (F.col("gain") + sign * deviations * F.col("_error") for sign in (-1, 1))
    return rated.select("n_pos", "n_neg", "auc_one", "auc_other", "gain", low.alias("low"), high.alias("high"))


def roc_auc(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "proba", buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact ROC AUC per group: P(positive outscores negative), ties counting half.

    Rows are first reduced to (group, score) -> (pos, neg) counts.  The number
    of negatives below each score is a running sum; to keep every window
    bounded, scores in [0, 1] are cut into ``buckets`` slices: the running
    sum inside a slice uses a window over that slice only, and the offset of
    each slice comes from a small per-slice table.  The result is exact.
    Output: group columns, n_pos, n_neg and roc_auc (NULL without both classes).
    """
    by = list(by)
    per_score = df.groupBy(*by, F.col(score).alias("_s")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")
    )
    bucket = F.least(F.greatest(F.floor(F.col("_s") * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1)).cast("int")
    per_score = per_score.withColumn("_b", bucket)
    per_bucket = per_score.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    below = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_off", F.coalesce(F.sum("_bneg").over(below), F.lit(0)))
    inside = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(offsets.select(*by, "_b", "_off"), on=[*by, "_b"]).withColumn(
        "_neg_below", F.col("_off") + F.coalesce(F.sum("_neg").over(inside), F.lit(0))
    )
    wins = F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))
    out = ranked.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(wins).alias("_wins")
    )
    return out.select(
        *by,
        "n_pos",
        "n_neg",
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias(
            "roc_auc"
        ),
    )


def roc_auc_binned(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "proba", bins: int = 10_000) -> DataFrame:
    """Approximate ROC AUC from a fixed grid of score bins.

    Scores in one bin count as tied, so the error is at most half the share
    of (positive, negative) pairs that share a bin.  The state is one count
    pair per bin and group, whatever the number of rows.
    """
    by = list(by)
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    per_bin = df.groupBy(*by, b.alias("_b")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")
    )
    below = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_bin.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    wins = F.col("_pos").cast("double") * (F.col("_neg_below") + F.col("_neg") / F.lit(2.0))
    out = ranked.groupBy(*by).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(wins).alias("_w"))
    return out.select(
        *by,
        (F.col("n_pos") + F.col("n_neg")).alias("n"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_w") / (F.col("n_pos") * F.col("n_neg"))).alias(
            "roc_auc_approx"
        ),
    )


def brier(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "proba") -> DataFrame:
    """n and the mean squared error of the probability per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col(score) - F.col(y).cast("double"), F.lit(2.0))).alias("brier"),
    )


def calibration_bins(df: DataFrame, by: Sequence[str], y: str = "y", score: str = "proba", bins: int = 10) -> DataFrame:
    """Equal-width reliability bins and the expected calibration error per group.

    Bin b = min(floor(bins x score), bins - 1).  ``ece`` is the n-weighted mean
    gap |mean score - delay rate| over the group's bins, repeated on each bin.
    """
    by = list(by)
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    per_bin = df.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(score)).alias("mean_proba"),
        F.avg(F.col(y).cast("double")).alias("delay_rate"),
    )
    group = Window.partitionBy(*by)
    gap = F.col("n") * F.abs(F.col("mean_proba") - F.col("delay_rate"))
    return per_bin.withColumn("ece", F.sum(gap).over(group) / F.sum("n").over(group))


def threshold_sweep(
    df: DataFrame, by: Sequence[str], thresholds: Sequence[float], y: str = "y", score: str = "proba"
) -> DataFrame:
    """Confusion counts, precision and recall at each threshold (pred = score >= t).

    Each row falls in one interval between consecutive sorted thresholds
    (its interval index is the number of thresholds at or below its score).
    The only pass over the rows counts positives and negatives per (group,
    interval), at most one more than the number of thresholds per group;
    the thresholds are then applied to that small table, so rows are never
    multiplied by the number of thresholds.
    """
    by = list(by)
    grid = sorted(float(t) for t in thresholds)
    s = F.col(score)
    interval = sum((F.when(s >= F.lit(t), F.lit(1)).otherwise(F.lit(0)) for t in grid), F.lit(0))
    per_interval = df.where(s.isNotNull()).groupBy(*by, interval.alias("_k")).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) == 0).alias("_neg")
    )
    steps = F.explode(
        F.array(*[F.struct(F.lit(i).alias("i"), F.lit(t).alias("t")) for i, t in enumerate(grid, start=1)])
    )
    expanded = per_interval.select("*", steps.alias("_g"))
    hit = F.col("_k") >= F.col("_g.i")
    counts = expanded.groupBy(*by, F.col("_g.t").alias("threshold")).agg(
        F.sum(F.when(hit, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("_neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~hit, F.col("_pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~hit, F.col("_neg")).otherwise(0)).alias("tn"),
    )
    return counts.select(
        *by,
        "threshold",
        "tp",
        "fp",
        "fn",
        "tn",
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )
