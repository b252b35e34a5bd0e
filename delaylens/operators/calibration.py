"""Calibration of probability scores: isotonic and two-parameter sigmoid maps.

Both fits run on rows first reduced to (score, label) counts: the squared
error and the log likelihood only depend on the rows through those counts,
so the fitted maps are exactly those of the per-row problems while the
solver sees one weighted point per distinct score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.operators import kernels
from delaylens.operators.encoders import checkpoint_lookup

#: Blocks that one task pools.
MOST_BLOCKS = 200_000
SLICES = 4096


def score_groups(df: DataFrame, score: str = "proba", y: str = "y") -> DataFrame:
    """n and observed rate per distinct score."""
    return df.groupBy(F.col(score).alias("proba")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(y).cast("double")).alias("observed")
    )


def fit_isotonic(df: DataFrame, score: str = "proba", y: str = "y", most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """The non-decreasing map minimising the squared error over rows, as blocks (low, high, rate) of scores.

    Neighbouring scores whose rates fall are pooled.  The order of pooling doesn't change
    the result, so every task pools a range of scores, and further rounds with other ranges
    pool what fell across their borders.  The driver sees two rates per range.
    """
    blocks = score_groups(df, score, y).where("proba is not null")
    blocks = blocks.select(F.col("proba").alias("low"), F.col("proba").alias("high"), F.col("n").cast("double").alias("n"), (F.col("observed") * F.col("n")).alias("total"))
    blocks = checkpoint_lookup(blocks)
    parts = 0
    while True:
        # Another number of ranges than before, so that their borders move.
        needed = max(1, -(-blocks.count() // most_blocks))
        parts = needed if needed != parts or needed == 1 else parts + 1
        ranges = blocks.select("low", "high", "n", "total").repartitionByRange(parts, "low").sortWithinPartitions("low")
        blocks = checkpoint_lookup(ranges.mapInArrow(kernels.pooling_batches(), "part int, low double, high double, n double, total double"))
        rate = F.col("total") / F.col("n")
        ends = blocks.groupBy("part").agg(F.min(rate).alias("first"), F.max(rate).alias("last"), F.min("low").alias("low")).orderBy("low").collect()
        if all(a["last"] < b["first"] for a, b in zip(ends, ends[1:])):
            return blocks.select("low", "high", rate.alias("rate"))


def apply_isotonic(blocks: DataFrame, scores: DataFrame, score: str = "proba", out: str = "calibrated") -> DataFrame:
    """Map scores through the fitted blocks: linear between them, flat beyond the ends.

    Each score needs the nearest ends of blocks on both sides.  They are looked for in one
    of ``SLICES`` slices of the scores, and where it has none, in the slices around.
    """
    knots = blocks.select(F.explode(F.array("low", "high")).alias("_x"), F.col("rate").alias("_rate")).distinct()
    asked = scores.where(F.col(score).isNotNull()).select(F.col(score).cast("double").alias("_x"), F.lit(None).cast("double").alias("_rate")).distinct()
    line = knots.unionByName(asked).withColumn("_slice", F.floor(F.col("_x") * SLICES))
    knot = F.when(F.col("_rate").isNotNull(), F.struct("_x", "_rate"))
    inside, across = Window.partitionBy("_slice").orderBy("_x"), Window.orderBy("_slice")
    ends = line.groupBy("_slice").agg(F.min(knot).alias("least"), F.max(knot).alias("most"))
    ends = ends.select(
        "_slice",
        F.last("most", True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.first("least", True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    )
    near = line.withColumns(
        {
            "_below": F.last(knot, True).over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
            "_above": F.first(knot, True).over(inside.rangeBetween(Window.currentRow, Window.unboundedFollowing)),
        }
    )
    near = near.where("_rate is null").join(ends, "_slice")
    below, above = F.coalesce("_below", "_before"), F.coalesce("_above", "_after")
    width = above["_x"] - below["_x"]
    between = F.when(width > 0, below["_rate"] + (above["_rate"] - below["_rate"]) * (F.col("_x") - below["_x"]) / width)
    mapped = near.select("_x", F.coalesce(between, below["_rate"], above["_rate"]).alias(out))
    return scores.join(mapped, F.col(score) == F.col("_x"), "left").drop("_x")


@dataclass
class Sigmoid:
    a: float
    b: float

    def apply(self, score: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(self.a) * score + F.lit(self.b))))


def fit_sigmoid(df: DataFrame, score: str = "proba", y: str = "y") -> Sigmoid:
    """Maximum-likelihood q = 1/(1+exp(-(a x score + b))), unregularised."""
    groups = df.groupBy(F.col(score).alias("_s"), F.col(y).cast("double").alias("_y")).agg(
        F.count(F.lit(1)).cast("double").alias("_w")
    )
    data = groups.select(array_to_vector(F.array(F.col("_s"))).alias("_x"), "_y", "_w")
    lr = LogisticRegression(
        featuresCol="_x", labelCol="_y", weightCol="_w", regParam=0.0, elasticNetParam=0.0,
        maxIter=1000, tol=1e-12, standardization=False, fitIntercept=True, family="binomial",
    )
    model = lr.fit(data)
    return Sigmoid(a=float(model.coefficients[0]), b=float(model.intercept))


def brier(df: DataFrame, score: Column, y: str = "y") -> Column:
    return F.avg(F.pow(score - F.col(y).cast("double"), F.lit(2.0)))
