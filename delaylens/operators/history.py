"""What was known about a key at a point in time: counts and sums over the time before it.

A history up to a moment is the running total of the events before it.  The history of a
span is the difference between two such totals, at its end and at its start, so no event
is paired with the moments it counts for.  Running totals are kept by key and day and then
added up over the days, so a key with a third of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.functions import dates


def history_before(moments: DataFrame, events: DataFrame, key: str, span_days: int | None = None) -> DataFrame:
    """One row per distinct (``key``, at) of ``moments``: the events of the key in [at - span, at).

    ``events`` has (``key``, happened, value) and may have a weight, by which an event counts
    instead of 1.  Without a span all earlier events count.  Output: ``key``, at, n, total (sum of
    the values) and latest (the last event before ``at``).  Null keys and times have no history and no row.
    """
    asked = moments.select(F.col(key).alias("_k"), F.col("at")).where("_k is not null and at is not null").distinct()
    bounds = [(1, F.col("at"))]
    if span_days is not None:
        bounds.append((-1, F.col("at") - F.make_dt_interval(F.lit(span_days))))
    ends = F.explode(F.array(*(F.struct(F.lit(sign).alias("sign"), time.alias("time")) for sign, time in bounds)))
    marks = asked.select("_k", "at", ends.alias("e")).select("_k", "e.time", "at", "e.sign")
    known = events.where(F.col(key).isNotNull() & F.col("happened").isNotNull())
    weight = F.col("weight") if "weight" in events.columns else F.lit(1)
    known = known.groupBy(F.col(key).alias("_k"), F.col("happened").alias("time")).agg(F.sum(weight).alias("n"), F.sum("value").alias("total"))
    nothing = {"at": F.lit(None).cast("timestamp_ntz"), "sign": F.lit(0)}
    line = marks.withColumns({"n": F.lit(0), "total": F.lit(0)}).unionByName(known.withColumns(nothing))
    line = line.withColumn("day", F.to_date("time"))

    # Events of the same time come after the mark, as they are not before it.
    in_day = Window.partitionBy("_k", "day").orderBy("time", F.abs("sign").desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = {c: F.sum(c).over(in_day) for c in ("n", "total")}
    latest = F.max(F.when(F.col("sign") == 0, F.col("time"))).over(in_day)
    within = line.withColumns({f"_{c}": v for c, v in {**sums, "latest": latest}.items()}).where("sign <> 0")

    earlier = Window.partitionBy("_k").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("_k", "day").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.max(F.when(F.col("sign") == 0, F.col("time"))).alias("latest")
    )
    days = days.select("_k", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "total")), F.max("latest").over(earlier).alias("latest_before"))
    both = within.join(days, ["_k", "day"])
    return both.groupBy(F.col("_k").alias(key), "at").agg(
        F.sum(F.col("sign") * (F.col("_n") + F.col("n_before"))).alias("n"),
        F.sum(F.col("sign") * (F.col("_total") + F.col("total_before"))).alias("total"),
        F.max(F.when(F.col("sign") == 1, F.coalesce("_latest", "latest_before"))).alias("latest"),
    )


def open_at(moments: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """One row per distinct (``key``, at) of ``moments``: the spans of the key that were open then.

    ``spans`` has (``key``, opened, closed); one is open at a time after it opened and before
    it closed.  Output: ``key``, at, n and waited, the sum of the microseconds since they
    opened.  A span counts from its opening and is taken back at its closing, so spans are never
    paired with the moments at which they are open.
    """
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")

    def micros(time: str) -> Column:
        # Sums of microseconds over many rows do not fit a long.
        return dates.elapsed_micros(origin, time).cast("decimal(20,0)")

    # One that closes at a moment is no longer open then, so its end lies before that moment.
    end = F.col("closed") - F.make_dt_interval(secs=F.lit(0.000001))
    changes = F.array(*(F.struct(time.alias("happened"), F.lit(sign).alias("weight")) for time, sign in ((F.col("opened"), 1), (end, -1))))
    changed = spans.where("opened < closed").select(key, micros("opened").alias("_opened"), F.explode(changes).alias("c"))
    events = changed.select(key, "c.*", F.when(F.col("c.weight") > 0, F.col("_opened")).otherwise(-F.col("_opened")).alias("value"))
    known = history_before(moments, events, key)
    return known.select(key, "at", "n", (F.col("n").cast("decimal(18,0)") * micros("at") - F.col("total")).cast("double").alias("waited"))
