"""The nearest rows of a table for each query, by search on a grid with growing cells.

A query meets the rows in its own cell and the eight around it.  Everything closer than
one cell's width lies there, so a query with enough rows within that distance is done; the
others go on with cells ``GROWTH`` times as wide, until one cell holds everything.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.operators.encoders import checkpoint_lookup

EARTH_KM = 6371.0
GROWTH = 8
#: Rows wanted in a cell of the first grid, were they spread evenly over a degree.
CELL_ROWS = 64


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere, by the haversine formula."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _covered_km(width: float) -> Column:
    """A distance within which no row lies outside the nine cells around a query."""
    highest = F.abs("_lat") + width
    sideways = F.sqrt(F.cos(F.radians("_lat")) * F.cos(F.radians(highest))) * math.sin(math.radians(min(width, 180) / 2))
    inside = (highest < 90) & (F.abs("_lon") + width < 180)
    return F.when(inside, F.least(F.lit(math.radians(width) * EARTH_KM), 2 * EARTH_KM * F.asin(sideways)) * (1 - 1e-9)).otherwise(0.0)


def nearest_before(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest earlier rows of every query's group: query, rank, id, distance_km, value.

    ``queries`` has (query, grp, at, lat, lon) and ``rows`` (id, grp, at, lat, lon, value); a row
    counts for a query if it has the same group and an earlier time.  Ties in distance go
    to the smaller id, then the smaller value.  Queries without rows have none in the result.
    """
    rows = checkpoint_lookup(rows.where("grp is not null and lat is not null and lon is not null"))
    known = rows.select("grp").distinct()
    left = queries.select("query", "grp", F.col("at").alias("_at"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    left = checkpoint_lookup(left.join(known, "grp", "left_semi"))
    width = math.sqrt(CELL_ROWS / max(CELL_ROWS, rows.count()))
    order = Window.partitionBy("query").orderBy("distance_km", "id", "value")
    result = None
    while True:
        last = width >= 180

        def cell(lat: str, lon: str, width: float = width, last: bool = last) -> list[Column]:
            return [F.lit(0).cast("long") if last else F.floor(F.col(c) / width) for c in (lat, lon)]

        x, y = cell("_lat", "_lon")
        steps = [(0, 0)] if last else [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        asked = left.withColumn("_cell", F.explode(F.array(*(F.struct((x + i).alias("x"), (y + j).alias("y")) for i, j in steps))))
        own = rows.withColumn("_cell", F.struct(*(c.alias(n) for c, n in zip(cell("lat", "lon"), "xy"))))
        met = asked.join(own, ["grp", "_cell"]).where("at < _at")
        distance = great_circle_km(F.col("_lat"), F.col("_lon"), F.col("lat"), F.col("lon"))
        met = met.withColumn("distance_km", distance).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        met = checkpoint_lookup(met.select("query", "rank", "id", "distance_km", "value", _covered_km(width).alias("_covered")))
        if last:
            return met.drop("_covered") if result is None else result.unionByName(met.drop("_covered"))
        done = met.where((F.col("rank") == k) & (F.col("distance_km") < F.col("_covered"))).select("query")
        found = met.join(done, "query", "left_semi").drop("_covered")
        result = found if result is None else result.unionByName(found)
        left = checkpoint_lookup(left.join(done, "query", "left_anti"))
        if left.isEmpty():
            return result
        width *= GROWTH
