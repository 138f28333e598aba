"""The nearest other place on a sphere, found in cells that grow until every place has one."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlint.session import shared_dir

EARTH_KM = 6371.0


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance over the ground between two places given in degrees."""
    a, b, c, d = (F.radians(x.cast("double")) for x in (latitude, longitude, to_latitude, to_longitude))
    chord = F.sin((c - a) / 2) ** 2 + F.cos(a) * F.cos(c) * F.sin((d - b) / 2) ** 2
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def pairs_in_reach(asking: DataFrame, places: DataFrame, width: float) -> DataFrame:
    """Each asking place with every other one in its own and the adjoining cells of ``width`` km."""
    x, y = F.radians("lat"), F.radians("lon")
    axes = (F.cos(x) * F.cos(y), F.cos(x) * F.sin(y), F.sin(x))
    # The straight line between two places is never longer than the way over the ground.
    cell = [F.floor(a * EARTH_KM / width) for a in axes]
    near = [F.explode(F.array(*[c + i for i in (-1, 0, 1)])) for c in cell]
    for name, column in zip("uvw", near):
        asking = asking.withColumn(name, column)
    others = places.select(F.col("id").alias("other"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *[c.alias(n) for n, c in zip("uvw", cell)])
    # Spark doesn't count the 27 cells of each place when it judges what is small enough to broadcast.
    return asking.join(others.hint("merge"), ["u", "v", "w"]).where("id != other")


def nearest(points: DataFrame, key: str, latitude: str, longitude: str, finest_km: float = 0.01, growth: float = 8) -> DataFrame:
    """For each point the nearest other one: key, ``nearest`` and ``distance_km``.

    Points without a place on the globe are left out, also as neighbours. Points at one place are neighbours
    at distance 0. Places look for others in their own and the adjoining cells. One that finds another
    within a cell's width is done; the others go on in wider cells. As these lie far apart from
    each other, few of them share a cell, however wide it is, so no step compares all pairs.
    """
    shared_dir(points.sparkSession)
    lat, lon = F.col(latitude).cast("double"), F.col(longitude).cast("double")
    placed = points.where(lat.between(-90, 90) & lon.between(-180, 180)).select(
        F.col(key).alias("id"), (lat + 0.0).alias("lat"), F.when((F.abs(lat) == 90) | (lon == 0), 0.0).when(lon == -180, 180.0).otherwise(lon).alias("lon"))
    places = placed.groupBy("lat", "lon").agg(F.min("id").alias("id"), F.max("id").alias("last")).checkpoint()
    together = placed.join(places.where("id != last").select("lat", "lon", F.col("id").alias("first"), "last"), ["lat", "lon"]).select(
        F.col("id").alias(key), F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("nearest"), F.lit(0.0).alias("distance_km"))

    left, width, found = places.where("id = last").select("id", "lat", "lon"), finest_km, together
    while not left.isEmpty():
        pairs = pairs_in_reach(left, places, width)
        best = pairs.groupBy("id").agg(F.min(F.struct(great_circle_km(*map(F.col, ("lat", "lon", "to_lat", "to_lon"))).alias("km"), "other")).alias("best"))
        step = left.join(best, "id", "left").checkpoint()
        last = width > math.pi * EARTH_KM
        done = F.col("best").isNotNull() & (F.lit(last) | (F.col("best.km") <= width))
        found = found.unionByName(step.where(done).select(F.col("id").alias(key), F.col("best.other").alias("nearest"), F.col("best.km").alias("distance_km")))
        if last:
            break
        left, width = step.where(~done).select("id", "lat", "lon"), width * growth
    return found
