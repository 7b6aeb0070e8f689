"""Joins by distance on the earth's surface.

Places are put into cubes whose edge is a little over the wanted distance, so two
places within it lie in the same or in neighbouring cubes. That holds at the poles
and across the date line as well. Only places that meet in a cube are compared.

Comparing costs far more than moving the rows, so the places of a crowded cube are
dealt over several groups, each of which meets all points near that cube.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
PLACES_PER_GROUP = 4096


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Haversine distance of two places given in degrees."""
    half_lat, half_lon = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    square = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lon * half_lon
    return F.asin(F.least(F.sqrt(square), F.lit(1.0))) * (2 * EARTH_KM)


def cube(lat: Column, lon: Column, edge_km: float) -> list[Column]:
    """Numbers of the cube that holds a place, along the three axes through the earth's centre."""
    flat = F.cos(F.radians(lat))
    axes = (flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat)))
    return [F.floor(axis * (EARTH_KM / edge_km)) for axis in axes]


def _on_sphere(lat: Column, lon: Column) -> Column:
    """The place as a point on the sphere of radius one."""
    flat = F.cos(F.radians(lat))
    return F.struct((flat * F.cos(F.radians(lon))).alias("x"), (flat * F.sin(F.radians(lon))).alias("y"),
                    F.sin(F.radians(lat)).alias("z"))


def within_reach(places: DataFrame, points: DataFrame, reach_km: float, lat: str = "lat", lon: str = "lon",
                 places_per_group: int = PLACES_PER_GROUP) -> DataFrame:
    """Every pair of a row of ``places`` and a row of ``points`` at most ``reach_km`` apart, without the coordinates of the point.

    Points are copied into the 27 cubes around them, so pass the smaller table as ``points``.
    """
    edge = reach_km * 1.001
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in points.columns if c not in (lat, lon)]
    axes = ["_c0", "_c1", "_c2"]
    around = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    spread = points.select(*others, F.col(lat).alias("_lat"), F.col(lon).alias("_lon"), _on_sphere(F.col(lat), F.col(lon)).alias("_b"),
                           *(c.alias(a) for a, c in zip(axes, cube(F.col(lat), F.col(lon), edge))))
    for axis in axes:
        spread = spread.withColumn("_step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    placed = places.select("*", _on_sphere(F.col(lat), F.col(lon)).alias("_a"),
                           *(c.alias(a) for a, c in zip(axes, cube(F.col(lat), F.col(lon), edge))))
    groups = placed.groupBy(*axes).agg(F.ceil(F.count(F.lit(1)) / places_per_group).alias("_groups"))
    dealt = (placed.join(groups, axes).withColumn("_group", F.pmod(F.xxhash64(*places.columns), F.col("_groups"))).drop("_groups")
             .repartition(tasks, *axes, "_group"))
    copies = (spread.join(groups, axes).withColumn("_group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_groups") - 1)))
              .drop("_groups").repartition(tasks, *axes, "_group"))
    # the straight line through the earth settles all but pairs right at the limit, which need the exact distance
    square = sum((F.col(f"_a.{c}") - F.col(f"_b.{c}")) * (F.col(f"_a.{c}") - F.col(f"_b.{c}")) for c in "xyz")
    limit = (2 * math.sin(min(reach_km / EARTH_KM, math.pi) / 2)) ** 2
    exact = great_circle_km(F.col(lat), F.col(lon), F.col("_lat"), F.col("_lon")) <= reach_km
    close = (square <= limit * (1 + 1e-6)) & ((square < limit * (1 - 1e-6)) | exact)
    return dealt.join(copies.hint("shuffle_hash"), [*axes, "_group"]).filter(close).select(*places.columns, *others)
