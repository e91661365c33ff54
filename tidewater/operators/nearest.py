"""Nearest neighbours on a sphere without comparing every pair.

Places are points on the unit sphere, dealt into cubes of a grid; that way neither the poles nor the date
line need care. The search goes from wide cubes to narrow ones. Of each cube it knows the box around its
places and one of them, so a point can tell how near the cube's nearest place may be, and how near it is at
most. Cubes that cannot hold the nearest place are dropped before they are divided, so a point far from all
places looks at few of them, too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RADIUS_KM = 6371.0
FINEST = 20  # cubes of about six metres
FEW_CUBES = 64  # every point starts with up to about so many
FEW_PLACES = 16  # cubes are divided until none holds more
SMALL_TABLE = 50_000  # rows that every task can hold
ROUNDING = 1e-12

AXES = ["x", "y", "z"]


def unit_vector(lat: str, lon: str) -> list[Column]:
    a, b = F.radians(lat), F.radians(lon)
    return [F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)]


def cube(vector: list[Column], level: int) -> list[Column]:
    return [F.floor(x * 2.0**level).cast("int") for x in vector]


def first_level(places: DataFrame) -> int:
    """The narrowest cubes of which only few hold a place."""
    vector = unit_vector("lat", "lon")
    counts = places.agg(*[F.approx_count_distinct(F.struct(*cube(vector, k))) for k in range(FINEST + 1)]).first()
    return max((k for k, cubes in enumerate(counts) if cubes <= FEW_CUBES), default=0)


def cubes_of(places: DataFrame, level: int) -> DataFrame:
    """The cubes that hold places: ``x, y, z``, the number of places, the box around them and one of them."""
    vector = unit_vector("lat", "lon")
    return places.select(*[c.alias(n) for c, n in zip(cube(vector, level), AXES)],
                         *[c.alias(f"v{n}") for c, n in zip(vector, AXES)]).groupBy(*AXES).agg(
        F.count(F.lit(1)).alias("held"), F.min(F.struct("vx", "vy", "vz")).alias("one"),
        *[f(f"v{n}").alias(f"{name}_{n}") for n in AXES for f, name in ((F.min, "low"), (F.max, "high"))])


def hopeful(pairs: DataFrame) -> DataFrame:
    """``lat, lon, x, y, z, most``: the cubes that may hold a point's nearest place, which is no farther than ``most``."""
    vector = dict(zip(AXES, unit_vector("lat", "lon")))
    length = lambda parts: F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))
    least = length([F.greatest(F.col(f"low_{n}") - v, v - F.col(f"high_{n}"), F.lit(0.0)) for n, v in vector.items()])
    most = length([F.col(f"one.v{n}") - v for n, v in vector.items()])
    told = pairs.select("lat", "lon", *AXES, least.alias("least"), F.least("most", most).alias("most"))
    told = told.where(F.col("least") <= F.col("most") + ROUNDING)
    told = told.withColumn("most", F.min("most").over(Window.partitionBy("lat", "lon")))
    return told.where(F.col("least") <= F.col("most") + ROUNDING).drop("least")


def nearest(points: DataFrame, places: DataFrame) -> DataFrame:
    """``lat, lon, place_id, distance_km``: for each distinct location of ``points`` (``lat, lon`` in degrees) the
    nearest of ``places`` (``place_id, lat, lon``); of equally near ones the smallest place_id.

    Every location gets a row if there is any place. Coordinates must not be null.
    """
    # many points or places in one spot count once
    places = places.groupBy("lat", "lon").agg(F.min("place_id").alias("place_id")).checkpoint()
    level = first_level(places)
    cubes = cubes_of(places, level).checkpoint()
    near = hopeful(points.select("lat", "lon").distinct().withColumn("most", F.lit(2.0)).crossJoin(F.broadcast(cubes)))
    while level < FINEST and (cubes.agg(F.max("held")).first()[0] or 0) > FEW_PLACES:
        level += 1
        cubes = cubes_of(places, level).checkpoint()
        wider = [F.shiftright(n, 1).alias(f"wider_{n}") for n in AXES]
        parts = cubes.select("*", *wider)
        parts = F.broadcast(parts) if cubes.count() <= SMALL_TABLE else parts
        near = near.withColumnsRenamed({n: f"wider_{n}" for n in AXES}).join(parts, [f"wider_{n}" for n in AXES])
        near = hopeful(near)
    there = places.select("place_id", F.col("lat").alias("lat_2"), F.col("lon").alias("lon_2"),
                          *[c.alias(n) for c, n in zip(cube(unit_vector("lat", "lon"), level), AXES)])
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = F.least(F.lit(1.0), half("lat", "lat_2") + F.cos(F.radians("lat")) * F.cos(F.radians("lat_2")) * half("lon", "lon_2"))
    return near.join(there, AXES).groupBy("lat", "lon").agg(
        F.min(F.struct((2 * RADIUS_KM * F.asin(F.sqrt(h))).alias("distance_km"), "place_id")).alias("best")).select(
        "lat", "lon", "best.place_id", "best.distance_km")
