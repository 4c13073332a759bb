"""Spatial search without cross joins: nearest neighbours and links between
near points on the sphere, both through a grid of cubes."""

from __future__ import annotations

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watershed.functions.geo import EARTH_RADIUS_KM, haversine_km
from watershed.session import checkpointed

#: About how many locations one list holds at most when points look for the nearest.
LIST_LENGTH = 1_000
#: Up to so many locations, every task gets all lists, so that points in one cube are shared by many tasks.
FEW_LOCATIONS = 10_000


def unit_vector(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude and longitude in degrees."""
    p, q = F.radians(F.col(lat) if isinstance(lat, str) else lat), F.radians(
        F.col(lon) if isinstance(lon, str) else lon)
    return F.cos(p) * F.cos(q), F.cos(p) * F.sin(q), F.sin(p)


def _chord(km: Column | float) -> Column | float:
    """Straight distance on the unit sphere between points ``km`` apart."""
    if isinstance(km, Column):
        return 2 * F.sin(km / (2 * EARTH_RADIUS_KM))
    return 2 * math.sin(km / (2 * EARTH_RADIUS_KM))


def _cube(lat: str, lon: str, side: float) -> Column:
    """The cube of this side that holds a point on the unit sphere."""
    return F.struct(*[F.floor(c / side).cast("bigint").alias(n) for n, c in zip("xyz", unit_vector(lat, lon))])


def _around(cube: str, reach: int) -> Column:
    """All cubes within ``reach`` of a cube, itself included."""
    steps = F.array(*[F.struct(*[F.lit(v).cast("bigint").alias(n) for n, v in zip("xyz", s)])
                      for s in product(range(-reach, reach + 1), repeat=3)])
    return F.transform(steps, lambda s: F.struct(*[(F.col(cube)[n] + s[n]).alias(n) for n in "xyz"]))


def proximity_links(points: DataFrame, id_col: str, lat: str, lon: str, km: float,
                    same: tuple[str, ...] = ()) -> DataFrame:
    """Links ``(a, b)`` that connect the same ids as all pairs within ``km`` would.

    Only points with equal ``same`` columns link. Cubes are so small that
    all points in one are within ``km``: these link to the smallest id
    there. Two neighbouring cubes get one link if any of their places are
    near enough. So links grow with the points, not with their pairs.
    """
    side = _chord(km) / math.sqrt(3)
    base = points.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), *same)
    base = base.withColumn("cube", _cube("lat", "lon", side))
    heads = base.groupBy(*same, "cube").agg(F.min("id").alias("head"))
    inside = base.join(heads, [*same, "cube"]).select(F.col("id").alias("a"), F.col("head").alias("b"))
    places = base.select(*same, "lat", "lon", "cube").distinct()
    near = places.select(*same, "cube", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    reached = places.withColumnRenamed("cube", "from").withColumn("cube", F.explode(_around("from", 2)))
    across = reached.where(F.col("from") < F.col("cube")).join(near, [*same, "cube"]).where(
        haversine_km("lat", "lon", "lat2", "lon2") <= km).select(*same, "from", "cube").distinct()
    ends = heads.withColumnsRenamed({"cube": "from", "head": "a"})
    between = across.join(heads, [*same, "cube"]).join(ends, [*same, "from"]).select("a", F.col("head").alias("b"))
    return inside.unionByName(between).distinct()


def nearest_location(points: DataFrame, locations: DataFrame, key: list[str], lat: str, lon: str,
                     loc_lat: str = "lat", loc_lon: str = "lon", start_km: float = 25.0) -> DataFrame:
    """Nearest location to every point by great-circle distance, exactly.

    Space is cut into cubes, so poles and the 180th meridian need no care.
    A point meets the locations in the cubes around its own, in lists of
    which only the best entry is kept at once, so no row is made for each
    pair; it is settled
    when the best of them is nearer than a cube's side, for nothing nearer
    can lie further out. The others go on with cubes four times as wide,
    until these hold the whole sphere. Ties go to the smaller latitude,
    then the smaller longitude. Without locations there are no rows.
    """
    found = checkpointed(locations.select(F.col(loc_lat).alias("_llat"), F.col(loc_lon).alias("_llon")).dropna().distinct())
    pending = points.select(*key).distinct()
    total = found.count()
    lists = -(-total // LIST_LENGTH) or 1
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    side, settled = _chord(start_km), []
    while True:
        last = side >= 2
        near = found.withColumn("_own", _cube("_llat", "_llon", side)).withColumn("_cube", F.explode(_around("_own", 1))).groupBy(
            "_cube", F.pmod(F.xxhash64("_llat", "_llon"), F.lit(lists)).alias("_list")).agg(
            F.collect_list(F.struct("_llat", "_llon")).alias("_near"))
        nearest = F.array_min(F.transform("_near", lambda x: F.struct(
            haversine_km(F.col(lat), F.col(lon), x["_llat"], x["_llon"]).alias("d"), x["_llat"].alias("_llat"), x["_llon"].alias("_llon"))))
        probe = pending.repartition(tasks, *key).withColumn("_cube", _cube(lat, lon, side))
        best = probe.join(F.broadcast(near) if total <= FEW_LOCATIONS else near, "_cube").select(*key, nearest.alias("_b")).groupBy(*key).agg(F.min("_b").alias("_b"))
        done = checkpointed(best.where(F.lit(last) | (_chord(F.col("_b.d")) < side * 0.999999)).select(
            *key, F.col("_b._llat").alias("weather_lat"), F.col("_b._llon").alias("weather_lon"),
            F.col("_b.d").alias("distance_km")))
        settled.append(done)
        if last:
            return reduce(DataFrame.unionByName, settled)
        pending = checkpointed(pending.join(done.select(*key), key, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, settled)
        side *= 4
