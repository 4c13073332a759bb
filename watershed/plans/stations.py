"""Station geography: nearest weather location, probable duplicates and
sampling regions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.functions import haversine_km, normalise_name
from watershed.operators.graph import connected_components
from watershed.operators.spatial import nearest_location, proximity_links, unit_vector
from watershed.session import read_raw

DUPLICATE_KM = 25.0
REGIONS = 8
KMEANS_SEED = 42


def _located(stations: DataFrame) -> DataFrame:
    """Rows with usable coordinates: both present and neither zero."""
    return stations.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (F.col("latitude") != 0) & (F.col("longitude") != 0))


def station_nearest_weather_location(stations: DataFrame, history: DataFrame) -> DataFrame:
    """Nearest hourly-weather location to every located station triple."""
    points = _located(stations).select("station_id", "latitude", "longitude").distinct()
    locations = history.select("lat", "lon").distinct()
    key = ["station_id", "latitude", "longitude"]
    return nearest_location(points, locations, key, "latitude", "longitude")


def station_duplicate_groups(stations: DataFrame, km: float = DUPLICATE_KM) -> DataFrame:
    """Station ids that probably name one place, grouped transitively.

    Two ids link when rows of each carry the same normalised name and lie
    within ``km``. Links run through the cells of a spatial grid within each
    name, and groups are connected components of the links.
    """
    rows = _located(stations).where(F.col("station_name").isNotNull()).select(
        "station_id", normalise_name("station_name").alias("name"), "latitude", "longitude").distinct()
    links = proximity_links(rows, "station_id", "latitude", "longitude", km, same=("name",))
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").where(F.col("group_size") >= 2).select(
        F.col("node").alias("station_id"), F.col("component").alias("group_id"), "group_size")


def station_kmeans_regions(stations: DataFrame, k: int = REGIONS, seed: int = KMEANS_SEED) -> DataFrame:
    """Cluster located stations into ``k`` sampling regions with k-means.

    Stations are points on the unit sphere, so distances respect the
    Earth's curvature; each station gets its region, the region's centre
    and its distance to that centre. Stations without usable coordinates
    are listed with a null region.
    """
    points = stations.select("station_id", "latitude", "longitude").distinct()
    located = _located(points)
    x, y, z = unit_vector("latitude", "longitude")
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(
        located.select("*", x.alias("x"), y.alias("y"), z.alias("z")))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="region").fit(feats)
    centres = [(i, *map(float, c)) for i, c in enumerate(model.clusterCenters())]
    spark = stations.sparkSession
    cdf = spark.createDataFrame(centres, "region int, cx double, cy double, cz double").select(
        "region",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("center_lon"))
    assigned = model.transform(feats).select("station_id", "latitude", "longitude", "region")
    assigned = assigned.join(F.broadcast(cdf), "region").withColumn(
        "distance_km", haversine_km("latitude", "longitude", "center_lat", "center_lon"))
    unlocated = points.join(located, ["station_id", "latitude", "longitude"], "left_anti").select(
        "station_id", "latitude", "longitude", F.lit(None).cast("int").alias("region"),
        F.lit(None).cast("double").alias("center_lat"), F.lit(None).cast("double").alias("center_lon"),
        F.lit(None).cast("double").alias("distance_km"))
    cols = ["station_id", "latitude", "longitude", "region", "center_lat", "center_lon", "distance_km"]
    return assigned.select(*cols).unionByName(unlocated.select(*cols))


def run_station_nearest_weather_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_nearest_weather_location(read_raw(spark, data_dir, "wq_stations"),
                                            read_raw(spark, data_dir, "weather_history"))


def run_station_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_duplicate_groups(read_raw(spark, data_dir, "wq_stations"))


def run_station_kmeans_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_kmeans_regions(read_raw(spark, data_dir, "wq_stations"))
