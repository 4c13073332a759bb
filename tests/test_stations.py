"""Station geography checked against brute force over all pairs."""

from __future__ import annotations

import math

from tests.oracle import duckdb_rows
from watershed.plans import stations

HAVERSINE = ("2 * 6371.0 * asin(sqrt(pow(sin(radians({b}.{la2} - {a}.{la1}) / 2), 2) + cos(radians({a}.{la1}))"
             " * cos(radians({b}.{la2})) * pow(sin(radians({b}.{lo2} - {a}.{lo1}) / 2), 2)))")


def test_nearest_location_matches_brute_force(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        got = {(r.station_id, r.latitude, r.longitude): (r.weather_lat, r.weather_lon, r.distance_km)
               for r in stations.run_station_nearest_weather_location(spark, folder).collect()}
        d = HAVERSINE.format(a="s", b="w", la1="latitude", lo1="longitude", la2="lat", lo2="lon")
        _, rows = duckdb_rows(f"""
            WITH s AS (SELECT DISTINCT station_id, latitude, longitude FROM wq_stations
                       WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0 AND longitude <> 0),
                 w AS (SELECT DISTINCT lat, lon FROM weather_history)
            SELECT station_id, latitude, longitude, arg_min((lat, lon), ({d}, lat, lon)), min({d})
            FROM s, w GROUP BY 1, 2, 3""", folder)
        assert len(got) == len(rows)
        for sid, la, lo, best, dist in rows:
            g = got[(sid, la, lo)]
            expected = (best["lat"], best["lon"]) if isinstance(best, dict) else tuple(best)
            assert (g[0], g[1]) == expected
            assert math.isclose(g[2], dist, rel_tol=1e-9, abs_tol=1e-9)


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() if len(g) > 1 for n in g}


def test_duplicate_groups_match_brute_force(spark, odd_dir):
    got = {r.station_id: (r.group_id, r.group_size)
           for r in stations.run_station_duplicate_groups(spark, odd_dir).collect()}
    d = HAVERSINE.format(a="a", b="b", la1="la", lo1="lo", la2="la", lo2="lo")
    _, edges = duckdb_rows(f"""
        WITH s AS (SELECT DISTINCT station_id, lower(regexp_replace(trim(station_name), ' +', ' ', 'g')) AS n,
                          latitude AS la, longitude AS lo FROM wq_stations
                   WHERE station_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
                     AND latitude <> 0 AND longitude <> 0)
        SELECT a.station_id, b.station_id FROM s a JOIN s b ON a.n = b.n AND a.station_id < b.station_id
        WHERE {d} <= 25""", odd_dir)
    nodes = {x for e in edges for x in e}
    assert edges and got == _components(edges, nodes)


def test_connected_components_chain(spark):
    from watershed.operators.graph import connected_components
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 11)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10}


def test_kmeans_assigns_every_station(spark, sf001):
    out = stations.run_station_kmeans_regions(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/wq_stations.parquet").select("station_id", "latitude", "longitude").distinct()
    assert out.count() == raw.count()
    located = out.where("region IS NOT NULL")
    assert located.select("region").distinct().count() == stations.REGIONS
    assert located.where("distance_km < 0 OR distance_km > 20000").count() == 0
