"""Values of staged models, number texts and searches, written out by hand."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from watershed.functions import decimal_text
from watershed.jobs import build
from watershed.operators import graph, spatial
from watershed.operators.graph import connected_components
from watershed.operators.spatial import nearest_location, proximity_links
from watershed.plans import staging, weather
from watershed.session import checkpointed, read_raw

STATION = "station_id long, station_name string, full_station_name string, station_number string, station_type string, latitude double, longitude double, county_name string, "
PLACE = (7, "Mill", "Mill Creek", "M7", "Stream ", 38.5, -122.25, "Yolo")
STAGED = ("7", "Mill", "Mill Creek", "M7", "Stream ", 38.5, -122.25, "Yolo")


def staged(df):
    return [tuple(r) for r in df.collect()]


def test_stations_and_period_of_record(spark):
    rows = [(*PLACE, 12, "3/9/2004 7:05", "2024-01-02 03:04:05"), (*[None] * 8, None, None, None)]
    schema = STATION + "sample_count long, sample_date_min string, sample_date_max string"
    raw = spark.createDataFrame(rows, schema)
    dates = (datetime(2004, 3, 9, 7, 5), datetime(2024, 1, 2, 3, 4, 5))
    assert staged(staging.stg_wq_stations(raw)) == [(*STAGED, 12, *dates), (None,) * 11]
    record = raw.withColumn("parameter", F.lit("Nitrate"))
    assert staged(staging.stg_wq_period_of_record(record))[0] == (*STAGED, "Nitrate", 12, *dates)


def test_field_and_lab_results(spark):
    field = spark.createDataFrame(
        [(*PLACE, "S1", "2020-02-29 00:00:00", 1.5, "Feet", "fld", "pH", 7.25, None, "1/2/2020 0:00", 0.5, "pH units", "EPA", None)],
        STATION + "sample_code string, sample_date string, sample_depth double, sample_depth_units string, anl_data_type string, "
        "parameter string, fdr_result double, fdr_text_result string, fdr_date_result string, fdr_reporting_limit double, "
        "uns_name string, mth_name string, fdr_footnote string")
    assert staged(staging.stg_wq_field_results(field)) == [
        (*STAGED, "S1", datetime(2020, 2, 29), 1.5, "Feet", "fld", "pH", 7.25, None, datetime(2020, 1, 2), 0.5, "pH units", "EPA", None)]
    lab = spark.createDataFrame(
        [(*PLACE, "S2", "12/31/2019 23:59", 3.0, "Feet", "Arsenic", "< R.L.", "ug/L ", "EPA 200.8", 1.5e-21)],
        STATION + "sample_code string, sample_date string, sample_depth double, sample_depth_units string, parameter string, "
        "result string, units string, method_name string, reporting_limit double")
    assert staged(staging.stg_wq_lab_results(lab)) == [
        (*STAGED, "S2", datetime(2019, 12, 31, 23, 59), "3", "Feet", "Arsenic", "< R.L.", "0." + "0" * 20 + "15", "ug/L ", "EPA 200.8")]


def test_hourly_weather_crosses_the_clock_change(spark, sf0001):
    raw = read_raw(spark, sf0001, "weather_history").limit(1).drop("dt", "dt_iso", "temp", "wind_gust", "humidity")
    hours = spark.createDataFrame([(1710061200, "2024-03-10 09:00:00 +0000 UTC", 50.25, None, 81), (1710064800, "2024-03-10 10:00:00 +0000 UTC", 49.5, 3.5, 80)],
                                  "dt long, dt_iso string, temp double, wind_gust double, humidity long")
    rows = staging.stg_weather_hourly(hours.join(raw)).orderBy("_pk").collect()
    assert [(r._pk, r.date_utc, r.date_pst) for r in rows] == [
        ("1710061200", datetime(2024, 3, 10, 9), datetime(2024, 3, 10, 1)),
        ("1710064800", datetime(2024, 3, 10, 10), datetime(2024, 3, 10, 3))]
    assert [(r.temperature_fahrenheit, r.wind_gust, r.humidity) for r in rows] == [(50.25, None, 81), (49.5, 3.5, 80)]
    bad = hours.join(raw).withColumn("dt_iso", F.lit("some day UTC"))
    with pytest.raises(Exception, match="not a timestamp"):
        staging.stg_weather_hourly(bad).collect()


def test_utility_measures_round_halves_to_even(spark):
    raw = spark.createDataFrame([(3, "2020-05-01T00:00:00.000", 2.5, 3.5, -2.5, None, 0.49, 1e6, 7.0)], "facility_id long, month string, " + ", ".join(
        f"{m} double" for m in staging.UTILITY_MEASURES))
    assert staged(staging.stg_utility_usage(raw)) == [(3, date(2020, 5, 1), 2, 4, -2, None, 0, 1000000, 7)]


def test_family_consumption_from_records(spark):
    pages = lambda record: spark.createDataFrame([(1, record)], "page_id long, record string")
    single = '{"month": "May", "month_number": "5", "year": 2020, "quantity_avg_mm_gal_day": " 1.25", "full_date": "2020-05-01T00:00:00.000"}'
    assert staged(staging.stg_single_family_consumption(pages(single))) == [("May", 5, 2020, 1.25, date(2020, 5, 1))]
    multi = '{"month": "May", "month_number_": 5, "year": "2020", "avg_mm_gal_water_day": 2.5}'
    assert staged(staging.stg_multi_family_consumption(pages(multi))) == [("May", 5, 2020, 2.5, None)]


def test_doubles_print_every_digit(spark):
    want = {1.5e-21: "0." + "0" * 20 + "15", 1.2345678901234566e-7: "0.00000012345678901234566", 1e22: "1" + "0" * 22, -0.0001: "-0.0001",
            10000.0: "10000", 12345678.5: "12345678.5", 0.0: "0", -1.25e17: "-125" + "0" * 15, 100.0: "100"}
    df = spark.createDataFrame([(x,) for x in want], "x double")
    assert {r.x: r.t for r in df.select("x", decimal_text("x").alias("t")).collect()} == want


def poll(i, body, at="2024-01-01 00:00:00"):
    return (i, "95000", at, 200, body)


POLLS = "poll_id long, zip_code string, extracted_at string, http_status int, body string"


def test_a_rejected_copy_does_not_hide_a_valid_poll(spark):
    good = '{"id": 1, "dt": 5, "cod": 200, "main": {"temp": 280.5}}'
    polls = spark.createDataFrame([(1, "95000", "2024-01-01 00:00:00", 500, good), poll(2, good), poll(3, good)], POLLS).coalesce(1)
    assert [r.observations for r in weather.weather_poll_daily_summary(polls).collect()] == [1]


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i * 37 % 301, (i + 1) * 37 % 301) for i in range(300)], "a long, b long")
    found = connected_components(edges).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


@pytest.mark.parametrize("hot_nodes", [1, 5, 1000])
def test_hot_and_other_nodes_are_grouped_alike(spark, monkeypatch, hot_nodes):
    monkeypatch.setattr(graph, "HOT_NODES", hot_nodes)
    star = [(500, i) for i in range(400, 600)] + [(i, i + 1) for i in range(20)] + [(700, 700), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(star, "a long, b long")).collect()}
    assert found == {i: 400 for i in range(400, 600)} | dict.fromkeys(range(21), 0) | {700: 700}


def test_nearest_location_across_the_meridian_and_far_away(spark):
    points = spark.createDataFrame([("east", 0.0, 179.95), ("far", -60.0, 20.0), ("pole", 89.9, 10.0)], "name string, lat double, lon double")
    places = spark.createDataFrame([(0.0, -179.95), (0.0, 179.3), (60.0, -160.0), (89.0, -170.0)], "lat double, lon double")
    found = {r.name: (r.weather_lat, r.weather_lon) for r in nearest_location(points, places, ["name", "lat", "lon"], "lat", "lon").collect()}
    assert found == {"east": (0.0, -179.95), "far": (0.0, 179.3), "pole": (89.0, -170.0)}


@pytest.mark.parametrize("few", [0, 10_000])
def test_nearest_location_makes_no_row_for_each_pair(spark, monkeypatch, few):
    monkeypatch.setattr(spatial, "FEW_LOCATIONS", few)
    monkeypatch.setattr(spatial, "LIST_LENGTH", 20)
    asked = []
    monkeypatch.setattr(spatial, "checkpointed", lambda df: asked.append(df) or checkpointed(df))
    points = spark.range(30).selectExpr("id", "10 + id / 100D as lat", "20D as lon")
    places = spark.range(60).selectExpr("10 + id / 200D as lat", "20.01D as lon")
    found = {r.id: r.weather_lat for r in nearest_location(points, places, ["id", "lat", "lon"], "lat", "lon").collect()}
    assert found == {i: pytest.approx(10 + i / 100) for i in range(30)}
    assert "collect_list" in asked[1]._jdf.queryExecution().toString()


def test_proximity_links_connect_what_pairs_would(spark):
    points = [(i, "a", 38.0, -120 + i * 0.2) for i in range(40)] + [(100 + i, "a", 10.0, 10.0) for i in range(50)] + [(200, "b", 38.0, -120.0), (201, "a", 38.0, -100.0)]
    links = proximity_links(spark.createDataFrame(points, "id long, name string, lat double, lon double"), "id", "lat", "lon", 25, same=("name",))
    groups = {r.node: r.component for r in connected_components(links).collect()}
    assert groups == {i: 0 for i in range(40)} | {100 + i: 100 for i in range(50)} | {200: 200, 201: 201}
    assert links.count() < 4 * len(points)


def test_a_bad_date_in_any_raw_table_fails_the_build(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "wq_period_of_record.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    record = read_raw(spark, sf0001, "wq_period_of_record")
    record.withColumn("sample_date_min", F.lit("junk")).write.parquet(str(tmp_path / "wq_period_of_record.parquet"))
    with pytest.raises(Exception, match="not a timestamp"):
        build.build_models(spark, str(tmp_path))
