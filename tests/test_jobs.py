"""Build, data tests, ingest and open-data refresh."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.oracle import assert_matches_sql
from watershed.jobs import build
from watershed.operators.incremental import incremental_append
from watershed.operators.sinks import Target
from watershed.session import new_run_dir, read_raw


@pytest.mark.parametrize("run,sql", [
    (build.run_data_tests, build.RUN_DATA_TESTS_SQL),
    (build.run_check_unique_hourly_pk, build.CHECK_UNIQUE_HOURLY_PK_SQL),
    (build.run_check_unique_station_id, build.CHECK_UNIQUE_STATION_ID_SQL),
])
def test_checks_match_sql(spark, sf001, odd_dir, run, sql):
    for folder in (sf001, odd_dir):
        assert_matches_sql(run(spark, folder), sql, folder)


def test_build_models_counts(spark, sf0001):
    report = {r.object_name: (r.kind, r.row_count) for r in build.run_build_models(spark, sf0001).collect()}
    assert len(report) == 16
    assert report["calendar"] == ("table", 5569)
    assert report["weather_hourly"][1] == report["stg_weather_hourly"][1] == \
        read_raw(spark, sf0001, "weather_history").count()
    assert spark.table("general_water_consumption").count() == report["general_water_consumption"][1]


def test_incremental_append_mark_rules(spark):
    ts = lambda s: dt.datetime.fromisoformat(f"2024-01-01 {s}")
    schema = "k string, extracted_at timestamp_ntz"
    target = Target.at(new_run_dir(spark, "test_t1"))
    empty = incremental_append(spark, spark.createDataFrame([("x", ts("00:05:00"))], schema), target)
    assert empty.metrics.rows_written == 1
    batch = spark.createDataFrame([(c, ts(t)) for c, t in
                                   (("a", "00:03:00"), ("b", "00:05:00"), ("c", "00:10:00"), ("c", "00:10:00"))],
                                  schema)
    first = incremental_append(spark, batch, target)
    assert sorted(r.k for r in first.new_rows.collect()) == ["c", "c"]
    assert incremental_append(spark, batch, target).metrics.rows_written == 0
    assert target.read(spark).count() == 3
