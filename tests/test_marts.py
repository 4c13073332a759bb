from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duckdb_rows
from watershed.plans import marts, staging
from watershed.session import read_raw


def test_fact_water_consumption_matches_sql(spark, sf001):
    df = marts.run_fact_water_consumption(spark, sf001)
    assert df.columns == ["sector", "month", "water_consumption_mgd", "month_date"]
    assert df.count() == df.distinct().count()
    assert_matches_sql(df, marts.GENERAL_WATER_CONSUMPTION_SQL, sf001)


def test_fact_water_consumption_merges_feeds(spark):
    named = spark.createDataFrame(
        [("Commercial", "March", "2019-01-01T00:00:00.000", 1.25),
         ("Commercial", "March", "2019-01-01", 1.25),
         ("Commercial", "March", "2019-01-01", 1.5),
         ("Commercial", "march", "2019-01-01", 1.25)],
        "sector string, month string, year string, water_consumption_mgd double")
    numbered = spark.createDataFrame(
        [("Commercial", "March", 3, 2019, 1.25, "2019-03-01T00:00:00.000")],
        "sector string, month string, month_transform bigint, year bigint, "
        "water_consumption_mgd double, month_and_year_date string")
    from watershed.plans import staging
    out = marts.fact_water_consumption(staging.stg_sector_consumption(named),
                                       staging.stg_consumption_by_month(numbered)).collect()
    got = sorted((r.month, r.water_consumption_mgd, r.month_date) for r in out)
    assert got == [("March", 1.25, dt.date(2019, 3, 1)), ("March", 1.5, dt.date(2019, 3, 1)),
                   ("march", 1.25, None)]


def test_dim_calendar_span_and_parts(spark):
    cal = marts.dim_calendar(spark, "2010-01-01", "2025-03-31")
    assert cal.count() == 5569
    first = cal.where("calendar_date = date'2010-01-01'").first()
    assert first["_pk"] == "73fa20f4b72c61119a604fbb339b4977"
    assert (first.week_start, first.week_end) == (dt.date(2009, 12, 28), dt.date(2010, 1, 3))
    sunday = cal.where("calendar_date = date'2024-03-10'").first()
    assert sunday.day_of_week == 0
    assert (sunday.week_start, sunday.week_end) == (dt.date(2024, 3, 4), dt.date(2024, 3, 10))
    friday = cal.where("calendar_date = date'2024-05-10'").first()
    assert friday.month_name == "May      " and friday.day_name == "Friday   "
    assert marts.dim_calendar(spark, "2010-01-01", "2009-01-01").count() == 1


@pytest.mark.parametrize("run, stage, table", [
    (marts.run_fact_weather_hourly, staging.stg_weather_hourly, "weather_history"),
    (marts.run_fact_utility_usage, staging.stg_utility_usage, "utility_usage"),
    (marts.run_fact_water_quality, staging.stg_wq_lab_results, "wq_lab_results"),
])
def test_published_marts_hold_every_staged_row(spark, odd_dir, run, stage, table):
    mart, staged = run(spark, odd_dir), stage(read_raw(spark, odd_dir, table))
    assert mart.dtypes == staged.dtypes and mart.count() == staged.count() > 0
    assert mart.exceptAll(staged).count() == staged.exceptAll(mart).count() == 0


MARTS_BY_SQL = {
    "hourly": (marts.run_fact_weather_hourly, ["_pk", "latitude", "temperature_fahrenheit", "pressure", "state_name", "weather_main"], """
        SELECT CAST(dt AS VARCHAR), regexp_replace(CAST(lat AS VARCHAR), '[.]0$', ''), CAST(temp AS FLOAT), CAST(pressure AS INT),
               'Ca', weather_main FROM weather_history"""),
    "lab": (marts.run_fact_water_quality, ["station_id", "parameter", "result", "units", "method_name"], """
        SELECT CAST(station_id AS VARCHAR), parameter, result, units, method_name FROM wq_lab_results"""),
    "utility": (marts.run_fact_utility_usage, ["month_date", "electricity_use_kwh", "total_utility_cost"], """
        SELECT CAST(month AS DATE), CAST(round_even(electricity_use_kwh, 0) AS INT), CAST(round_even(total_utility_cost, 0) AS INT)
        FROM utility_usage"""),
}


@pytest.mark.parametrize("name", MARTS_BY_SQL)
def test_marts_hold_the_landed_values(spark, sf0001, name):
    run, columns, sql = MARTS_BY_SQL[name]
    mart = run(spark, sf0001)
    kept = mart.select(*[F.col(c).cast("string").alias(c) if c == "station_id" else F.col(c) for c in columns])
    _, rows = duckdb_rows(sql, sf0001)
    canonical = lambda rows: sorted(str(tuple(f"{x:.6g}" if isinstance(x, float) else x for x in r)) for r in rows)
    assert canonical(kept.collect()) == canonical(rows)
