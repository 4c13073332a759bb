"""Build every staging view and mart, and run the declared data tests."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from watershed.operators.quality import check_unique, not_null_failures
from watershed.operators.sinks import materialize_model
from watershed.plans import marts, staging
from watershed.session import read_raw
from watershed.sources.open_data import dataset_records
from watershed.sources.weather_docs import five_minute_rows

DEFAULT_CALENDAR_END = dt.date(2025, 3, 31)

# Column tests declared on the staged station list.
STATION_NOT_NULL = ("station_id", "station_name")


def staged_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every staging model over the raw tables in ``data_dir``, by name."""
    raw = lambda name: read_raw(spark, data_dir, name)
    pages = raw("open_data_pages")
    return {
        "stg_weather_5min": staging.stg_weather_5min(five_minute_rows(raw("weather_polls"))),
        "stg_weather_hourly": staging.stg_weather_hourly(raw("weather_history")),
        "stg_sector_consumption": staging.stg_sector_consumption(raw("consumption_named_months")),
        "stg_consumption_by_month": staging.stg_consumption_by_month(raw("consumption_by_month")),
        "stg_single_family_consumption": staging.stg_single_family_consumption(
            dataset_records(pages, "single_family_water_consumption")),
        "stg_multi_family_consumption": staging.stg_multi_family_consumption(
            dataset_records(pages, "multi_family_water_consumption")),
        "stg_utility_usage": staging.stg_utility_usage(raw("utility_usage")),
        "stg_wq_stations": staging.stg_wq_stations(raw("wq_stations")),
        "stg_wq_field_results": staging.stg_wq_field_results(raw("wq_field_results")),
        "stg_wq_lab_results": staging.stg_wq_lab_results(raw("wq_lab_results")),
        "stg_wq_period_of_record": staging.stg_wq_period_of_record(raw("wq_period_of_record")),
    }


def _computed_rows(df: DataFrame) -> int:
    """Count the rows with every column computed, so that a bad value fails here."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return seen.get["rows"]


def build_models(spark: SparkSession, data_dir: str, database: str | None = None,
                 calendar_end: dt.date | str | None = DEFAULT_CALENDAR_END) -> DataFrame:
    """Publish staging views, then rebuild the marts from those views.

    The marts are written at the same time, and one that fails fails the build.
    They read the published views, so each mart is one Catalyst plan
    from the raw scan to the write. Any failed cast fails the build.
    Returns one row per published object with its kind and row count.
    """
    views = {name: materialize_model(spark, df, name, "view") for name, df in staged_models(spark, data_dir).items()}
    tables = {
        marts.WEATHER_HOURLY: views["stg_weather_hourly"],
        marts.GENERAL_WATER_CONSUMPTION: marts.fact_water_consumption(
            views["stg_sector_consumption"], views["stg_consumption_by_month"]),
        marts.MUNICIPAL_UTILITY_USAGE: views["stg_utility_usage"],
        marts.WATER_QUALITY_LAB_RESULTS: views["stg_wq_lab_results"],
        marts.CALENDAR: marts.dim_calendar(spark, marts.CALENDAR_START, calendar_end),
    }
    # Tables do not depend on each other, so their jobs share the cluster.
    publish = inheritable_thread_target(spark)(lambda name: materialize_model(spark, tables[name], name, "table", database).count())
    with ThreadPoolExecutor(len(tables)) as threads:
        rows = dict(zip(tables, threads.map(publish, tables)))
    # A view published as a table has been computed whole by that write.
    written = {id(df): rows[name] for name, df in tables.items()}
    report = [(name, "view", written[id(df)] if id(df) in written else _computed_rows(df)) for name, df in views.items()]
    report += [(name, "table", n) for name, n in rows.items()]
    return spark.createDataFrame(report, "object_name string, kind string, row_count bigint")


def run_build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_models(spark, data_dir)


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null tests on the staged stations: failures and status per test."""
    stations = staging.stg_wq_stations(read_raw(spark, data_dir, "wq_stations"))
    return not_null_failures(spark, stations, STATION_NOT_NULL)


def run_check_unique_hourly_pk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly keys held by more than one staged history row."""
    return check_unique(staging.stg_weather_hourly(read_raw(spark, data_dir, "weather_history")), "_pk")


def run_check_unique_station_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids held by more than one staged station row."""
    return check_unique(staging.stg_wq_stations(read_raw(spark, data_dir, "wq_stations")), "station_id")


RUN_DATA_TESTS_SQL = """
SELECT 'not_null_station_id' AS test_name, count(*) FILTER (WHERE station_id IS NULL) AS failures,
       CASE WHEN count(*) FILTER (WHERE station_id IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM wq_stations
UNION ALL
SELECT 'not_null_station_name', count(*) FILTER (WHERE station_name IS NULL),
       CASE WHEN count(*) FILTER (WHERE station_name IS NULL) = 0 THEN 'pass' ELSE 'fail' END
FROM wq_stations
"""

CHECK_UNIQUE_HOURLY_PK_SQL = """
SELECT CAST(dt AS VARCHAR) AS _pk, count(*) AS row_count FROM weather_history
WHERE dt IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

CHECK_UNIQUE_STATION_ID_SQL = """
SELECT CAST(station_id AS VARCHAR) AS station_id, count(*) AS row_count FROM wq_stations
WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""
