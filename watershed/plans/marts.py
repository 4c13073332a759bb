"""Mart tables rebuilt in full from the staging models, and the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.functions import date_boundaries, date_names, date_parts, surrogate_key
from watershed.operators.sinks import materialize_model
from watershed.operators.transforms import date_spine, union_all
from watershed.plans import staging
from watershed.session import read_raw

CONSUMPTION_COLUMNS = ("sector", "month", "water_consumption_mgd", "month_date")

# Published names of the marts.
WEATHER_HOURLY = "weather_hourly"
GENERAL_WATER_CONSUMPTION = "general_water_consumption"
MUNICIPAL_UTILITY_USAGE = "municipal_family_utility_usage"
WATER_QUALITY_LAB_RESULTS = "water_quality_lab_results"
CALENDAR = "calendar"

CALENDAR_START = dt.date(2010, 1, 1)


def fact_water_consumption(sector: DataFrame, by_month: DataFrame) -> DataFrame:
    """Both staged consumption feeds stacked as (sector, month, mgd,
    month_date), exact repeats removed with nulls equal.

    One shuffle: a hash aggregate on all four columns, combined map-side.
    """
    named = sector.select(*CONSUMPTION_COLUMNS)
    numbered = by_month.select("sector", "month", "water_consumption_mgd",
                               F.col("month_and_year_date").alias("month_date"))
    return union_all(named, numbered).distinct()


def dim_calendar(spark: SparkSession, start: dt.date | str = CALENDAR_START,
                 end: dt.date | str | None = None) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` inclusive (default today).

    Sunday is day 0 of the week, weeks start on Monday, and month and day
    names are blank-padded to nine characters.
    """
    d = F.col("calendar_date")
    parts, bounds, names = date_parts(d), date_boundaries(d), date_names(d)
    return date_spine(spark, start, end).select(
        surrogate_key(d).alias("_pk"),
        d,
        parts["month"].alias("month"),
        parts["year"].alias("year"),
        parts["day"].alias("day"),
        bounds["month_date"].alias("month_date"),
        names["month_name"].alias("month_name"),
        parts["day_of_year"].alias("day_of_year"),
        parts["day_of_week"].alias("day_of_week"),
        names["day_name"].alias("day_name"),
        parts["quarter"].alias("quarter"),
        bounds["week_start"].alias("week_start"),
        bounds["week_end"].alias("week_end"),
    )


# ------------------------------------------------------------- publishing


def water_consumption_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged consumption rows, not yet written."""
    return fact_water_consumption(
        staging.stg_sector_consumption(read_raw(spark, data_dir, "consumption_named_months")),
        staging.stg_consumption_by_month(read_raw(spark, data_dir, "consumption_by_month")),
    )


def run_fact_water_consumption(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild ``general_water_consumption`` and return the table."""
    return materialize_model(spark, water_consumption_mart(spark, data_dir),
                             GENERAL_WATER_CONSUMPTION, "table", database)


def run_fact_weather_hourly(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild ``weather_hourly`` from the staged history and return it."""
    df = staging.stg_weather_hourly(read_raw(spark, data_dir, "weather_history"))
    return materialize_model(spark, df, WEATHER_HOURLY, "table", database)


def run_fact_utility_usage(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild ``municipal_family_utility_usage`` and return it."""
    df = staging.stg_utility_usage(read_raw(spark, data_dir, "utility_usage"))
    return materialize_model(spark, df, MUNICIPAL_UTILITY_USAGE, "table", database)


def run_fact_water_quality(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild ``water_quality_lab_results`` and return it."""
    df = staging.stg_wq_lab_results(read_raw(spark, data_dir, "wq_lab_results"))
    return materialize_model(spark, df, WATER_QUALITY_LAB_RESULTS, "table", database)


def run_dim_calendar(spark: SparkSession, end: dt.date | str | None = None,
                     database: str | None = None) -> DataFrame:
    """Rebuild ``calendar`` up to ``end`` and return it."""
    return materialize_model(spark, dim_calendar(spark, CALENDAR_START, end), CALENDAR, "table", database)


# Reference SQL (DuckDB dialect) for the merged consumption mart, used by
# the tests as an independent statement of what the mart holds.
GENERAL_WATER_CONSUMPTION_SQL = """
WITH named AS (
    SELECT sector, month, water_consumption_mgd,
           CAST(CAST(year AS TIMESTAMP) AS DATE) AS year_date
    FROM consumption_named_months
), numbered AS (
    SELECT sector, month, water_consumption_mgd,
           CAST(CAST(month_and_year_date AS TIMESTAMP) AS DATE) AS month_date
    FROM consumption_by_month
)
SELECT DISTINCT * FROM (
    SELECT sector, month, water_consumption_mgd,
           make_date(year(year_date),
                     nullif(list_position(['January', 'February', 'March', 'April', 'May', 'June',
                                           'July', 'August', 'September', 'October', 'November',
                                           'December'], month), 0), 1) AS month_date
    FROM named
    UNION ALL
    SELECT sector, month, water_consumption_mgd, month_date FROM numbered
)
"""
