"""Staging models: select, cast and rename each raw table.

Every staging model is a pure projection of its raw table (no shuffle),
so it fuses into whatever reads it. Bad values fail the query under ANSI
mode, as a bad cast does in the warehouse the models were written for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.functions import (
    decimal_text,
    month_name_to_date,
    parse_date_text,
    parse_json_columns,
    parse_wallclock,
    round_half_even_int,
    strip_suffix_timestamp,
    to_smallint,
    utc_to_local,
)
from watershed.session import read_raw
from watershed.sources.open_data import dataset_records, records_to_rows
from watershed.sources.weather_docs import five_minute_rows

# Literals the staged weather rows carry for place names.
CITY_NAME = "Richmond"
STATE_NAME = "Ca"


def _text(df: DataFrame, c: str) -> Column:
    return decimal_text(F.col(c), df.schema[c].dataType)


# ---------------------------------------------------------------- weather


def stg_weather_5min(raw: DataFrame, state_name: str = STATE_NAME) -> DataFrame:
    """Five-minute raw weather rows with parsed JSON and renamed fields.

    A repeated key inside a JSON value keeps its last value; the session is
    set to read such values instead of failing on them.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return raw.select(
        "_pk",
        F.col("extracted_at").cast("timestamp_ntz").alias("extracted_at_local"),
        _text(raw, "id").alias("id"),
        F.col("name").alias("city_name"),
        F.lit(state_name).alias("state_name"),
        _text(raw, "timezone").alias("timezone"),
        F.col("cod").cast("int").alias("cod"),
        parse_json_columns("coord").alias("coordinates"),
        parse_json_columns("weather").alias("weather"),
        "base",
        parse_json_columns("main").alias("main"),
        _text(raw, "visibility").alias("visibility"),
        parse_json_columns("wind").alias("wind"),
        parse_json_columns("clouds").alias("clouds"),
        _text(raw, "dt").alias("dt"),
        parse_json_columns("sys").alias("sys"),
    )


def stg_weather_hourly(raw: DataFrame, city_name: str = CITY_NAME,
                       state_name: str = STATE_NAME, fan_out: bool = False) -> DataFrame:
    """Hourly history keyed on the epoch hour, with UTC and Pacific time.

    Temperatures are renamed to Fahrenheit but not converted. With
    ``fan_out`` the local time is attached by an inner self-join on
    ``_pk``, which multiplies rows sharing ``dt`` (k rows give k*k) and
    drops null keys; the default is the equivalent projection.
    """
    f = lambda c: F.col(c).cast("float")
    staged = raw.select(
        _text(raw, "dt").alias("_pk"),
        strip_suffix_timestamp("dt_iso").alias("date_utc"),
        _text(raw, "timezone").alias("timezone"),
        F.lit(city_name).alias("city_name"),
        F.lit(state_name).alias("state_name"),
        _text(raw, "lat").alias("latitude"),
        _text(raw, "lon").alias("longitude"),
        f("temp").alias("temperature_fahrenheit"),
        _text(raw, "visibility").alias("visibility"),
        f("dew_point").alias("dew_point"),
        f("feels_like").alias("feels_like_f"),
        f("temp_min").alias("temp_min_f"),
        f("temp_max").alias("temp_max_f"),
        F.col("pressure").cast("int").alias("pressure"),
        "sea_level",
        "grnd_level",
        F.col("humidity").cast("int").alias("humidity"),
        f("wind_speed").alias("wind_speed"),
        F.col("wind_deg").cast("int").alias("wind_deg"),
        f("wind_gust").alias("wind_gust"),
        f("rain_1h").alias("rain_1h"),
        f("rain_3h").alias("rain_3h"),
        f("snow_1h").alias("snow_1h"),
        f("snow_3h").alias("snow_3h"),
        "clouds_all",
        _text(raw, "weather_id").alias("weather_id"),
        "weather_main",
        "weather_description",
        "weather_icon",
    )
    if not fan_out:
        return staged.withColumn("date_pst", utc_to_local("date_utc"))
    local = staged.select("_pk", utc_to_local("date_utc").alias("date_pst"))
    return staged.join(local, "_pk", "inner")


# ------------------------------------------------------------ consumption


def stg_sector_consumption(raw: DataFrame) -> DataFrame:
    """Monthly sector use whose month is a name; builds the month's first day.

    Equal to a distinct (month, year, month_date) lookup left-joined on
    month and year, because that lookup is unique on its keys; the
    projection needs no shuffle.
    """
    year_date = parse_date_text("year")
    return raw.select(
        month_name_to_date(F.col("month"), year_date).alias("month_date"),
        "sector",
        "month",
        year_date.alias("year_date"),
        F.col("water_consumption_mgd").cast("double").alias("water_consumption_mgd"),
    )


def stg_consumption_by_month(raw: DataFrame) -> DataFrame:
    """Monthly sector use with numbered months, typed."""
    return raw.select(
        "sector",
        "month",
        to_smallint("month_transform").alias("month_transform"),
        to_smallint("year").alias("year"),
        F.col("water_consumption_mgd").cast("double").alias("water_consumption_mgd"),
        parse_date_text("month_and_year_date").alias("month_and_year_date"),
    )


SINGLE_FAMILY_KEYS = ("month", "month_number", "year", "quantity_avg_mm_gal_day", "full_date")
MULTI_FAMILY_KEYS = ("month", "month_number_", "year", "avg_mm_gal_water_day", "full_date")


def stg_single_family_consumption(records: DataFrame) -> DataFrame:
    """Single-family monthly use from its open-data records."""
    r = records_to_rows(records, list(SINGLE_FAMILY_KEYS), keep=())
    return r.select(
        "month",
        to_smallint("month_number").alias("month_number"),
        to_smallint("year").alias("year"),
        F.trim("quantity_avg_mm_gal_day").cast("double").alias("quantity_avg_mm_gal_day"),
        parse_date_text("full_date").alias("full_date"),
    )


def stg_multi_family_consumption(records: DataFrame) -> DataFrame:
    """Multi-family monthly use from its open-data records."""
    r = records_to_rows(records, list(MULTI_FAMILY_KEYS), keep=())
    return r.select(
        "month",
        to_smallint("month_number_").alias("month_number"),
        to_smallint("year").alias("year"),
        F.trim("avg_mm_gal_water_day").cast("double").alias("avg_mm_gal_water_day"),
        parse_date_text("full_date").alias("full_date"),
    )


UTILITY_MEASURES = (
    "electricity_use_kwh", "electricity_cost", "natural_gas_use_therms", "natural_gas_cost",
    "water_use_ccf", "water_cost", "total_utility_cost",
)


def stg_utility_usage(raw: DataFrame) -> DataFrame:
    """Monthly utility use and cost, measures rounded half to even to int."""
    keep = ["facility_id"] if "facility_id" in raw.columns else []
    return raw.select(
        *keep,
        parse_date_text("month").alias("month_date"),
        *[round_half_even_int(m).alias(m) for m in UTILITY_MEASURES],
    )


# ---------------------------------------------------------- water quality

STATION_TEXT = ("station_name", "full_station_name", "station_number", "station_type")


def _station_columns(raw: DataFrame) -> list[Column]:
    return [
        _text(raw, "station_id").alias("station_id"),
        *STATION_TEXT,
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        "county_name",
    ]


def stg_wq_stations(raw: DataFrame) -> DataFrame:
    """Station identity, position, sample count and sampling range."""
    return raw.select(
        *_station_columns(raw),
        F.col("sample_count").cast("int").alias("sample_count"),
        parse_wallclock("sample_date_min").alias("sample_date_min"),
        parse_wallclock("sample_date_max").alias("sample_date_max"),
    )


def stg_wq_field_results(raw: DataFrame) -> DataFrame:
    """Field readings with typed sample time; depth and limit stay doubles."""
    return raw.select(
        *_station_columns(raw),
        "sample_code",
        parse_wallclock("sample_date").alias("sample_date"),
        F.col("sample_depth").cast("double").alias("sample_depth"),
        "sample_depth_units",
        "anl_data_type",
        "parameter",
        F.col("fdr_result").cast("double").alias("fdr_result"),
        "fdr_text_result",
        parse_wallclock("fdr_date_result").alias("fdr_date_result"),
        F.col("fdr_reporting_limit").cast("double").alias("fdr_reporting_limit"),
        "uns_name",
        "mth_name",
        "fdr_footnote",
    )


def stg_wq_lab_results(raw: DataFrame) -> DataFrame:
    """Lab readings with typed sample time; depth and limit as plain text."""
    return raw.select(
        *_station_columns(raw),
        "sample_code",
        parse_wallclock("sample_date").alias("sample_date"),
        _text(raw, "sample_depth").alias("sample_depth"),
        "sample_depth_units",
        "parameter",
        "result",
        _text(raw, "reporting_limit").alias("reporting_limit"),
        "units",
        "method_name",
    )


def stg_wq_period_of_record(raw: DataFrame) -> DataFrame:
    """Exported period of record per station and analyte, typed."""
    return raw.select(
        *_station_columns(raw),
        "parameter",
        F.col("sample_count").cast("int").alias("sample_count"),
        parse_wallclock("sample_date_min").alias("sample_date_min"),
        parse_wallclock("sample_date_max").alias("sample_date_max"),
    )


# --------------------------------------------- staged views from raw folders


def _publish(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def run_stg_weather_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the five-minute rows built from the landed weather polls."""
    rows = five_minute_rows(read_raw(spark, data_dir, "weather_polls"))
    return _publish(stg_weather_5min(rows), "stg_weather_5min")


def run_stg_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(stg_weather_hourly(read_raw(spark, data_dir, "weather_history")), "stg_weather_hourly")


def run_stg_sector_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(stg_sector_consumption(read_raw(spark, data_dir, "consumption_named_months")),
                    "stg_sector_consumption")


def run_stg_consumption_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(stg_consumption_by_month(read_raw(spark, data_dir, "consumption_by_month")),
                    "stg_consumption_by_month")


def run_stg_single_family_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    records = dataset_records(read_raw(spark, data_dir, "open_data_pages"), "single_family_water_consumption")
    return _publish(stg_single_family_consumption(records), "stg_single_family_consumption")


def run_stg_multi_family_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    records = dataset_records(read_raw(spark, data_dir, "open_data_pages"), "multi_family_water_consumption")
    return _publish(stg_multi_family_consumption(records), "stg_multi_family_consumption")


def run_stg_utility_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(stg_utility_usage(read_raw(spark, data_dir, "utility_usage")), "stg_utility_usage")


def run_stg_wq_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(stg_wq_stations(read_raw(spark, data_dir, "wq_stations")), "stg_wq_stations")


def run_stg_wq_field_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(stg_wq_field_results(read_raw(spark, data_dir, "wq_field_results")), "stg_wq_field_results")


def run_stg_wq_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(stg_wq_lab_results(read_raw(spark, data_dir, "wq_lab_results")), "stg_wq_lab_results")


def run_stg_wq_period_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return _publish(stg_wq_period_of_record(read_raw(spark, data_dir, "wq_period_of_record")),
                    "stg_wq_period_of_record")
