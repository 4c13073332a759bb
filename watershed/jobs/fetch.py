"""Fetch, land and load in one run: open data and current weather.

Every answer is written under the run before anything reads it, so no URL
is requested again when Spark repeats a stage.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.functions import zip5
from watershed.jobs.ingest import OpenDataError, WeatherLoad, ingest_current_weather, land_pages, load_landed_pages
from watershed.operators.sinks import Target
from watershed.sources.fetch import Fetch, clock_text


def land_open_data(spark: SparkSession, requests: DataFrame, fetch: Fetch, run_dir: str) -> DataFrame:
    """Fetch every ``request_url`` of ``requests`` once and return the landed pages.

    All answers are landed, also when some are errors; then these fail the run.
    """
    urls = requests.groupBy("request_url").agg(F.min("dataset").alias("dataset"))
    landed = land_pages(spark, fetch(urls).withColumn("page_id", F.monotonically_increasing_id()), run_dir)
    failed = landed.where("http_status is null or http_status >= 400").select("request_url", "http_status", "fetch_error")
    if some := failed.limit(5).collect():
        raise OpenDataError(f"pages not fetched: {[tuple(x) for x in some]}")
    return landed


def fetch_open_data(spark: SparkSession, requests: DataFrame, fetch: Fetch, targets: dict[str, Target],
                    run_dir: str) -> DataFrame:
    """Fetch every page once, land it and replace the raw tables.

    ``requests`` holds ``dataset`` and ``request_url``. A failed fetch
    replaces no table. Returns the rows and columns of each table.
    """
    return load_landed_pages(spark, land_open_data(spark, requests, fetch, run_dir), targets, run_dir)


def describe_columns(spark: SparkSession, targets: dict[str, Target]) -> DataFrame:
    """Type, rows and filled rows of every column of the tables, by dataset."""

    def describe(dataset: str, table: DataFrame) -> DataFrame:
        counts = table.agg(F.count("*").alias("row_count"), *[F.count(f"`{c}`").alias(f"n{i}") for i, c in enumerate(table.columns)])
        return counts.select(F.inline(F.array(*[
            F.struct(F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"),
                     "row_count", F.col(f"n{i}").alias("filled_count")) for i, (c, kind) in enumerate(table.dtypes)])))

    return reduce(DataFrame.unionByName, (describe(d, t.read(spark)) for d, t in sorted(targets.items())))


def _fetch_once(spark: SparkSession, urls: DataFrame, fetch: Fetch, path: str) -> DataFrame:
    """Request each different URL of ``urls`` and return the landed answers."""
    fetch(urls.select("request_url").where("request_url is not null").distinct()).write.parquet(path)
    return spark.read.parquet(path)


def land_current_weather(spark: SparkSession, zips: DataFrame, lookup_url: str, observation_url: str, fetch: Fetch,
                         run_dir: str, clock: dt.datetime | None = None) -> DataFrame:
    """Look up each ZIP code's place, fetch its weather and return the landed answers.

    The URLs hold ``%s`` for the ZIP code, and for latitude and longitude.
    ``extracted_at`` is the time of the fetch, or ``clock`` for the whole
    run. Where the lookup failed its own answer is landed; where there was
    none, ``fetch_error`` says why. ``poll_id`` is the ZIP code's number.
    """
    asked = zips.select(zip5("zip_code").alias("zip_code")).distinct().withColumn(
        "request_url", F.format_string(lookup_url, "zip_code"))
    places = asked.join(_fetch_once(spark, asked, fetch, f"{run_dir}/lookups"), "request_url")
    lat, lon = (_number_text("body", x) for x in ("lat", "lon"))
    located = places.select("zip_code", F.col("http_status").alias("lookup_status"), F.col("body").alias("lookup_body"),
                            F.col("fetched_at").alias("looked_up_at"), F.col("fetch_error").alias("lookup_error"),
                            F.when((F.col("http_status") == 200) & (lat != "") & (lon != ""),
                                   F.format_string(observation_url, lat, lon)).alias("request_url"))
    seen = located.join(_fetch_once(spark, located, fetch, f"{run_dir}/observations"), "request_url", "left")
    found = F.col("request_url").isNotNull()
    stamp = F.lit(clock).cast("timestamp_ntz") if clock else F.coalesce("fetched_at", "looked_up_at")
    seen.select(
        F.col("zip_code").try_cast("long").alias("poll_id"), "zip_code", clock_text(stamp).alias("extracted_at"),
        F.when(found, F.col("http_status")).otherwise(F.col("lookup_status")).alias("http_status"),
        F.when(found, F.col("body")).otherwise(F.col("lookup_body")).alias("body"),
        F.when(found, F.col("fetch_error")).otherwise(F.col("lookup_error")).alias("fetch_error"),
    ).write.parquet(f"{run_dir}/polls")
    return spark.read.parquet(f"{run_dir}/polls")


def fetch_current_weather(spark: SparkSession, zips: DataFrame, lookup_url: str, observation_url: str, fetch: Fetch,
                          target: Target, rejects: Target, run_dir: str, clock: dt.datetime | None = None) -> WeatherLoad:
    """Fetch and land the weather of all ZIP codes and append the new observations.

    The smallest of ZIP codes that share an observation gives the row.
    Those whose lookup or observation failed go to ``rejects`` with the
    reason.
    """
    polls = land_current_weather(spark, zips, lookup_url, observation_url, fetch, run_dir, clock)
    return ingest_current_weather(spark, polls, target, rejects)


def _number_text(body: str, key: str) -> Column:
    """The number of a JSON object's key, with its digits as written."""
    return F.regexp_extract(body, rf'"{key}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
