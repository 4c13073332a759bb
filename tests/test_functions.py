"""Edge cases of the column functions and small operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from watershed.functions import (
    decimal_text, md5_row_key, month_name_to_date, parse_wallclock, round_half_even_int,
    sanitize_name, strip_suffix_timestamp, surrogate_key, to_smallint, utc_to_local,
)
from watershed.operators.transforms import inner_self_join, sanitize_columns


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"v {schema}").select(expr.alias("r")).first()["r"]


def test_sanitize_name():
    assert sanitize_name("Month Number (#)") == "Month_Number_"
    assert sanitize_name("a--b") == "a_b"
    assert sanitize_name("año") == "año"


def test_sanitize_columns_rejects_case_insensitive_clash(spark):
    df = spark.createDataFrame([(1, 2)], "`a b` int, `A-b` int")
    with pytest.raises(ValueError):
        sanitize_columns(df)


def test_row_key_and_surrogate_key(spark):
    df = spark.createDataFrame([(1001, "2025-03-20 12:00:00.120000"), (1001, "2025-03-20 12:00:00")],
                               "id bigint, t string")
    keys = [r[0] for r in df.select(md5_row_key("id", "t")).collect()]
    assert keys == ["4a2d01661a754eb71aa75feb01f4ee56", "31a68f7ed518acf587bbd8a7b050a5f6"]
    assert one(spark, surrogate_key(F.col("v")), dt.date(2010, 1, 1), "date") == "73fa20f4b72c61119a604fbb339b4977"


def test_parse_wallclock_formats(spark):
    iso = one(spark, parse_wallclock("v"), "2019-03-15 10:30:00", "string")
    us = one(spark, parse_wallclock("v"), "03/15/2019 10:30", "string")
    short = one(spark, parse_wallclock("v"), "3/5/2019 7:05", "string")
    assert iso == us == dt.datetime(2019, 3, 15, 10, 30)
    assert short == dt.datetime(2019, 3, 5, 7, 5)
    assert one(spark, parse_wallclock("v"), None, "string") is None
    with pytest.raises(Exception):
        one(spark, parse_wallclock("v"), "junk", "string")


def test_strip_suffix_and_local_time(spark):
    assert one(spark, strip_suffix_timestamp("v"), "2020-01-01 08:00:00 +0000 UTC", "string") == \
        dt.datetime(2020, 1, 1, 8, 0)
    local = lambda s: one(spark, utc_to_local(F.col("v").cast("timestamp_ntz")), s, "string")
    assert local("2024-03-10 10:00:00") == dt.datetime(2024, 3, 10, 3, 0)
    assert local("2024-11-03 08:30:00") == local("2024-11-03 09:30:00") == dt.datetime(2024, 11, 3, 1, 30)


def test_month_name_to_date_exact_names(spark):
    df = spark.createDataFrame([("March",), ("march",), ("Mar",), (None,), ("March ",)], "m string")
    got = [r[0] for r in df.select(month_name_to_date("m", F.lit(dt.date(2019, 1, 1)))).collect()]
    assert got == [dt.date(2019, 3, 1), None, None, None, None]


def test_round_half_even_and_overflow(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (-2.5,), (2.6,)], "v double")
    assert [r[0] for r in df.select(round_half_even_int("v")).collect()] == [2, 4, -2, 3]
    with pytest.raises(Exception):
        one(spark, to_smallint("v"), 40000, "bigint")
    assert one(spark, to_smallint("v"), "12", "string") == 12


def test_decimal_text(spark):
    df = spark.createDataFrame([(15.0,), (1e7,), (0.0001,), (-122.3477,), (25.5,), (None,)], "v double")
    got = [r[0] for r in df.select(decimal_text(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == ["15", "10000000", "0.0001", "-122.3477", "25.5", None]


def test_inner_self_join_squares_repeated_keys(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert inner_self_join(df, "k", {"x": F.lit(1)}).count() == 5
