"""Hourly-history and current-weather analytics.

A location is its (lat, lon) pair, and one location may hold most of the
history. Per-location questions are therefore answered with partial
aggregates, or with windows partitioned by location *and* a time bucket,
never with a window over a whole location.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watershed.functions import epoch_to_utc, parse_wallclock, strip_suffix_timestamp, utc_to_local, zip5
from watershed.session import read_raw
from watershed.sources.weather_docs import poll_rejects, valid_polls

LOCATION = ("lat", "lon")
HOUR = 3600
DAY = 86_400
# Width of the time buckets that split a location for window functions.
WINDOW_BUCKET_SECONDS = 30 * DAY
# Polls further apart than this count as a gap.
GAP_MINUTES = 15
QUANTILE_ACCURACY = 10_000
MIN_FIT_ROWS = 10
YEAR_DAYS = 365.25


def local_time(dt_col: Column | str = "dt") -> Column:
    """Epoch seconds as America/Los_Angeles wall-clock time."""
    return utc_to_local(epoch_to_utc(dt_col))


def weather_daily_summary(history: DataFrame) -> DataFrame:
    """Temperature range and mean, hours and rainfall per location and local date."""
    rows = history.distinct().select(*LOCATION, "dt", "temp", "rain_1h",
                                     local_time().cast("date").alias("local_date"))
    return rows.groupBy(*LOCATION, "local_date").agg(
        F.count_distinct("dt").alias("hours"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
        F.avg("temp").alias("temp_mean"),
        F.coalesce(F.sum("rain_1h"), F.lit(0.0)).alias("rain_1h_total"),
    )


def weather_dry_spells(history: DataFrame) -> DataFrame:
    """Dry days, unbroken runs of them and the longest run per location.

    A day is dry when no rain was measured; a wet day or a date without
    rows ends a run. Only days are numbered within a location, so the
    window stays small however many hourly rows there are.
    """
    days = weather_daily_summary(history).select(*LOCATION, "local_date", (F.col("rain_1h_total") == 0).alias("dry"))
    number = F.row_number().over(Window.partitionBy(*LOCATION, "dry").orderBy("local_date"))
    # Dates of one run lie equally far ahead of their numbers.
    runs = days.withColumn("run", F.date_sub("local_date", number)).groupBy(*LOCATION, "dry", "run").agg(
        F.count("*").alias("days"), F.min("local_date").alias("start"))
    longest = F.min(F.when(F.col("dry"), F.struct((-F.col("days")).alias("days"), "start")))
    return runs.groupBy(*LOCATION).agg(
        F.coalesce(F.sum(F.when(F.col("dry"), F.col("days"))), F.lit(0)).alias("dry_days"),
        F.count_if("dry").alias("spells"),
        F.coalesce(-longest["days"], F.lit(0)).alias("longest_days"),
        longest["start"].alias("longest_start"),
    )


def weather_history_missing_hours(history: DataFrame) -> DataFrame:
    """Hours missing between each location's first and last reported hour."""
    per = history.groupBy(*LOCATION).agg(
        F.min("dt").alias("_min"), F.max("dt").alias("_max"),
        F.count_distinct("dt").alias("present_hours"))
    expected = ((F.col("_max") - F.col("_min")) / HOUR).cast("bigint") + 1
    return per.select(
        *LOCATION,
        epoch_to_utc("_min").alias("first_hour"),
        epoch_to_utc("_max").alias("last_hour"),
        expected.alias("expected_hours"),
        "present_hours",
        (expected - F.col("present_hours")).alias("missing_hours"),
    )


def weather_history_duplicates(history: DataFrame) -> DataFrame:
    """Location-hours delivered more than once, with their distinct rows."""
    cols = [F.col(f"`{c}`") for c in history.columns]
    per_row = history.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*LOCATION, "dt")
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
    )


def weather_temp_anomalies(history: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Hourly temperatures more than ``threshold`` population standard
    deviations from their location's mean for that local calendar month.

    The statistics are a partial aggregate per (location, month); joining
    them back is a join on the same keys, which adaptive execution splits
    when one location dominates.
    """
    rows = history.distinct().select(*LOCATION, "dt", "temp", F.month(local_time()).alias("_m"))
    stats = rows.groupBy(*LOCATION, "_m").agg(
        F.avg("temp").alias("mean_temp"), F.stddev_pop("temp").alias("std_temp"))
    j = rows.join(stats, [*LOCATION, "_m"])
    return j.where(
        (F.col("std_temp") > 0) & (F.abs(F.col("temp") - F.col("mean_temp")) > threshold * F.col("std_temp"))
    ).select(*LOCATION, "dt", "temp", "mean_temp", "std_temp",
             ((F.col("temp") - F.col("mean_temp")) / F.col("std_temp")).alias("z"))


def weather_rolling_24h_mean(history: DataFrame, bucket_seconds: int = WINDOW_BUCKET_SECONDS) -> DataFrame:
    """Trailing 24-hour mean temperature at every location and hour.

    The window (dt - 86400, dt] is evaluated per (location, time bucket).
    Rows in the last day of a bucket are also sent to the next bucket as
    context, so every window is complete while no task holds more than one
    bucket of one location; context copies are dropped from the output.
    One row per (location, dt) is picked inside the same partitions, so
    the plan has one shuffle for the distinct and one for the window.
    """
    rows = history.distinct().select(*LOCATION, "dt", "temp")
    bucket = F.floor(F.col("dt") / bucket_seconds)
    in_context = F.col("dt") - bucket * bucket_seconds >= bucket_seconds - DAY
    copies = F.array(
        F.struct(bucket.alias("b"), F.lit(True).alias("own")),
        F.when(in_context, F.struct((bucket + 1).alias("b"), F.lit(False).alias("own"))),
    )
    placed = rows.select(*LOCATION, "dt", "temp",
                         F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_p"))
    placed = placed.select(*LOCATION, "dt", "temp", F.col("_p.b").alias("_b"), F.col("_p.own").alias("_own"))
    w = Window.partitionBy(*LOCATION, "_b").orderBy("dt").rangeBetween(-(DAY - 1), 0)
    out = placed.select(
        *LOCATION, "dt", "_b", "_own",
        F.avg("temp").over(w).alias("temp_mean_24h"),
        F.count("temp").over(w).alias("rows_24h"),
    ).where("_own")
    one = Window.partitionBy(*LOCATION, "_b", "dt").orderBy("dt")
    return out.withColumn("_n", F.row_number().over(one)).where(F.col("_n") == 1).select(
        *LOCATION, "dt", "temp_mean_24h", "rows_24h")


def weather_temp_percentiles_approx(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentiles per location."""
    q = history.distinct().groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select(*LOCATION, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


# ------------------------------------------------------ seasonal regression

_FEATURES = ("x1", "x2", "x3", "x4")


def _harmonics(dt_col: Column) -> dict[str, Column]:
    t = dt_col.cast("double") / DAY
    year = 2 * math.pi * t / YEAR_DAYS
    day = 2 * math.pi * t
    return {"x1": F.sin(year), "x2": F.cos(year), "x3": F.sin(day), "x4": F.cos(day)}


def _solve_normal_equations(batches):
    """Solve each location's 5x5 normal equations (one row per location)."""
    names = ("one",) + _FEATURES
    for pdf in batches:
        k = len(names)
        a = np.empty((len(pdf), k, k))
        b = np.empty((len(pdf), k))
        for i, u in enumerate(names):
            b[:, i] = pdf[f"s_{u}_y"].to_numpy()
            for j, v in enumerate(names):
                key = f"s_{u}_{v}" if i <= j else f"s_{v}_{u}"
                a[:, i, j] = pdf[key].to_numpy()
        coef = np.empty((len(pdf), k))
        for g in range(len(pdf)):
            coef[g] = np.linalg.lstsq(a[g], b[g], rcond=None)[0]
        n = pdf["s_one_one"].to_numpy()
        syy = pdf["s_y_y"].to_numpy()
        sy = pdf["s_one_y"].to_numpy()
        rss = syy - 2 * np.einsum("gi,gi->g", coef, b) + np.einsum("gi,gij,gj->g", coef, a, coef)
        tss = syy - sy * sy / n
        with np.errstate(divide="ignore", invalid="ignore"):
            r2 = np.where(tss > 0, 1 - rss / tss, np.nan)
        yield pd.DataFrame({
            "lat": pdf["lat"], "lon": pdf["lon"],
            **{f"b{i}": coef[:, i] for i in range(k)},
            "rows": n.astype("int64"), "r2": r2,
        })


def weather_seasonal_regression(history: DataFrame, min_rows: int = MIN_FIT_ROWS) -> DataFrame:
    """Least-squares fit per location of temperature on yearly and daily
    harmonics: temp = b0 + b1 sin(2pi t/365.25) + b2 cos(2pi t/365.25)
    + b3 sin(2pi t) + b4 cos(2pi t), t in days.

    The sums of the normal equations are one partial aggregate per
    location, so a location's rows are never gathered; only the small
    per-location systems are solved, in Arrow batches.
    """
    rows = history.distinct().where(F.col("temp").isNotNull()).select(
        *LOCATION, F.lit(1.0).alias("one"), *[c.alias(n) for n, c in _harmonics(F.col("dt")).items()],
        F.col("temp").alias("y"))
    names = ("one",) + _FEATURES
    sums = [F.sum(F.col(u) * F.col(v)).alias(f"s_{u}_{v}")
            for i, u in enumerate(names) for v in names[i:]]
    sums += [F.sum(F.col(u) * F.col("y")).alias(f"s_{u}_y") for u in names]
    sums.append(F.sum(F.col("y") * F.col("y")).alias("s_y_y"))
    agg = rows.groupBy(*LOCATION).agg(*sums).where(F.col("s_one_one") >= min_rows)
    schema = "lat double, lon double, b0 double, b1 double, b2 double, b3 double, b4 double, rows bigint, r2 double"
    return agg.mapInPandas(_solve_normal_equations, schema)


# ------------------------------------------------------------ weather polls


def _poll_observations(polls: DataFrame) -> DataFrame:
    """Valid polls, repeats of (zip_code, extracted_at, body) counted once."""
    v = valid_polls(polls).dropDuplicates(["zip_code", "extracted_at", "body"])
    main = F.from_json(F.col("doc.main"), "temp double, humidity bigint")
    return v.select(
        "poll_id",
        zip5("zip_code").alias("zip5"),
        parse_wallclock("extracted_at").alias("extracted_at"),
        main["temp"].alias("temp_k"),
    )


def weather_poll_daily_summary(polls: DataFrame) -> DataFrame:
    """Observations and temperature range (kelvin) per ZIP code and day."""
    obs = _poll_observations(polls)
    return obs.groupBy("zip5", F.col("extracted_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("temp_k").alias("temp_min_k"),
        F.max("temp_k").alias("temp_max_k"),
        F.avg("temp_k").alias("temp_mean_k"),
    )


def weather_poll_gaps(polls: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Polling gaps per ZIP code: gaps over ``gap_minutes`` and the longest.

    Consecutive differences are taken inside (zip5, day) partitions, then
    across days from one summary row per zip5 and day, so a ZIP code with
    a large share of the polls never becomes one task's whole input.
    """
    v = valid_polls(polls).select(zip5("zip_code").alias("zip5"),
                                  parse_wallclock("extracted_at").alias("ts")).distinct()
    v = v.withColumn("day", F.col("ts").cast("date"))
    limit_us = gap_minutes * 60 * 1_000_000
    inner = Window.partitionBy("zip5", "day").orderBy("ts")
    gaps = v.withColumn("gap", F.timestamp_diff("MICROSECOND", F.lag("ts").over(inner), F.col("ts")))
    daily = gaps.groupBy("zip5", "day").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("gap") > limit_us).alias("gaps"),
        F.max("gap").alias("max_gap"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    across = Window.partitionBy("zip5").orderBy("day")
    daily = daily.withColumn(
        "cross_gap", F.timestamp_diff("MICROSECOND", F.lag("last_ts").over(across), F.col("first_ts")))
    per_zip = daily.groupBy("zip5").agg(
        F.sum("polls").alias("polls"),
        (F.sum("gaps") + F.count_if(F.col("cross_gap") > limit_us)).alias("gaps_over_15min"),
        F.greatest(F.max("max_gap"), F.max("cross_gap")).alias("_max_us"),
    )
    return per_zip.select("zip5", "polls", "gaps_over_15min",
                          (F.col("_max_us") / 60_000_000).alias("max_gap_minutes"))


# ------------------------------------------------------- query entry points


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "weather_history")


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "weather_polls")


def run_weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_daily_summary(_history(spark, data_dir))


def run_weather_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_dry_spells(_history(spark, data_dir))


def run_weather_history_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_history_missing_hours(_history(spark, data_dir))


def run_weather_history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_history_duplicates(_history(spark, data_dir))


def run_weather_temp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_temp_anomalies(_history(spark, data_dir))


def run_weather_rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_rolling_24h_mean(_history(spark, data_dir))


def run_weather_seasonal_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_seasonal_regression(_history(spark, data_dir))


def run_weather_temp_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_temp_percentiles_approx(_history(spark, data_dir))


def run_weather_poll_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_poll_daily_summary(_polls(spark, data_dir))


def run_weather_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_poll_gaps(_polls(spark, data_dir))


def run_weather_poll_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return poll_rejects(_polls(spark, data_dir))


def local_month(dt_iso: Column | str = "dt_iso") -> Column:
    """First day of the month of the staged local time of an hourly row."""
    return F.trunc(utc_to_local(strip_suffix_timestamp(dt_iso)).cast("date"), "month")


# ---------------------------------------------------------- reference SQL
# DuckDB statements of the exact questions above.

_LOCAL = "(timezone('America/Los_Angeles', to_timestamp(dt)))"

WEATHER_DAILY_SUMMARY_SQL = f"""
SELECT lat, lon, CAST({_LOCAL} AS DATE) AS local_date, count(DISTINCT dt) AS hours,
       min(temp) AS temp_min, max(temp) AS temp_max, avg(temp) AS temp_mean,
       coalesce(sum(rain_1h), 0.0) AS rain_1h_total
FROM (SELECT DISTINCT * FROM weather_history) GROUP BY 1, 2, 3
"""

WEATHER_DRY_SPELLS_SQL = f"""
WITH days AS (SELECT lat, lon, local_date, rain_1h_total = 0 AS dry FROM ({WEATHER_DAILY_SUMMARY_SQL})),
marked AS (SELECT *, dry AND lag(local_date) OVER w IS DISTINCT FROM local_date - 1 AS opens
           FROM days WHERE dry WINDOW w AS (PARTITION BY lat, lon ORDER BY local_date)),
spells AS (SELECT lat, lon, number, count(*) AS days, min(local_date) AS start
           FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY lat, lon ORDER BY local_date) AS number FROM marked)
           GROUP BY 1, 2, 3)
SELECT lat, lon, coalesce(sum(days), 0)::BIGINT AS dry_days, count(days) AS spells,
       coalesce(max(days), 0) AS longest_days, arg_min(start, (-days, start)) AS longest_start
FROM (SELECT DISTINCT lat, lon FROM days) LEFT JOIN spells USING (lat, lon) GROUP BY 1, 2
"""

WEATHER_HISTORY_MISSING_HOURS_SQL = """
SELECT lat, lon, CAST(to_timestamp(min(dt)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_hour,
       CAST(to_timestamp(max(dt)) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_hour,
       ((max(dt) - min(dt)) // 3600 + 1)::BIGINT AS expected_hours, count(DISTINCT dt) AS present_hours,
       ((max(dt) - min(dt)) // 3600 + 1 - count(DISTINCT dt))::BIGINT AS missing_hours
FROM weather_history GROUP BY 1, 2
"""

WEATHER_HISTORY_DUPLICATES_SQL = """
SELECT lat, lon, dt, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM weather_history GROUP BY ALL)
GROUP BY 1, 2, 3 HAVING sum(n) > 1
"""

WEATHER_TEMP_ANOMALIES_SQL = f"""
WITH r AS (SELECT lat, lon, dt, temp, month({_LOCAL}) AS m FROM (SELECT DISTINCT * FROM weather_history)),
s AS (SELECT lat, lon, m, avg(temp) AS mean_temp, stddev_pop(temp) AS std_temp FROM r GROUP BY 1, 2, 3)
SELECT r.lat, r.lon, dt, temp, mean_temp, std_temp, (temp - mean_temp) / std_temp AS z
FROM r JOIN s USING (lat, lon, m)
WHERE std_temp > 0 AND abs(temp - mean_temp) > 3 * std_temp
"""

WEATHER_ROLLING_24H_MEAN_SQL = """
SELECT DISTINCT lat, lon, dt, temp_mean_24h, rows_24h FROM (
    SELECT lat, lon, dt,
           avg(temp) OVER w AS temp_mean_24h, count(temp) OVER w AS rows_24h
    FROM (SELECT DISTINCT * FROM weather_history)
    WINDOW w AS (PARTITION BY lat, lon ORDER BY dt RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)
)
"""

_JSON_KIND = "CASE WHEN json_valid(body) THEN json_type(body) END"
_COD = ("CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' "
        "THEN try_cast(json_extract_string(body, '$.cod') AS DOUBLE) END")

WEATHER_POLL_REJECTS_SQL = f"""
SELECT poll_id, trim(zip_code) AS zip_code, extracted_at,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
            WHEN body IS NULL THEN 'no_body'
            WHEN coalesce({_JSON_KIND}, '') <> 'OBJECT' THEN 'bad_json'
            ELSE 'bad_cod' END AS reason
FROM weather_polls
WHERE NOT coalesce(http_status = 200 AND body IS NOT NULL AND {_JSON_KIND} = 'OBJECT' AND {_COD} = 200, false)
"""
