"""Water-consumption analytics over the merged consumption mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.plans import marts
from watershed.plans.weather import local_month
from watershed.session import read_raw

CALENDAR_END = dt.date(2025, 3, 31)


def _month_index(c) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


def consumption_sector_class_monthly(fact: DataFrame) -> DataFrame:
    """Monthly totals per sector class (the sector text before ' - ')."""
    rows = fact.where(F.col("sector").isNotNull() & F.col("month_date").isNotNull()).select(
        F.trim(F.substring_index("sector", " - ", 1)).alias("sector_class"),
        "sector", "month_date", "water_consumption_mgd")
    return rows.groupBy("sector_class", "month_date").agg(
        F.sum("water_consumption_mgd").alias("total_mgd"),
        F.count_distinct("sector").alias("sector_count"))


def consumption_year_over_year(fact: DataFrame) -> DataFrame:
    """Each sector-month's mean measure against the same month a year earlier.

    Both sides of the join are one row per (sector, month), so the join
    is evenly keyed whatever the sector sizes.
    """
    monthly = fact.where(
        F.col("sector").isNotNull() & F.col("month_date").isNotNull()
        & F.col("water_consumption_mgd").isNotNull()
    ).groupBy("sector", "month_date").agg(F.avg("water_consumption_mgd").alias("mgd"))
    prior = monthly.select("sector", F.add_months("month_date", 12).alias("month_date"),
                           F.col("mgd").alias("prior_year_mgd"))
    j = monthly.join(prior, ["sector", "month_date"], "left")
    ratio = F.when(F.col("prior_year_mgd") != 0, F.col("mgd") / F.col("prior_year_mgd") - 1)
    return j.select("sector", "month_date", "mgd", "prior_year_mgd", ratio.alias("change_ratio"))


def consumption_quarterly_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Quarterly totals per sector, each month dated through the calendar.

    The calendar holds one row per day of a fixed span, so its size is
    bounded by that span and adaptive execution may broadcast it.
    """
    cal = calendar.select(F.col("calendar_date").alias("month_date"), "year", "quarter")
    rows = fact.where(F.col("sector").isNotNull()).join(cal, "month_date", "inner")
    return rows.groupBy("sector", "year", "quarter").agg(
        F.sum("water_consumption_mgd").alias("total_mgd"),
        F.count_distinct("month_date").alias("month_count"))


def consumption_feed_conflicts(fact: DataFrame) -> DataFrame:
    """Sector-months carrying more than one distinct measure."""
    rows = fact.where(F.col("sector").isNotNull() & F.col("month_date").isNotNull()
                      & F.col("water_consumption_mgd").isNotNull())
    return (
        rows.groupBy("sector", "month_date")
        .agg(F.count_distinct("water_consumption_mgd").alias("measure_count"),
             F.min("water_consumption_mgd").alias("min_mgd"),
             F.max("water_consumption_mgd").alias("max_mgd"))
        .where(F.col("measure_count") >= 2)
    )


def consumption_missing_months(fact: DataFrame) -> DataFrame:
    """Months without a row between each sector's first and last month."""
    per = fact.where(F.col("sector").isNotNull() & F.col("month_date").isNotNull()).groupBy("sector").agg(
        F.min("month_date").alias("first_month"), F.max("month_date").alias("last_month"),
        F.count_distinct("month_date").alias("present_months"))
    starts_after_first = F.when(F.dayofmonth("first_month") > 1, 1).otherwise(0)
    expected = (_month_index(F.col("last_month")) - _month_index(F.col("first_month")) + 1
                - starts_after_first).cast("bigint")
    return per.select("sector", "first_month", "last_month", expected.alias("expected_months"),
                      "present_months", (expected - F.col("present_months")).alias("missing_months"))


def monthly_weather_vs_consumption(history: DataFrame, fact: DataFrame) -> DataFrame:
    """Mean local temperature and rainfall beside total consumption, by month."""
    weather = history.distinct().groupBy(local_month().alias("month_date")).agg(
        F.avg("temp").alias("mean_temp_f"),
        F.coalesce(F.sum("rain_1h"), F.lit(0.0)).alias("rain_1h_total"),
        F.count(F.lit(1)).alias("weather_rows"))
    use = fact.where(F.col("month_date").isNotNull()).groupBy("month_date").agg(
        F.sum("water_consumption_mgd").alias("total_mgd"))
    return weather.join(use, "month_date", "inner")


def consumption_forecast(fact: DataFrame, season_weight: float = 1.0) -> DataFrame:
    """Next month's consumption per sector: linear trend plus seasonal offset.

    Per sector, monthly totals (revisions averaged) are fitted by least
    squares to ``mgd = a + b * month_index``; the forecast for the month
    after the last one is the trend value there plus the sector's mean
    residual for that calendar month (``season_weight`` scales it; zero
    without history for that month). All fitting is partial aggregation
    over one row per sector and month, so it scales with the number of
    sectors, not their length.
    """
    monthly = fact.where(
        F.col("sector").isNotNull() & F.col("month_date").isNotNull()
        & F.col("water_consumption_mgd").isNotNull()
    ).groupBy("sector", "month_date").agg(F.avg("water_consumption_mgd").alias("y"))
    monthly = monthly.withColumn("t", _month_index(F.col("month_date")).cast("double"))
    fit = monthly.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"), F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("month_date").alias("last_month"))
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    resid = monthly.join(fit.select("sector", "slope", "intercept"), "sector").select(
        "sector", F.month("month_date").alias("moy"),
        (F.col("y") - F.col("intercept") - F.col("slope") * F.col("t")).alias("r"))
    season = resid.groupBy("sector", "moy").agg(F.avg("r").alias("season"))
    nxt = fit.withColumn("forecast_month", F.add_months("last_month", 1))
    nxt = nxt.withColumn("moy", F.month("forecast_month"))
    out = nxt.join(season, ["sector", "moy"], "left")
    t_next = _month_index(F.col("forecast_month")).cast("double")
    forecast = F.col("intercept") + F.col("slope") * t_next + F.lit(season_weight) * F.coalesce(
        F.col("season"), F.lit(0.0))
    return out.select("sector", "last_month", "forecast_month", forecast.alias("forecast_mgd"),
                      F.col("slope").alias("trend_per_month"), F.col("n").alias("history_months"))


# ------------------------------------------------------- query entry points


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.water_consumption_mart(spark, data_dir)


def run_consumption_sector_class_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption_sector_class_monthly(_fact(spark, data_dir))


def run_consumption_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption_year_over_year(_fact(spark, data_dir))


def run_consumption_quarterly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption_quarterly_calendar(_fact(spark, data_dir),
                                          marts.dim_calendar(spark, marts.CALENDAR_START, CALENDAR_END))


def run_consumption_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption_feed_conflicts(_fact(spark, data_dir))


def run_consumption_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption_missing_months(_fact(spark, data_dir))


def run_monthly_weather_vs_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_weather_vs_consumption(read_raw(spark, data_dir, "weather_history"), _fact(spark, data_dir))


def run_consumption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return consumption_forecast(_fact(spark, data_dir))


# ---------------------------------------------------------- reference SQL
# DuckDB statements over the merged mart (given as a CTE).

_FACT = f"WITH fact AS ({marts.GENERAL_WATER_CONSUMPTION_SQL})"

CONSUMPTION_SECTOR_CLASS_MONTHLY_SQL = f"""{_FACT}
SELECT trim(split_part(sector, ' - ', 1)) AS sector_class, month_date,
       sum(water_consumption_mgd) AS total_mgd, count(DISTINCT sector) AS sector_count
FROM fact WHERE sector IS NOT NULL AND month_date IS NOT NULL GROUP BY 1, 2
"""

CONSUMPTION_YEAR_OVER_YEAR_SQL = f"""{_FACT},
m AS (SELECT sector, month_date, avg(water_consumption_mgd) AS mgd FROM fact
      WHERE sector IS NOT NULL AND month_date IS NOT NULL AND water_consumption_mgd IS NOT NULL
      GROUP BY 1, 2)
SELECT a.sector, a.month_date, a.mgd, b.mgd AS prior_year_mgd,
       CASE WHEN b.mgd <> 0 THEN a.mgd / b.mgd - 1 END AS change_ratio
FROM m a LEFT JOIN m b ON a.sector = b.sector
 AND b.month_date = CAST(a.month_date - INTERVAL 12 MONTH AS DATE)
"""

CONSUMPTION_QUARTERLY_CALENDAR_SQL = f"""{_FACT}
SELECT sector, CAST(year(month_date) AS INTEGER) AS year, CAST(quarter(month_date) AS INTEGER) AS quarter,
       sum(water_consumption_mgd) AS total_mgd, count(DISTINCT month_date) AS month_count
FROM fact WHERE sector IS NOT NULL AND month_date BETWEEN DATE '2010-01-01' AND DATE '2025-03-31'
GROUP BY 1, 2, 3
"""

CONSUMPTION_FEED_CONFLICTS_SQL = f"""{_FACT}
SELECT sector, month_date, count(DISTINCT water_consumption_mgd) AS measure_count,
       min(water_consumption_mgd) AS min_mgd, max(water_consumption_mgd) AS max_mgd
FROM fact WHERE sector IS NOT NULL AND month_date IS NOT NULL AND water_consumption_mgd IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT water_consumption_mgd) >= 2
"""

CONSUMPTION_MISSING_MONTHS_SQL = f"""{_FACT}
SELECT sector, min(month_date) AS first_month, max(month_date) AS last_month,
       (datediff('month', min(month_date), max(month_date)) + 1
        - CASE WHEN day(min(month_date)) > 1 THEN 1 ELSE 0 END)::BIGINT AS expected_months,
       count(DISTINCT month_date) AS present_months,
       (datediff('month', min(month_date), max(month_date)) + 1
        - CASE WHEN day(min(month_date)) > 1 THEN 1 ELSE 0 END - count(DISTINCT month_date))::BIGINT
        AS missing_months
FROM fact WHERE sector IS NOT NULL AND month_date IS NOT NULL GROUP BY 1
"""

MONTHLY_WEATHER_VS_CONSUMPTION_SQL = f"""{_FACT},
w AS (SELECT CAST(date_trunc('month', timezone('America/Los_Angeles',
                  timezone('UTC', CAST(trim(left(dt_iso, length(dt_iso) - 3)) AS TIMESTAMP)))) AS DATE)
             AS month_date,
             avg(temp) AS mean_temp_f, coalesce(sum(rain_1h), 0.0) AS rain_1h_total, count(*) AS weather_rows
      FROM (SELECT DISTINCT * FROM weather_history) GROUP BY 1),
c AS (SELECT month_date, sum(water_consumption_mgd) AS total_mgd FROM fact
      WHERE month_date IS NOT NULL GROUP BY 1)
SELECT w.month_date, mean_temp_f, rain_1h_total, weather_rows, total_mgd FROM w JOIN c USING (month_date)
"""
