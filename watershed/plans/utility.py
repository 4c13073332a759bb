"""Municipal utility-bill analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.functions import parse_date_text
from watershed.session import read_raw

MISMATCH_TOLERANCE = 0.005


def _bills(usage: DataFrame) -> DataFrame:
    return usage.distinct().where(F.col("month").isNotNull()).withColumn(
        "year", F.year(parse_date_text("month")))


def _ratio(num: str, den: str):
    both = F.col(num).isNotNull() & F.col(den).isNotNull()
    n = F.sum(F.when(both, F.col(num)))
    d = F.sum(F.when(both, F.col(den)))
    return F.when(d != 0, n / d)


def utility_cost_per_unit_yearly(usage: DataFrame) -> DataFrame:
    """Yearly electricity and water use, cost and unit cost per facility."""
    return _bills(usage).groupBy("facility_id", "year").agg(
        F.sum("electricity_use_kwh").alias("electricity_use_kwh"),
        F.sum("electricity_cost").alias("electricity_cost"),
        _ratio("electricity_cost", "electricity_use_kwh").alias("cost_per_kwh"),
        F.sum("water_use_ccf").alias("water_use_ccf"),
        F.sum("water_cost").alias("water_cost"),
        _ratio("water_cost", "water_use_ccf").alias("cost_per_ccf"),
    )


ROLLUP_LEVELS = {0: "facility", 1: "year", 3: "all"}


def utility_annual_rollup(usage: DataFrame) -> DataFrame:
    """Total cost by facility and year, with per-year and grand totals."""
    gid = F.col("_gid")
    level = F.when(gid == 0, ROLLUP_LEVELS[0]).when(gid == 1, ROLLUP_LEVELS[1]).when(gid == 3, ROLLUP_LEVELS[3])
    agg = _bills(usage).rollup("year", "facility_id").agg(
        F.sum("total_utility_cost").alias("total_cost"),
        F.count(F.lit(1)).alias("row_count"),
        F.grouping_id().alias("_gid"))
    return agg.select(level.alias("level"), "facility_id", "year", "total_cost", "row_count")


def utility_total_mismatch(usage: DataFrame, tolerance: float = MISMATCH_TOLERANCE) -> DataFrame:
    """Bills whose total differs from electricity + gas + water by more than
    ``tolerance``."""
    parts = F.col("electricity_cost") + F.col("natural_gas_cost") + F.col("water_cost")
    rows = usage.distinct().where(
        F.col("month").isNotNull() & F.col("electricity_cost").isNotNull()
        & F.col("natural_gas_cost").isNotNull() & F.col("water_cost").isNotNull()
        & F.col("total_utility_cost").isNotNull())
    return rows.select(
        "facility_id", "month", parts.alias("parts_sum"), "total_utility_cost",
        (F.col("total_utility_cost") - parts).alias("difference"),
    ).where(F.abs(F.col("difference")) > tolerance)


def run_utility_cost_per_unit_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return utility_cost_per_unit_yearly(read_raw(spark, data_dir, "utility_usage"))


def run_utility_annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return utility_annual_rollup(read_raw(spark, data_dir, "utility_usage"))


def run_utility_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return utility_total_mismatch(read_raw(spark, data_dir, "utility_usage"))


# ---------------------------------------------------------- reference SQL

_BILLS = ("(SELECT *, CAST(year(CAST(CAST(month AS TIMESTAMP) AS DATE)) AS INTEGER) AS year "
          "FROM (SELECT DISTINCT * FROM utility_usage) WHERE month IS NOT NULL)")

UTILITY_COST_PER_UNIT_YEARLY_SQL = f"""
SELECT facility_id, year, sum(electricity_use_kwh) AS electricity_use_kwh,
       sum(electricity_cost) AS electricity_cost,
       CASE WHEN sum(electricity_use_kwh) FILTER (WHERE electricity_cost IS NOT NULL) <> 0 THEN
         sum(electricity_cost) FILTER (WHERE electricity_use_kwh IS NOT NULL)
         / sum(electricity_use_kwh) FILTER (WHERE electricity_cost IS NOT NULL) END AS cost_per_kwh,
       sum(water_use_ccf) AS water_use_ccf, sum(water_cost) AS water_cost,
       CASE WHEN sum(water_use_ccf) FILTER (WHERE water_cost IS NOT NULL) <> 0 THEN
         sum(water_cost) FILTER (WHERE water_use_ccf IS NOT NULL)
         / sum(water_use_ccf) FILTER (WHERE water_cost IS NOT NULL) END AS cost_per_ccf
FROM {_BILLS} GROUP BY 1, 2
"""

UTILITY_ANNUAL_ROLLUP_SQL = f"""
SELECT CASE grouping(year, facility_id) WHEN 0 THEN 'facility' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       facility_id, year, sum(total_utility_cost) AS total_cost, count(*) AS row_count
FROM {_BILLS} GROUP BY ROLLUP (year, facility_id)
"""

UTILITY_TOTAL_MISMATCH_SQL = """
SELECT facility_id, month, electricity_cost + natural_gas_cost + water_cost AS parts_sum,
       total_utility_cost, total_utility_cost - (electricity_cost + natural_gas_cost + water_cost) AS difference
FROM (SELECT DISTINCT * FROM utility_usage)
WHERE month IS NOT NULL AND electricity_cost IS NOT NULL AND natural_gas_cost IS NOT NULL
  AND water_cost IS NOT NULL AND total_utility_cost IS NOT NULL
  AND abs(total_utility_cost - (electricity_cost + natural_gas_cost + water_cost)) > 0.005
"""
