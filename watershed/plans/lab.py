"""Laboratory and field water-quality analytics.

Most questions are asked of distinct rows ("exact repeats counted once"):
the full-row distinct spreads rows over tasks by the hash of the whole
row, so one station holding a large share of the rows never lands on one
task, and no task keeps a whole file's rows in memory. The per-group aggregates after it are
partial aggregates as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watershed.functions import analyte_key, is_nondetect, is_numeric_text, parse_wallclock
from watershed.operators.transforms import distinct_rows, spread_rows
from watershed.session import read_raw

# Limits tested by the exceedance report: analyte, unit and the value a
# result must stay at or below (all compared trimmed and lower-cased).
EXCEEDANCE_LIMITS = (
    ("dissolved nitrate", "mg/l", 10.0),
    ("total arsenic", "ug/l", 10.0),
    ("dissolved fluoride", "mg/l", 2.0),
)

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def numeric_result(c: Column | str = "result") -> Column:
    """The result as a double when its trimmed text is a number, else null."""
    t = F.trim(c if isinstance(c, Column) else F.col(c))
    return F.when(is_numeric_text(t), t.cast("double"))


def sample_time(c: str = "sample_date") -> Column:
    return parse_wallclock(c)


def lab_parameter_summary(lab: DataFrame) -> DataFrame:
    """Counts of numeric and non-detect results, and the numeric range and
    mean, per analyte and unit (both trimmed and lower-cased)."""
    rows = distinct_rows(lab).select(
        analyte_key("parameter").alias("parameter"),
        analyte_key("units").alias("units"),
        numeric_result().alias("value"),
        is_nondetect("result").alias("nd"),
    )
    return rows.groupBy("parameter", "units").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("value").alias("numeric_count"),
        F.count_if("nd").alias("nondetect_count"),
        F.min("value").alias("result_min"),
        F.max("value").alias("result_max"),
        F.avg("value").alias("result_mean"),
    )


def lab_nondetect_rate(lab: DataFrame) -> DataFrame:
    """Share of non-detect results per station and analyte."""
    rows = distinct_rows(lab).select(
        "station_id", analyte_key("parameter").alias("parameter"), is_nondetect("result").alias("nd"))
    return (
        rows.groupBy("station_id", "parameter")
        .agg(F.count(F.lit(1)).alias("results"), F.count_if("nd").alias("nondetects"))
        .withColumn("nondetect_rate", F.col("nondetects") / F.col("results"))
    )


def lab_latest_result(lab: DataFrame) -> DataFrame:
    """The latest result per station and analyte.

    Ties on the date go to the largest sample code, then the smallest
    result text (nulls lowest in both). Both steps are grouped aggregates
    over one scan, so a hot station is combined before the shuffle.
    """
    rows = lab.select(
        "station_id", analyte_key("parameter").alias("parameter"),
        sample_time().alias("sample_date"), "sample_code", "result",
    ).where(F.col("sample_date").isNotNull())
    smallest = F.min(F.struct(F.col("result").isNotNull(), "result"))["result"].alias("result")
    samples = rows.groupBy("station_id", "parameter", "sample_date", "sample_code").agg(smallest)
    latest = samples.groupBy("station_id", "parameter").agg(
        F.max(F.struct("sample_date", "sample_code", "result")).alias("r"))
    return latest.select("station_id", "parameter", "r.sample_date", "r.sample_code", "r.result")


def _limit_expr(param: Column, units: Column) -> Column:
    expr = None
    for analyte, unit, limit in EXCEEDANCE_LIMITS:
        cond = (param == analyte) & (units == unit)
        expr = F.when(cond, F.lit(limit)) if expr is None else expr.when(cond, F.lit(limit))
    return expr


def lab_exceedances(lab: DataFrame) -> DataFrame:
    """Results above fixed limits, per station, analyte and year."""
    rows = distinct_rows(lab).select(
        "station_id",
        analyte_key("parameter").alias("parameter"),
        analyte_key("units").alias("units"),
        numeric_result().alias("value"),
        F.year(sample_time()).alias("year"),
    )
    tested = rows.withColumn("limit", _limit_expr(F.col("parameter"), F.col("units"))).where(
        F.col("limit").isNotNull() & F.col("value").isNotNull() & F.col("year").isNotNull())
    return (
        tested.groupBy("station_id", "parameter", "year")
        .agg(
            F.count(F.lit(1)).alias("tested"),
            F.count_if(F.col("value") > F.col("limit")).alias("exceedances"),
            F.max("value").alias("max_result"),
        )
        .where(F.col("exceedances") > 0)
    )


def lab_period_of_record(lab: DataFrame) -> DataFrame:
    """Each station's sampling period and result count per analyte."""
    rows = distinct_rows(lab).select(
        "station_id", analyte_key("parameter").alias("parameter"), sample_time().alias("d"))
    return rows.groupBy("station_id", "parameter").agg(
        F.count(F.lit(1)).alias("sample_count"),
        F.min("d").alias("first_sample"),
        F.max("d").alias("last_sample"),
    )


def export_period_of_record(export: DataFrame) -> DataFrame:
    """The exported period of record aggregated per station and analyte."""
    rows = export.distinct().select(
        "station_id",
        analyte_key("parameter").alias("parameter"),
        "sample_count",
        parse_wallclock("sample_date_min").alias("dmin"),
        parse_wallclock("sample_date_max").alias("dmax"),
    )
    return rows.groupBy("station_id", "parameter").agg(
        F.sum("sample_count").alias("export_count"),
        F.min("dmin").alias("export_first"),
        F.max("dmax").alias("export_last"),
    )


def period_of_record_reconcile(export: DataFrame, lab: DataFrame) -> DataFrame:
    """Exported versus recomputed period of record, with a status per pair.

    Both sides are aggregated to one row per pair before the full outer
    join, so the join shuffles two small, evenly keyed inputs.
    """
    e = export_period_of_record(export).withColumn("_e", F.lit(True))
    lab_side = lab_period_of_record(lab).select(
        "station_id", "parameter",
        F.col("sample_count").alias("lab_count"),
        F.col("first_sample").alias("lab_first"),
        F.col("last_sample").alias("lab_last"),
        F.lit(True).alias("_l"),
    )
    j = e.join(lab_side, ["station_id", "parameter"], "full_outer")
    same = (
        F.col("export_count").eqNullSafe(F.col("lab_count"))
        & F.col("export_first").eqNullSafe(F.col("lab_first"))
        & F.col("export_last").eqNullSafe(F.col("lab_last"))
    )
    status = (
        F.when(F.col("_l").isNull(), "only_export")
        .when(F.col("_e").isNull(), "only_lab")
        .when(same, "match")
        .otherwise("differ")
    )
    return j.select(
        "station_id", "parameter",
        F.col("export_count").cast("bigint").alias("export_count"), "lab_count",
        "export_first", "lab_first", "export_last", "lab_last",
        status.alias("status"),
    )


def lab_orphan_stations(lab: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by lab results but absent from the station export.

    Lab rows are first reduced to one row per station (partial aggregate),
    then anti-joined with the distinct exported ids.
    """
    per_station = lab.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.min(sample_time()).alias("first_sample"))
    known = stations.select("station_id").distinct()
    return per_station.join(known, "station_id", "left_anti").where(F.col("station_id").isNotNull())


def lab_duplicate_rows(lab: DataFrame) -> DataFrame:
    """Stations with exactly repeated lab rows: rows, distinct rows, repeats."""
    cols = [F.col(f"`{c}`") for c in lab.columns]
    per_row = spread_rows(lab).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("station_id")
        .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_rows"))
        .where(F.col("duplicate_rows") > 0)
    )


CUBE_LEVELS = {0: "county_parameter_year", 1: "county_parameter", 3: "county", 7: "all"}


def county_parameter_year_cube(lab: DataFrame) -> DataFrame:
    """Result counts by county, analyte and year with rollup subtotals."""
    rows = distinct_rows(lab).select(
        F.trim("county_name").alias("county_name"),
        analyte_key("parameter").alias("parameter"),
        F.year(sample_time()).alias("year"),
    )
    level = F.col("_gid")
    name = None
    for gid, label in CUBE_LEVELS.items():
        name = F.when(level == gid, label) if name is None else name.when(level == gid, label)
    return (
        rows.rollup("county_name", "parameter", "year")
        .agg(F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_gid"))
        .select(name.alias("level"), "county_name", "parameter", "year", "row_count")
    )


def county_sampling_coverage(lab: DataFrame) -> DataFrame:
    """Stations, samples, analytes, rows and sampling years per county."""
    rows = distinct_rows(lab).where(F.col("county_name").isNotNull()).select(
        F.trim("county_name").alias("county_name"),
        "station_id",
        "sample_code",
        analyte_key("parameter").alias("parameter"),
        F.year(sample_time()).alias("year"),
    )
    return rows.groupBy("county_name").agg(
        F.count_distinct("station_id").alias("stations"),
        F.count_distinct("sample_code").alias("samples"),
        F.count_distinct("parameter").alias("parameters"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def lab_distinct_pairs_approx(lab: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct (station, analyte) pairs per county (HyperLogLog++)."""
    rows = lab.where(F.col("county_name").isNotNull()).select(
        F.trim("county_name").alias("county_name"),
        F.xxhash64("station_id", analyte_key("parameter")).alias("pair"),
    )
    return rows.groupBy("county_name").agg(
        F.approx_count_distinct("pair", rsd).cast("bigint").alias("approx_pairs"))


def lab_result_quantiles_approx(lab: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of numeric results per analyte
    and unit; the sketch's rank error is at most n / ``accuracy``."""
    rows = distinct_rows(lab).select(
        analyte_key("parameter").alias("parameter"),
        analyte_key("units").alias("units"),
        numeric_result().alias("value"),
    ).where(F.col("value").isNotNull())
    q = rows.groupBy("parameter", "units").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.95], accuracy).alias("_q"),
    )
    return q.select("parameter", "units", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def field_daily_profile(field: DataFrame) -> DataFrame:
    """Daily mean, minimum and maximum of numeric field readings per
    station, parameter and unit (parameter and unit as landed)."""
    rows = distinct_rows(field).where(
        F.col("fdr_result").isNotNull() & F.col("sample_date").isNotNull()
    ).select(
        "station_id",
        sample_time().cast("date").alias("sample_day"),
        "parameter",
        "uns_name",
        "fdr_result",
    )
    return rows.groupBy("station_id", "sample_day", "parameter", "uns_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("fdr_result").alias("result_mean"),
        F.min("fdr_result").alias("result_min"),
        F.max("fdr_result").alias("result_max"),
    )


# ------------------------------------------------------- query entry points


def lab_yearly_trends(lab: DataFrame) -> DataFrame:
    """Whether yearly median results rise or fall, per station, analyte and unit.

    The Mann-Kendall score ``s`` counts rising minus falling pairs of
    years, ``z`` standardises it with a correction for equal values, and
    ``slope`` is Sen's: the median change per year over all pairs. Results
    shrink to one value a year in partial aggregates; pairs are formed
    among a group's years only, whose number does not grow with the data.
    """
    rows = distinct_rows(lab).select(
        "station_id", analyte_key("parameter").alias("parameter"), analyte_key("units").alias("units"),
        F.year(sample_time()).alias("year"), numeric_result().alias("value"),
    ).where(F.col("year").isNotNull() & F.col("value").isNotNull())
    group = ("station_id", "parameter", "units")
    yearly = rows.groupBy(*group, "year").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").alias("value"))
    series = yearly.groupBy(*group).agg(F.collect_list(F.struct("year", "value")).alias("series")).where(F.size("series") > 1)

    def later(a: Column) -> Column:
        return F.transform(F.filter("series", lambda b: b["year"] > a["year"]), lambda b: F.struct(
            F.when(b["value"] > a["value"], 1).when(b["value"] < a["value"], -1).otherwise(0).alias("sign"),
            ((b["value"] - a["value"]) / (b["year"] - a["year"])).alias("slope")))

    def spread(n: Column) -> Column:
        return n * (n - 1) * (2 * n + 5)

    pairs = series.withColumn("pairs", F.flatten(F.transform("series", later)))
    values = F.col("series.value")
    ties = F.transform(F.array_distinct(values), lambda v: spread(F.size(F.filter(values, lambda x: x == v)).cast("long")))
    scored = pairs.select(
        *group, F.size("series").cast("long").alias("years"),
        F.aggregate("pairs.sign", F.lit(0).cast("long"), lambda total, x: total + x).alias("s"),
        F.aggregate(ties, F.lit(0).cast("long"), lambda total, x: total + x).alias("ties"),
        F.array_sort("pairs.slope").alias("slopes"))
    variance = (spread(F.col("years")) - F.col("ties")) / 18
    half = F.size("slopes") / 2
    return scored.select(
        *group, "years", "s",
        F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt(variance)).alias("z"),
        ((F.element_at("slopes", F.ceil(half).cast("int")) + F.element_at("slopes", F.floor(half + 1).cast("int"))) / 2).alias("slope"))


def _field_conditions(field: DataFrame) -> DataFrame:
    """Mean water temperature and pH of each station and time, each with its time."""
    kind = analyte_key("parameter")
    readings = field.where(F.col("fdr_result").isNotNull() & kind.isin("watertemperature", "ph")).distinct().select(
        "station_id", sample_time().alias("at"), kind.alias("kind"), "fdr_result").where(F.col("at").isNotNull())
    means = readings.groupBy("station_id", "at").agg(
        F.avg(F.when(F.col("kind") == "watertemperature", F.col("fdr_result"))).alias("temperature"),
        F.avg(F.when(F.col("kind") == "ph", F.col("fdr_result"))).alias("ph"))
    return means.select("station_id", "at", *[
        F.when(F.col(c).isNotNull(), F.struct("at", F.col(c).alias("value"))).alias(c) for c in ("temperature", "ph")])


def lab_samples_with_field_conditions(lab: DataFrame, field: DataFrame) -> DataFrame:
    """Every laboratory sample with the latest field temperature and pH up to its time.

    Samples and readings are lined up within one station's day. What a day
    starts with comes from a second, much smaller line-up of whole days,
    so a station that holds much of the data is still split by day.
    """
    samples = lab.select("station_id", "sample_code", sample_time().alias("at")).where(F.col("at").isNotNull()).distinct()
    line = samples.withColumn("sample", F.lit(True)).unionByName(
        _field_conditions(field), allowMissingColumns=True).withColumn("day", F.to_date("at"))
    kinds = ("temperature", "ph")
    before = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = line.groupBy("station_id", "day").agg(*[F.max(c).alias(c) for c in kinds]).select(
        "station_id", "day", *[F.last(c, ignorenulls=True).over(before).alias(f"earlier_{c}") for c in kinds])
    # Ordering by time alone lets a reading count for samples taken at the same moment.
    so_far = Window.partitionBy("station_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = line.select("station_id", "day", "sample_code", "at", "sample",
                        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in kinds]).where("sample")
    both = known.join(opening, ["station_id", "day"], "left")
    temperature, ph = (F.coalesce(c, f"earlier_{c}") for c in kinds)
    return both.select(
        "station_id", "sample_code", F.col("at").alias("sample_date"),
        temperature["at"].alias("temperature_date"), temperature["value"].alias("water_temperature"),
        ph["at"].alias("ph_date"), ph["value"].alias("ph"))


def _lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "wq_lab_results")


def run_lab_parameter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_parameter_summary(_lab(spark, data_dir))


def run_lab_nondetect_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_nondetect_rate(_lab(spark, data_dir))


def run_lab_latest_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_latest_result(_lab(spark, data_dir))


def run_lab_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_exceedances(_lab(spark, data_dir))


def run_lab_period_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_period_of_record(_lab(spark, data_dir))


def run_period_of_record_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_of_record_reconcile(read_raw(spark, data_dir, "wq_period_of_record"), _lab(spark, data_dir))


def run_lab_orphan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_orphan_stations(_lab(spark, data_dir), read_raw(spark, data_dir, "wq_stations"))


def run_lab_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_duplicate_rows(_lab(spark, data_dir))


def run_county_parameter_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_parameter_year_cube(_lab(spark, data_dir))


def run_county_sampling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_sampling_coverage(_lab(spark, data_dir))


def run_lab_distinct_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_distinct_pairs_approx(_lab(spark, data_dir))


def run_lab_result_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_result_quantiles_approx(_lab(spark, data_dir))


def run_lab_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_yearly_trends(_lab(spark, data_dir))


def run_lab_samples_with_field_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_samples_with_field_conditions(_lab(spark, data_dir), read_raw(spark, data_dir, "wq_field_results"))


def run_field_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_daily_profile(read_raw(spark, data_dir, "wq_field_results"))


# ---------------------------------------------------------- reference SQL
# DuckDB statements of the same questions over the raw tables, used by the
# tests as an independent check of the DataFrame plans above.

_TS = "COALESCE(try_cast({c} AS TIMESTAMP), try_strptime({c}, '%m/%d/%Y %H:%M'))"
_NUM = (r"CASE WHEN regexp_full_match(trim(result), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
        " THEN CAST(trim(result) AS DOUBLE) END")
_ND = "coalesce(trim(result) = 'ND' OR starts_with(trim(result), '<'), false)"

LAB_PARAMETER_SUMMARY_SQL = f"""
SELECT lower(trim(parameter)) AS parameter, lower(trim(units)) AS units,
       count(*) AS row_count, count({_NUM}) AS numeric_count,
       count(*) FILTER (WHERE {_ND}) AS nondetect_count,
       min({_NUM}) AS result_min, max({_NUM}) AS result_max, avg({_NUM}) AS result_mean
FROM (SELECT DISTINCT * FROM wq_lab_results)
GROUP BY 1, 2
"""

LAB_NONDETECT_RATE_SQL = f"""
SELECT station_id, lower(trim(parameter)) AS parameter, count(*) AS results,
       count(*) FILTER (WHERE {_ND}) AS nondetects,
       (count(*) FILTER (WHERE {_ND}))::DOUBLE / count(*) AS nondetect_rate
FROM (SELECT DISTINCT * FROM wq_lab_results)
GROUP BY 1, 2
"""

LAB_LATEST_RESULT_SQL = f"""
SELECT station_id, parameter, sample_date, sample_code, result FROM (
    SELECT station_id, lower(trim(parameter)) AS parameter, {_TS.format(c='sample_date')} AS sample_date,
           sample_code, result,
           row_number() OVER (PARTITION BY station_id, lower(trim(parameter))
                              ORDER BY {_TS.format(c='sample_date')} DESC, sample_code DESC NULLS LAST,
                                       result ASC NULLS FIRST) AS rn
    FROM wq_lab_results WHERE sample_date IS NOT NULL
) WHERE rn = 1
"""

LAB_EXCEEDANCES_SQL = f"""
WITH r AS (
    SELECT station_id, lower(trim(parameter)) AS parameter, lower(trim(units)) AS units,
           {_NUM} AS value, CAST(year({_TS.format(c='sample_date')}) AS INTEGER) AS year
    FROM (SELECT DISTINCT * FROM wq_lab_results)
), t AS (
    SELECT *, CASE WHEN parameter = 'dissolved nitrate' AND units = 'mg/l' THEN 10.0
                   WHEN parameter = 'total arsenic' AND units = 'ug/l' THEN 10.0
                   WHEN parameter = 'dissolved fluoride' AND units = 'mg/l' THEN 2.0 END AS lim
    FROM r
)
SELECT station_id, parameter, year, count(*) AS tested,
       count(*) FILTER (WHERE value > lim) AS exceedances, max(value) AS max_result
FROM t WHERE lim IS NOT NULL AND value IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE value > lim) > 0
"""

LAB_PERIOD_OF_RECORD_SQL = f"""
SELECT station_id, lower(trim(parameter)) AS parameter, count(*) AS sample_count,
       min({_TS.format(c='sample_date')}) AS first_sample, max({_TS.format(c='sample_date')}) AS last_sample
FROM (SELECT DISTINCT * FROM wq_lab_results)
GROUP BY 1, 2
"""

PERIOD_OF_RECORD_RECONCILE_SQL = f"""
WITH e AS (
    SELECT station_id, lower(trim(parameter)) AS parameter, sum(sample_count)::BIGINT AS export_count,
           min({_TS.format(c='sample_date_min')}) AS export_first,
           max({_TS.format(c='sample_date_max')}) AS export_last
    FROM (SELECT DISTINCT * FROM wq_period_of_record) GROUP BY 1, 2
), l AS ({LAB_PERIOD_OF_RECORD_SQL})
SELECT coalesce(e.station_id, l.station_id) AS station_id, coalesce(e.parameter, l.parameter) AS parameter,
       export_count, l.sample_count AS lab_count, export_first, l.first_sample AS lab_first,
       export_last, l.last_sample AS lab_last,
       CASE WHEN l.station_id IS NULL THEN 'only_export' WHEN e.station_id IS NULL THEN 'only_lab'
            WHEN export_count IS NOT DISTINCT FROM l.sample_count
             AND export_first IS NOT DISTINCT FROM l.first_sample
             AND export_last IS NOT DISTINCT FROM l.last_sample THEN 'match' ELSE 'differ' END AS status
FROM e FULL OUTER JOIN l ON e.station_id = l.station_id AND e.parameter = l.parameter
"""

LAB_ORPHAN_STATIONS_SQL = f"""
SELECT station_id, count(*) AS row_count, min({_TS.format(c='sample_date')}) AS first_sample
FROM wq_lab_results
WHERE station_id NOT IN (SELECT station_id FROM wq_stations WHERE station_id IS NOT NULL)
GROUP BY 1
"""

LAB_DUPLICATE_ROWS_SQL = """
SELECT station_id, sum(n)::BIGINT AS row_count, count(*) AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS duplicate_rows
FROM (SELECT *, count(*) AS n FROM wq_lab_results GROUP BY ALL)
GROUP BY 1 HAVING sum(n) > count(*)
"""

COUNTY_PARAMETER_YEAR_CUBE_SQL = f"""
SELECT CASE grouping(county_name, parameter, year)
         WHEN 0 THEN 'county_parameter_year' WHEN 1 THEN 'county_parameter'
         WHEN 3 THEN 'county' WHEN 7 THEN 'all' END AS level,
       county_name, parameter, year, count(*) AS row_count
FROM (SELECT trim(county_name) AS county_name, lower(trim(parameter)) AS parameter,
             CAST(year({_TS.format(c='sample_date')}) AS INTEGER) AS year
      FROM (SELECT DISTINCT * FROM wq_lab_results))
GROUP BY ROLLUP (county_name, parameter, year)
"""

COUNTY_SAMPLING_COVERAGE_SQL = f"""
SELECT trim(county_name) AS county_name, count(DISTINCT station_id) AS stations,
       count(DISTINCT sample_code) AS samples, count(DISTINCT lower(trim(parameter))) AS parameters,
       count(*) AS row_count,
       CAST(min(year({_TS.format(c='sample_date')})) AS INTEGER) AS first_year,
       CAST(max(year({_TS.format(c='sample_date')})) AS INTEGER) AS last_year
FROM (SELECT DISTINCT * FROM wq_lab_results) WHERE county_name IS NOT NULL
GROUP BY 1
"""

FIELD_DAILY_PROFILE_SQL = f"""
SELECT station_id, CAST({_TS.format(c='sample_date')} AS DATE) AS sample_day, parameter, uns_name,
       count(*) AS readings, avg(fdr_result) AS result_mean, min(fdr_result) AS result_min,
       max(fdr_result) AS result_max
FROM (SELECT DISTINCT * FROM wq_field_results)
WHERE fdr_result IS NOT NULL AND sample_date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

LAB_YEARLY_TRENDS_SQL = f"""
WITH yearly AS (
  SELECT station_id, lower(trim(parameter)) AS parameter, lower(trim(units)) AS units,
         year({_TS.format(c="sample_date")}) AS year, quantile_disc({_NUM}, 0.5) AS value
  FROM (SELECT DISTINCT * FROM wq_lab_results)
  WHERE {_TS.format(c="sample_date")} IS NOT NULL AND {_NUM} IS NOT NULL GROUP BY 1, 2, 3, 4),
ties AS (SELECT station_id, parameter, units, sum(t)::BIGINT AS years, sum(t * (t - 1) * (2 * t + 5)) AS tied
         FROM (SELECT station_id, parameter, units, value, count(*) AS t FROM yearly GROUP BY ALL) GROUP BY 1, 2, 3),
pairs AS (SELECT a.station_id, a.parameter, a.units, sum(sign(b.value - a.value))::BIGINT AS s,
                 median((b.value - a.value) / (b.year - a.year)) AS slope
          FROM yearly a JOIN yearly b ON a.station_id = b.station_id AND a.parameter = b.parameter
               AND a.units IS NOT DISTINCT FROM b.units AND b.year > a.year GROUP BY 1, 2, 3)
SELECT p.station_id, p.parameter, p.units, years, s,
       CASE WHEN s = 0 THEN 0.0 ELSE (s - sign(s)) / sqrt((years * (years - 1) * (2 * years + 5) - tied) / 18.0) END AS z, slope
FROM pairs p JOIN ties t ON p.station_id = t.station_id AND p.parameter = t.parameter AND p.units IS NOT DISTINCT FROM t.units
"""

LAB_SAMPLES_WITH_FIELD_CONDITIONS_SQL = f"""
WITH samples AS (SELECT DISTINCT station_id, sample_code, {_TS.format(c="sample_date")} AS sample_date
                 FROM wq_lab_results WHERE {_TS.format(c="sample_date")} IS NOT NULL),
readings AS (SELECT station_id, lower(trim(parameter)) AS kind, {_TS.format(c="sample_date")} AS read_at, avg(fdr_result) AS value
             FROM (SELECT DISTINCT * FROM wq_field_results) WHERE fdr_result IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.station_id, s.sample_code, s.sample_date, t.read_at AS temperature_date, t.value AS water_temperature,
       p.read_at AS ph_date, p.value AS ph
FROM samples s
ASOF LEFT JOIN (SELECT * FROM readings WHERE kind = 'watertemperature' AND read_at IS NOT NULL) t
  ON s.station_id = t.station_id AND s.sample_date >= t.read_at
ASOF LEFT JOIN (SELECT * FROM readings WHERE kind = 'ph' AND read_at IS NOT NULL) p
  ON s.station_id = p.station_id AND s.sample_date >= p.read_at
"""
