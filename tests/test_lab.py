from __future__ import annotations

import math

import pytest

from tests.oracle import assert_matches_sql, duckdb_rows
from watershed.operators.transforms import distinct_rows
from watershed.plans import lab
from watershed.plans.profile import table_profile
from watershed.session import read_raw

EXACT = [
    (lab.run_lab_parameter_summary, lab.LAB_PARAMETER_SUMMARY_SQL),
    (lab.run_lab_nondetect_rate, lab.LAB_NONDETECT_RATE_SQL),
    (lab.run_lab_latest_result, lab.LAB_LATEST_RESULT_SQL),
    (lab.run_lab_exceedances, lab.LAB_EXCEEDANCES_SQL),
    (lab.run_lab_period_of_record, lab.LAB_PERIOD_OF_RECORD_SQL),
    (lab.run_period_of_record_reconcile, lab.PERIOD_OF_RECORD_RECONCILE_SQL),
    (lab.run_lab_orphan_stations, lab.LAB_ORPHAN_STATIONS_SQL),
    (lab.run_lab_duplicate_rows, lab.LAB_DUPLICATE_ROWS_SQL),
    (lab.run_county_parameter_year_cube, lab.COUNTY_PARAMETER_YEAR_CUBE_SQL),
    (lab.run_county_sampling_coverage, lab.COUNTY_SAMPLING_COVERAGE_SQL),
    (lab.run_field_daily_profile, lab.FIELD_DAILY_PROFILE_SQL),
    (lab.run_lab_yearly_trends, lab.LAB_YEARLY_TRENDS_SQL),
    (lab.run_lab_samples_with_field_conditions, lab.LAB_SAMPLES_WITH_FIELD_CONDITIONS_SQL),
]


@pytest.mark.parametrize("run,sql", EXACT, ids=[r.__name__ for r, _ in EXACT])
def test_lab_queries_match_sql(spark, sf001, odd_dir, run, sql):
    for folder in (sf001, odd_dir):
        assert_matches_sql(run(spark, folder), sql, folder)


def test_distinct_pairs_within_five_percent(spark, sf001):
    got = {r.county_name: r.approx_pairs for r in lab.run_lab_distinct_pairs_approx(spark, sf001).collect()}
    _, exact = duckdb_rows(
        "SELECT trim(county_name), count(DISTINCT (station_id, lower(trim(parameter)))) "
        "FROM wq_lab_results WHERE county_name IS NOT NULL GROUP BY 1", sf001)
    assert set(got) == {c for c, _ in exact}
    for county, n in exact:
        assert abs(got[county] - n) <= max(0.05 * n, 1 if n < 20 else 0)


def test_quantiles_within_rank_tolerance(spark, sf001):
    out = lab.run_lab_result_quantiles_approx(spark, sf001).collect()
    _, rows = duckdb_rows(
        "SELECT lower(trim(parameter)), lower(trim(units)), CAST(trim(result) AS DOUBLE) "
        "FROM (SELECT DISTINCT * FROM wq_lab_results) WHERE regexp_full_match(trim(result), "
        r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')", sf001)
    groups: dict = {}
    for p, u, v in rows:
        groups.setdefault((p, u), []).append(v)
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.parameter, r.units)])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_latest_result_tie_break(spark):
    rows = [
        (1, "Nitrate ", "2020-01-01 00:00:00", "A", "5"),
        (1, "nitrate", "2020-01-01 00:00:00", "B", "7"),
        (1, "NITRATE", "2020-01-01 00:00:00", "B", None),
        (1, "nitrate", "2019-01-01 00:00:00", "Z", "9"),
        (2, "x", None, "A", "1"),
    ]
    df = spark.createDataFrame(rows, "station_id bigint, parameter string, sample_date string, "
                                     "sample_code string, result string")
    out = [tuple(r) for r in lab.lab_latest_result(df).collect()]
    assert len(out) == 1 and out[0][3] == "B" and out[0][4] is None


def test_profile_matches_exact_counts(spark):
    rows = [(None, "", 1.5), (None, "  ", 1.5), (None, None, None), (None, "a", -2.0), (None, "A", 0.0)]
    table = spark.createDataFrame(rows, "none int, text string, number double")
    assert [tuple(r) for r in table_profile(table, "t").collect()] == [
        ("t", "none", 5, 5, 0, 0), ("t", "text", 5, 1, 2, 4), ("t", "number", 5, 1, 0, 3)]
    assert [tuple(r)[2:] for r in table_profile(table.limit(0), "t").collect()] == [(0, 0, 0, 0)] * 3
    many = table_profile(spark.range(100_000), "t").first()
    assert abs(many.approx_distinct - 100_000) < 5_000


@pytest.mark.parametrize("question", [lab.lab_nondetect_rate, lab.lab_parameter_summary, lab.lab_period_of_record,
                                      lab.county_parameter_year_cube, lab.lab_duplicate_rows])
def test_rows_are_spread_before_they_are_compared(spark, sf001, question):
    """No task keeps all rows of the file that it reads."""
    plan = question(read_raw(spark, sf001, "wq_lab_results"))._jdf.queryExecution().sparkPlan().toString()
    scan = plan.splitlines()[-1]
    assert "FileScan" in scan
    assert "Exchange" in plan.splitlines()[-2] or "Exchange" in plan.splitlines()[-3]


def test_equal_rows_meet_whatever_their_zero_and_missing_values(spark):
    rows = spark.createDataFrame([(0.0, None), (-0.0, None), (float("nan"), "a"), (float("nan"), "a"), (None, None)], "x double, y string")
    assert distinct_rows(rows).count() == 3
