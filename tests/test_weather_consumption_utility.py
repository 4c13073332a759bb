from __future__ import annotations

import math

import numpy as np
import pytest

from tests.oracle import assert_matches_sql, duckdb_rows
from watershed.plans import consumption, utility, weather

EXACT = [
    (weather.run_weather_daily_summary, weather.WEATHER_DAILY_SUMMARY_SQL),
    (weather.run_weather_dry_spells, weather.WEATHER_DRY_SPELLS_SQL),
    (weather.run_weather_history_missing_hours, weather.WEATHER_HISTORY_MISSING_HOURS_SQL),
    (weather.run_weather_history_duplicates, weather.WEATHER_HISTORY_DUPLICATES_SQL),
    (weather.run_weather_temp_anomalies, weather.WEATHER_TEMP_ANOMALIES_SQL),
    (weather.run_weather_rolling_24h_mean, weather.WEATHER_ROLLING_24H_MEAN_SQL),
    (weather.run_weather_poll_rejects, weather.WEATHER_POLL_REJECTS_SQL),
    (consumption.run_consumption_sector_class_monthly, consumption.CONSUMPTION_SECTOR_CLASS_MONTHLY_SQL),
    (consumption.run_consumption_year_over_year, consumption.CONSUMPTION_YEAR_OVER_YEAR_SQL),
    (consumption.run_consumption_quarterly_calendar, consumption.CONSUMPTION_QUARTERLY_CALENDAR_SQL),
    (consumption.run_consumption_feed_conflicts, consumption.CONSUMPTION_FEED_CONFLICTS_SQL),
    (consumption.run_consumption_missing_months, consumption.CONSUMPTION_MISSING_MONTHS_SQL),
    (consumption.run_monthly_weather_vs_consumption, consumption.MONTHLY_WEATHER_VS_CONSUMPTION_SQL),
    (utility.run_utility_cost_per_unit_yearly, utility.UTILITY_COST_PER_UNIT_YEARLY_SQL),
    (utility.run_utility_annual_rollup, utility.UTILITY_ANNUAL_ROLLUP_SQL),
    (utility.run_utility_total_mismatch, utility.UTILITY_TOTAL_MISMATCH_SQL),
]


@pytest.mark.parametrize("run,sql", EXACT, ids=[r.__name__ for r, _ in EXACT])
def test_queries_match_sql(spark, sf001, odd_dir, run, sql):
    for folder in (sf001, odd_dir):
        assert_matches_sql(run(spark, folder), sql, folder)


def test_rolling_mean_buckets_do_not_change_results(spark, sf001):
    from watershed.session import read_raw
    hist = read_raw(spark, sf001, "weather_history")
    narrow = {tuple(r) for r in weather.weather_rolling_24h_mean(hist, bucket_seconds=86_400).collect()}
    wide = {tuple(r) for r in weather.weather_rolling_24h_mean(hist, bucket_seconds=10 ** 10).collect()}
    assert narrow == wide


def test_seasonal_regression_matches_numpy(spark, odd_dir):
    got = weather.run_weather_seasonal_regression(spark, odd_dir).collect()
    _, rows = duckdb_rows("SELECT DISTINCT * FROM weather_history", odd_dir)
    names, _ = duckdb_rows("SELECT * FROM weather_history LIMIT 0", odd_dir)
    i_lat, i_lon, i_dt, i_t = (names.index(c) for c in ("lat", "lon", "dt", "temp"))
    groups: dict = {}
    for r in rows:
        if r[i_t] is not None:
            groups.setdefault((r[i_lat], r[i_lon]), []).append((r[i_dt], r[i_t]))
    assert len(got) == sum(1 for g in groups.values() if len(g) >= 10)
    for r in got:
        data = np.array(groups[(r.lat, r.lon)], dtype=float)
        t = data[:, 0] / 86400
        x = np.column_stack([np.ones_like(t), np.sin(2 * np.pi * t / 365.25), np.cos(2 * np.pi * t / 365.25),
                             np.sin(2 * np.pi * t), np.cos(2 * np.pi * t)])
        coef, *_ = np.linalg.lstsq(x, data[:, 1], rcond=None)
        resid = data[:, 1] - x @ coef
        r2 = 1 - (resid ** 2).sum() / ((data[:, 1] - data[:, 1].mean()) ** 2).sum()
        assert r.rows == len(data)
        assert np.allclose([r.b0, r.b1, r.b2, r.b3, r.b4], coef, rtol=1e-6, atol=1e-6)
        assert math.isclose(r.r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def test_temperature_percentiles_within_rank_tolerance(spark, sf001):
    got = weather.run_weather_temp_percentiles_approx(spark, sf001).collect()
    _, rows = duckdb_rows("SELECT lat, lon, temp FROM (SELECT DISTINCT * FROM weather_history)", sf001)
    groups: dict = {}
    for lat, lon, t in rows:
        groups.setdefault((lat, lon), []).append(t)
    for r in got:
        values = sorted(v for v in groups[(r.lat, r.lon)] if v is not None)
        n = len(groups[(r.lat, r.lon)])
        assert r.rows == n
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(p * len(values))) for k in ranks) <= 0.01 * n


def test_forecast_covers_every_sector(spark, sf001):
    out = consumption.run_consumption_forecast(spark, sf001)
    fact = consumption._fact(spark, sf001).where(
        "sector IS NOT NULL AND month_date IS NOT NULL AND water_consumption_mgd IS NOT NULL")
    assert out.count() == fact.select("sector").distinct().count()
    assert out.where("forecast_mgd IS NULL OR forecast_month <= last_month").count() == 0
