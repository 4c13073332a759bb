"""Fetch sources with a transport that serves made-up bodies for the test."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark import TaskContext

from watershed.jobs.fetch import fetch_current_weather
from watershed.operators.sinks import Target
from watershed.sources.fetch import Pace, recorded_responses, rest_records_source


AT_ONCE = Pace(per_second=1e6, backoff=0.0)


def fake_transport(url: str, timeout: float):
    # Invented responses for the test; no network is used.
    if "slow" in url:
        raise TimeoutError("made up")
    if "fail" in url:
        return 500, '{"error": "made up"}'
    if "geo" in url:
        return 200, json.dumps({"lat": 37.9, "lon": -122.3})
    if "weather" in url:
        return 200, json.dumps({"id": 1, "cod": 200, "main": {"temp": 288.0}})
    return 200, json.dumps([{"sector": "A", "n": "1"}, {"sector": "B"}])


def test_rest_records_source_fetches_each_url(spark):
    reqs = spark.createDataFrame([("d", "https://example.invalid/a"), ("d", "https://example.invalid/b")],
                                 "dataset string, request_url string")
    rows = rest_records_source(reqs, fake_transport, pace=AT_ONCE).collect()
    assert len(rows) == 2 and all(r.http_status == 200 and json.loads(r.body)[0]["sector"] == "A" for r in rows)


def test_rest_records_source_fails_on_http_error(spark):
    reqs = spark.createDataFrame([("d", "https://example.invalid/fail?appid=secret")],
                                 "dataset string, request_url string")
    with pytest.raises(Exception) as err:
        rest_records_source(reqs, fake_transport, pace=AT_ONCE).collect()
    assert "secret" not in str(err.value)


def test_many_urls_are_fetched_by_many_tasks(spark):
    urls = [(f"https://h{i % 2}.example.invalid/{i}",) for i in range(400)] + [(None,), ("https://h0.example.invalid/slow",)]

    def transport(url, timeout):
        return 200, str(TaskContext.get().partitionId())

    requests = spark.createDataFrame(urls, "request_url string").coalesce(1)
    rows = rest_records_source(requests, transport, fail_on_error=False, pace=AT_ONCE).collect()
    assert len({r.request_url for r in rows}) == 402 and len({r.body for r in rows if r.body}) >= 16
    assert {r.fetch_error for r in rows} == {None, "no URL"}
    slow = rest_records_source(requests.where("request_url like '%slow'"), fake_transport, fail_on_error=False, pace=AT_ONCE).collect()
    assert [(r.http_status, r.fetch_error) for r in slow] == [(None, "timeout")]


def test_a_host_is_asked_at_a_bounded_rate_and_again_after_a_fault(spark, tmp_path):
    def transport(url, timeout):
        with open(tmp_path / "times", "a") as f:
            f.write(f"{time.time()}\n")
        first = not (tmp_path / url[-1]).exists()
        (tmp_path / url[-1]).touch()
        return (503, "busy") if first else (200, "made up")

    requests = spark.createDataFrame([(f"https://example.invalid/{i}",) for i in range(8)], "request_url string")
    rows = rest_records_source(requests, transport, pace=Pace(per_second=10, lanes=2, backoff=0.0)).collect()
    times = sorted(map(float, (tmp_path / "times").read_text().split()))
    assert {r.http_status for r in rows} == {200} and len(times) == 16
    # Two lanes make one request each in 0.2 seconds.
    assert all(b - a > 0.15 for a, b in zip(times, times[2:]))


def logged_fetch(log):
    """The made-up answers, with a line in ``log`` for every request."""

    def transport(url, timeout):
        with open(log, "a") as f:
            f.write(url + "\n")
        return fake_transport(url, timeout)

    return lambda requests: rest_records_source(requests, transport, fail_on_error=False, pace=AT_ONCE)


def test_weather_is_fetched_once_landed_and_appended_once(spark, tmp_path):
    zips = spark.createDataFrame([(" 94804",), ("94801-1234",), ("94801",), ("fail1",), ("slow1",)], "zip_code string")
    log, clock = tmp_path / "log", dt.datetime(2025, 3, 3, 8)
    target, rejects = Target.at(str(tmp_path / "table")), Target.at(str(tmp_path / "rejects"))
    for run in ("a", "b"):
        fetch_current_weather(spark, zips, "https://example.invalid/geo?zip=%s", "https://example.invalid/weather?lat=%s&lon=%s",
                              logged_fetch(log), target, rejects, str(tmp_path / run), clock)
        # Both places share one observation, so it is requested once; the two that fail are asked three times each.
        assert len(log.read_text().split()) == (9 if run == "a" else 18)
    assert [(r.id, r.extracted_at) for r in target.read(spark).collect()] == [(1, clock)]
    landed = spark.read.parquet(str(tmp_path / "a" / "polls")).collect()
    assert {r.zip_code for r in landed} == {"94804", "94801", "fail1", "slow1"} and {r.extracted_at for r in landed} == {"2025-03-03 08:00:00"}
    assert {(r.zip_code, r.reason) for r in rejects.read(spark).collect()} == {("fail1", "http_status"), ("slow1", "timeout")}


def test_recorded_responses_answer_like_the_network(spark):
    known = spark.createDataFrame([("a", 200, "x"), ("b", 502, None)], "request_url string, http_status int, body string")
    asked = spark.createDataFrame([("a",), ("b",), ("c",)], "request_url string")
    assert {r.request_url: (r.http_status, r.body) for r in recorded_responses(known)(asked).collect()} == {
        "a": (200, "x"), "b": (502, None), "c": (404, None)}
