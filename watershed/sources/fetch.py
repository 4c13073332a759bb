"""HTTP fetches run on executors, and their replay from recorded responses.

The transport is injected: a function ``(url, timeout) -> (status, body)``.
The default uses the standard library; tests pass one that serves
recorded bodies. Requests are dealt to many tasks, which ask every host at
a bounded rate and try again after passing faults. The bodies are meant to
be landed (written) before anything parses them, so a recomputed stage
never fetches twice.
"""

from __future__ import annotations

import datetime as dt
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

Transport = Callable[[str, float], tuple[int, str]]
#: Adds ``http_status``, ``body``, ``fetched_at`` and ``fetch_error`` to a table of requests.
Fetch = Callable[[DataFrame], DataFrame]

OPEN_DATA_TIMEOUT = 10.0
WEATHER_TIMEOUT = 5.0
#: Statuses after which the same request may succeed a little later.
PASSING_FAULTS = frozenset({408, 425, 429, 500, 502, 503, 504})


class FetchError(RuntimeError):
    """An HTTP error status or a failed connection."""


@dataclass(frozen=True)
class Pace:
    """How fast hosts are asked, and how often again.

    A host gets at most ``per_second`` requests a second from the whole
    cluster: its URLs are dealt to ``lanes`` tasks, each of which keeps to
    its share. A request that fails in passing is made up to ``attempts``
    times, after ``backoff`` seconds, then twice as many, and so on.
    """

    per_second: float = 20.0
    lanes: int = 16
    attempts: int = 3
    backoff: float = 1.0


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` with the standard library; returns status and body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def _redact(url: str) -> str:
    parts = urllib.parse.urlsplit(url)
    query = [(k, "***" if k.lower() in ("appid", "apikey", "api_key", "key") else v)
             for k, v in urllib.parse.parse_qsl(parts.query)]
    return urllib.parse.urlunsplit(parts._replace(query=urllib.parse.urlencode(query)))


def _ask(transport: Transport, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """Status and body, or the reason why there are none."""
    try:
        return *transport(url, timeout), None
    except (OSError, http.client.HTTPException, ValueError) as e:
        cause = e.reason if isinstance(e, urllib.error.URLError) and isinstance(e.reason, Exception) else e
        return None, None, "timeout" if isinstance(cause, TimeoutError) else f"connection: {type(cause).__name__}"


def _fetcher(transport: Transport, timeout: float, fail_on_error: bool, pace: Pace):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_at: dict[str, float] = {}  # when each host may be asked again

        def answer(url: str | None) -> tuple[int | None, str | None, str | None]:
            if url is None:
                return None, None, "no URL"
            host = urllib.parse.urlsplit(url).netloc
            for attempt in range(pace.attempts):
                if attempt:
                    time.sleep(pace.backoff * 2 ** (attempt - 1))
                time.sleep(max(0.0, free_at.get(host, 0.0) - time.monotonic()))
                free_at[host] = time.monotonic() + pace.lanes / pace.per_second
                status, body, error = _ask(transport, url, timeout)
                if error is None and status not in PASSING_FAULTS:
                    break
            if fail_on_error and (error or status >= 400):
                raise FetchError(f"{error or f'HTTP {status}'} from {_redact(url)}")
            return status, body, error

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                status, body, error = answer(row.column("request_url")[0].as_py())
                yield pa.RecordBatch.from_arrays(
                    [*row.columns, pa.array([status], pa.int32()), pa.array([body], pa.string()),
                     pa.array([dt.datetime.now()], pa.timestamp("us")), pa.array([error], pa.string())],
                    [*row.schema.names, "http_status", "body", "fetched_at", "fetch_error"])
    return fetch


def rest_records_source(requests: DataFrame, transport: Transport = urllib_transport,
                        timeout: float = OPEN_DATA_TIMEOUT, fail_on_error: bool = True,
                        pace: Pace = Pace(), tasks: int | None = None) -> DataFrame:
    """Fetch every ``request_url`` and return it with status, body and time.

    ``requests`` needs ``request_url`` (other columns, such as
    ``dataset``, pass through). A request without an answer, after all
    attempts, has a null status and the reason in ``fetch_error``:
    ``timeout``, ``connection: ...`` or ``no URL``. Such a request or an
    HTTP error fails the job unless ``fail_on_error`` is off. Requests are
    dealt to ``tasks`` tasks, by default two for each core, at least
    ``pace.lanes``.
    """
    tasks = max(pace.lanes, tasks or 2 * requests.sparkSession.sparkContext.defaultParallelism)
    host = F.xxhash64(F.regexp_extract("request_url", r"^[a-zA-Z]+://([^/?#]*)", 1))
    lane = F.pmod(F.xxhash64("request_url"), F.lit(pace.lanes))
    # The lanes of a host lie in tasks of their own, so that each can keep the time.
    task = F.pmod(F.pmod(host, F.lit(tasks)) + lane, F.lit(tasks)).cast("int")
    dealt = requests.repartitionById(tasks, F.coalesce(task, F.lit(0)))
    schema = StructType(list(requests.schema.fields) + [
        StructField("http_status", IntegerType()), StructField("body", StringType()),
        StructField("fetched_at", TimestampNTZType()), StructField("fetch_error", StringType())])
    return dealt.mapInArrow(_fetcher(transport, timeout, fail_on_error, pace), schema)


def recorded_responses(responses: DataFrame) -> Fetch:
    """Answer requests from recorded responses instead of the network.

    ``responses`` holds ``request_url``, ``http_status`` and ``body``, one
    row for each URL, so that a past run can be repeated. A URL that was
    not recorded answers 404.
    """
    known = responses.select("request_url", "http_status", "body", F.lit(True).alias("_known"))

    def fetch(requests: DataFrame) -> DataFrame:
        return requests.join(known, "request_url", "left").withColumns({
            "http_status": F.when(F.col("_known"), F.col("http_status")).otherwise(404),
            "fetched_at": F.localtimestamp(),
            "fetch_error": F.lit(None).cast("string"),
        }).drop("_known")

    return fetch


def clock_text(c: Column | str) -> Column:
    """A wall-clock time as text, with its fraction only when there is one."""
    fraction = F.date_format(c, "SSSSSS")
    return F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.when(fraction == "000000", "").otherwise(F.concat(F.lit("."), fraction)))
