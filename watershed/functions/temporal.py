"""Text-to-time parsing and time-zone handling, free of the session zone.

All times are ``timestamp_ntz`` (wall clock without zone), so results do
not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from watershed.functions._col import as_col

# Month-first form seen in water-quality exports: M/D/YYYY with an
# optional H:MM or H:MM:SS time.
_MONTH_FIRST = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})(?:\s+(\d{1,2}):(\d{2})(?::(\d{2}))?)?\s*$"

LOCAL_ZONE = "America/Los_Angeles"

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _part(s: Column, i: int, default: int | None = None) -> Column:
    text = F.regexp_extract(s, _MONTH_FIRST, i)
    value = text.try_cast("int")
    if default is None:
        return value
    return F.when(text == "", F.lit(default)).otherwise(value)


def _month_first(s: Column) -> Column:
    return F.when(
        s.rlike(_MONTH_FIRST),
        F.try_make_timestamp_ntz(
            _part(s, 3), _part(s, 1), _part(s, 2),
            _part(s, 4, 0), _part(s, 5, 0), _part(s, 6, 0),
        ),
    )


def parse_wallclock(c: Column | str, strict: bool = True) -> Column:
    """Text as a zone-less timestamp.

    Accepts ISO ``YYYY-MM-DD[ HH:MM:SS[.ffffff]]`` (also with a ``T``) and
    month-first ``M/D/YYYY[ H:MM[:SS]]``. With ``strict`` a non-null value
    that fits neither fails the query; otherwise it becomes null.
    """
    s = as_col(c).cast("string")
    parsed = F.coalesce(s.try_cast("timestamp_ntz"), _month_first(s))
    if not strict:
        return parsed
    return F.when(
        s.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a timestamp: "), s)),
    ).otherwise(parsed)


def parse_date_text(c: Column | str, strict: bool = True) -> Column:
    """Text holding a date, possibly with a time part, as a ``date``.

    ``'2019-01-01T00:00:00.000'`` and ``'2019-01-01'`` both give 2019-01-01.
    """
    s = as_col(c).cast("string")
    parsed = F.coalesce(s.try_cast("date"), _month_first(s).cast("date"))
    if not strict:
        return parsed
    return F.when(
        s.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a date: "), s)),
    ).otherwise(parsed)


def strip_suffix_timestamp(c: Column | str) -> Column:
    """Drop the last three characters (a ``UTC`` suffix), trim and parse.

    ``'2020-01-01 08:00:00 +0000 UTC'`` gives 2020-01-01 08:00:00. The
    offset left over is ignored: the text is UTC wall-clock time. A value
    that holds no time fails the query.
    """
    s = as_col(c).cast("string")
    trimmed = F.trim(F.left(s, F.length(s) - F.lit(3)))
    date_and_time = F.substring_index(trimmed, " ", 2)
    parsed = F.coalesce(trimmed.try_cast("timestamp_ntz"), date_and_time.try_cast("timestamp_ntz"))
    return F.when(
        s.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("not a timestamp: "), s)),
    ).otherwise(parsed)


def utc_to_local(c: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """UTC wall clock to ``zone`` wall clock, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), as_col(c))


def epoch_to_utc(c: Column | str) -> Column:
    """Epoch seconds as UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", as_col(c).cast("bigint"), F.expr(_EPOCH))
