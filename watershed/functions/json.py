"""JSON handling for current-weather responses and open-data pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from watershed.functions._col import as_col

# Top-level keys of a current-weather response, in response order.
WEATHER_KEYS = (
    "coord", "weather", "base", "main", "visibility", "wind", "rain",
    "clouds", "dt", "sys", "timezone", "id", "name", "cod",
)

# Keys whose values are nested objects or arrays, kept whole as JSON text.
WEATHER_NESTED = ("coord", "weather", "main", "wind", "rain", "clouds", "sys")

CORRUPT = "_corrupt_record"

# Every key is read as text: a string value gives its text and an object,
# array or number gives its JSON text, so no type clash can hide a row.
_BODY_SCHEMA = StructType(
    [StructField(k, StringType()) for k in WEATHER_KEYS] + [StructField(CORRUPT, StringType())]
)


def parse_weather_body(body: Column | str) -> Column:
    """Parse a response body into a struct of top-level values as text.

    A repeated key keeps its last value. ``_corrupt_record`` is set when
    the text is not one JSON object (truncated, an array, a scalar).
    """
    return F.from_json(as_col(body), _BODY_SCHEMA, {"mode": "PERMISSIVE",
                                                    "columnNameOfCorruptRecord": CORRUPT})


def poll_reject_reason(http_status: Column | str, body: Column | str, parsed: Column) -> Column:
    """Why a landed poll cannot be loaded, or null when it is valid.

    ``http_status`` when the status is not 200, ``no_body`` for a null
    body, ``bad_json`` when the body is not one JSON object and ``bad_cod``
    when the response's own ``cod`` is not 200.
    """
    status = as_col(http_status)
    # Anything after the object makes this an array of none or several.
    alone = F.json_array_length(F.concat(F.lit("["), as_col(body), F.lit("]"))) == 1
    return (
        F.when(status.isNull() | (status != 200), F.lit("http_status"))
        .when(as_col(body).isNull(), F.lit("no_body"))
        .when(parsed.isNull() | parsed[CORRUPT].isNotNull() | ~F.coalesce(alone, F.lit(False)),
              F.lit("bad_json"))
        .when(F.coalesce(parsed["cod"].try_cast("double") != 200, F.lit(True)), F.lit("bad_cod"))
    )


#: Stands before a number that is carried through a JSON parser as text.
_MARK = "\ue000"


def mark_numbers(c: Column | str) -> Column:
    """JSON text whose numbers are marked strings, so that a parser keeps them as written.

    Parsers read 1.50 and 1e3 as values and print them as 1.5 and 1000.0.
    ``unmark_numbers`` takes the marks out of what was parsed.
    """
    # Escaped backslashes and quotes are put aside, so that every quote left begins or ends a string.
    # Raw control characters do not occur in JSON.
    text = F.replace(F.replace(as_col(c), F.lit("\\\\"), F.lit("\x01")), F.lit('\\"'), F.lit("\x02"))
    cut = F.regexp_replace(text, r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\x03$2\x04")
    strings = F.replace(cut, F.lit("\x03\x04"), F.lit(""))
    marked = F.replace(F.replace(strings, F.lit("\x03"), F.lit(f'"{_MARK}')), F.lit("\x04"), F.lit('"'))
    return F.replace(F.replace(marked, F.lit("\x02"), F.lit('\\"')), F.lit("\x01"), F.lit("\\\\"))


def unmark_numbers(c: Column | str) -> Column:
    """Values or JSON text parsed from ``mark_numbers``, with all numbers as they were written."""
    return F.regexp_replace(F.regexp_replace(as_col(c), f'"{_MARK}([^"]*)"', "$1"), f"^{_MARK}", "")


def parse_json_columns(c: Column | str) -> Column:
    """JSON text parsed to a ``variant`` (fails on invalid JSON)."""
    return F.parse_json(as_col(c))


def json_array_records(body: Column | str) -> Column:
    """Elements of a JSON array body as JSON text, null if not an array.

    Numbers keep all digits, zeros and exponents as written.
    """
    text = as_col(body)
    return F.when(F.json_array_length(text).isNotNull(),
                  F.transform(F.from_json(mark_numbers(text), "array<string>"), unmark_numbers))
