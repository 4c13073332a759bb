"""Column expressions shared by the staging models, marts and jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage codegen with no Python per row.
"""

from watershed.functions.casts import (
    decimal_text,
    round_half_even_int,
    to_smallint,
)
from watershed.functions.temporal import (
    epoch_to_utc,
    parse_date_text,
    parse_wallclock,
    strip_suffix_timestamp,
    utc_to_local,
)
from watershed.functions.keys import md5_row_key, surrogate_key
from watershed.functions.calendar import (
    date_boundaries,
    date_names,
    date_parts,
    month_name_to_date,
)
from watershed.functions.text import (
    analyte_key,
    is_nondetect,
    is_numeric_text,
    normalise_name,
    sanitize_name,
    zip5,
)
from watershed.functions.geo import EARTH_RADIUS_KM, haversine_km
from watershed.functions.json import (
    json_array_records,
    mark_numbers,
    parse_json_columns,
    parse_weather_body,
    poll_reject_reason,
    unmark_numbers,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "analyte_key",
    "date_boundaries",
    "date_names",
    "date_parts",
    "decimal_text",
    "epoch_to_utc",
    "haversine_km",
    "is_nondetect",
    "json_array_records",
    "mark_numbers",
    "parse_json_columns",
    "parse_weather_body",
    "poll_reject_reason",
    "unmark_numbers",
    "is_numeric_text",
    "md5_row_key",
    "month_name_to_date",
    "normalise_name",
    "parse_date_text",
    "parse_wallclock",
    "round_half_even_int",
    "sanitize_name",
    "strip_suffix_timestamp",
    "surrogate_key",
    "to_smallint",
    "utc_to_local",
    "zip5",
]
