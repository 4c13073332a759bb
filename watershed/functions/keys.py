"""Row keys: the five-minute weather key and the calendar surrogate key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from watershed.functions._col import as_col

# Text that stands for a null field inside a surrogate key, and the
# separator between fields; both must match keys already published.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"
SURROGATE_SEPARATOR = "-"

# Text a missing value takes inside the weather row key.
ROW_KEY_NULL = "None"


def md5_row_key(first: Column | str, second: Column | str) -> Column:
    """Lower-case hex MD5 of two values' text joined with no separator.

    A null value hashes as ``'None'``. The first value is usually a
    response id (printed as decimal text), the second the extraction
    time exactly as landed. Note that ``(1, '23')`` and ``(12, '3')``
    collide; use :func:`surrogate_key` for new keys.
    """
    a = F.coalesce(as_col(first).cast("string"), F.lit(ROW_KEY_NULL))
    b = F.coalesce(as_col(second).cast("string"), F.lit(ROW_KEY_NULL))
    return F.md5(F.concat(a, b))


def surrogate_key(*fields: Column | str) -> Column:
    """MD5 of the fields as text joined by ``-``, nulls as a sentinel."""
    parts = [F.coalesce(as_col(f).cast("string"), F.lit(SURROGATE_NULL)) for f in fields]
    return F.md5(F.concat_ws(SURROGATE_SEPARATOR, *parts))
