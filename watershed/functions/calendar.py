"""Calendar expressions: month names, date parts, boundaries and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from watershed.functions._col import as_col

# English month names, January first; a month text must equal one exactly.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Width that month and day names are blank-padded to.
NAME_WIDTH = 9


def month_name_to_date(month: Column | str, year_date: Column | str) -> Column:
    """First day of the month named by ``month`` in ``year_date``'s year.

    The name must match exactly: ``'March'`` works, while ``'march'``,
    ``'Mar'``, ``'March '`` and null give null, as does a null year.
    """
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    position = F.array_position(names, as_col(month))
    month_number = F.when(position > 0, position.cast("int"))
    return F.make_date(F.year(as_col(year_date)), month_number, F.lit(1))


def date_parts(d: Column | str) -> dict[str, Column]:
    """Month, year, day, day of year, day of week (Sunday is 0) and quarter."""
    c = as_col(d)
    return {
        "month": F.month(c),
        "year": F.year(c),
        "day": F.dayofmonth(c),
        "day_of_year": F.dayofyear(c),
        "day_of_week": F.dayofweek(c) - 1,
        "quarter": F.quarter(c),
    }


def date_boundaries(d: Column | str) -> dict[str, Column]:
    """First of the month, Monday week start and the Sunday after it."""
    c = as_col(d)
    week_start = F.trunc(c, "week")
    return {
        "month_date": F.trunc(c, "month"),
        "week_start": week_start,
        "week_end": F.date_add(week_start, 6),
    }


def date_names(d: Column | str) -> dict[str, Column]:
    """English month and day names, blank-padded to nine characters."""
    c = as_col(d)
    return {
        "month_name": F.rpad(F.date_format(c, "MMMM"), NAME_WIDTH, " "),
        "day_name": F.rpad(F.date_format(c, "EEEE"), NAME_WIDTH, " "),
    }
