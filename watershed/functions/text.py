"""Text normalisation used by keys, groupings and header cleaning."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from watershed.functions._col import as_col

# A signed decimal number with an optional exponent: '0.52', '-3', '1.20E+01'.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_NON_WORD = re.compile(r"\W+")


def analyte_key(c: Column | str) -> Column:
    """Analyte or unit text trimmed of blanks and lower-cased."""
    return F.lower(F.trim(as_col(c)))


def is_numeric_text(c: Column | str) -> Column:
    """Whether trimmed text is a decimal number, optionally with exponent."""
    return F.coalesce(F.trim(as_col(c)).rlike(NUMERIC_TEXT), F.lit(False))


def is_nondetect(c: Column | str) -> Column:
    """Whether a result reports a non-detect: ``'ND'`` or starts with ``<``."""
    t = F.trim(as_col(c))
    return F.coalesce((t == "ND") | t.startswith("<"), F.lit(False))


def zip5(c: Column | str) -> Column:
    """ZIP code with surrounding blanks removed, cut to five characters."""
    return F.substring(F.trim(as_col(c)), 1, 5)


def normalise_name(c: Column | str) -> Column:
    """Name trimmed, inner blank runs collapsed to one blank, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(as_col(c)), r" +", " "))


def sanitize_name(name: str) -> str:
    """Replace every run of non-word characters in a header with ``_``.

    Case, Unicode letters and underscores at the edges are kept:
    ``'Month Number (#)'`` gives ``'Month_Number_'``.
    """
    return _NON_WORD.sub("_", name)
