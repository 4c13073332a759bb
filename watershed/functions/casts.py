"""Numeric casts with the rounding and printing rules of the staging layer.

Spark's defaults differ from what the models promise in two places:

* a double cast to ``int`` truncates (3.5 becomes 3), whereas the staged
  measures round to the nearest whole number with halves to even;
* a double cast to ``string`` prints ``15.0``, ``1.0E7`` or ``1.0E-4``,
  whereas staged text is plain decimal with no ``.0`` on whole values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from watershed.functions._col import as_col


def decimal_text(c: Column | str, dtype: DataType | None = None) -> Column:
    """Value as plain decimal text: no exponent and no trailing ``.0``.

    For doubles the digits are those of the shortest representation, so
    ``10000.0`` gives ``'10000'``, ``0.0001`` gives ``'0.0001'`` and
    ``-122.3477`` stays ``'-122.3477'``. Integer columns print as usual.
    NaN and infinities print as ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    col = as_col(c)
    if dtype is not None and not isinstance(dtype, (DoubleType, FloatType)):
        return col.cast("string")
    d = col.cast("double")
    plain = d.cast("string")
    # Only the few values printed with an exponent are spelled out, which takes far longer than a cast.
    return (
        F.when(d == 0, F.lit("0"))
        .when(plain.contains("E"), _without_exponent(d))
        .when(plain.endswith(".0"), F.left(plain, F.length(plain) - 2))
        .otherwise(plain)
    )


def _without_exponent(d: Column) -> Column:
    """Digits and zeros of a double that prints as ``1.5E-7``."""
    text = F.abs(d).cast("string")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*$|\.", ""), r"(?<=.)0+$", "")
    exponent = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int")
    point, size = exponent + 1, F.length(digits)
    spelled = (
        F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(size <= point, F.rpad(digits, point, "0"))
        .otherwise(F.concat(F.left(digits, point), F.lit("."), F.right(digits, size - point)))
    )
    return F.concat(F.when(d < 0, "-").otherwise(""), spelled)


def round_half_even_int(c: Column | str, to: str = "int") -> Column:
    """Round a double to the nearest whole number, halves to even.

    2.5 gives 2, 3.5 gives 4, -2.5 gives -2. Overflow of the target type
    fails the query under ANSI mode, as a bad cast should.
    """
    return F.rint(as_col(c).cast("double")).cast(to)


def to_whole(c: Column | str, to: str = "bigint") -> Column:
    """Integer text, JSON number text or an integer column as type ``to``.

    Whole-valued number text such as ``'12.0'`` is accepted; anything else
    that is not a whole number within range fails the query.
    """
    col = as_col(c)
    as_long = col.try_cast("bigint")
    as_double = col.try_cast("double")
    whole = F.when(
        as_long.isNull() & as_double.isNotNull() & (as_double == F.rint(as_double)),
        as_double.cast("bigint"),
    ).otherwise(as_long)
    return (
        F.when(col.isNull(), F.lit(None).cast(to))
        .when(
            whole.isNull(),
            F.raise_error(F.concat(F.lit("not a whole number: "), col.cast("string"))),
        )
        .otherwise(whole.cast(to))
    )


def to_smallint(c: Column | str) -> Column:
    """A whole number, also as text, as a 2-byte integer."""
    return to_whole(c, "smallint")
