"""Header cleaning, joins, distincts, unions and the date spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.functions import sanitize_name


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename headers: every run of non-word characters becomes ``_``.

    Two headers that clean to the same name, ignoring case, are an error:
    Parquet and the catalog treat ``A`` and ``a`` as the same column.
    """
    names = [sanitize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, clean in zip(df.columns, names):
        key = clean.lower()
        if key in seen:
            raise ValueError(f"headers {seen[key]!r} and {original!r} both clean to {clean!r}")
        seen[key] = original
    return df.toDF(*names)


def inner_self_join(df: DataFrame, key: str, attach: dict[str, Column]) -> DataFrame:
    """Attach computed columns by an inner self-join on ``key``.

    Keeps the shape of a self-join: a key seen k times gives k*k rows and
    null keys vanish.
    """
    right = df.select(F.col(key), *[c.alias(n) for n, c in attach.items()])
    return df.join(right, key, "inner")


def spread_rows(df: DataFrame) -> DataFrame:
    """The rows dealt over ``spark.sql.shuffle.partitions`` tasks by the hash of the whole row.

    Equal rows meet in one task. What is then grouped by all columns needs
    no further shuffle, and no task holds more than its share of the rows,
    however large the files are that they were read from.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *[F.col(f"`{c}`") for c in df.columns])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed, nulls equal to nulls.

    Rows are spread by the hash of the whole row first, so no single value
    concentrates the work and no task keeps all rows of a large file in memory.
    """
    return spread_rows(df).distinct()


def union_all(*frames: DataFrame) -> DataFrame:
    """Stack inputs by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def date_spine(spark: SparkSession, start: dt.date | str = "2010-01-01",
               end: dt.date | str | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (default today).

    The first day is always emitted, even when ``end`` is before it.
    """
    start_c = F.lit(str(start)).cast("date")
    end_c = F.current_date() if end is None else F.lit(str(end)).cast("date")
    return spark.range(1).select(
        F.explode(F.sequence(start_c, F.greatest(start_c, end_c))).alias("calendar_date"))
