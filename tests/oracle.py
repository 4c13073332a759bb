"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, VariantType

TABLES = (
    "weather_polls", "weather_history", "open_data_pages", "consumption_named_months",
    "consumption_by_month", "utility_usage", "wq_stations", "wq_lab_results",
    "wq_field_results", "wq_period_of_record",
)


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame):
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, VariantType):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()], {f.name: f.dataType for f in df.schema.fields}


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _match_close(left: collections.Counter, right: collections.Counter):
    """Pair leftover rows that differ only by float rounding."""
    rest = list(right.elements())
    unmatched = []
    for row in left.elements():
        for i, other in enumerate(rest):
            if _close(row, other):
                del rest[i]
                break
        else:
            unmatched.append(row)
    return collections.Counter(unmatched), collections.Counter(rest)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str, digits: int = 9,
                       float_digits: int = 6, json_columns: tuple[str, ...] = ()) -> None:
    """Same column names and the same multiset of rows, up to rounding."""
    s_names, s_rows, types = spark_rows(df)
    d_names, d_rows = duckdb_rows(sql, data_dir)
    assert list(s_names) == list(d_names), (s_names, d_names)
    per_col = [float_digits if isinstance(types[n], FloatType) else digits for n in s_names]

    def canon(row):
        out = []
        for n, v, dg in zip(s_names, row, per_col):
            if n in json_columns and isinstance(v, str):
                v = json.dumps(json.loads(v), sort_keys=True)
            out.append(_canon(v, dg))
        return tuple(out)

    left = collections.Counter(canon(r) for r in s_rows)
    right = collections.Counter(canon(r) for r in d_rows)
    left, right = _match_close(left - right, right - left)
    if left or right:
        only_spark = sorted(left - right, key=_sort_key)[:5]
        only_sql = sorted(right - left, key=_sort_key)[:5]
        raise AssertionError(
            f"{sum((left - right).values())} rows only in Spark, {sum((right - left).values())} only in SQL;"
            f"\nspark: {only_spark}\nsql:   {only_sql}")
