"""Column data tests: rows failing not-null, values failing unique."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null; the test passes when none are."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Each non-null value held by more than one row, with its row count.

    A grouped count with partial aggregation, so a value repeated in a
    third of all rows is combined map-side before the shuffle.
    """
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def not_null_failures(spark: SparkSession, df: DataFrame, columns: Sequence[str],
                      prefix: str = "not_null_") -> DataFrame:
    """One row per not-null test: failing row count and pass/fail status.

    All tests share one scan and one global aggregate.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    tests = F.array(*[
        F.struct(F.lit(f"{prefix}{c}").alias("test_name"), F.col(c).cast("bigint").alias("failures"))
        for c in columns
    ])
    return (
        counts.select(F.inline(tests))
        .withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
    )
