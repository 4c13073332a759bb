"""Dealing rows into ranges of neighbouring document ids."""

from __future__ import annotations

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {x.lower() for x in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_id_range(df: DataFrame, name: str, rows: int) -> tuple[DataFrame, int]:
    """Add column ``name``: the number of the row's range of ``doc_id``, in ascending order.

    Ranges hold about ``rows`` rows each, and rows with the same id share
    one. The borders are quantiles of ``doc_id`` alone, so nothing else is
    computed to find them. Also returns how many ranges there may be.
    """
    ranges = max(1, -(-df.count() // rows))
    if ranges == 1:
        return df.withColumn(name, F.lit(0)), 1
    number, found = free_name(df, "_id"), free_name(df, "_range")
    borders = QuantileDiscretizer(numBuckets=ranges, inputCol=number, outputCol=found, handleInvalid="keep",
                                  relativeError=1 / (4 * ranges))
    ids = df.withColumn(number, F.col("doc_id").cast("double"))
    placed = borders.fit(ids.select(number)).transform(ids)
    return placed.withColumn(name, F.col(found).cast("int")).drop(number, found), ranges + 1
