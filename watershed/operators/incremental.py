"""High-water-mark appends: load only rows newer than the target holds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watershed.operators.sinks import LoadMetrics, Target, append_sink


@dataclass(frozen=True)
class AppendResult:
    """The mark used, the rows found new and the load's metrics."""

    mark: object
    new_rows: DataFrame
    metrics: LoadMetrics


def target_mark(spark: SparkSession, target: Target, column: str, floor=None):
    """Largest ``column`` in the target, or None when it is missing or empty.

    With ``floor`` (the batch's earliest value) only target rows at or
    after it are scanned: older rows cannot change which batch rows pass,
    and the filter reaches Parquet row-group statistics.
    """
    if not target.exists(spark):
        return None
    rows = target.read(spark)
    if floor is not None:
        rows = rows.where(F.col(column) >= F.lit(floor))
    return rows.agg(F.max(column)).first()[0]


def incremental_append(spark: SparkSession, batch: DataFrame, target: Target,
                       column: str = "extracted_at") -> AppendResult:
    """Append the batch rows strictly newer than the target's mark.

    Rows at or before the mark are dropped, so replaying a batch appends
    nothing; repeats inside one batch all stay. A missing target counts as
    empty. The mark is taken once as a literal before writing, so the
    returned rows do not change when the target grows; nothing is written
    when no row is new.
    """
    # The batch is read three times (its floor, the emptiness check and
    # the write); one micro-batch is bounded, so keep it for this append.
    kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        floor = kept.agg(F.min(column)).first()[0]
        mark = target_mark(spark, target, column, floor)
        new = kept if mark is None else kept.where(F.col(column) > F.lit(mark))
        if floor is None or new.isEmpty():
            return AppendResult(mark, batch.where(F.lit(False)), LoadMetrics(0, 0, 0.0))
        metrics = append_sink(spark, new, target)
    finally:
        kept.unpersist()
    fresh = batch if mark is None else batch.where(F.col(column) > F.lit(mark))
    return AppendResult(mark, fresh, metrics)
