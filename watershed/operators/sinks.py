"""Table sinks: append, replace, create-if-absent, publish, load metrics.

A target is either a catalog table or a Parquet folder; both support the
same operations, so jobs can land into a warehouse or into a run folder.
"""

from __future__ import annotations

import math
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows per batch reported by CSV loads.
BATCH_ROWS = 25_000


@dataclass(frozen=True)
class Target:
    """Where a job writes: ``table`` (a catalog name) or ``path``."""

    table: str | None = None
    path: str | None = None

    @staticmethod
    def named(name: str) -> "Target":
        return Target(table=name)

    @staticmethod
    def at(path: str) -> "Target":
        return Target(path=path)

    def exists(self, spark: SparkSession) -> bool:
        if self.table:
            return spark.catalog.tableExists(self.table)
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Data files count; what an unfinished write left behind does not.
        return fs.exists(hpath) and any(x.getPath().getName()[0] not in "._" for x in fs.listStatus(hpath))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.table) if self.table else spark.read.parquet(self.path)

    def write(self, df: DataFrame, mode: str, partition_by: tuple[str, ...] = ()) -> None:
        w = df.write.mode(mode)
        if partition_by:
            w = w.partitionBy(*partition_by)
        if self.path:
            w.parquet(self.path)
            return
        try:
            w.saveAsTable(self.table)
        except Exception as e:
            if "LOCATION_ALREADY_EXISTS" not in str(e):
                raise
            # A folder left at the table's default location by an earlier
            # session is not ours to delete: publish at a fresh location.
            spark = df.sparkSession
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            fresh = f"{warehouse}/{self.table.replace('.', '/')}__{uuid.uuid4().hex[:12]}"
            w.option("path", fresh).saveAsTable(self.table)

    def __str__(self) -> str:
        return self.table or self.path or "?"


@dataclass(frozen=True)
class LoadMetrics:
    """What a load reports: rows written, 25,000-row batches and seconds."""

    rows_written: int
    batches: int
    elapsed_seconds: float

    def as_row(self) -> tuple[int, int, float]:
        return (self.rows_written, self.batches, self.elapsed_seconds)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast ``df`` to ``schema``; absent columns become null.

    A column the target does not have is an error, as an insert would be.
    """
    target = {f.name.lower(): f for f in schema.fields}
    extra = [c for c in df.columns if c.lower() not in target]
    if extra:
        raise ValueError(f"columns not in the target table: {extra}")
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        if f.name.lower() in present:
            cols.append(F.col(f"`{present[f.name.lower()]}`").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _observed_write(spark: SparkSession, df: DataFrame, target: Target, mode: str) -> LoadMetrics:
    obs = Observation("load")
    started = time.monotonic()
    target.write(df.observe(obs, F.count(F.lit(1)).alias("rows")), mode)
    elapsed = time.monotonic() - started
    rows = int(obs.get.get("rows", 0) or 0)
    return LoadMetrics(rows, math.ceil(rows / BATCH_ROWS), round(elapsed, 3))


def append_sink(spark: SparkSession, df: DataFrame, target: Target) -> LoadMetrics:
    """Append by column name, creating the target when absent.

    The rows are counted on the write itself, and the whole append is one
    job with one commit, so a failure leaves no partial load behind.
    """
    if target.exists(spark):
        df = align_to_schema(df, target.read(spark).schema)
    return _observed_write(spark, df, target, "append")


def replace_sink(spark: SparkSession, df: DataFrame, target: Target) -> LoadMetrics:
    """Replace the target's schema and rows. ``df`` must not read the target."""
    return _observed_write(spark, df, target, "overwrite")


def create_table_if_absent(spark: SparkSession, df: DataFrame, target: Target) -> bool:
    """Create an empty target with ``df``'s schema; leave an existing one.

    Returns whether the table was created.
    """
    if target.exists(spark):
        return False
    target.write(df.limit(0), "ignore" if target.table else "error")
    return True


def materialize_model(spark: SparkSession, df: DataFrame, name: str, kind: str = "view",
                      database: str | None = None) -> DataFrame:
    """Publish a model as a session view or a table rebuilt in full."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if kind == "table":
        full = f"{database}.{name}" if database else name
        Target.named(full).write(df, "overwrite")
        return spark.table(full)
    raise ValueError(f"unknown materialisation {kind!r}")
