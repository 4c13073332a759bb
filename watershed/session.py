"""Session helpers: raw-table paths, scratch folders and catalog names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "weather_polls",
    "weather_history",
    "open_data_pages",
    "consumption_named_months",
    "consumption_by_month",
    "utility_usage",
    "wq_stations",
    "wq_lab_results",
    "wq_field_results",
    "wq_period_of_record",
)


def raw_path(data_dir: str, name: str) -> str:
    """Path of the landed Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed raw table; column pruning and filters reach the scan."""
    return spark.read.parquet(raw_path(data_dir, name))


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for landings, stream checkpoints and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``; it is registered with
    the context, so ``checkpoint()`` can be called afterwards. Executors of
    a cluster do not share a local disk, so a session that names no folder
    is refused there; with a ``local`` master a folder beside the warehouse
    serves.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_watershed_scratch"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there on.

    This cuts the lineage: losing an executor later on never repeats the
    work up to here.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def qualified(name: str, database: str | None = None) -> str:
    """Catalog name of a table, optionally in ``database``."""
    return f"{database}.{name}" if database else name
