"""Streaming jobs run over the landed tables until their input is drained.

Each run streams the landed folder with ``availableNow``, into a target
and checkpoint under a fresh run folder, and returns the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from watershed.operators.sinks import Target
from watershed.session import new_run_dir, raw_path


def _run(spark: SparkSession, purpose: str):
    run = new_run_dir(spark, purpose)
    return Target.at(f"{run}/table"), f"{run}/checkpoint"
