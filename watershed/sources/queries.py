"""Source operators run over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watershed.session import new_run_dir, read_raw
