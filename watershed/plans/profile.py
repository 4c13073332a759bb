"""Column profiles of the raw tables, for a look before models are built."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from watershed.session import RAW_TABLES, read_raw

#: Log2 of the sketch size; the estimate is mostly within 1% of the exact count.
SKETCH_SIZE = 14


def table_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, nulls, blank texts and about how many different values each column has.

    One aggregate over one scan; the different values are counted in
    sketches of a fixed size, which merge before the shuffle.
    """
    measures = []
    for i, field in enumerate(table.schema.fields):
        column = F.col(f"`{field.name}`")
        blank = F.count_if(F.trim(column) == "") if isinstance(field.dataType, StringType) else F.lit(0).cast("long")
        # The sketch skips empty text, so every value gets a letter in front.
        value = F.concat(F.lit("v"), column.cast("string"))
        measures += [F.count_if(column.isNull()).alias(f"null{i}"), blank.alias(f"blank{i}"),
                     F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_SIZE)).alias(f"distinct{i}")]
    found = table.agg(F.count("*").alias("row_count"), *measures)
    lines = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("row_count"),
                      F.col(f"null{i}").alias("null_count"), F.col(f"blank{i}").alias("blank_count"),
                      F.coalesce(f"distinct{i}", F.lit(0)).alias("approx_distinct")) for i, c in enumerate(table.columns)]
    return found.select(F.inline(F.array(*lines)))


def run_raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every raw table."""
    return reduce(DataFrame.unionByName, (table_profile(read_raw(spark, data_dir, t), t) for t in RAW_TABLES))
