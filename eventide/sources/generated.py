"""Tables built from literal values: a named table of rows, and a range of longs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def rows_table(spark: SparkSession, rows: Iterable[tuple], schema: str, name: str | None = None) -> DataFrame:
    """Literal rows as a distributed table, registered as view ``name`` when given."""
    df = spark.createDataFrame(list(rows), schema)
    if name:
        df.createOrReplaceTempView(name)
    return df


def sequence(spark: SparkSession, low: int, high: int, num_partitions: int | None = None) -> DataFrame:
    """The longs ``low`` to ``high``, both included, as column ``value``."""
    return spark.range(low, high + 1, numPartitions=num_partitions).withColumnRenamed("id", "value")
