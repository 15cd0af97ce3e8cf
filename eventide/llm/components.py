"""Connected components of a table of links, by repeated star contraction.

Every node is linked to the smallest neighbour it knows, in turns for its larger and its smaller
neighbours, until nothing changes. Each turn only groups and joins, so a node with very many links
is aggregated map-side, and the number of turns grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import work_path


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is its smallest node.

    Links may repeat and point either way; a link from a node to itself is left out.
    """
    spark = links.sparkSession
    folder = work_path(spark, "components")

    def saved(frame: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        frame.distinct().write.parquet(f"{folder}/{turn}")
        frame = spark.read.parquet(f"{folder}/{turn}")
        mark = frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return frame, tuple(mark)

    now, mark = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    turn, before = 0, None
    while mark[0] and mark != before:
        turn, before = turn + 1, mark
        now, mark = saved(_small_star(_large_star(now)), turn)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
