"""Exact top-k search by inner product, over every row and without an index.

Rows and queries are dealt into blocks of bounded size, and each pair of blocks is one task's work.
In a pair, the rows' weights are kept as postings: per term, the rows that have it. A query goes
through its non-zero terms one at a time and adds ``query weight * row weight`` to a dense array of
scores. The best ``k`` rows of each pair are selected by partition and merged per query. Work and
traffic grow with rows times queries, as exhaustive search must; no task grows.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantized(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def postings(weights: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per term (position in a row's list), the rows with a non-zero weight there and those weights."""
    lengths = np.diff(weights.offsets.to_numpy())
    values = weights.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    used = np.flatnonzero(values)
    used = used[np.argsort(terms[used], kind="stable")]
    cuts = np.searchsorted(terms[used], np.arange(1, lengths.max(initial=0)))
    return list(zip(np.split(rows[used], cuts), np.split(values[used], cuts)))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; among equal scores, those of the smallest ids."""
    places = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        missing = k - len(above)
        if len(level) > missing:
            level = level[np.argpartition(ids[level], missing - 1)[:missing]]
        places = np.concatenate([above, level])
    return places


def _search_pair(k: int, rows: pa.Table, queries: pa.Table) -> pa.Table:
    schema = pa.schema([(name, pa.int64()) for name in ("query_id", "vec_id", "score")])
    if not len(rows) or not len(queries):
        return schema.empty_table()
    ids = rows["vec_id"].to_numpy()
    lists = postings(rows["weights"].combine_chunks())
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, weights in zip(queries["vec_id"].to_pylist(), queries["weights"]):
        scores = np.zeros(len(ids), np.int64)
        for (having, values), weight in zip(lists, weights.values.to_numpy()):
            if weight and len(having) == len(ids):
                scores += weight * values
            elif weight:
                scores[having] += weight * values
        others = np.flatnonzero(ids != query_id)
        places = others[best(scores[others], ids[others], k)]
        found.append((np.full(len(places), query_id), ids[places], scores[places]))
    return pa.table([np.concatenate(column) for column in zip(*found)], schema=schema)


def top_k(rows: DataFrame, queries: DataFrame, k: int = 10, row_block: int = 8192,
          query_block: int = 4096) -> DataFrame:
    """Each query's ``k`` best rows of another id: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and ``weights`` (an array of 64-bit integers; shorter arrays count
    as padded with zeros). Rows without weights take no part. Ties go to the smaller id.
    """
    rows = rows.select("vec_id", "weights").where("vec_id is not null and weights is not null")
    queries = queries.select("vec_id", "weights").where("vec_id is not null and weights is not null")
    row_blocks = max(1, -(-rows.count() // row_block))
    query_blocks = max(1, -(-queries.count() // query_block))

    def dealt(frame: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks).cast("long"))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))

    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
    matches = (left.groupBy("row_block", "query_block")
               .cogroup(right.groupBy("row_block", "query_block"))
               .applyInArrow(functools.partial(_search_pair, k), MATCH_SCHEMA))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base: str, every: int = 100) -> DataFrame:
    """The ten best matches of every hundredth row of ``embeddings`` among all other rows."""
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select(
        "vec_id", quantized(F.col("embedding")).alias("weights"))
    return top_k(rows, rows.where(F.col("vec_id") % every == 0))
