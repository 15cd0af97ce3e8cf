"""Keyed-state and caller-code jobs over the action log.

* ``latest_value_map`` -- after each action, each behavior's running total;
* ``countdown_iteration`` -- a feedback loop over every record;
* ``user_aggregate``, ``user_flat_map``, ``user_window_process`` -- the
  caller-code extension points of ``eventide.operators.custom`` applied to the
  log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import HOUR_MS, seconds_to_ms
from eventide.operators import custom, ordered
from eventide.operators.iterate import iterate_vectorized
from eventide.plans.clickstream import distinct_actions, user_aggregate_input
from eventide.sources.tables import user_actions

ROWS_PER_CHUNK = 1_000_000


def _carried_totals(chunk_totals: DataFrame) -> DataFrame:
    """Per chunk and key ``k`` seen before it, the total ``v`` over all earlier chunks.

    ``chunk_totals`` has one row per chunk and key in it, about a millionth of the records for each key.
    """
    chunks, keys = chunk_totals.select("_chunk").distinct(), chunk_totals.select("k").distinct()
    before = Window.partitionBy("k").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    every = chunks.crossJoin(keys).join(chunk_totals, ["_chunk", "k"], "left")
    return every.select("_chunk", "k", F.sum("v").over(before).alias("v")).where("v is not null")


def _growing_maps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The running totals after each record. Rows come by chunk, first the totals that it starts from."""
    chunk, running = None, {}
    for batch in batches:
        seqs, ends, keys, totals = [], [0], [], []
        for own, carried, seq, k, v in zip(*(batch[name].to_pylist() for name in ("_chunk", "carried", "seq", "k", "v"))):
            if own != chunk:
                chunk, running = own, {}
            running[k] = running.get(k, 0) + v
            if not carried:
                seqs.append(seq)
                keys.extend(running)
                totals.extend(running.values())
                ends.append(len(keys))
        maps = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys, pa.string()), pa.array(totals, pa.int64()))
        yield pa.record_batch([pa.array(seqs, pa.int64()), maps], names=["seq", "totals"])


def running_key_totals(df: DataFrame, key: str, value: str, rows_per_chunk: int) -> DataFrame:
    """Add ``totals``: after each row (in ``seq`` order), a map from every key seen
    so far to the running sum of ``value`` over that key's rows.

    A task reads its chunks in order and holds one batch of maps at a time.
    """
    chunked = ordered.range_chunk(df, "seq", rows_per_chunk, "_chunk").select(
        "_chunk", F.lit(False).alias("carried"), "seq", F.col(key).alias("k"), F.col(value).cast("bigint").alias("v"))
    carried = _carried_totals(chunked.groupBy("_chunk", "k").agg(F.sum("v").alias("v"))).select(
        "_chunk", F.lit(True).alias("carried"), F.lit(None).cast("bigint").alias("seq"), "k", "v")
    in_order = chunked.unionByName(carried).repartition("_chunk").sortWithinPartitions("_chunk", F.desc("carried"), "seq")
    return in_order.mapInArrow(_growing_maps, "seq long, totals map<string,long>")


def latest_value_map(spark: SparkSession, base: str, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """After each action (by ``seq``), a map from every behavior seen so far to its
    running total of category ids.

    The log is scanned chunk by chunk; each chunk starts from the totals of all
    earlier chunks, which come from a scan over per-chunk totals only.
    """
    a = distinct_actions(user_actions(spark, base)
                         .where(F.col("behavior").isNotNull() & F.col("category_id").isNotNull())
                         .select("seq", "behavior", "category_id"))
    return running_key_totals(a, "behavior", "category_id", rows_per_chunk)


LATEST_VALUE_MAP_SQL = """
WITH a AS (SELECT DISTINCT seq, behavior, category_id FROM user_actions
           WHERE behavior IS NOT NULL AND category_id IS NOT NULL),
r AS (SELECT seq, behavior, sum(category_id) OVER (PARTITION BY behavior ORDER BY seq) AS run FROM a),
b AS (SELECT DISTINCT behavior FROM a),
g AS (SELECT a.seq, b.behavior FROM a CROSS JOIN b),
j AS (SELECT g.seq, g.behavior, r.run FROM g ASOF JOIN r ON r.behavior = g.behavior AND r.seq <= g.seq)
SELECT seq, map_from_entries(list({'k': behavior, 'v': run::BIGINT})) AS totals FROM j GROUP BY seq
"""


def countdown_iteration(spark: SparkSession, base: str, max_iterations: int = 1 << 31) -> DataFrame:
    """Feedback loop: subtract 2 from each category id until it turns negative.

    Every value is stepped at least once; a non-negative result goes round
    again.  The result is the negative value a record leaves with and the
    number of rounds it took.
    """
    a = distinct_actions(user_actions(spark, base).where(F.col("category_id").isNotNull())
                         .select("seq", "category_id"))
    start = a.select("seq", F.col("category_id").alias("start_value"),
                     F.col("category_id").cast("bigint").alias("_v"))
    looped = iterate_vectorized(start, "_v", lambda v: v - 2, lambda v: v >= 0, max_iterations)
    return looped.select("seq", "start_value", "final_value", "rounds")


COUNTDOWN_ITERATION_SQL = """
WITH a AS (SELECT DISTINCT seq, category_id FROM user_actions WHERE category_id IS NOT NULL)
SELECT seq, category_id AS start_value,
       CASE WHEN category_id >= 0 THEN (category_id % 2) - 2 ELSE category_id - 2 END::BIGINT AS final_value,
       CASE WHEN category_id >= 0 THEN category_id // 2 + 1 ELSE 1 END::BIGINT AS rounds
FROM a
"""


def user_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Mergeable per-(user, item) action count from partial accumulators."""
    return custom.aggregate_by_key(user_aggregate_input(spark, base), custom.ActionCount())


def id_fields(record: tuple):
    """Caller code for ``user_flat_map``: one (seq, field, value) row per present id."""
    seq, user_id, item_id, category_id = record
    for field, value in (("user_id", user_id), ("item_id", item_id), ("category_id", category_id)):
        if value is not None:
            yield (seq, field, value)


def user_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """Caller code applied to every distinct action, yielding one row per present id."""
    a = distinct_actions(user_actions(spark, base).select("seq", "user_id", "item_id", "category_id"))
    return custom.flat_map(a, id_fields, "seq long, field string, value long")


USER_FLAT_MAP_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, item_id, category_id FROM user_actions)
SELECT seq, 'user_id' AS field, user_id AS value FROM a WHERE user_id IS NOT NULL
UNION ALL SELECT seq, 'item_id', item_id FROM a WHERE item_id IS NOT NULL
UNION ALL SELECT seq, 'category_id', category_id FROM a WHERE category_id IS NOT NULL
"""


def behavior_summary(key: tuple, start: int, end: int, chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """Caller code for ``user_window_process``: one summary row per (behavior, hour)."""
    actions, users, items, first_seq = 0, set(), set(), None
    for rows in chunks:
        actions += len(rows)
        users.update(rows["user_id"].dropna())
        items.update(rows["item_id"].dropna())
        first_seq = rows["seq"].min() if first_seq is None else min(first_seq, rows["seq"].min())
    return pd.DataFrame({"behavior": [key[0]], "window_start_ms": [start], "window_end_ms": [end], "actions": [actions],
                         "users": [len(users)], "items": [len(items)], "first_seq": [int(first_seq)]})


def user_window_process(spark: SparkSession, base: str) -> DataFrame:
    """Caller code handed each behavior's hourly window bounds and rows."""
    a = distinct_actions(user_actions(spark, base).where(F.col("ts").isNotNull())
                         .select("seq", "user_id", "item_id", "behavior", "ts"))
    a = a.withColumn("t_ms", seconds_to_ms("ts"))
    return custom.window_process(
        a, ["behavior"], "t_ms", HOUR_MS, behavior_summary,
        "behavior string, window_start_ms long, window_end_ms long, actions long, users long, "
        "items long, first_seq long")


USER_WINDOW_PROCESS_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, item_id, behavior, ts * 1000 AS t FROM user_actions
           WHERE ts IS NOT NULL)
SELECT behavior, t - ((t % 3600000) + 3600000) % 3600000 AS window_start_ms,
       t - ((t % 3600000) + 3600000) % 3600000 + 3600000 AS window_end_ms,
       count(*) AS actions, count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items, min(seq) AS first_seq
FROM a GROUP BY 1, 2, 3
"""
