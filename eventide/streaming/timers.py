"""Keyed state with event-time timers for caller code.

``sum_until_timer`` keeps one running count per key and item in map state, registers an event-time
timer per key, and when the watermark passes the timer hands the counts to caller code and clears
the key. State grows with distinct items, not with rows. ``user_timer_process`` uses it to rank hot
items: a window's timer is its end.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.functions.time import MINUTE_MS
from eventide.session import work_path
from eventide.sources.tables import USER_ACTIONS_SCHEMA
from eventide.streaming.jobs import HOT_OUTPUT_SCHEMA, actions_in_order, hot_item_views, read_stream, run_batches
from eventide.streaming.microbatch import BatchState, SeenPositions, write_batch_output

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
VIEWS_SCHEMA = "window_end_ms long, item_id long, n long, clock timestamp"
Fire = Callable[[int, Iterator[tuple[int, int]]], pd.DataFrame]


class SumUntilTimer(StatefulProcessor):
    """Adds up ``n`` per item; on the key's timer hands ``(item, sum)`` pairs to ``fire``."""

    def __init__(self, fire: Fire):
        self.fire = fire

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.sums = handle.getMapState("sums", "item long", "n long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for item, n in frame.groupby("item_id")["n"].sum().items():
                held = self.sums.getValue((item,))
                self.sums.updateValue((item,), (int(n) + (held[0] if held else 0),))
        self.handle.registerTimer(int(key[0]) // 1000)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        ranked = self.fire(int(key[0]), ((int(item[0]), int(n[0])) for item, n in self.sums.iterator()))
        self.sums.clear()
        yield ranked

    def close(self) -> None:
        pass


def sum_until_timer(views: DataFrame, fire: Fire, output_schema: str) -> DataFrame:
    """Runs ``fire`` on each window's sums once the stream's ``clock`` has passed the window's end.

    ``views`` has ``window_end_ms, item_id, n, clock``. Timers and clock use thousandths of event
    time, which keeps times far in the future inside the range of Python's timestamps.
    """
    return (views.withWatermark("clock", "1 millisecond").groupBy("window_end_ms")
            .transformWithStateInPandas(statefulProcessor=SumUntilTimer(fire), outputStructType=output_schema,
                                        outputMode="Append", timeMode="EventTime"))


def waiting_sums(spark: SparkSession, checkpoint: str, fire: Fire, output_schema: str) -> DataFrame:
    """What ``fire`` makes of the sums whose timer has not come yet. They stay in the state as they are."""
    held = (spark.read.format("statestore").option("stateVarName", "sums").load(checkpoint)
            .select("key.window_end_ms", F.col("user_map_key.item").alias("item"), F.col("user_map_value.n").alias("n")))

    def rank(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return fire(int(key[0]), zip(rows["item"].tolist(), rows["n"].tolist()))

    return held.groupBy("window_end_ms").applyInPandas(rank, output_schema)


def top_items(n: int) -> Fire:
    """Caller code: the ``n`` items with most views; among equals, the smaller item first."""
    def fire(window_end_ms: int, sums: Iterator[tuple[int, int]]) -> pd.DataFrame:
        best = heapq.nsmallest(n, sums, key=lambda pair: (-pair[1], pair[0]))
        return pd.DataFrame({"window_end_ms": [window_end_ms] * len(best), "rank": range(1, len(best) + 1),
                             "item_id": [item for item, _ in best], "view_count": [views for _, views in best]},
                            dtype="int64")
    return fire


def user_timer_process(spark: SparkSession, base: str, root: str | None = None,
                       glob: str | None = "user_actions.parquet", size_ms: int = 20 * MINUTE_MS,
                       slide_ms: int = 5 * MINUTE_MS, n: int = 3, max_files_per_trigger: int | None = None,
                       finish: bool = True) -> DataFrame:
    """Hot items ranked by an event-time timer on each window's end.

    The first stream reads the log in ``seq`` order, drops repeats and records that come after
    their window closed, and stores each batch's views with the clock that it reached. The second
    one adds them up in keyed state until the window's timer fires. ``finish`` adds the windows that
    are still open, as the end of the input would; a later run goes on with them.
    """
    root = root or work_path(spark, "timer-process")
    source = (read_stream(spark, base, USER_ACTIONS_SCHEMA, glob, max_files_per_trigger)
              .where(F.col("ts").isNotNull()).select("seq", "item_id", "behavior", "ts"))
    seen, clocks = SeenPositions(spark, f"{root}/seen", "seq"), BatchState(spark, f"{root}/clock", "max_t long")

    def at(clock_ms: int) -> F.Column:
        return F.timestamp_millis(F.lit(clock_ms).cast("long"))

    def process(batch: DataFrame, batch_id: int) -> None:
        before = clocks.read_before(batch_id).first()
        carried = before.max_t if before else None
        actions = actions_in_order(batch, seen, batch_id, carried)
        times = [t for t in (carried, actions.agg(F.max("t_ms")).first()[0]) if t is not None]
        clock = max(times, default=0)
        write_batch_output(hot_item_views(actions, size_ms, slide_ms).withColumn("clock", at(clock // 1000)),
                           f"{root}/views", batch_id)
        clocks.write(batch_id, spark.createDataFrame([(clock,)], "max_t long"))
        seen.release()

    run_batches(source, process, f"{root}/checkpoint")
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKS_DB)  # map state and timers need it
    try:
        views = spark.readStream.schema(VIEWS_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/views")
        fire = top_items(n)
        ranked = sum_until_timer(views, fire, HOT_OUTPUT_SCHEMA)
        (ranked.writeStream.format("parquet").option("path", f"{root}/ranked")
         .option("checkpointLocation", f"{root}/timers").trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(PROVIDER, before)
    done = spark.read.schema(HOT_OUTPUT_SCHEMA).parquet(f"{root}/ranked")
    return done.unionByName(waiting_sums(spark, f"{root}/timers", fire, HOT_OUTPUT_SCHEMA)) if finish else done
