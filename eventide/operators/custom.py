"""Extension points for callers' own logic.

Caller code runs in Python workers on Arrow batches (pandas DataFrames), never
row-at-a-time through the JVM:

* ``flat_map`` -- per-row caller code yielding any number of output rows;
* ``Aggregator`` / ``aggregate_by_key`` -- a mergeable aggregate with create,
  add, merge and result steps, run as partial accumulators per map task that
  are shuffled and merged per key, so a hot key costs one partial per task;
* ``window_process`` -- caller code receiving a key, its window bounds and the
  window's rows in sorted chunks.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.functions.time import floor_to


def flat_map(df: DataFrame, fn: Callable[[tuple], Iterable[tuple]], schema: StructType | str,
             columns: Sequence[str] | None = None) -> DataFrame:
    """Apply ``fn`` to every row (as a tuple of ``columns``); it yields output tuples.

    Values keep their type: a null is None, and integers are exact whatever else their column holds.
    """
    cols = list(columns) if columns else df.columns
    out = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for record in zip(*(batch[name].to_pylist() for name in cols)) for row in fn(record)]
            values = zip(*rows) if rows else [()] * len(out)
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(values, out)], schema=out)

    return df.select(*cols).mapInArrow(run, schema)


class Aggregator:
    """A mergeable aggregate over pandas batches.

    ``create_add`` builds one accumulator row per key from a batch of input rows
    (create, then add every row); ``merge`` combines accumulator rows of the same
    key; ``result`` turns merged accumulators into output rows.  Results must not
    depend on how rows were split into batches or partitions.
    """

    keys: Sequence[str] = ()
    accumulator_schema: str = ""
    result_schema: str = ""

    def create_add(self, rows: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, accumulators: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def result(self, merged: pd.DataFrame) -> pd.DataFrame:
        return merged


#: Accumulators that a task gathers before it merges them or passes them on.
GATHERED = 500_000


def _gathered(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The frames put together to at least ``rows`` rows each, but for the last."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= rows:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if size:
        yield pd.concat(held, ignore_index=True)


def aggregate_by_key(df: DataFrame, agg: Aggregator, num_partitions: int | None = None) -> DataFrame:
    """Run ``agg`` per key: partial accumulators per map task, merged after one shuffle.

    Both phases are vectorized per task (``mapInPandas``). Map tasks merge the accumulators of
    ``GATHERED`` rows at a time, so a hot key reaches its reduce task as a few rows per map task. There
    they come sorted by key: a key is finished when the next one begins, and a task never holds all of its keys.
    """
    keys = list(agg.keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        added = (agg.create_add(batch) for batch in batches if len(batch))
        for accumulators in _gathered(added, GATHERED):
            yield agg.merge(accumulators)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_key = None
        for rows in _gathered(batches, GATHERED // 10):
            rows = rows if open_key is None else pd.concat([open_key, rows], ignore_index=True)
            key = rows.groupby(keys, sort=False, dropna=False).ngroup()
            last = key == key.iloc[-1]
            if not last.all():
                yield agg.result(agg.merge(rows[~last]))
            open_key = agg.merge(rows[last])
        if open_key is not None:
            yield agg.result(open_key)

    partials = df.mapInPandas(partial, agg.accumulator_schema)
    shuffled = (partials.repartition(num_partitions, *keys) if num_partitions
                else partials.repartition(*keys))
    return shuffled.sortWithinPartitions(*keys).mapInPandas(final, agg.result_schema)


class ActionCount(Aggregator):
    """Actions per (user, item) with the smallest and largest ``seq``."""

    keys = ("user_id", "item_id")
    accumulator_schema = "user_id long, item_id long, actions long, first_seq long, last_seq long"
    result_schema = accumulator_schema

    def create_add(self, rows: pd.DataFrame) -> pd.DataFrame:
        g = rows.groupby(list(self.keys), sort=False)["seq"]
        return g.agg(actions="count", first_seq="min", last_seq="max").reset_index()

    def merge(self, accumulators: pd.DataFrame) -> pd.DataFrame:
        g = accumulators.groupby(list(self.keys), sort=False)
        return g.agg(actions=("actions", "sum"), first_seq=("first_seq", "min"),
                     last_seq=("last_seq", "max")).reset_index()


def _results(batches: Iterator[pd.DataFrame], group_cols: list[str],
             fn: Callable[[tuple, Iterator[pd.DataFrame]], pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What ``fn(key, chunks)`` gives for each group of sorted rows. A batch is cut where the key changes."""
    def runs() -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in batches:
            for key, rows in batch.groupby(group_cols, sort=False, dropna=False):
                yield tuple(None if pd.isna(value) else value for value in key), rows.drop(columns=["_window_start"])

    for key, own in itertools.groupby(runs(), key=operator.itemgetter(0)):
        yield fn(key, (rows.reset_index(drop=True) for _, rows in own))


def window_process(df: DataFrame, keys: Sequence[str], ms_col: str, width_ms: int,
                   fn: Callable[[tuple, int, int, Iterator[pd.DataFrame]], pd.DataFrame],
                   schema: StructType | str, order: Sequence[str] = ()) -> DataFrame:
    """Hand ``fn(key, window_start_ms, window_end_ms, chunks)`` every key's tumbling windows.

    ``chunks`` yields the window's rows in parts, sorted by ``order``. Each part is at most one Arrow
    batch, so a window may be far larger than a task's memory; ``fn`` may also stop early. Rows
    are hash-partitioned by key and window, and many small windows share a task. A null key is None.
    """
    group_cols = [*keys, "_window_start"]
    framed = df.withColumn("_window_start", floor_to(F.col(ms_col), width_ms))
    sorted_groups = framed.repartition(*group_cols).sortWithinPartitions(*group_cols, *order)

    def window(key: tuple, chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
        *own, start = key
        return fn(tuple(own), int(start), int(start) + width_ms, chunks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = _results(batches, group_cols, window)
        while some := list(itertools.islice(found, 1000)):
            yield pd.concat(some, ignore_index=True)

    return sorted_groups.mapInPandas(run, schema)
