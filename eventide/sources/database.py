"""Database reads with bound parameters, split into parallel key ranges.

The caller gives a function that opens a connection of any Python database driver (DB-API 2.0) with
``?`` placeholders. Each task opens its own connection, and all values reach the prepared statement as
parameters. So no value is ever part of the query's text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

FETCH_ROWS = 10_000


def read_bound(spark: SparkSession, connect: Callable[[], Any], query: str, parameters: Sequence[Any],
               key_range: tuple[int, int] | None, schema: str, ranges: int = 8) -> DataFrame:
    """The rows of ``query`` for all keys from the first to the last of ``key_range``.

    The query's first two placeholders are the bounds of a key range: the first key, and the key after
    the last. The others take ``parameters``. Every row is read once, however many ``ranges`` there
    are. Rows are fetched in parts, so a range may be larger than a task's memory.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))
    low, high = key_range or (0, -1)
    width = max(1, math.ceil((high - low + 1) / ranges))
    bounds = [(start, min(start + width, high + 1)) for start in range(low, high + 1, width)]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in zip(batch["start"].to_pylist(), batch["end"].to_pylist()):
                with closing(connect()) as connection, closing(connection.cursor()) as cursor:
                    cursor.execute(query, (start, end, *parameters))
                    while rows := cursor.fetchmany(FETCH_ROWS):
                        yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), fields)], schema=fields)

    todo = spark.createDataFrame(bounds, "start long, end long").repartition(max(1, len(bounds)), "start")
    return todo.mapInArrow(fetch, schema)


def key_range(connect: Callable[[], Any], query: str) -> tuple[int, int] | None:
    """The smallest and largest key that ``query`` gives in its only row; None for an empty table."""
    with closing(connect()) as connection, closing(connection.cursor()) as cursor:
        low, high = cursor.execute(query).fetchone()
    return None if low is None else (int(low), int(high))
