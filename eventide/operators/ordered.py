"""Order-dependent computations over an explicit ordering column.

Spark has no arrival order, so every operator that depends on order (running
totals, watermarks, per-key ordinals, session boundaries) takes the ordering
columns as arguments.  A naive ``Window.partitionBy(key).orderBy(seq)`` puts a
whole key -- or, with no key, the whole table -- into one task.  The scans here
instead cut the order into *chunks* (ranges of the leading ordering column) and
run in two passes:

1. per (key, chunk): the chunk's aggregate, and the running aggregate of every
   row inside its chunk (a window partitioned by key *and* chunk);
2. per key: an exclusive running aggregate over the chunk totals -- a table of
   one row per (key, chunk), so a hot key contributes only as many rows as it
   has chunks -- joined back and combined with the in-chunk value.

Chunk boundaries must respect the order: every row of an earlier chunk orders
before every row of a later chunk, which holds when the chunk is a floor of the
leading ordering column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most quantiles that one plan compares with.
QUANTILES = 256

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}


def count_and_quantiles(df: DataFrame, order_col: str) -> tuple[int, list[int] | None]:
    """How many values an integer column has, and those that cut it into ``QUANTILES`` equal shares, from one pass."""
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    return tuple(df.agg(F.count(order_col), F.percentile_approx(order_col, shares, 100 * QUANTILES)).first())


def range_chunk(df: DataFrame, order_col: str, rows_per_chunk: int = 1_000_000,
                chunk_col: str = "_chunk", values: tuple[int, list[int] | None] | None = None) -> DataFrame:
    """Add ``chunk_col`` = ranges of an integer ordering column with about ``rows_per_chunk`` rows each.

    The ranges lie between approximate quantiles, so values far from all others don't put the rest
    into one chunk. Beyond ``QUANTILES`` chunks, each range between two quantiles is cut into equal widths.
    Rows without a value are in the first chunk. ``values``, from ``count_and_quantiles``, saves reading
    ``df`` for them.
    """
    count, quantiles = values or (df.agg(F.count(order_col)).first()[0], None)
    n_chunks = math.ceil(count / max(1, rows_per_chunk))
    if n_chunks <= 1:
        # 0, yet no constant: Spark drops constants from the keys of a group, and rows dealt by them would move again
        return df.withColumn(chunk_col, F.coalesce(F.pmod(F.col(order_col), F.lit(1)), F.lit(0)).cast("bigint"))
    ranges = min(n_chunks, QUANTILES)
    if quantiles:
        cuts = [*quantiles[::QUANTILES // ranges], quantiles[-1]]
    else:
        cuts = df.agg(F.percentile_approx(order_col, [i / ranges for i in range(ranges + 1)], 100 * QUANTILES)).first()[0]
    edges, parts = sorted(set(cuts)), math.ceil(n_chunks / ranges)
    edges = edges if len(edges) > 1 else [edges[0], edges[0] + 1]

    def chunk(first: int, last: int) -> Column:
        if last - first > 1:
            middle = (first + last) // 2
            return F.when(F.col(order_col) < edges[middle], chunk(first, middle)).otherwise(chunk(middle, last))
        width = max(1, math.ceil((edges[last] - edges[first]) / parts))
        part = F.floor((F.col(order_col) - edges[first]) / width)
        return first * parts + F.greatest(F.lit(0), F.least(part, F.lit(parts - 1)))

    return df.withColumn(chunk_col, F.coalesce(chunk(0, len(edges) - 1), F.lit(0)).cast("bigint"))


def time_chunk(ms_col: Column | str, width_ms: int) -> Column:
    """Chunk id for an epoch-millisecond ordering column."""
    c = F.col(ms_col) if isinstance(ms_col, str) else ms_col
    return F.floor(c / F.lit(width_ms)).cast("bigint")


def prefix_aggregate(df: DataFrame, value: Column | str, agg: str,
                     order_cols: Sequence[Column | str], chunk_col: str,
                     keys: Sequence[str] = (), inclusive: bool = True,
                     out: str = "prefix", tasks: int | None = None, totals_of: DataFrame | None = None) -> DataFrame:
    """Running ``agg`` of ``value`` per key in (chunk, order_cols) order.

    ``inclusive`` counts the current row; otherwise only earlier rows count, and
    the first row of a key gets null (``sum``/``max``/``min``) or 0 (``count``).
    Ties in ``order_cols`` must be broken by the caller so the order is total.
    The chunk totals of the keys are dealt to ``tasks`` tasks, or to the session's number of them.
    They are taken from ``totals_of``, if given: rows that have the same totals as ``df`` but are cheaper to get.
    """
    fn = _AGGS[agg]
    keys = list(keys)
    part = keys + [chunk_col]
    v = F.col(value) if isinstance(value, str) else value
    frame_end = Window.currentRow if inclusive else -1
    w_local = (Window.partitionBy(*part).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, frame_end))
    with_local = df.withColumn("_local", fn(v).over(w_local))

    totals = (df if totals_of is None else totals_of).groupBy(*part).agg(fn(v).alias("_chunk_total"))
    if tasks and keys:
        totals = totals.repartition(tasks, *keys)
    merge = F.sum if agg in ("sum", "count") else fn
    w_chunks = Window.orderBy(chunk_col) if not keys else Window.partitionBy(*keys).orderBy(chunk_col)
    carry = totals.select(
        *part,
        merge("_chunk_total").over(w_chunks.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"))
    if not keys:  # one small row for every chunk, so a millionth of the data
        carry = F.broadcast(carry)
    joined = with_local.join(carry, part, "left")

    if agg in ("sum", "count"):
        both_null = F.col("_carry").isNull() & F.col("_local").isNull()
        combined = F.when(~both_null,
                          F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0)))
        if agg == "count":
            combined = F.coalesce(combined, F.lit(0))
    elif agg == "max":
        combined = F.greatest(F.col("_carry"), F.col("_local"))
    else:
        combined = F.least(F.col("_carry"), F.col("_local"))
    return joined.withColumn(out, combined).drop("_local", "_carry")


def keyed_ordinal(df: DataFrame, keys: Sequence[str], order_col: str, chunk_col: str,
                  out: str = "ordinal", tasks: int | None = None) -> DataFrame:
    """1-based position of each row within its key, in ``order_col`` order."""
    return prefix_aggregate(df, F.lit(1), "count", [order_col], chunk_col, keys,
                            inclusive=True, out=out, tasks=tasks)
