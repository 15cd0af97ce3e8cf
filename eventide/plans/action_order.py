"""Jobs over the action log that depend on arrival order (``seq``).

These are the batch forms of streaming behaviour: a record's watermark is the
largest event time among records that arrived before it, a running total is a
prefix over ``seq``, and a count window numbers a key's records in ``seq``
order.  All of them run on ``eventide.operators.ordered``: the log is cut into
``seq`` ranges (chunks), each chunk is scanned by its own task, and chunk
carries join back -- so no job gathers the whole log, or a hot key, into one
task.  ``rows_per_chunk`` bounds the rows a chunk holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import HOUR_MS, MINUTE_MS, floor_to, seconds_to_ms
from eventide.operators import ordered
from eventide.operators.ranking import top_n
from eventide.operators.windows import with_sliding_windows
from eventide.plans.clickstream import distinct_actions, tasks_for
from eventide.session import work_path
from eventide.sources.tables import user_actions

ROWS_PER_CHUNK = 1_000_000


def arrival_watermarks(df: DataFrame, t_col: str = "t_ms", out: str = "max_before",
                       rows_per_chunk: int = ROWS_PER_CHUNK, with_copies: DataFrame | None = None) -> DataFrame:
    """Add ``out`` = the largest ``t_col`` among rows with a smaller ``seq``.

    Rows that already have a ``_chunk`` of ``seq`` keep it. ``with_copies`` is ``df`` before its copies were
    dropped. They don't change a chunk's largest time, so it is found there without dropping them again.
    """
    chunked = df if "_chunk" in df.columns else ordered.range_chunk(df, "seq", rows_per_chunk, "_chunk")
    return (ordered.prefix_aggregate(chunked, t_col, "max", ["seq"], "_chunk",
                                     inclusive=False, out=out, totals_of=with_copies)
            .drop("_chunk"))


def watermark_ascending_audit(spark: SparkSession, base: str,
                              rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per record in log order: the ascending-time watermark on arrival (largest
    earlier event time minus 1 ms) and whether the record came out of order."""
    a = distinct_actions(user_actions(spark, base).where(F.col("ts").isNotNull())
                         .select("seq", "ts"))
    a = a.select("seq", seconds_to_ms("ts").alias("t_ms"))
    w = arrival_watermarks(a, rows_per_chunk=rows_per_chunk)
    wm = F.col("max_before") - 1
    return w.select("seq", "t_ms", wm.alias("watermark_ms"),
                    (wm.isNotNull() & (F.col("t_ms") <= wm)).alias("out_of_order"))


WATERMARK_ASCENDING_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT seq, ts * 1000 AS t_ms FROM user_actions WHERE ts IS NOT NULL),
w AS (SELECT seq, t_ms,
             max(t_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1
               AS watermark_ms
      FROM a)
SELECT seq, t_ms, watermark_ms, coalesce(t_ms <= watermark_ms, false) AS out_of_order FROM w
"""


def _window_counts_on_arrival(spark: SparkSession, base: str, key: str, width_ms: int,
                              rows_per_chunk: int) -> DataFrame:
    a = distinct_actions(user_actions(spark, base).where(F.col("ts").isNotNull())
                         .select("seq", key, "item_id", "ts"))
    a = a.withColumn("t_ms", seconds_to_ms("ts"))
    w = arrival_watermarks(a, rows_per_chunk=rows_per_chunk)
    start = floor_to(F.col("t_ms"), width_ms)
    kept = (w.withColumn("window_start_ms", start)
             .where(F.col("max_before").isNull()
                    | (F.col("max_before") < F.col("window_start_ms") + width_ms)))
    return (kept.groupBy("window_start_ms", key)
                .agg(F.count("item_id").alias("item_count"))
                .select(key, "item_count", "window_start_ms",
                        (F.col("window_start_ms") + width_ms).alias("window_end_ms"),
                        (F.col("window_start_ms") + width_ms - 1).alias("rowtime_ms")))


def behavior_window_counts(spark: SparkSession, base: str,
                           rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per 5-minute event-time window and behavior, actions with an item.

    A record is dropped when the watermark on its arrival (the largest earlier
    event time) has reached its window end, as an append-only windowed table
    drops rows for windows it has already emitted.
    """
    return _window_counts_on_arrival(spark, base, "behavior", 5 * MINUTE_MS, rows_per_chunk)


def category_window_counts(spark: SparkSession, base: str,
                           rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per 10-minute event-time window and category, actions with an item (as above)."""
    return _window_counts_on_arrival(spark, base, "category_id", 10 * MINUTE_MS, rows_per_chunk)


def _window_counts_sql(key: str, width_ms: int) -> str:
    return f"""
WITH a AS (SELECT DISTINCT seq, {key}, item_id, ts * 1000 AS t_ms FROM user_actions WHERE ts IS NOT NULL),
w AS (SELECT *, max(t_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm,
             t_ms - ((t_ms % {width_ms}) + {width_ms}) % {width_ms} AS window_start_ms
      FROM a)
SELECT {key}, count(item_id) AS item_count, window_start_ms,
       window_start_ms + {width_ms} AS window_end_ms, window_start_ms + {width_ms} - 1 AS rowtime_ms
FROM w WHERE wm IS NULL OR wm < window_start_ms + {width_ms}
GROUP BY window_start_ms, {key}
"""


BEHAVIOR_WINDOW_COUNTS_SQL = _window_counts_sql("behavior", 5 * MINUTE_MS)
CATEGORY_WINDOW_COUNTS_SQL = _window_counts_sql("category_id", 10 * MINUTE_MS)


def classify_lateness(df: DataFrame, window_start: str, width_ms: int, lateness_ms: int,
                      watermark: str = "watermark_ms") -> DataFrame:
    """Add ``lateness`` = 'on_time', 'late' or 'too_late' for a window with allowed lateness.

    With ``last`` = window end - 1 ms: on time while the watermark is below
    ``last``; late (counted, revising the result) until ``last + lateness``;
    too late (side output only) after that.
    """
    last = F.col(window_start) + F.lit(width_ms - 1)
    wm = F.col(watermark)
    cls = (F.when(wm.isNull() | (wm < last), F.lit("on_time"))
            .when(wm < last + F.lit(lateness_ms), F.lit("late"))
            .otherwise(F.lit("too_late")))
    return df.withColumn("lateness", cls)


def _classified_actions(actions: DataFrame, width_ms: int, lateness_ms: int, rows_per_chunk: int) -> DataFrame:
    """Distinct actions of a user on an item, with their window and their lateness on arrival.

    They are stored, as jobs read them once for the counts and once for the records that come too late.
    """
    used = actions.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    used = used.select("seq", "user_id", "item_id", "ts")
    values = ordered.count_and_quantiles(used, "seq")
    # dealt by chunk at once, so copies and watermarks are found in one shuffle and one sort
    chunked = ordered.range_chunk(used, "seq", rows_per_chunk, values=values).withColumn("t_ms", seconds_to_ms("ts"))
    a = distinct_actions(chunked, together=["_chunk"], tasks=tasks_for(used, rows=values[0]), in_order=True)
    w = arrival_watermarks(a, with_copies=chunked)
    w = (w.withColumn("watermark_ms", F.col("max_before") - 1)
          .withColumn("window_start_ms", floor_to(F.col("t_ms"), width_ms)))
    path = work_path(actions.sparkSession, "classified-actions")
    classify_lateness(w, "window_start_ms", width_ms, lateness_ms).write.parquet(path)
    return actions.sparkSession.read.parquet(path)


def late_window_audit(spark: SparkSession, base: str, side_path: str | None = None,
                      width_ms: int = 30 * MINUTE_MS, lateness_ms: int = HOUR_MS,
                      rows_per_chunk: int = ROWS_PER_CHUNK, side_output: bool = True) -> DataFrame:
    """30-minute counts per user and item with one hour of allowed lateness.

    Each record is classified against the watermark on its arrival (largest
    earlier event time minus 1 ms).  On-time and late records are counted; the
    total is the final revised count.  Too-late records are written with their
    ``seq`` to ``side_path`` (a fresh folder in the shared checkpoint folder when
    none is given); ``side_output=False`` skips the side table.
    """
    classified = _classified_actions(user_actions(spark, base), width_ms, lateness_ms, rows_per_chunk)
    if side_output:
        side_path = side_path or work_path(spark, "too-late-actions")
        (classified.where(F.col("lateness") == "too_late")
                   .select("seq", "user_id", "item_id", "ts", "watermark_ms", "window_start_ms")
                   .write.mode("errorifexists").parquet(side_path))
    counted = classified.where(F.col("lateness") != "too_late")
    return (counted.groupBy("user_id", "item_id", "window_start_ms")
                   .agg(F.count(F.when(F.col("lateness") == "on_time", 1)).alias("on_time"),
                        F.count(F.when(F.col("lateness") == "late", 1)).alias("late"))
                   .withColumn("total", F.col("on_time") + F.col("late")))


FIRST_TS, END_TS = 946684800, 4102444800  # the years 2000 to 2099


def late_window_revisions(spark: SparkSession, base: str, side_path: str | None = None,
                          width_ms: int = 30 * MINUTE_MS, lateness_ms: int = HOUR_MS,
                          rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Every result that a 30-minute window gives: the first one, and one more for each late record.

    On-time records give revision 1 together. Each late record then adds one to the count, in
    ``seq`` order. Records that come too late go to ``side_path`` with their ``seq``. Times outside
    the years 2000 to 2099 are no event times and don't move the clock.
    """
    used = user_actions(spark, base).where((F.col("ts") >= FIRST_TS) & (F.col("ts") < END_TS))
    classified = _classified_actions(used, width_ms, lateness_ms, rows_per_chunk)
    (classified.where(F.col("lateness") == "too_late").select("seq", "user_id", "item_id", "ts", "window_start_ms")
     .write.parquet(side_path or work_path(spark, "too-late-actions")))
    key = ["user_id", "item_id", "window_start_ms"]
    first = classified.where(F.col("lateness") == "on_time").groupBy(*key).agg(F.count(F.lit(1)).alias("on_time"))
    late = classified.where(F.col("lateness") == "late").select(*key, "seq").withColumn(
        "nth", F.row_number().over(Window.partitionBy(*key).orderBy("seq")).cast("long"))
    revised = late.join(first, key, "left").select(
        *key, (F.col("nth") + F.when(F.col("on_time").isNull(), 0).otherwise(1)).alias("revision"),
        F.col("seq").alias("late_seq"), (F.col("nth") + F.coalesce("on_time", F.lit(0))).alias("count"))
    return first.select(*key, F.lit(1).cast("long").alias("revision"), F.lit(None).cast("long").alias("late_seq"),
                        F.col("on_time").alias("count")).unionByName(revised)


LATE_WINDOW_REVISIONS_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, item_id, ts * 1000 AS t_ms FROM user_actions
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts >= 946684800 AND ts < 4102444800),
w AS (SELECT *, max(t_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm,
             t_ms - t_ms % 1800000 AS window_start_ms FROM a),
c AS (SELECT *, wm IS NOT NULL AND wm >= window_start_ms + 1799999 AS late FROM w
      WHERE wm IS NULL OR wm < window_start_ms + 1799999 + 3600000),
r AS (SELECT user_id, item_id, window_start_ms, late, CASE WHEN late THEN seq END AS late_seq, count(*) AS n
      FROM c GROUP BY ALL)
SELECT user_id, item_id, window_start_ms,
       row_number() OVER (PARTITION BY user_id, item_id, window_start_ms ORDER BY late_seq NULLS FIRST) AS revision,
       late_seq,
       CAST(sum(n) OVER (PARTITION BY user_id, item_id, window_start_ms ORDER BY late_seq NULLS FIRST) AS BIGINT) AS count
FROM r
"""


LATE_WINDOW_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, item_id, ts * 1000 AS t_ms FROM user_actions
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT *, max(t_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm,
             t_ms - ((t_ms % 1800000) + 1800000) % 1800000 AS window_start_ms
      FROM a),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < window_start_ms + 1799999 THEN 'on_time'
                     WHEN wm < window_start_ms + 1799999 + 3600000 THEN 'late'
                     ELSE 'too_late' END AS cls
      FROM w)
SELECT user_id, item_id, window_start_ms,
       count(*) FILTER (WHERE cls = 'on_time') AS on_time,
       count(*) FILTER (WHERE cls = 'late') AS late,
       count(*) AS total
FROM c WHERE cls <> 'too_late' GROUP BY ALL
"""


def hot_items_in_arrival_order(spark: SparkSession, base: str, size_ms: int = 20 * MINUTE_MS,
                               slide_ms: int = 5 * MINUTE_MS, n: int = 3,
                               rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Hot items as a stream read in ``seq`` order computes them.

    Every record with a time advances the clock; a page view counts in window
    ``[E - size, E)`` only while the largest earlier event time is below ``E``
    (the window is still open on its arrival).  At end of input all windows
    close.  This is the batch statement of the streaming job in
    ``eventide.streaming.hot_items``.
    """
    a = distinct_actions(user_actions(spark, base).where(F.col("ts").isNotNull())
                         .select("seq", "item_id", "behavior", "ts"))
    a = a.withColumn("t_ms", seconds_to_ms("ts"))
    w = arrival_watermarks(a, rows_per_chunk=rows_per_chunk)
    views = w.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull())
    expanded = with_sliding_windows(views.select("item_id", "t_ms", "max_before"), "t_ms",
                                    size_ms, slide_ms)
    kept = expanded.where(F.col("max_before").isNull()
                          | (F.col("max_before") < F.col("window_end_ms")))
    counts = kept.groupBy("item_id", "window_end_ms").agg(F.count(F.lit(1)).alias("view_count"))
    ranked = top_n(counts, ["window_end_ms"], [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end_ms", "rank", "item_id", "view_count")


HOT_ITEMS_STREAM_SQL = """
WITH a AS (SELECT DISTINCT seq, item_id, behavior, ts * 1000 AS t_ms FROM user_actions WHERE ts IS NOT NULL),
w AS (SELECT *, max(t_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM a),
v AS (SELECT item_id, wm, t_ms - ((t_ms % 300000) + 300000) % 300000 + i * 300000 AS window_end_ms
      FROM w, range(1, 5) r(i) WHERE behavior = 'pv' AND item_id IS NOT NULL),
c AS (SELECT item_id, window_end_ms, count(*) AS view_count FROM v
      WHERE wm IS NULL OR wm < window_end_ms GROUP BY ALL)
SELECT window_end_ms, rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank
  FROM c) WHERE rank <= 3
"""


# ---------------------------------------------------------------- running values

def running_grand_total(spark: SparkSession, base: str,
                        rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """After each action, the sum of category ids over all actions so far."""
    a = distinct_actions(
        user_actions(spark, base)
        .where(F.col("behavior").isNotNull() & F.col("category_id").isNotNull())
        .select("seq", "category_id"))
    chunked = ordered.range_chunk(a, "seq", rows_per_chunk, "_chunk")
    out = ordered.prefix_aggregate(chunked, F.col("category_id").cast("bigint"), "sum", ["seq"],
                                   "_chunk", out="grand_total")
    return out.select("seq", "grand_total")


RUNNING_GRAND_TOTAL_SQL = """
WITH a AS (SELECT DISTINCT seq, category_id FROM user_actions
           WHERE behavior IS NOT NULL AND category_id IS NOT NULL)
SELECT seq, sum(category_id) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
       AS grand_total
FROM a
"""


def running_reduce(spark: SparkSession, base: str) -> DataFrame:
    """Rolling reduce per user: the user's first item with this action's other fields.

    The first item is one ``min_by`` per user (partially aggregated), joined
    back on ``user_id``; adaptive execution splits a robot user's side of the
    join.
    """
    a = distinct_actions(user_actions(spark, base).where(F.col("user_id").isNotNull()))
    first = a.groupBy("user_id").agg(F.min_by("item_id", "seq").alias("first_item"))
    return (a.join(first, "user_id")
             .select("seq", "user_id", F.col("first_item").alias("item_id"), "category_id",
                     "behavior", "ts"))


RUNNING_REDUCE_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_actions WHERE user_id IS NOT NULL)
SELECT seq, user_id, arg_min_null(item_id, seq) OVER (PARTITION BY user_id) AS item_id,
       category_id, behavior, ts
FROM a
"""


# ---------------------------------------------------------------- count windows

def _item_blocks(spark: SparkSession, base: str, size: int, rows_per_chunk: int) -> tuple[DataFrame, int]:
    """A summary of every ``size`` consecutive actions (by ``seq``) of an item, and the number of tasks that such a log needs.

    Actions are summarised where they are numbered; only the parts of blocks move on.
    """
    a = user_actions(spark, base).where(F.col("item_id").isNotNull()).select("seq", "item_id", "behavior")
    tasks = tasks_for(a)
    chunked = distinct_actions(ordered.range_chunk(a, "seq", rows_per_chunk, "_chunk"), together=["item_id", "_chunk"],
                               tasks=tasks)
    o = ordered.keyed_ordinal(chunked, ["item_id"], "seq", "_chunk", out="ordinal", tasks=tasks)
    parts = (o.groupBy("item_id", "_chunk", F.floor((F.col("ordinal") - 1) / size).cast("bigint").alias("b"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                   F.count(F.when(F.col("behavior") == "pv", 1)).alias("pv")))
    blocks = (parts.repartition(tasks, "item_id", "b").groupBy("item_id", "b")
              .agg(F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sum("pv").alias("pv")))
    return blocks, tasks


def count_window_tumbling(spark: SparkSession, base: str, size: int = 100,
                          rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per item, one row per full block of ``size`` consecutive actions (by ``seq``)."""
    blocks, _ = _item_blocks(spark, base, size, rows_per_chunk)
    return blocks.where(F.col("n") == size).select(
        "item_id", F.col("b").alias("block_index"), F.col("lo").alias("first_seq"), F.col("hi").alias("last_seq"),
        F.col("pv").alias("pv_count"))


COUNT_WINDOW_TUMBLING_SQL = """
WITH a AS (SELECT DISTINCT seq, item_id, behavior FROM user_actions WHERE item_id IS NOT NULL),
o AS (SELECT *, (row_number() OVER (PARTITION BY item_id ORDER BY seq) - 1) // 100 AS block_index FROM a)
SELECT item_id, block_index, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) FILTER (WHERE behavior = 'pv') AS pv_count
FROM o GROUP BY ALL HAVING count(*) = 100
"""


def count_window_sliding(spark: SparkSession, base: str, size: int = 100, slide: int = 20,
                         rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per item, at every ``slide``-th action, a result over up to the last ``size``.

    Records are summarised per block of ``slide`` numbers; each block feeds the
    ``size / slide`` windows that cover it, so no key is ever scanned by a single task.
    """
    if size % slide:
        raise ValueError("size must be a multiple of slide")
    k = size // slide
    blocks, tasks = _item_blocks(spark, base, slide, rows_per_chunk)
    fed = (blocks.withColumn("_off", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
                 .withColumn("e", F.col("b") + F.col("_off")))
    return (fed.repartition(tasks, "item_id", "e").groupBy("item_id", "e")
               .agg(F.max(F.when(F.col("b") == F.col("e"), F.col("n"))).alias("_last_n"),
                    F.min("lo").alias("first_seq"), F.max(F.when(F.col("b") == F.col("e"), F.col("hi")))
                    .alias("last_seq"),
                    F.sum("n").cast("bigint").alias("records"), F.sum("pv").cast("bigint").alias("pv_count"))
               .where(F.col("_last_n") == slide)
               .select("item_id", ((F.col("e") + 1) * slide).cast("bigint").alias("end_number"),
                       "first_seq", "last_seq", "records", "pv_count"))


COUNT_WINDOW_SLIDING_SQL = """
WITH a AS (SELECT DISTINCT seq, item_id, behavior FROM user_actions WHERE item_id IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY seq) AS num FROM a),
e AS (SELECT item_id, num AS end_number FROM o WHERE num % 20 = 0)
SELECT e.item_id, e.end_number, min(o.seq) AS first_seq, max(o.seq) AS last_seq,
       count(*) AS records, count(*) FILTER (WHERE o.behavior = 'pv') AS pv_count
FROM e JOIN o ON o.item_id = e.item_id AND o.num BETWEEN greatest(1, e.end_number - 99) AND e.end_number
GROUP BY e.item_id, e.end_number
"""


# ---------------------------------------------------------------- sessions

SESSION_CHUNK_MS = HOUR_MS


def _sessions(actions: DataFrame, gap: Column, chunk_ms: int) -> DataFrame:
    """Each user's sessions: actions whose covers ``[t, t + gap]`` overlap or touch, directly or through others.

    The actions of a user in one chunk of time are joined to parts of sessions first, so the log is
    shuffled once and a robot user's rows spread over one task per chunk. Then the few parts of a
    user are joined across chunks.
    """
    a = actions.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        "seq", "user_id", "behavior", seconds_to_ms("ts").alias("t_ms"))
    a = distinct_actions(a.withColumn("_chunk", ordered.time_chunk("t_ms", chunk_ms)), together=["user_id", "_chunk"])
    rows = a.select("user_id", "_chunk", F.col("t_ms").alias("start"), (F.col("t_ms") + gap).alias("end"),
                    F.lit(1).cast("long").alias("actions"), F.when(F.col("behavior") == "buy", 1).otherwise(0).alias("buys"))

    def joined(parts: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("start")
        reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        begins = parts.withColumn("_begins", F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0))
        numbered = begins.withColumn("_number", F.sum("_begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "_number").agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sum("actions").alias("actions"),
            F.sum("buys").alias("buys")).drop("_number")

    return joined(joined(rows, ["user_id", "_chunk"]).drop("_chunk"), ["user_id"]).select(
        "user_id", F.col("start").alias("session_start_ms"), F.col("end").alias("session_end_ms"), "actions", "buys")


def session_fixed_gap(spark: SparkSession, base: str, gap_ms: int = 10 * MINUTE_MS,
                      chunk_ms: int = SESSION_CHUNK_MS) -> DataFrame:
    """Per user, sessions of actions separated by more than ``gap_ms`` of event time.

    Rows exactly one gap apart stay in one session; a session ends at its last
    time plus the gap.
    """
    return _sessions(user_actions(spark, base), F.lit(gap_ms), chunk_ms)


SESSION_FIXED_GAP_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, behavior, ts * 1000 AS t FROM user_actions
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) IS NULL
                       OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) > 600000
                     THEN 1 ELSE 0 END AS new FROM a),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(t) AS session_start_ms, max(t) + 600000 AS session_end_ms,
       count(*) AS actions, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM s GROUP BY user_id, sid
"""


def session_dynamic_gap(spark: SparkSession, base: str, view_gap_ms: int = 10 * MINUTE_MS,
                        other_gap_ms: int = 30 * MINUTE_MS,
                        chunk_ms: int = SESSION_CHUNK_MS) -> DataFrame:
    """Per user, sessions where each action sets its own gap.

    An action at ``t`` covers ``[t, t + gap]``: ``view_gap_ms`` after a page view,
    ``other_gap_ms`` after anything else.  Actions whose covers overlap or touch,
    directly or through others, form one session.
    """
    if view_gap_ms <= 0 or other_gap_ms <= 0:
        raise ValueError("session gaps must be positive")
    gap = F.when(F.col("behavior") == "pv", F.lit(view_gap_ms)).otherwise(F.lit(other_gap_ms))
    return _sessions(user_actions(spark, base), gap, chunk_ms).drop("buys")


SESSION_DYNAMIC_GAP_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, behavior, ts * 1000 AS t FROM user_actions
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT *, t + CASE WHEN behavior = 'pv' THEN 600000 ELSE 1800000 END AS reach FROM a),
f AS (SELECT *, CASE WHEN t > coalesce(max(reach) OVER (PARTITION BY user_id ORDER BY t, seq
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), t - 1)
                     THEN 1 ELSE 0 END AS new FROM r),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT user_id, min(t) AS session_start_ms, max(reach) AS session_end_ms, count(*) AS actions
FROM s GROUP BY user_id, sid
"""


# ---------------------------------------------------------------- ordered reduce

def _fold(start, values):
    """``floor((acc + u) / 2)`` folded over ``values`` from ``start`` (values >= 0)."""
    return F.aggregate(values, start, lambda acc, u: F.floor((acc + u) / 2).cast("bigint"))


def window_reduce(spark: SparkSession, base: str, width_ms: int = 30 * MINUTE_MS,
                  rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Per user and window, a left fold in ``seq`` order: first behavior, last item
    and category, and a running midpoint ``ts = floor((acc.ts + next.ts) / 2)``.

    The midpoint fold is not associative, yet it is exact to compute in parts.
    Within a window every time is ``start + u`` with ``0 <= u < W`` (``W`` the
    width in seconds), and so is every midpoint.  The fold over ``m`` records
    maps an incoming midpoint ``b`` to ``floor((b + C) / 2^m)`` for a constant
    ``C``; once ``2^m >= W`` that takes only two adjacent values on ``[0, W)``:
    ``lo`` below a threshold and ``lo + 1`` from it on.  Each ``seq`` chunk of a
    (user, window) is therefore reduced to ``(lo, threshold)`` -- or, when it is
    shorter than ``log2 W`` records, to its few raw values -- and the chunk
    summaries (one per chunk a window spans) are composed in ``seq`` order.
    No task holds more than one chunk of one key.
    """
    width_s = width_ms // 1000
    bits = max(1, (width_s - 1).bit_length())
    a = user_actions(spark, base).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    a = a.withColumn("_ws", floor_to(F.col("ts"), width_s)).withColumn("_u", F.col("ts") - F.col("_ws")).drop("ts")
    chunked = ordered.range_chunk(a, "seq", rows_per_chunk, "_chunk")
    per_chunk = (distinct_actions(chunked, together=["user_id", "_ws", "_chunk"]).groupBy("user_id", "_ws", "_chunk")
                 .agg(F.sort_array(F.collect_list(F.struct("seq", "_u"))).alias("_rows"),
                      F.min("seq").alias("_first_seq"),
                      F.min_by("_u", "seq").alias("_first_u"),
                      F.min_by("behavior", "seq").alias("_first_behavior"),
                      F.max_by(F.struct("item_id", "category_id"), "seq").alias("_last")))
    us = F.transform("_rows", lambda r: r["_u"])
    n = F.size("_rows")
    lo = _fold(F.lit(0).cast("bigint"), us)
    hi = _fold(F.lit(width_s - 1).cast("bigint"), us)

    def search(state, _i):
        left, right = state["l"], state["r"]
        mid = F.floor((left + right) / 2).cast("bigint")
        above = _fold(mid, us) > lo
        return F.when(left >= right, state).otherwise(
            F.when(above, F.struct(left.alias("l"), mid.alias("r")))
             .otherwise(F.struct((mid + 1).alias("l"), right.alias("r"))))

    threshold = F.when(hi == lo, F.lit(width_s).cast("bigint")).otherwise(
        F.aggregate(F.sequence(F.lit(0), F.lit(bits + 1)),
                    F.struct(F.lit(0).cast("bigint").alias("l"), F.lit(width_s - 1).cast("bigint").alias("r")),
                    search)["l"])
    long_chunk = n >= bits
    summary = F.struct(
        F.col("_first_seq").alias("first_seq"),
        F.when(~long_chunk, us).alias("raw"),
        F.when(long_chunk, lo).alias("lo"), F.when(long_chunk, threshold).alias("thr"),
        F.col("_first_u").alias("first_u"), F.col("_first_behavior").alias("behavior"), F.col("_last").alias("last"))
    parts = (per_chunk.select("user_id", "_ws", summary.alias("_summary")).groupBy("user_id", "_ws")
             .agg(F.sort_array(F.collect_list("_summary")).alias("_parts")))
    merged = parts.select("user_id", "_ws", "_parts", F.col("_parts")[0]["first_u"].alias("_b0"),
                          F.col("_parts")[0]["behavior"].alias("behavior"), F.element_at("_parts", -1)["last"].alias("_last"))

    def compose(acc, part):
        stepped = F.when(acc >= part["thr"], part["lo"] + 1).otherwise(part["lo"])
        return F.when(part["raw"].isNotNull(), _fold(acc, part["raw"])).otherwise(stepped)

    folded = F.aggregate("_parts", F.col("_b0"), compose)
    return merged.select("user_id", (F.col("_ws") * 1000).alias("window_start_ms"), "behavior",
                         F.col("_last.item_id").alias("item_id"),
                         F.col("_last.category_id").alias("category_id"),
                         (F.col("_ws") + folded).alias("ts"))


WINDOW_REDUCE_SQL = """
WITH RECURSIVE a AS (
  SELECT DISTINCT * FROM user_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
), o AS (
  SELECT *, ts - ((ts % 1800) + 1800) % 1800 AS ws,
         row_number() OVER (PARTITION BY user_id, ts - ((ts % 1800) + 1800) % 1800 ORDER BY seq) AS k
  FROM a
), f(user_id, ws, k, behavior, item_id, category_id, ts) AS (
  SELECT user_id, ws, k, behavior, item_id, category_id, ts FROM o WHERE k = 1
  UNION ALL
  SELECT f.user_id, f.ws, o.k, f.behavior, o.item_id, o.category_id, (f.ts + o.ts) // 2
  FROM f JOIN o ON o.user_id = f.user_id AND o.ws = f.ws AND o.k = f.k + 1
)
SELECT user_id, ws * 1000 AS window_start_ms, behavior, item_id, category_id, ts
FROM f QUALIFY k = max(k) OVER (PARTITION BY user_id, ws)
"""
