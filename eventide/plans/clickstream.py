"""Jobs over the user action log (``user_actions``).

The log holds one row per user action: ``seq`` (arrival position, unique per
record; replayed records repeat a ``seq`` with identical content), ``user_id``,
``item_id``, ``category_id``, ``behavior`` (``pv``, ``cart``, ``fav``, ``buy``
plus dirty variants) and ``ts`` in epoch seconds.

Every job first drops replays with ``dropDuplicates(["seq"])`` -- a shuffle on
``seq``, which is uniform whatever the key skew -- after pushing its row filters
and column selection down to the Parquet scan.  Aggregations then run with
map-side partial aggregation, so a hot item or robot user costs one partial row
per map task rather than one task holding the whole key.

Each ``*_SQL`` constant states the same result for DuckDB over the raw tables;
the tests compare the two.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS, floor_to, seconds_to_ms
from eventide.operators import ordered
from eventide.operators.ranking import ranking_report, top_n
from eventide.operators.windows import sums_of_slides
from eventide.session import work_path
from eventide.sources.tables import user_actions

BEHAVIORS = ("pv", "cart", "fav", "buy")


ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK, *, rows: int | None = None) -> int:
    """The session's number of shuffle partitions, or more for a table too long for it. ``rows`` saves counting them."""
    rows = df.count() if rows is None else rows
    return max(math.ceil(rows / rows_per_task), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def distinct_actions(df: DataFrame, rows_per_task: int = ROWS_PER_TASK, together: Sequence[str] = (),
                     tasks: int | None = None, in_order: bool = False) -> DataFrame:
    """One row per ``seq``: replayed copies are identical, so any copy will do.

    A log too long for the session's number of shuffle partitions gets more of them, so a task's
    memory doesn't grow with the log. Rows equal in the columns ``together`` meet in one task, so later
    steps that group by these columns don't shuffle the log again. ``tasks`` saves counting the rows.
    ``in_order`` is for later steps that need these rows sorted by ``seq``: copies are then found as
    neighbours in the same sort, without a table of all rows in memory.
    """
    tasks = tasks or tasks_for(df, rows_per_task)
    if together or tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df = df.repartition(tasks, *(together or ["seq"]))
    if in_order:
        copy = F.row_number().over(Window.partitionBy(*together, "seq").orderBy("seq"))
        return df.withColumn("_copy", copy).where("_copy = 1").drop("_copy")
    return df.dropDuplicates([*together, "seq"])


def _page_view_rows(actions: DataFrame, *extra_not_null: str) -> DataFrame:
    cond = (F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("ts").isNotNull()
    for c in extra_not_null:
        cond = cond & F.col(c).isNotNull()
    return actions.where(cond).select("seq", "item_id", "ts", *extra_not_null)


def page_views(actions: DataFrame, *extra_not_null: str) -> DataFrame:
    """Distinct page views (behavior exactly 'pv') with an item and a time."""
    return distinct_actions(_page_view_rows(actions, *extra_not_null))


def _sliding_view_counts(actions: DataFrame, size_ms: int, slide_ms: int, *within: str,
                         rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Views of every item, apart for each value of ``within``, in every sliding window that holds one.

    Views are dealt by item and slide and counted there, so a hot item is spread over as many tasks as it has
    slides. The counts then meet by item. Both steps get more tasks for a longer log.
    """
    keys = [*within, "item_id"]
    views = _page_view_rows(actions, *within).select(
        "seq", *keys, floor_to(seconds_to_ms("ts"), slide_ms).alias("_slide"))
    tasks = tasks_for(views, rows_per_task)
    slides = (distinct_actions(views, together=[*keys, "_slide"], tasks=tasks)
              .groupBy(*keys, "_slide").agg(F.count(F.lit(1)).alias("_n")))
    return sums_of_slides(slides.repartition(tasks, *keys), keys, size_ms, slide_ms, count_col="view_count")


# ---------------------------------------------------------------- hot items

def utc_millis_text(ms) -> "F.Column":
    """``yyyy-MM-dd HH:mm:ss.SSS`` of epoch milliseconds in UTC, whatever the session
    time zone; years past 9999 print all their digits."""
    days = F.floor(ms / F.lit(86_400_000))
    day = F.date_from_unix_date(days.cast("int"))
    rem = (ms - days * F.lit(86_400_000)).cast("bigint")
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d.%03d", F.year(day), F.month(day),
                           F.dayofmonth(day), F.floor(rem / 3_600_000), F.floor(rem / 60_000) % 60,
                           F.floor(rem / 1000) % 60, rem % 1000)


def item_view_counts_sliding(spark: SparkSession, base: str, size_ms: int = 20 * MINUTE_MS,
                             slide_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """View count of every item in every sliding window holding one of its views."""
    counts = _sliding_view_counts(user_actions(spark, base), size_ms, slide_ms)
    return counts.select("item_id", "window_end_ms", "view_count")


ITEM_VIEW_COUNTS_SLIDING_SQL = """
WITH v AS (
  SELECT DISTINCT seq, item_id, ts FROM user_actions
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), p AS (
  SELECT item_id, ts * 1000 - (((ts * 1000) % 300000) + 300000) % 300000 AS pane FROM v
)
SELECT item_id, pane + i * 300000 AS window_end_ms, count(*) AS view_count
FROM p, range(1, 5) r(i)
GROUP BY ALL
"""


def hot_items(spark: SparkSession, base: str, size_ms: int = 20 * MINUTE_MS,
              slide_ms: int = 5 * MINUTE_MS, n: int = 3) -> DataFrame:
    """Top ``n`` most-viewed items in every sliding window (flagship job).

    Counts come from ``item_view_counts_sliding``; ties rank the smaller item
    first.  Ranking is a per-window top-N, limited before and after its shuffle.
    """
    counts = item_view_counts_sliding(spark, base, size_ms, slide_ms)
    ranked = top_n(counts, ["window_end_ms"], [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end_ms", "rank", "item_id", "view_count")


HOT_ITEMS_SQL = """
WITH v AS (
  SELECT DISTINCT seq, item_id, ts FROM user_actions
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), p AS (
  SELECT item_id, ts * 1000 - (((ts * 1000) % 300000) + 300000) % 300000 AS pane FROM v
), c AS (
  SELECT item_id, pane + i * 300000 AS window_end_ms, count(*) AS view_count
  FROM p, range(1, 5) r(i) GROUP BY ALL
)
SELECT window_end_ms, rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank
  FROM c) WHERE rank <= 3
"""


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    """One printable block per window: the hot-items ranking as text.

    The block is a rule of 36 '=', ``time: `` and the window end minus 1 ms in
    UTC, one ``No<i>:  item=<id>  views=<n>`` line per ranked item (numbered from
    0), the rule again and a blank line.
    """
    ranked = hot_items(spark, base)
    line = F.format_string("No%d:  item=%d  views=%d", F.col("rank") - 1, F.col("item_id"),
                           F.col("view_count"))
    header = F.concat(F.lit("time: "), utc_millis_text(F.col("window_end_ms") - 1))
    return ranking_report(ranked, "window_end_ms", "rank", line, header)


HOT_ITEMS_REPORT_SQL = """
WITH v AS (
  SELECT DISTINCT seq, item_id, ts FROM user_actions
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), p AS (
  SELECT item_id, ts * 1000 - (((ts * 1000) % 300000) + 300000) % 300000 AS pane FROM v
), c AS (
  SELECT item_id, pane + i * 300000 AS window_end_ms, count(*) AS view_count
  FROM p, range(1, 5) r(i) GROUP BY ALL
), r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank
    FROM c) WHERE rank <= 3
)
SELECT window_end_ms,
       repeat('=', 36) || chr(10) || 'time: '
       || strftime(make_timestamp((window_end_ms - 1) * 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10)
       || string_agg('No' || (rank - 1) || ':  item=' || item_id || '  views=' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 36) || chr(10) || chr(10) AS report
FROM r GROUP BY window_end_ms
"""


def category_hot_items_daily(spark: SparkSession, base: str, size_ms: int = DAY_MS,
                             slide_ms: int = 6 * HOUR_MS, n: int = 3) -> DataFrame:
    """Top ``n`` viewed items per category in one-day windows sliding by six hours."""
    counts = _sliding_view_counts(user_actions(spark, base), size_ms, slide_ms, "category_id")
    ranked = top_n(counts, ["window_end_ms", "category_id"],
                   [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end_ms", "category_id", "rank", "item_id", "view_count")


CATEGORY_HOT_ITEMS_DAILY_SQL = """
WITH v AS (
  SELECT DISTINCT seq, item_id, category_id, ts FROM user_actions
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
), p AS (
  SELECT category_id, item_id, ts * 1000 - (((ts * 1000) % 21600000) + 21600000) % 21600000 AS pane FROM v
), c AS (
  SELECT category_id, item_id, pane + i * 21600000 AS window_end_ms, count(*) AS view_count
  FROM p, range(1, 5) r(i) GROUP BY ALL
)
SELECT window_end_ms, category_id, rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms, category_id
                               ORDER BY view_count DESC, item_id) AS rank
  FROM c) WHERE rank <= 3
"""


# ---------------------------------------------------------------- hourly counts

def batch_hourly_count(spark: SparkSession, base: str) -> DataFrame:
    """Actions per hour, user and behavior (values as stored; nulls group together)."""
    a = distinct_actions(user_actions(spark, base).where(F.col("ts").isNotNull())
                         .select("seq", "user_id", "behavior", "ts"))
    hour = floor_to(seconds_to_ms("ts"), HOUR_MS).alias("window_start_ms")
    return (a.groupBy(hour, "user_id", "behavior")
             .agg(F.count(F.lit(1)).alias("actions")))


BATCH_HOURLY_COUNT_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, behavior, ts FROM user_actions WHERE ts IS NOT NULL)
SELECT ts * 1000 - (((ts * 1000) % 3600000) + 3600000) % 3600000 AS window_start_ms,
       user_id, behavior, count(*) AS actions
FROM a GROUP BY ALL
"""


def conversion_funnel_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Per hour: actions and distinct users for page view, cart, favourite and buy.

    Distinct users come from a first aggregation to (hour, behavior, user), so
    no per-behavior distinct aggregate (and no ``Expand``) is needed and a robot
    user collapses to one row per hour and behavior before the second shuffle.
    """
    a = distinct_actions(
        user_actions(spark, base)
        .where(F.col("ts").isNotNull() & F.col("behavior").isin(*BEHAVIORS))
        .select("seq", "user_id", "behavior", "ts"))
    hour = floor_to(seconds_to_ms("ts"), HOUR_MS)
    per_user = (a.groupBy(hour.alias("window_start_ms"), "behavior", "user_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    aggs = []
    for b in BEHAVIORS:
        aggs.append(F.coalesce(F.sum(F.when(F.col("behavior") == b, F.col("n"))), F.lit(0))
                    .cast("bigint").alias(b))
    for b in BEHAVIORS:
        aggs.append(F.count(F.when((F.col("behavior") == b) & F.col("user_id").isNotNull(), 1))
                    .alias(f"{b}_users"))
    return per_user.groupBy("window_start_ms").agg(*aggs)


CONVERSION_FUNNEL_HOURLY_SQL = """
WITH a AS (
  SELECT DISTINCT seq, user_id, behavior, ts FROM user_actions
  WHERE ts IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
)
SELECT ts * 1000 - (((ts * 1000) % 3600000) + 3600000) % 3600000 AS window_start_ms,
       count(*) FILTER (WHERE behavior = 'pv') AS pv,
       count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav,
       count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS pv_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'cart') AS cart_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'fav') AS fav_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buy_users
FROM a GROUP BY 1
"""


# ---------------------------------------------------------------- approximate

def approx_distinct_users_per_item_hour(spark: SparkSession, base: str,
                                        rsd: float = 0.02) -> DataFrame:
    """Approximate distinct viewers per item and hour (HyperLogLog++).

    Most items have few viewers in an hour, where a sketch takes far more memory than the viewers. So
    viewers are made distinct, which spreads a hot item's hour over tasks, and then sorted by item
    and hour: a task holds one sketch at a time. At ``rsd=0.02`` small groups are counted almost
    exactly (linear counting over 4096 registers) and large ones within a few percent.
    """
    views = page_views(user_actions(spark, base), "user_id")
    hour = floor_to(seconds_to_ms("ts"), HOUR_MS).alias("window_start_ms")
    viewers = views.select("item_id", hour, "user_id").distinct().repartition("item_id", "window_start_ms")
    # Spark sorts groups, instead of hashing them, when one of their aggregates is text
    return (viewers.groupBy("item_id", "window_start_ms")
                   .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
                        F.max(F.col("user_id").cast("string")).alias("_text"))
                   .where("_text is not null").drop("_text"))


DISTINCT_USERS_PER_ITEM_HOUR_EXACT_SQL = """
WITH v AS (
  SELECT DISTINCT seq, user_id, item_id, ts FROM user_actions
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT item_id, ts * 1000 - (((ts * 1000) % 3600000) + 3600000) % 3600000 AS window_start_ms,
       count(DISTINCT user_id) AS approx_users
FROM v GROUP BY ALL
"""


def approx_heavy_items(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Per day, items holding at least ``share`` of the day's page views.

    Counts per (day, item) are exact: partial aggregation sends at most one
    row per item and day from each map task, which is within the allowed error
    by construction and needs no sketch.  The day totals are joined back.
    """
    views = page_views(user_actions(spark, base))
    day = floor_to(seconds_to_ms("ts"), DAY_MS).alias("day_start_ms")
    per_item = views.groupBy(day, "item_id").agg(F.count(F.lit(1)).alias("est_views"))
    totals = per_item.groupBy("day_start_ms").agg(F.sum("est_views").alias("_day_views"))
    return (per_item.join(totals, "day_start_ms")
                    .where(F.col("est_views") >= F.lit(share) * F.col("_day_views"))
                    .select("day_start_ms", "item_id", "est_views"))


APPROX_HEAVY_ITEMS_SQL = """
WITH v AS (
  SELECT DISTINCT seq, item_id, ts FROM user_actions
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
), c AS (
  SELECT ts * 1000 - (((ts * 1000) % 86400000) + 86400000) % 86400000 AS day_start_ms,
         item_id, count(*) AS est_views
  FROM v GROUP BY ALL
)
SELECT day_start_ms, item_id, est_views FROM c
QUALIFY est_views >= 0.01 * sum(est_views) OVER (PARTITION BY day_start_ms)
"""


# ---------------------------------------------------------------- per-record jobs

TAGS = ("user_mod_5", "key_has_23")


def side_output_tags(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Records copied to tagged side outputs; a record can carry both tags.

    ``output`` gets a folder ``main`` with every record and a folder per tag, and
    is a fresh one in the shared checkpoint folder when none is given.

    ``user_mod_5``: ``user_id % 10 = 5``.  ``key_has_23``: the decimal user id
    followed directly by the decimal item id contains ``23``.
    """
    output = output or work_path(spark, "tagged-actions")
    distinct_actions(user_actions(spark, base)).write.parquet(f"{output}/main")
    main = spark.read.parquet(f"{output}/main").select("seq", "user_id", "item_id")
    for tag in TAGS:
        tag_records(main).where(F.col("tag") == tag).drop("tag").write.parquet(f"{output}/tags/tag={tag}")
    return (spark.read.schema("seq long, user_id long, item_id long, tag string").parquet(f"{output}/tags")
            .select("seq", "user_id", "item_id", "tag"))


def tag_records(a: DataFrame) -> DataFrame:
    """One row per (record, matching tag); records with no tag give no row."""
    joined_key = F.concat(F.col("user_id").cast("string"), F.col("item_id").cast("string"))
    tags = F.array_compact(F.array(
        F.when(F.col("user_id") % 10 == 5, F.lit(TAGS[0])),
        F.when(joined_key.contains("23"), F.lit(TAGS[1]))))
    return a.withColumn("tag", F.explode(tags))


SIDE_OUTPUT_TAGS_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, item_id FROM user_actions)
SELECT seq, user_id, item_id, 'user_mod_5' AS tag FROM a WHERE user_id % 10 = 5
UNION ALL
SELECT seq, user_id, item_id, 'key_has_23' AS tag FROM a
WHERE contains(CAST(user_id AS VARCHAR) || CAST(item_id AS VARCHAR), '23')
"""


def stateful_filter(spark: SparkSession, base: str) -> DataFrame:
    """Keyed filter keeping actions whose epoch second ends in 6 to 9.

    The per-user state of this filter never changes, so the predicate is a
    plain expression and needs neither ordering nor grouping.
    """
    a = distinct_actions(user_actions(spark, base).where(F.col("ts").isNotNull())
                         .select("seq", "user_id", "ts"))
    return a.where(F.pmod(F.col("ts"), F.lit(10)) > 5)


STATEFUL_FILTER_SQL = """
SELECT DISTINCT seq, user_id, ts FROM user_actions
WHERE ts IS NOT NULL AND ((ts % 10) + 10) % 10 > 5
"""


def stateful_map(spark: SparkSession, base: str) -> DataFrame:
    """Keyed map turning every action into ``ts * 10000`` (overflow is an error)."""
    a = distinct_actions(user_actions(spark, base).where(F.col("ts").isNotNull())
                         .select("seq", "user_id", "ts"))
    return a.select("seq", "user_id", (F.col("ts") * F.lit(10000)).alias("value"))


STATEFUL_MAP_SQL = """
SELECT DISTINCT seq, user_id, ts * 10000 AS value FROM user_actions WHERE ts IS NOT NULL
"""


def nest_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Nest (user, behavior, item) texts under the first, then flatten and parse it."""
    a = distinct_actions(user_actions(spark, base).select("seq", "user_id", "behavior", "item_id"))
    triple = F.struct(F.col("user_id").cast("string").alias("f1"), F.col("behavior").alias("f2"),
                      F.col("item_id").cast("string").alias("f3"))
    nested = a.select("seq", F.struct(triple["f1"].alias("key"), triple.alias("rec")).alias("n"))
    first = F.col("n.rec.f1")
    parsed = F.when(first.rlike(r"^-?[0-9]+$"), first.try_cast("int"))
    return nested.select("seq", F.col("n.key").alias("colOne"), parsed.alias("colTwo"),
                         F.col("n.rec.f2").alias("colThree"), F.col("n.rec.f3").alias("colFour"))


NEST_FLATTEN_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, behavior, item_id FROM user_actions)
SELECT seq, CAST(user_id AS VARCHAR) AS colOne,
       CASE WHEN regexp_full_match(CAST(user_id AS VARCHAR), '-?[0-9]+')
            THEN TRY_CAST(CAST(user_id AS VARCHAR) AS INTEGER) END AS colTwo,
       behavior AS colThree, CAST(item_id AS VARCHAR) AS colFour
FROM a
"""


# ---------------------------------------------------------------- windows

def window_field_stats(spark: SparkSession, base: str, width_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Per item and window: max, min and sum of ``ts`` and the first record's user and behavior."""
    a = distinct_actions(
        user_actions(spark, base).where(F.col("item_id").isNotNull() & F.col("ts").isNotNull())
        .select("seq", "user_id", "item_id", "behavior", "ts"))
    win = floor_to(seconds_to_ms("ts"), width_ms).alias("window_start_ms")
    first = F.min_by(F.struct("user_id", "behavior"), "seq")
    return (a.groupBy("item_id", win)
             .agg(F.max("ts").alias("max_ts"), F.min("ts").alias("min_ts"),
                  F.sum("ts").alias("ts_sum"), first.alias("_first"))
             .select("item_id", "window_start_ms", "max_ts", "min_ts", "ts_sum",
                     F.col("_first.user_id").alias("first_user_id"),
                     F.col("_first.behavior").alias("first_behavior")))


WINDOW_FIELD_STATS_SQL = """
WITH a AS (
  SELECT DISTINCT seq, user_id, item_id, behavior, ts FROM user_actions
  WHERE item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT item_id, ts * 1000 - (((ts * 1000) % 1800000) + 1800000) % 1800000 AS window_start_ms,
       max(ts) AS max_ts, min(ts) AS min_ts, sum(ts) AS ts_sum,
       arg_min_null(user_id, seq) AS first_user_id, arg_min_null(behavior, seq) AS first_behavior
FROM a GROUP BY ALL
"""


def window_max_by(spark: SparkSession, base: str, width_ms: int = 10 * SECOND_MS) -> DataFrame:
    """Per behavior and window, the whole record with the largest item (smallest seq on ties)."""
    a = distinct_actions(
        user_actions(spark, base).where(F.col("item_id").isNotNull() & F.col("ts").isNotNull()))
    win = floor_to(seconds_to_ms("ts"), width_ms).alias("window_start_ms")
    best = F.max_by(F.struct("seq", "user_id", "item_id", "category_id", "ts"),
                    F.struct(F.col("item_id"), -F.col("seq")))
    return (a.groupBy("behavior", win).agg(best.alias("r"))
             .select("behavior", "window_start_ms", "r.seq", "r.user_id", "r.item_id",
                     "r.category_id", "r.ts"))


WINDOW_MAX_BY_SQL = """
WITH a AS (
  SELECT DISTINCT * FROM user_actions WHERE item_id IS NOT NULL AND ts IS NOT NULL
), r AS (
  SELECT *, ts * 1000 - (((ts * 1000) % 10000) + 10000) % 10000 AS window_start_ms,
         row_number() OVER (PARTITION BY behavior, ts * 1000 - (((ts * 1000) % 10000) + 10000) % 10000
                            ORDER BY item_id DESC, seq) AS rn
  FROM a
)
SELECT behavior, window_start_ms, seq, user_id, item_id, category_id, ts FROM r WHERE rn = 1
"""


def user_aggregate_input(spark: SparkSession, base: str) -> DataFrame:
    """Distinct actions with a user and an item, for the mergeable per-(user, item) count."""
    return distinct_actions(
        user_actions(spark, base).where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
        .select("seq", "user_id", "item_id"))


USER_AGGREGATE_SQL = """
WITH a AS (SELECT DISTINCT seq, user_id, item_id FROM user_actions
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL)
SELECT user_id, item_id, count(*) AS actions, min(seq) AS first_seq, max(seq) AS last_seq
FROM a GROUP BY ALL
"""


# ---------------------------------------------------------------- validation

VALID_TS_RANGE = (946684800, 4102444800)


def action_log_clean(spark: SparkSession, base: str, quarantine_path: str | None = None,
                     quarantine: bool = True) -> DataFrame:
    """Validate the action log: drop replays, normalise behavior, split valid from rejected.

    Behavior is trimmed of spaces and lower-cased.  A record is valid with a
    user, an item, a time in years 2000 to 2099 (epoch seconds) and a behavior
    of pv, cart, fav or buy.  Rejected records are written with ``seq`` and a
    reason to ``quarantine_path`` (a fresh folder in the shared checkpoint
    folder when none is given).
    """
    from eventide.session import work_path
    a = distinct_actions(user_actions(spark, base))
    b = F.lower(F.trim(F.col("behavior")))
    lo, hi = VALID_TS_RANGE
    reason = (F.when(F.col("user_id").isNull(), F.lit("missing_user"))
               .when(F.col("item_id").isNull(), F.lit("missing_item"))
               .when(F.col("ts").isNull(), F.lit("missing_ts"))
               .when((F.col("ts") < lo) | (F.col("ts") >= hi), F.lit("ts_out_of_range"))
               .when(b.isNull() | ~b.isin(*BEHAVIORS), F.lit("bad_behavior")))
    checked = a.withColumn("behavior", b).withColumn("reason", reason)
    if quarantine:
        (checked.where(F.col("reason").isNotNull())
                .select("seq", "reason", "user_id", "item_id", "category_id", "behavior", "ts")
                .write.mode("errorifexists").parquet(quarantine_path or work_path(spark, "action-rejects")))
    return (checked.where(F.col("reason").isNull())
                   .select("seq", "user_id", "item_id", "category_id", "behavior", "ts"))


ACTION_LOG_CLEAN_SQL = """
WITH a AS (SELECT DISTINCT * FROM user_actions)
SELECT seq, user_id, item_id, category_id, lower(trim(behavior)) AS behavior, ts FROM a
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
  AND ts >= 946684800 AND ts < 4102444800 AND lower(trim(behavior)) IN ('pv', 'cart', 'fav', 'buy')
"""
