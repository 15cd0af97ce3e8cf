"""Streaming jobs: the action log, the word feed and text lines read as streams.

Every job reads its source with a fixed schema, keeps its progress in a Spark
checkpoint folder (so a stopped job resumes after the input it has processed)
and writes its results idempotently per micro-batch.  ``finish`` steps close
what a finite input leaves open (the last windows), which a continuing stream
would close as its clock advances.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventide.functions.feeds import integer_field, parse_object, payload_text, text_field
from eventide.functions.time import MINUTE_MS, SECOND_MS, floor_to, seconds_to_ms, timestamp_to_ms
from eventide.operators.ranking import top_n
from eventide.operators.windows import with_sliding_windows
from eventide.plans.action_order import arrival_watermarks
from eventide.plans.text import space_tokens
from eventide.session import work_path
from eventide.sources.files import read_csv_stream
from eventide.sources.kafka import decode_frame, kafka_stream
from eventide.sources.tables import FEED_MESSAGES_SCHEMA, TEXT_LINES_SCHEMA, USER_ACTIONS_SCHEMA
from eventide.streaming.microbatch import BatchState, SeenPositions, path_exists, read_outputs, write_batch_output

FINAL_BATCH = 1 << 40


def read_stream(spark: SparkSession, folder: str, schema, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder, or what matches ``glob`` in it, as a stream. A match is a file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # braces make a plain name a pattern, which Spark's file stream needs to read a single file
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}" if glob else folder)


def run_batches(df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = (df.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
           .trigger(availableNow=True).start())
    q.awaitTermination()


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


# ---------------------------------------------------------------- windows in log order

COUNT_STATE = "n long, max_t long"
HOT_OUTPUT_SCHEMA = "window_end_ms long, rank long, item_id long, view_count long"
BEHAVIOR_OUTPUT_SCHEMA = ("behavior string, item_count long, window_start_ms long, window_end_ms long, "
                          "rowtime_ms long")


def hot_item_views(actions: DataFrame, size_ms: int = 20 * MINUTE_MS, slide_ms: int = 5 * MINUTE_MS) -> DataFrame:
    """Views per sliding window and item, of records that arrive before their window closes."""
    views = actions.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull())
    expanded = with_sliding_windows(views.select("item_id", "t_ms", "max_before"), "t_ms", size_ms, slide_ms)
    kept = expanded.where(F.col("max_before").isNull() | (F.col("max_before") < F.col("window_end_ms")))
    return kept.groupBy("window_end_ms", "item_id").agg(F.count(F.lit(1)).alias("n"))


def actions_in_order(batch: DataFrame, seen: SeenPositions, batch_id: int, carried: int | None) -> DataFrame:
    """The batch's new records with ``t_ms`` and ``max_before``, the clock on their arrival.

    They can be read until ``seen.release()``.
    """
    fresh = seen.fresh(batch, batch_id).withColumn("t_ms", seconds_to_ms("ts"))
    return arrival_watermarks(fresh).withColumn("max_before", F.greatest("max_before", F.lit(carried).cast("long")))


def _closed_windows(source: DataFrame, root: str, keys: str, count: Callable[[DataFrame], DataFrame],
                    output: Callable[[DataFrame], DataFrame], output_schema: str, finish: bool) -> DataFrame:
    """Counts per window over the action log in ``seq`` order; each window is written once, when closed.

    ``count`` turns a batch's records into rows of ``keys`` (the first is ``window_end_ms``) and ``n``.
    Counts of open windows and the clock, the largest event time so far, are the state between
    batches. ``finish`` closes all windows at the end of the input.
    """
    spark = source.sparkSession
    names = [key.split()[0] for key in keys.split(",")]
    state = BatchState(spark, f"{root}/state", f"{keys}, {COUNT_STATE}")
    seen = SeenPositions(spark, f"{root}/seen", "seq")
    out = f"{root}/output"

    def process(batch: DataFrame, batch_id: int) -> None:
        before = state.read_before(batch_id)
        carried = _scalar(before.agg(F.max("max_t")))
        actions = actions_in_order(batch, seen, batch_id, carried)
        clock = max((t for t in (carried, _scalar(actions.agg(F.max("t_ms")))) if t is not None), default=None)
        counts = (before.where("window_end_ms is not null").select(*names, "n").unionByName(count(actions))
                  .groupBy(*names).agg(F.sum("n").alias("n"))).cache()
        closed = F.lit(False) if clock is None else F.col("window_end_ms") <= clock
        write_batch_output(output(counts.where(closed)), out, batch_id)
        clock_row = spark.createDataFrame([(*[None] * len(names), None, clock)], f"{keys}, {COUNT_STATE}")
        state.write(batch_id, counts.where(~closed).withColumn("max_t", F.lit(None).cast("long"))
                    .unionByName(clock_row))
        counts.unpersist()
        seen.release()

    run_batches(source, process, f"{root}/checkpoint")
    if finish:
        left = state.read_before(None).where("window_end_ms is not null").select(*names, "n")
        write_batch_output(output(left), out, FINAL_BATCH)
    return read_outputs(spark, out, output_schema)


def hot_items_stream(spark: SparkSession, base: str, root: str | None = None,
                     glob: str | None = "user_actions.parquet", size_ms: int = 20 * MINUTE_MS,
                     slide_ms: int = 5 * MINUTE_MS, n: int = 3,
                     max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Hot items over the action log read as a stream in ``seq`` order.

    A page view counts in the windows still open on its arrival. Each window is ranked once, when
    the clock has passed its end. Results accumulate under ``root``; a rerun with the same ``root``
    resumes after the input it has read.
    """
    root = root or work_path(spark, "hot-items-stream")
    source = (read_stream(spark, base, USER_ACTIONS_SCHEMA, glob, max_files_per_trigger)
              .where(F.col("ts").isNotNull()).select("seq", "item_id", "behavior", "ts"))

    def rank(counts: DataFrame) -> DataFrame:
        counts = counts.withColumnRenamed("n", "view_count")
        return top_n(counts, ["window_end_ms"], [F.col("view_count").desc(), F.col("item_id").asc()], n) \
            .select("window_end_ms", "rank", "item_id", "view_count")

    return _closed_windows(source, root, "window_end_ms long, item_id long",
                           lambda actions: hot_item_views(actions, size_ms, slide_ms), rank,
                           HOT_OUTPUT_SCHEMA, finish)


def behavior_window_counts_stream(spark: SparkSession, base: str, root: str | None = None,
                                  glob: str | None = "user_actions.parquet", width_ms: int = 5 * MINUTE_MS,
                                  max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """The action stream as a table, counted per window and behavior in append-only rows.

    The stream is registered as the view ``action_stream`` with its event time ``t_ms``. A record
    that arrives after its window closed is left out; a window's rows are written once and never
    change.
    """
    root = root or work_path(spark, "behavior-windows")
    read_stream(spark, base, USER_ACTIONS_SCHEMA, glob, max_files_per_trigger).createOrReplaceTempView("action_stream")
    source = spark.sql("SELECT seq, item_id, behavior, ts FROM action_stream WHERE ts IS NOT NULL")

    def count(actions: DataFrame) -> DataFrame:
        framed = actions.withColumn("window_end_ms", floor_to("t_ms", width_ms) + width_ms)
        kept = framed.where(F.col("max_before").isNull() | (F.col("max_before") < F.col("window_end_ms")))
        return kept.groupBy("window_end_ms", "behavior").agg(F.count("item_id").alias("n"))

    def rows(counts: DataFrame) -> DataFrame:
        return counts.select("behavior", F.col("n").alias("item_count"),
                             (F.col("window_end_ms") - width_ms).alias("window_start_ms"), "window_end_ms",
                             (F.col("window_end_ms") - 1).alias("rowtime_ms"))

    return _closed_windows(source, root, "window_end_ms long, behavior string", count, rows,
                           BEHAVIOR_OUTPUT_SCHEMA, finish)


# ---------------------------------------------------------------- keyed tables

def kept_in_state(table: DataFrame, checkpoint: str) -> DataFrame:
    """Brings a streaming ``groupBy(...).agg(...)`` up to date and returns all of its rows.

    The rows live in Spark's state store alone, which commits them together with the progress of the
    input. So a batch that runs again changes nothing, and a batch costs what its own keys cost. Each
    aggregate must be a ``sum``, ``count``, ``min`` or ``max``, whose state is its result.
    """
    spark = table.sparkSession
    (table.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    if not path_exists(spark, f"{checkpoint}/state"):  # there was no input yet
        return spark.createDataFrame([], table.schema)
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.*").toDF(*table.columns)


def state_table(spark: SparkSession, base: str, root: str | None = None,
                glob: str | None = "user_actions.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of each user's latest action (largest ``seq``), kept current by the stream.

    Of any records the one with the largest ``seq`` stays, so repeats and any order of the input give
    the same table.
    """
    root = root or work_path(spark, "latest-action")
    source = (read_stream(spark, base, USER_ACTIONS_SCHEMA, glob, max_files_per_trigger)
              .where(F.col("user_id").isNotNull()))
    latest = source.groupBy("user_id").agg(F.max(F.struct("seq", "item_id", "behavior", "ts")).alias("latest"))
    return kept_in_state(latest, f"{root}/checkpoint").select("user_id", "latest.*")


STATE_TABLE_SQL = """
SELECT user_id, max(seq) AS seq, arg_max_null(item_id, seq) AS item_id,
       arg_max_null(behavior, seq) AS behavior, arg_max_null(ts, seq) AS ts
FROM user_actions WHERE user_id IS NOT NULL GROUP BY user_id
"""


def resumable_word_totals(spark: SparkSession, base: str, root: str | None = None,
                          glob: str | None = "feed_messages.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running total of counts per word over the word feed, as a resumable job.

    Each run reads only new files. Spark's state holds the offsets that were counted, so a record
    counts once however late it is delivered again, and totals don't depend on the order or the size
    of batches.
    """
    root = root or work_path(spark, "word-totals")
    source = (read_stream(spark, base, FEED_MESSAGES_SCHEMA, glob, max_files_per_trigger)
              .where(F.col("topic") == "word-events"))
    parsed = source.select("partition", "offset", parse_object(payload_text("value")).alias("o"))
    words = parsed.select("partition", "offset", text_field(F.col("o"), "word").alias("word"),
                          integer_field(F.col("o"), "count").alias("count"))
    counted = words.where("word is not null and count is not null").dropDuplicates(["partition", "offset"])
    return kept_in_state(counted.groupBy("word").agg(F.sum("count").alias("total")), f"{root}/checkpoint")


RECORDS_SCHEMA = "topic string, partition int, offset long, kafka_ts timestamp, key_text string, value_text string"


def consume_topics(spark: SparkSession, base: str, root: str | None = None,
                   glob: str | None = "feed_messages.parquet", bootstrap_servers: str | None = None,
                   topics: Sequence[str] = ("word-events", "rollup-events"),
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Consumes topics from their earliest offsets and stores each record once, decoded as text.

    With ``bootstrap_servers`` the records come from Kafka, otherwise from Parquet files of the same
    form, where a record may be repeated. The checkpoint under ``root`` commits the offsets read, so a
    rerun goes on after them.
    """
    root = root or work_path(spark, "topic-records")
    if bootstrap_servers:
        source = kafka_stream(spark, bootstrap_servers, topics).withColumnRenamed("timestamp", "kafka_ts")
    else:
        source = read_stream(spark, base, FEED_MESSAGES_SCHEMA, glob, max_files_per_trigger).where(
            F.col("topic").isin(*topics)).dropDuplicates(["topic", "partition", "offset"])
    (decode_frame(source, "kafka_ts").writeStream.format("parquet").option("path", f"{root}/records")
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return read_outputs(spark, f"{root}/records", RECORDS_SCHEMA)


# ---------------------------------------------------------------- text lines

def windowed_word_count_sink(spark: SparkSession, base: str, root: str | None = None,
                             glob: str | None = "text_lines.parquet", width_ms: int = 10 * SECOND_MS,
                             deliver: Callable[[DataFrame, int], None] | None = None,
                             max_files_per_trigger: int | None = None, finish: bool = True) -> DataFrame:
    """Word counts per arrival-time window over a stream of text lines.

    Counts are added per (window, word), so the order and size of batches don't matter. Once a run
    has read all new input, ``deliver(rows, number)`` gets the windows that are finished (all of them
    with ``finish``) and were not delivered before, for example to append them to a database table.
    A crash during a delivery repeats it; a rerun without new input delivers nothing. If more lines
    arrive for a delivered window, its words are delivered again with what they gained, so sums stay complete.
    """
    root = root or work_path(spark, "word-windows")
    source = read_stream(spark, base, TEXT_LINES_SCHEMA, glob, max_files_per_trigger)
    start = floor_to(timestamp_to_ms("arrival"), width_ms).alias("window_start_ms")
    words = (source.where(F.col("line").isNotNull() & (F.col("line") != ""))
             .select(start, F.explode(space_tokens(F.col("line"))).alias("word")))
    counts = kept_in_state(words.groupBy("window_start_ms", "word").agg(F.count(F.lit(1)).alias("count")),
                           f"{root}/checkpoint")
    counts = counts.select("window_start_ms", (F.col("window_start_ms") + width_ms).alias("window_end_ms"),
                           "word", "count")
    if deliver is not None:
        delivered = read_outputs(spark, f"{root}/delivered",
                                 "window_start_ms long, word string, count long, batch_id long")
        done = delivered.groupBy("window_start_ms", "word").agg(F.sum("count").alias("done"))
        new = (counts.join(done, ["window_start_ms", "word"], "left")
               .withColumn("count", F.col("count") - F.coalesce("done", F.lit(0))).where("count > 0").select(*counts.columns))
        if not finish:
            clock = _scalar(counts.agg(F.max("window_start_ms")))
            new = new.where(F.col("window_end_ms") <= F.lit(clock))
        if not new.isEmpty():
            last = _scalar(delivered.agg(F.max("batch_id")))
            number = 0 if last is None else last + 1
            path = f"{root}/delivery/{number}-{uuid.uuid4().hex[:8]}"  # the rows handed over are the rows noted
            new.write.parquet(path)
            new = spark.read.parquet(path)
            deliver(new, number)
            write_batch_output(new.select("window_start_ms", "word", "count"), f"{root}/delivered", number)
    return counts


def jdbc_append_counts(spark: SparkSession, base: str, url: str, table: str,
                       root: str | None = None, glob: str | None = "text_lines.parquet",
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Append each final (window, word) count as a (word, count) row to a database table.

    The rows of a run are appended in one batched write per partition; a failure may repeat them
    (at least once). Returns the table.
    """
    from eventide.sinks.jdbc import append

    def deliver(rows: DataFrame, _number: int) -> None:
        append(rows.select("word", "count"), url, table, properties)

    windowed_word_count_sink(spark, base, root, glob, deliver=deliver)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("word"), F.col("count").cast("bigint"))


def text_file_monitor(spark: SparkSession, folder: str, root: str | None = None,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Watch ``folder`` for new UTF-8 text files and emit their lines as a stream.

    Each file is read once: the checkpoint remembers the files already read, so
    a restart reads only files added since.  Lines (empty ones included) are
    written with their file's name to a Parquet sink under ``root``.
    """
    root = root or work_path(spark, "text-monitor")
    src = (spark.readStream.option("maxFilesPerTrigger", str(max_files_per_trigger))
           .option("lineSep", "\n").text(folder))
    lines = src.select(F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("file"),
                       F.col("value").alias("line"))
    q = (lines.writeStream.format("parquet").option("path", f"{root}/lines")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{root}/lines")


def csv_event_stream(spark: SparkSession, folder: str, root: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The action log replayed from comma-separated files as a typed stream with event times.

    Every line of every file becomes one row, once: a rerun with the same ``root`` reads only files
    that came since. An empty field is null.
    """
    root = root or work_path(spark, "csv-events")
    fields = "user_id long, item_id long, category_id int, behavior string, ts long"
    lines = read_csv_stream(spark, folder, fields, max_files_per_trigger=max_files_per_trigger)
    (lines.withColumn("event_ms", seconds_to_ms("ts")).writeStream.format("parquet").option("path", f"{root}/rows")
     .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(f"{fields}, event_ms long").parquet(f"{root}/rows")


CSV_EVENT_STREAM_SQL = """
SELECT user_id, item_id, category_id, nullif(behavior, '') AS behavior, ts, ts * 1000 AS event_ms FROM user_actions
"""


# ---------------------------------------------------------------- caller code

def deliver_batches(stream: DataFrame, writer: Callable[[int, int, Iterator], None], checkpoint: str,
                    prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> None:
    """Hand every batch of ``stream``, or what ``prepare`` makes of it, to ``writer(batch_id, partition_id, rows)``.

    The writer runs on the executors, once per partition of each batch, so no
    batch passes through the driver.  A replayed batch calls it again with the
    same batch id, which lets the writer overwrite instead of duplicating.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        def run(index, rows):
            writer(batch_id, index, rows)
            return iter(())
        (prepare(batch, batch_id) if prepare else batch).rdd.mapPartitionsWithIndex(run).count()

    run_batches(stream, process, checkpoint)


def user_sink(spark: SparkSession, base: str, root: str | None = None,
              glob: str | None = "user_actions.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Actions per behavior in each batch, delivered to a caller writer that stores JSON lines.

    The writer reaches the shared folder from every executor. Counts are of the batch's new records,
    so their sums over all batches are the totals.
    """
    root = root or work_path(spark, "user-sink")
    target = f"{root}/delivered"
    source = read_stream(spark, base, USER_ACTIONS_SCHEMA, glob, max_files_per_trigger).select(
        "seq", "behavior").dropDuplicates(["seq"])

    def prepare(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.groupBy("behavior").agg(F.count(F.lit(1)).alias("actions"))

    def writer(batch_id: int, partition: int, rows: Iterator) -> None:
        lines = [json.dumps({"batch_id": batch_id, "behavior": r["behavior"], "actions": r["actions"]}) for r in rows]
        store, folder = fs.FileSystem.from_uri(re.sub(r"^(?:file:)?/+", "file:///", target))
        store.create_dir(folder, recursive=True)
        name = f"batch-{batch_id:06d}-part-{partition:05d}.json"
        temporary = f"{folder}/_{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(temporary) as out:
            out.write("".join(line + "\n" for line in lines).encode())
        store.move(temporary, f"{folder}/{name}")

    deliver_batches(source, writer, f"{root}/checkpoint", prepare)
    return spark.read.schema("batch_id long, behavior string, actions long").json(target)


FLAT_MAP_STATE = "actions long, last_item long"
FLAT_MAP_OUTPUT = "user_id long, seq long, kind string, value long"


def stateful_flat_map(spark: SparkSession, base: str, root: str | None = None,
                      glob: str | None = "user_actions.parquet") -> DataFrame:
    """Keyed flat map with per-user state, emitting any number of rows per action.

    Per user, in ``seq`` order: every action emits an ``action`` row with the
    user's running action count, and an action whose item differs from the
    user's previous one also emits an ``item_change`` row with the new item.
    The state (count, last item) carries across micro-batches.
    """
    root = root or work_path(spark, "stateful-flat-map")
    src = (read_stream(spark, base, USER_ACTIONS_SCHEMA, glob).where(F.col("user_id").isNotNull())
           .dropDuplicates(["seq"])
           .select("user_id", "seq", F.col("item_id").cast("string")))  # numbers beside nulls would lose digits

    def step(key, batches, state):
        actions, last_item = state.get if state.exists else (0, None)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values("seq")
        out = []
        for seq, item in zip(pdf["seq"], pdf["item_id"]):
            actions += 1
            out.append((key[0], int(seq), "action", actions))
            item = None if pd.isna(item) else int(item)
            if item is not None and item != last_item:
                out.append((key[0], int(seq), "item_change", item))
            if item is not None:
                last_item = item
        state.update((actions, last_item))
        yield pd.DataFrame(out, columns=["user_id", "seq", "kind", "value"])

    result = src.groupBy("user_id").applyInPandasWithState(
        step, FLAT_MAP_OUTPUT, FLAT_MAP_STATE, "append", GroupStateTimeout.NoTimeout)
    q = (result.writeStream.format("parquet").option("path", f"{root}/rows")
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(FLAT_MAP_OUTPUT).parquet(f"{root}/rows")
