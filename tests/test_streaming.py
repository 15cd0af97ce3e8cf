import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import action_order as ao
from eventide.sources.tables import USER_ACTIONS_SCHEMA
from eventide.streaming import jobs
from tests.util import assert_same, normalized


def split_by_seq(spark, base, table, order_col, parts, scratch):
    """Write a table as several files cut by ``order_col`` ranges, one after another
    with increasing modification times, so a stream reading one file per trigger
    sees the log in order across batches."""
    import time
    folder = os.path.join(scratch, f"{table}-parts")
    staged = os.path.join(scratch, f"{table}-staged")
    df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    df.repartitionByRange(parts, order_col).write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.makedirs(folder)
    for i, name in enumerate(files):
        spark.read.parquet(os.path.join(staged, name)).coalesce(1).write.parquet(
            os.path.join(scratch, f"{table}-one-{i}"))
        one = [f for f in os.listdir(os.path.join(scratch, f"{table}-one-{i}")) if f.endswith(".parquet")][0]
        os.link(os.path.join(scratch, f"{table}-one-{i}", one), os.path.join(folder, f"part-{i:05d}.parquet"))
        os.utime(os.path.join(folder, f"part-{i:05d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_hot_items_stream_equals_batch(spark, odd, scratch):
    folder = split_by_seq(spark, odd, "user_actions", "seq", 4, scratch)
    got = jobs.hot_items_stream(spark, folder, root=os.path.join(scratch, "hs"), glob=None,
                                max_files_per_trigger=1)
    assert_same(got, odd, ao.HOT_ITEMS_STREAM_SQL)


def test_hot_items_stream_resumes(spark, odd, scratch):
    folder = os.path.join(scratch, "grow")
    df = spark.read.parquet(os.path.join(odd, "user_actions.parquet"))
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    df.where(F.col("seq") <= mid).write.parquet(os.path.join(folder, "a"))
    root = os.path.join(scratch, "hs2")
    jobs.hot_items_stream(spark, os.path.join(folder, "*"), root=root, glob=None, finish=False)
    df.where(F.col("seq") > mid).write.parquet(os.path.join(folder, "b"))
    got = jobs.hot_items_stream(spark, os.path.join(folder, "*"), root=root, glob=None)
    assert_same(got, odd, ao.HOT_ITEMS_STREAM_SQL)


def test_state_table(spark, odd, scratch):
    folder = split_by_seq(spark, odd, "user_actions", "seq", 3, scratch)
    got = jobs.state_table(spark, folder, root=os.path.join(scratch, "st"), glob=None,
                           max_files_per_trigger=1)
    assert_same(got, odd, jobs.STATE_TABLE_SQL)


def test_text_file_monitor(spark, odd, scratch):
    src = os.path.join(scratch, "watched")
    lines = spark.read.parquet(os.path.join(odd, "text_lines.parquet")).where("line IS NOT NULL")
    lines.repartitionByRange(3, "line_id").select("line").write.option("lineSep", "\n").text(src)
    root = os.path.join(scratch, "mon")
    got = jobs.text_file_monitor(spark, src, root=root)
    want = [r.line for r in lines.collect()]
    assert sorted(r.line for r in got.collect()) == sorted(
        x for line in want for x in line.split("\n"))
    assert got.select("file").distinct().count() == 3


def test_stateful_flat_map(spark, odd, scratch):
    got = jobs.stateful_flat_map(spark, odd, root=os.path.join(scratch, "fm"))
    actions = got.where("kind = 'action'")
    distinct = spark.read.parquet(os.path.join(odd, "user_actions.parquet")) \
        .where("user_id IS NOT NULL").dropDuplicates(["seq"])
    assert actions.count() == distinct.count()
    per_user = {r.user_id: r.n for r in distinct.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    top = {r.user_id: r.m for r in actions.groupBy("user_id").agg(F.max("value").alias("m")).collect()}
    assert per_user == top


def test_user_sink(spark, odd, scratch):
    got = jobs.user_sink(spark, odd, root=os.path.join(scratch, "us"))
    total = got.agg(F.sum("actions")).first()[0]
    assert total == spark.read.parquet(os.path.join(odd, "user_actions.parquet")).dropDuplicates(["seq"]).count()


def actions_in_files(spark, scratch):
    """Nine actions as a table of three files."""
    rows = [(seq, seq % 3, 7 + seq % 2, 1, "buy" if seq == 5 else "pv", 600 + seq) for seq in range(9)]
    spark.createDataFrame(rows, USER_ACTIONS_SCHEMA).repartition(3).write.parquet(f"{scratch}/user_actions.parquet")


def test_a_table_stored_as_several_files_is_streamed_whole(spark, scratch):
    actions_in_files(spark, scratch)
    got = jobs.user_sink(spark, scratch, root=f"{scratch}/sink").groupBy("behavior").agg(F.sum("actions"))
    assert {tuple(row) for row in got.collect()} == {("pv", 8), ("buy", 1)}


def test_timers_fire_for_a_table_in_several_files(spark, scratch):
    from eventide.streaming import timers
    actions_in_files(spark, scratch)
    ranked = timers.user_timer_process(spark, scratch, root=f"{scratch}/timers").where("window_end_ms = 900000")
    assert sorted(tuple(row)[1:] for row in ranked.collect()) == [(1, 7, 5), (2, 8, 3)]


def test_timers_and_closed_windows_rank_alike_for_a_table_in_several_files(spark, scratch):
    from eventide.streaming import timers
    actions_in_files(spark, scratch)
    by_timer = timers.user_timer_process(spark, scratch, root=f"{scratch}/timers").collect()
    by_window = jobs.hot_items_stream(spark, scratch, root=f"{scratch}/windows").collect()
    assert len(by_timer) == 8 and normalized(by_timer) == normalized(by_window)


def test_user_timer_process_ranks_like_the_hot_items_stream(spark, odd, scratch):
    from eventide.streaming import timers
    before = spark.conf.get(timers.PROVIDER)
    spark.conf.unset(timers.PROVIDER)
    try:
        folder = split_by_seq(spark, odd, "user_actions", "seq", 3, scratch)
        got = timers.user_timer_process(spark, folder, root=os.path.join(scratch, "tm"), glob=None,
                                        max_files_per_trigger=1)
        assert_same(got, odd, ao.HOT_ITEMS_STREAM_SQL)
    finally:
        spark.conf.set(timers.PROVIDER, before)


def dealt_files(spark, base, table, scratch, parts=3):
    """The table's rows dealt over files without any order; streams read the newest rows at any time."""
    folder = os.path.join(scratch, f"{table}-dealt")
    spark.read.parquet(os.path.join(base, f"{table}.parquet")).repartition(parts).write.parquet(folder)
    return folder


def test_finished_windows_are_delivered_once(spark, odd, scratch):
    folder, root = dealt_files(spark, odd, "text_lines", scratch), os.path.join(scratch, "windows")
    delivered = []
    for _ in range(2):
        got = jobs.windowed_word_count_sink(
            spark, folder, root=root, glob=None, max_files_per_trigger=1, width_ms=86_400_000,
            deliver=lambda rows, number: delivered.append((number, rows.count())))
    assert got.select("window_start_ms", "word").distinct().count() == got.count()
    assert delivered == [(0, got.count())]


def test_behavior_windows_are_appended_once(spark, odd, scratch):
    folder = split_by_seq(spark, odd, "user_actions", "seq", 3, scratch)
    got = jobs.behavior_window_counts_stream(spark, folder, root=os.path.join(scratch, "bw"), glob=None,
                                             max_files_per_trigger=1)
    assert_same(got, odd, ao.BEHAVIOR_WINDOW_COUNTS_SQL)


def test_a_writer_gets_each_action_in_one_batch(spark, odd, scratch):
    folder = dealt_files(spark, odd, "user_actions", scratch)
    got = jobs.user_sink(spark, folder, root=os.path.join(scratch, "us2"), glob=None, max_files_per_trigger=1)
    assert got.select("batch_id").distinct().count() == 3
    assert got.agg(F.sum("actions")).first()[0] == spark.read.parquet(folder).select("seq").distinct().count()


def test_side_outputs_lie_beside_the_whole_main_output(spark, odd, scratch):
    from eventide.plans import clickstream
    tagged = clickstream.side_output_tags(spark, odd, f"{scratch}/out")
    actions = spark.read.parquet(f"{odd}/user_actions.parquet").select("seq").distinct().count()
    assert spark.read.parquet(f"{scratch}/out/main").count() == actions
    for tag in ("user_mod_5", "key_has_23"):
        assert spark.read.parquet(f"{scratch}/out/tags/tag={tag}").count() == tagged.where(F.col("tag") == tag).count()
    assert tagged.count() > 0


def test_generated_sources(spark):
    from eventide.sources.generated import rows_table, sequence
    assert sequence(spark, 0, 1000).count() == 1001
    # Made-up literal rows for the test.
    t = rows_table(spark, [("a", 1), ("b", 2)], "word string, count int", "lit_words")
    assert spark.sql("SELECT sum(count) FROM lit_words").first()[0] == 3 and t.count() == 2
