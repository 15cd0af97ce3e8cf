"""Odd values that must neither change results nor the way work is spread."""

import datetime
import os
import sqlite3

import pandas as pd
import pytest
from pyspark.sql import functions as F
from eventide.operators import custom, ordered
from eventide.plans import action_order as ao
from eventide.sources import database
from eventide.sources.tables import TEXT_LINES_SCHEMA
from eventide.streaming import jobs, timers
from tests.test_streaming import split_by_seq
from tests.util import assert_same


@pytest.mark.parametrize("known", [False, True])
def test_one_outlier_leaves_chunks_even(spark, known):
    """All records but one lie within two weeks."""
    frame = spark.range(200_000).select((F.lit(1_709_510_400_000) + F.col("id") * 6000).alias("t")).union(
        spark.createDataFrame([(0,), (None,)], "t long"))
    chunks = ordered.range_chunk(frame, "t", 10_000, values=ordered.count_and_quantiles(frame, "t") if known else None)
    counts = chunks.groupBy("_chunk").agg(F.count("*").alias("n"), F.min("t").alias("low"), F.max("t").alias("high")).orderBy("_chunk").collect()
    assert len(counts) >= 20 and max(r.n for r in counts) < 15_000
    assert all(a.high < b.low for a, b in zip(counts, counts[1:]))
    few = ordered.range_chunk(frame.limit(50).select(F.lit(5).alias("t")), "t", 10)
    assert few.select("_chunk").distinct().count() == 1


def test_caller_code_gets_exact_integers(spark):
    rows = [(2**53 + 1, None), (None, "x"), (2**63 - 1, "y")]
    found = custom.flat_map(spark.createDataFrame(rows, "id long, name string").coalesce(1), lambda row: [row, row], "id long, name string")
    assert [tuple(r) for r in found.collect()] == [row for row in rows for _ in range(2)]


def test_timers_go_on_after_the_end_of_a_run(spark, odd, scratch):
    """New input after a finished run still counts, also in windows that were open then."""
    folder, watched = split_by_seq(spark, odd, "user_actions", "seq", 3, scratch), f"{scratch}/watched"
    os.makedirs(watched)
    for name in sorted(os.listdir(folder)):
        os.link(f"{folder}/{name}", f"{watched}/{name}")
        got = timers.user_timer_process(spark, watched, root=f"{scratch}/run", glob=None)
    assert_same(got, odd, ao.HOT_ITEMS_STREAM_SQL)


def test_a_window_larger_than_a_batch_comes_in_sorted_chunks(spark):
    rows = spark.range(1000).selectExpr("if(id % 10 = 0, null, 'k') AS k", "id * 7 % 1000 AS t", "id")

    def sizes(key, start, end, chunks):
        chunks = list(chunks)
        times = [t for chunk in chunks for t in chunk["t"]]
        return pd.DataFrame({"k": [key[0]], "start": [start], "n": [len(times)], "most": [max(map(len, chunks))],
                             "in_order": [times == sorted(times)]})

    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        found = custom.window_process(rows, ["k"], "t", 500, sizes, "k string, start long, n long, most long, in_order boolean", ["t"]).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted((r.k or "", r.start, r.n) for r in found) == [("", 0, 50), ("", 500, 50), ("k", 0, 450), ("k", 500, 450)]
    assert all(r.most <= 64 and r.in_order for r in found)


def test_values_are_bound_to_the_query(spark, scratch):
    """The made-up value would change the query if it were part of its text."""
    path = f"{scratch}/notes.db"
    with sqlite3.connect(path) as connection:
        connection.execute("CREATE TABLE notes (id INTEGER, note TEXT)")
        connection.executemany("INSERT INTO notes VALUES (?, ?)", [(i, "' OR '1'='1" if i % 5 == 0 else None) for i in range(-7, 30)])

    def connect():
        return sqlite3.connect(path)

    keys = database.key_range(connect, "SELECT min(id), max(id) FROM notes")
    for ranges in (1, 4, 100):
        found = database.read_bound(spark, connect, "SELECT id, note FROM notes WHERE id >= ? AND id < ? AND note = ?",
                                    ["' OR '1'='1"], keys, "id long, note string", ranges).collect()
        assert sorted(r.id for r in found) == list(range(-5, 30, 5))
    assert database.read_bound(spark, connect, "", [], None, "id long").collect() == []


def test_words_that_come_after_a_delivery_reach_the_database(spark, scratch):
    """Both made-up lines belong to one window; the second comes after the window was delivered."""
    delivered = {}
    for number, line in enumerate(["to be", "or not to be"]):
        spark.createDataFrame([(number, "s", datetime.datetime(2024, 3, 4), line)], TEXT_LINES_SCHEMA).write.parquet(f"{scratch}/in/{number}")
        got = jobs.windowed_word_count_sink(
            spark, f"{scratch}/in/*", root=f"{scratch}/run", glob=None,
            deliver=lambda rows, _: [delivered.update({r.word: delivered.get(r.word, 0) + r["count"]}) for r in rows.collect()])
        assert delivered == {r.word: r["count"] for r in got.collect()}
    assert delivered == {"to": 2, "be": 2, "or": 1, "not": 1}
