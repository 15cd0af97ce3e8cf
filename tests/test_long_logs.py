import re

import pytest

from eventide.plans import action_order as ao
from eventide.plans import clickstream as cs
from eventide.sources.tables import USER_ACTIONS_SCHEMA


def test_a_long_log_is_spread_over_more_tasks(spark):
    log = spark.range(200).withColumnRenamed("id", "seq")
    spread = cs.distinct_actions(log.union(log), rows_per_task=10)
    assert spread.rdd.getNumPartitions() == 40 and spread.count() == 200


@pytest.fixture()
def small_log(spark, scratch):
    spark.createDataFrame([(i, i % 3, i % 5, 1, "pv", 60 * i) for i in range(50)],
                          "seq long, user_id long, item_id long, category_id int, behavior string, ts long"
                          ).write.parquet(f"{scratch}/user_actions.parquet")
    return scratch


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ao.session_fixed_gap, ao.session_dynamic_gap])
def test_sessions_shuffle_the_log_once(spark, small_log, job):
    """The second shuffle has only parts of sessions."""
    assert plan(job(spark, small_log)).count("Exchange hashpartitioning") == 2


def test_ordered_reduce_shuffles_the_log_once(spark, small_log):
    """The second shuffle has only summaries."""
    assert plan(ao.window_reduce(spark, small_log)).count("Exchange hashpartitioning") == 2


def test_count_windows_deal_the_log_by_item_at_once(spark, small_log):
    assert "hashpartitioning(seq" not in plan(ao.count_window_tumbling(spark, small_log))
    assert "hashpartitioning(seq" not in plan(ao.count_window_sliding(spark, small_log))


def test_lateness_is_found_once_for_counts_and_late_records(spark, small_log):
    assert "Window" not in plan(ao.late_window_audit(spark, small_log))


def test_lateness_reads_a_log_three_times(spark):
    """Once for its length and quantiles, once for the chunks' largest times, once for the records."""
    reads = spark.sparkContext.accumulator(0)

    def read(seq):
        reads.add(1)
        seq //= 2  # each record comes twice
        return seq, 1, 7, 1, "pv", 600 + seq * 600 * (-1) ** seq

    log = spark.createDataFrame(spark.sparkContext.parallelize(range(80), 2).map(read), USER_ACTIONS_SCHEMA, verifySchema=False)
    found = ao._classified_actions(log, 1_800_000, 3_600_000, rows_per_chunk=20)
    assert reads.value == 3 * 80
    latest, expected = None, []
    for seq in range(40):
        expected.append((seq, latest))
        latest = max(latest or 0, (600 + seq * 600 * (-1) ** seq) * 1000 - 1)
    assert sorted(tuple(row) for row in found.select("seq", "watermark_ms").collect()) == expected


def test_copies_are_dropped_in_order_too(spark):
    rows = spark.createDataFrame([(0, None, 5), (0, None, 5), (0, 3, 1), (1, 9, 2), (0, 3, 1)], "part int, seq long, item int")
    kept = cs.distinct_actions(rows, together=["part"], in_order=True).collect()
    assert {tuple(row) for row in kept} == {(0, None, 5), (0, 3, 1), (1, 9, 2)} and len(kept) == 3


@pytest.mark.parametrize("job", [cs.hot_items, cs.category_hot_items_daily, ao.count_window_tumbling, ao.count_window_sliding])
def test_no_step_over_a_long_log_keeps_the_usual_number_of_tasks(spark, small_log, monkeypatch, job):
    """Of all shuffles, only the one of each task's best few has the session's number of partitions."""
    expected = sorted(job(spark, small_log).collect())
    monkeypatch.setattr(cs.tasks_for, "__defaults__", (2,))
    monkeypatch.setattr(cs._sliding_view_counts, "__kwdefaults__", {"rows_per_task": 2})
    result = job(spark, small_log)
    assert sorted(result.collect()) == expected
    dealt = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", plan(result).partition("Initial Plan")[0])
    assert {int(n) for keys, n in dealt if not keys.startswith("window_end_ms")} == {25}
