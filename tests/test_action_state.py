import pyarrow as pa
import pytest

from eventide.operators import custom
from eventide.plans import action_state as st
from eventide.plans import clickstream as cs
from tests.util import assert_same


@pytest.mark.parametrize("chunk", [st.ROWS_PER_CHUNK, 400])
def test_latest_value_map(spark, odd, chunk):
    assert_same(st.latest_value_map(spark, odd, rows_per_chunk=chunk), odd, st.LATEST_VALUE_MAP_SQL)


def test_latest_value_map_sf001(spark, sf001):
    assert_same(st.latest_value_map(spark, sf001, rows_per_chunk=5000), sf001, st.LATEST_VALUE_MAP_SQL)


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_countdown(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(st.countdown_iteration(spark, base), base, st.COUNTDOWN_ITERATION_SQL)


def test_countdown_limit(spark, sf0001):
    with pytest.raises(Exception, match="still in the loop"):
        st.countdown_iteration(spark, sf0001, max_iterations=8).collect()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_user_aggregate(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(st.user_aggregate(spark, base), base, cs.USER_AGGREGATE_SQL)


def test_user_aggregate_ignores_partitioning(spark, odd):
    spread = cs.user_aggregate_input(spark, odd).repartition(13)
    many = custom.aggregate_by_key(spread, custom.ActionCount()).collect()
    one = custom.aggregate_by_key(spread.coalesce(1), custom.ActionCount()).collect()
    assert sorted(many) == sorted(one)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_user_flat_map(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(st.user_flat_map(spark, base), base, st.USER_FLAT_MAP_SQL)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_user_window_process(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(st.user_window_process(spark, base), base, st.USER_WINDOW_PROCESS_SQL)


def test_loop_with_column_steps_matches(spark, sf0001):
    from pyspark.sql import functions as F
    from eventide.operators.iterate import iterate_until_exit
    # A few made-up start values, including zero and negatives.
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0, 1, 2, 7, -1, -6, 40])],
                               "id long, v long")
    got = iterate_until_exit(df, "v", lambda c: c - 2, lambda c: c >= 0, 100, first_steps=2)
    rows = {r.id: (r.final_value, r.rounds) for r in got.collect()}
    for i, v in enumerate([0, 1, 2, 7, -1, -6, 40]):
        want = ((v % 2) - 2, v // 2 + 1) if v >= 0 else (v - 2, 1)
        assert rows[i] == want


def test_running_maps_are_made_batch_by_batch():
    names = ["_chunk", "carried", "seq", "k", "v"]
    batches = [pa.record_batch(dict(zip(names, columns))) for columns in (
        ([0, 0], [True, False], [None, 1], ["a", "b"], [5, 2]), ([0, 1], [False, False], [2, 3], ["a", "b"], [1, 4]))]
    made = st._growing_maps(iter(batches))
    assert next(made).to_pylist() == [{"seq": 1, "totals": [("a", 5), ("b", 2)]}]
    assert next(made).to_pylist() == [{"seq": 2, "totals": [("a", 6), ("b", 2)]}, {"seq": 3, "totals": [("b", 4)]}]


def test_running_maps_carry_keys_over_chunks_without_them(spark):
    rows = spark.createDataFrame([(i, "a" if i < 2 else "b", 1) for i in range(9)], "seq long, k string, v int")
    got = {r.seq: r.totals for r in st.running_key_totals(rows, "k", "v", rows_per_chunk=2).collect()}
    assert got == {0: {"a": 1}, 1: {"a": 2}} | {i: {"a": 2, "b": i - 1} for i in range(2, 9)}
