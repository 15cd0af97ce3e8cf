import functools

import pytest

from eventide.plans import action_order as ao
from tests.util import assert_same

# Small chunks so that every scan crosses many chunk boundaries.
CHUNK = 997

ORACLE_CASES = [
    (ao.watermark_ascending_audit, ao.WATERMARK_ASCENDING_AUDIT_SQL),
    (ao.behavior_window_counts, ao.BEHAVIOR_WINDOW_COUNTS_SQL),
    (ao.category_window_counts, ao.CATEGORY_WINDOW_COUNTS_SQL),
    (ao.late_window_audit, ao.LATE_WINDOW_AUDIT_SQL),
    (ao.late_window_revisions, ao.LATE_WINDOW_REVISIONS_SQL),
    (ao.hot_items_in_arrival_order, ao.HOT_ITEMS_STREAM_SQL),
    (ao.running_grand_total, ao.RUNNING_GRAND_TOTAL_SQL),
    (ao.count_window_tumbling, ao.COUNT_WINDOW_TUMBLING_SQL),
    (ao.count_window_sliding, ao.COUNT_WINDOW_SLIDING_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql_across_chunks(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base, rows_per_chunk=CHUNK), base, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_running_reduce(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(ao.running_reduce(spark, base), base, ao.RUNNING_REDUCE_SQL)


def test_one_chunk_equals_many(spark, sf001):
    one = ao.running_grand_total(spark, sf001).collect()
    many = ao.running_grand_total(spark, sf001, rows_per_chunk=101).collect()
    assert sorted(one) == sorted(many)


SESSION_CASES = [
    (ao.session_fixed_gap, ao.SESSION_FIXED_GAP_SQL),
    (ao.session_dynamic_gap, ao.SESSION_DYNAMIC_GAP_SQL),
]


@pytest.mark.parametrize("job,sql", SESSION_CASES, ids=[j.__name__ for j, _ in SESSION_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_sessions_across_chunks(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    # Ten-minute chunks: sessions routinely cross chunk boundaries.
    assert_same(job(spark, base, chunk_ms=600_000), base, sql)


@pytest.mark.parametrize("chunk", [ao.ROWS_PER_CHUNK, 500, 37])
def test_window_reduce(spark, odd, chunk):
    assert_same(ao.window_reduce(spark, odd, rows_per_chunk=chunk), odd, ao.WINDOW_REDUCE_SQL)


def test_window_reduce_sf001(spark, sf001):
    assert_same(ao.window_reduce(spark, sf001, rows_per_chunk=300), sf001, ao.WINDOW_REDUCE_SQL)
