import pytest

from eventide.plans import clickstream as cs
from tests.util import assert_same

ORACLE_CASES = [
    (cs.hot_items, cs.HOT_ITEMS_SQL),
    (cs.item_view_counts_sliding, cs.ITEM_VIEW_COUNTS_SLIDING_SQL),
    (cs.hot_items_report, cs.HOT_ITEMS_REPORT_SQL),
    (cs.category_hot_items_daily, cs.CATEGORY_HOT_ITEMS_DAILY_SQL),
    (cs.batch_hourly_count, cs.BATCH_HOURLY_COUNT_SQL),
    (cs.conversion_funnel_hourly, cs.CONVERSION_FUNNEL_HOURLY_SQL),
    (cs.approx_heavy_items, cs.APPROX_HEAVY_ITEMS_SQL),
    (cs.side_output_tags, cs.SIDE_OUTPUT_TAGS_SQL),
    (cs.stateful_filter, cs.STATEFUL_FILTER_SQL),
    (cs.stateful_map, cs.STATEFUL_MAP_SQL),
    (cs.nest_flatten, cs.NEST_FLATTEN_SQL),
    (cs.window_field_stats, cs.WINDOW_FIELD_STATS_SQL),
    (cs.window_max_by, cs.WINDOW_MAX_BY_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_distinct_within_error(spark, request, scale):
    from tests.util import duck_rows
    base = request.getfixturevalue(scale)
    got = {(r.item_id, r.window_start_ms): r.approx_users
           for r in cs.approx_distinct_users_per_item_hour(spark, base).collect()}
    exact = {(i, w): n for i, w, n in duck_rows(base, cs.DISTINCT_USERS_PER_ITEM_HOUR_EXACT_SQL)}
    assert got.keys() == exact.keys()
    close = 0
    for k, n in exact.items():
        est = got[k]
        assert est >= 1
        assert abs(est - n) <= max(0.15 * n, 2)
        close += abs(est - n) <= max(0.05 * n, 1)
    assert close >= 0.99 * len(exact)


def test_viewers_are_sketched_one_group_at_a_time(spark, scratch):
    views = spark.range(3000).selectExpr("id AS seq", "id AS user_id", "7L AS item_id", "1 AS category_id", "'pv' AS behavior", "60L AS ts")
    views.write.parquet(f"{scratch}/user_actions.parquet")
    got = cs.approx_distinct_users_per_item_hour(spark, scratch)
    assert abs(got.first().approx_users - 3000) <= 150
    sketched = [line for line in got._jdf.queryExecution().executedPlan().toString().split("\n") if "approx_count_distinct" in line]
    assert sketched and all("SortAggregate" in line for line in sketched)
