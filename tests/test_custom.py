from eventide.operators import custom


def test_a_task_finishes_keys_before_it_has_read_all(spark):
    class Small(custom.ActionCount):
        def result(self, merged):
            assert len(merged) <= 100_000
            return merged

    rows = spark.range(150_000).selectExpr("id AS user_id", "1L AS item_id", "id AS seq")
    got = custom.aggregate_by_key(rows.union(rows), Small(), num_partitions=1)
    assert got.groupBy("actions").count().collect() == [(2, 150_000)]
