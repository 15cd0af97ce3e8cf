"""Texts that look right up to their last characters. All are made up for the tests."""

import pytest
from eventide.functions.time import event_time_ms


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column.alias("r")).first().r


@pytest.mark.parametrize("text, ms", [
    ("1700000000000", 1_700_000_000_000), ("1700000000000\n", None), ("2024-03-04T00:00:00Z", 1_709_510_400_000),
    ("2024-03-04T00:00:00Z\n", None), ("9" * 30, None)])
def test_times_end_where_the_text_ends(spark, text, ms):
    assert one(spark, text, event_time_ms("t")) == ms
