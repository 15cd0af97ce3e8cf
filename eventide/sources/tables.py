"""Readers for the raw event tables, stored as Parquet under one folder.

Each reader returns the table under its fixed schema; filters and projections
applied by callers reach the Parquet scan (pushed filters, pruned columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_ACTIONS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

FEED_MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

PAGE_EDITS_SCHEMA = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("edit_time", T.StringType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("byte_diff", T.IntegerType()),
    T.StructField("added", T.IntegerType()),
])

ORDER_BOOK_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("order_price", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

ORDER_CHANGES_SCHEMA = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_no", T.StringType()),
    T.StructField("order_price", T.IntegerType()),
    T.StructField("changed_at", T.TimestampType()),
])

SCHEMAS = {
    "user_actions": USER_ACTIONS_SCHEMA,
    "feed_messages": FEED_MESSAGES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "page_edits": PAGE_EDITS_SCHEMA,
    "order_book": ORDER_BOOK_SCHEMA,
    "order_changes": ORDER_CHANGES_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``, projected onto its fixed schema."""
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def user_actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "user_actions")


def feed_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_messages")


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "text_lines")


def page_edits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_edits")


def order_book(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_book")


def order_changes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_changes")
