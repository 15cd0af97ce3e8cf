"""Kafka topics as streams, and decoding of Kafka-shaped frames.

``kafka_stream`` subscribes to topics with Spark's Kafka source (the
``spark-sql-kafka`` connector must be on the classpath); offsets are committed
with the query's checkpoint, so a restart resumes after them.  The frame has
Kafka's schema (topic, partition, offset, timestamp, key, value), which
``eventide.plans.feeds`` decodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.feeds import decode_utf8_lossy


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to ``topics`` from ``starting_offsets``; one row per record."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def decode_frame(frame: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Keys and values of a Kafka frame as UTF-8 text (invalid bytes as U+FFFD)."""
    return frame.select("topic", "partition", "offset", F.col(timestamp_col).alias("kafka_ts"),
                        decode_utf8_lossy("key").alias("key_text"),
                        decode_utf8_lossy("value").alias("value_text"))
