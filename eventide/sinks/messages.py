"""Message sinks: render rows as broker records and publish them.

A message frame has Kafka's write schema -- ``topic``, ``key`` and ``value`` as
text or bytes -- so it can go to the Kafka sink (``format("kafka")``) when the
connector is on the classpath.  Without a broker, ``publish`` appends the frame
to a message folder in Parquet, one record per row, as a stand-in topic log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def message_frame(df: DataFrame, value: Column, topic: str, key: Column | None = None) -> DataFrame:
    """Rows as (topic, key, value) text messages."""
    k = key if key is not None else F.lit(None).cast("string")
    return df.select(F.lit(topic).alias("topic"), k.alias("key"), value.cast("string").alias("value"))


def publish(frame: DataFrame, bootstrap_servers: str | None = None, folder: str | None = None) -> None:
    """Publish a message frame to Kafka, or append it to ``folder`` without a broker."""
    if bootstrap_servers:
        (frame.write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .save())
        return
    if folder is None:
        raise ValueError("either bootstrap_servers or folder is required")
    frame.write.mode("append").parquet(folder)

