"""Message topics: Kafka reads and writes, and record encodings.

The functions that touch a broker need Spark's Kafka connector on the
classpath; the encoders are plain column expressions and work anywhere, so
the messages a job would publish can be built, inspected and tested as a
DataFrame with Kafka's columns (topic, partition, key, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_value(*cols: str) -> Column:
    """A JSON object of ``cols``; null fields are written as ``null``, not dropped."""
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def round_robin_partition(order: Column, partitions: int) -> Column:
    """Spread consecutive messages over ``partitions`` output partitions in turn."""
    return F.pmod(order, F.lit(partitions)).cast("int")


def read_topic(spark: SparkSession, bootstrap: str, topic: str,
               starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Stream a topic's committed records, value and key as strings.

    Only committed records of transactional producers are read.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("kafka.isolation.level", "read_committed"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), F.col("timestamp").alias("ts"))


def write_topic(df: DataFrame, bootstrap: str, checkpoint: str, topic: str | None = None,
                options: dict | None = None, every: str | None = None):
    """Start a stream that publishes ``df`` (value, optional key/partition/topic).

    Without ``topic`` each row names its own topic in a ``topic`` column.
    Delivery is at least once, so messages should be keyed to make replays
    harmless.
    """
    writer = (df.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def read_topic_table(spark: SparkSession, bootstrap: str, topic: str, schema: str,
                     fmt: str = "json", starting_offsets: str = "latest") -> DataFrame:
    """Typed rows decoded from a topic's JSON or CSV message values, with bus metadata."""
    raw = read_topic(spark, bootstrap, topic, starting_offsets)
    parsed = F.from_json("value", schema) if fmt == "json" else F.from_csv("value", schema)
    return raw.select("topic", "partition", "offset", "ts", parsed.alias("r")).select(
        "topic", "partition", "offset", "ts", "r.*")


def write_topic_table(df: DataFrame, bootstrap: str, checkpoint: str, topic: str,
                      partitions: int, order_col: str):
    """Publish rows as JSON objects, spread round-robin over ``partitions``."""
    out = df.select(json_value(*df.columns).alias("value"),
                    round_robin_partition(F.col(order_col), partitions).alias("partition"))
    return write_topic(out, bootstrap, checkpoint, topic)
