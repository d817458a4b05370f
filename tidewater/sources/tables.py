"""Declared schemas of the event logs and a loader that applies them.

Schemas are never inferred: a Parquet file whose columns do not match the
declared types fails at read time instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_BEHAVIOR = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])

AD_CLICKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])

LOGIN_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.LongType()),
])

ORDER_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.LongType()),
])

RECEIPTS = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

MARKETING_EVENTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

FEED_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

CUBE_FACTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("a", T.StringType()),
    T.StructField("b", T.StringType()),
    T.StructField("c", T.StringType()),
    T.StructField("d", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("score", T.IntegerType()),
])

SETTING_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("setting", T.StringType()),
])

SCHEMAS = {
    "user_behavior": USER_BEHAVIOR,
    "sensor_readings": SENSOR_READINGS,
    "ad_clicks": AD_CLICKS,
    "login_events": LOGIN_EVENTS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
    "marketing_events": MARKETING_EVENTS,
    "text_lines": TEXT_LINES,
    "feed_records": FEED_RECORDS,
    "cube_facts": CUBE_FACTS,
    "setting_changes": SETTING_CHANGES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one log table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of one log table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def follow_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Stream one log table of ``base``, whether it is a single file or a folder of files.

    A streamed path must be a folder unless it is a pattern, hence the pattern
    that only this table fits.
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")
