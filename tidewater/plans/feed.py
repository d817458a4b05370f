"""Sensor message feed jobs: parse, merge, relay, route and upsert.

Feed records are what a message-bus consumer receives: (topic, partition,
offset, key, value, ts).  Topic ``sensor_csv`` carries ``id,ts,vc`` text and
``sensor_json`` carries ``{"id":…,"ts":…,"vc":…}`` objects.  Records that
cannot be read go to a quarantine output with their bus coordinates.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_folder
from tidewater.sources import feed, topics
from tidewater.sources.files import deliver, read_csv
from tidewater.sources.tables import load_table

QUARANTINE = ["topic", "partition", "offset", "value"]
RELAY_PARTITIONS = 4


def _records(spark: SparkSession, base: str, topic: str | None = None) -> DataFrame:
    r = load_table(spark, base, "feed_records").withColumnRenamed("ts", "append_ts")
    return r.where(F.col("topic") == topic) if topic else r


def parse_csv_feed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(typed readings, quarantine) from the CSV topic."""
    parsed = feed.parse_sensor_csv(_records(spark, base, "sensor_csv"))
    return feed.split_valid(parsed, ["topic", "partition", "offset", "id", "ts", "vc"], QUARANTINE)


def _kept(good: DataFrame, bad: DataFrame, folder: str | None) -> DataFrame:
    """Write both outputs, records that can't be read to ``quarantine``, and return the good rows."""
    return deliver({"rows": good, "quarantine": bad}, folder)["rows"]


def sensor_feed_parse(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Typed readings parsed by position from the CSV topic."""
    good, bad = parse_csv_feed(spark, base)
    return _kept(good.select("partition", "offset", "id", "ts", "vc"), bad, folder)


_CSV_SQL = """
(SELECT *, string_split(value, ',') AS f,
        CASE WHEN regexp_full_match(string_split(value, ',')[2], '-?[0-9]+')
             THEN TRY_CAST(string_split(value, ',')[2] AS BIGINT) END AS pts,
        CASE WHEN regexp_full_match(string_split(value, ',')[3], '-?[0-9]+')
             THEN TRY_CAST(string_split(value, ',')[3] AS INTEGER) END AS pvc
 FROM feed_records WHERE topic = 'sensor_csv')
"""
_CSV_VALID = "len(f) = 3 AND length(f[1]) > 0 AND pts IS NOT NULL AND pvc IS NOT NULL"

SENSOR_FEED_PARSE_SQL = f"""
SELECT partition, "offset", f[1] AS id, pts AS ts, pvc AS vc FROM {_CSV_SQL} WHERE {_CSV_VALID}
"""


def merged_feed(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(typed readings from both topics, quarantine), each topic through its own parser."""
    csv_ok, csv_bad = parse_csv_feed(spark, base)
    parsed = feed.parse_sensor_json(_records(spark, base, "sensor_json"))
    json_ok, json_bad = feed.split_valid(parsed, ["topic", "partition", "offset", "id", "ts", "vc"],
                                         QUARANTINE)
    return csv_ok.unionByName(json_ok), csv_bad.unionByName(json_bad)


def feed_format_merge(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """One typed reading stream from the CSV and JSON topics."""
    return _kept(*merged_feed(spark, base), folder)


_JSON_SQL = """
(SELECT *, try(json_type(value)) AS jt, try(json_type(value, '$.id')) AS idt,
        try(json_type(value, '$.ts')) AS tst, try(json_type(value, '$.vc')) AS vct
 FROM feed_records WHERE topic = 'sensor_json')
"""
_JSON_VC = """CASE WHEN vct IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.vc') AS INTEGER)
     WHEN vct = 'VARCHAR' AND regexp_full_match(json_extract_string(value, '$.vc'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(value, '$.vc') AS INTEGER) END"""
_JSON_VALID = f"""coalesce(jt = 'OBJECT' AND {{ts_ok}}
  AND (vct IS NULL OR vct = 'NULL' OR ({_JSON_VC}) IS NOT NULL) AND {{id_ok}}, false)"""

FEED_FORMAT_MERGE_SQL = f"""
SELECT topic, partition, "offset", f[1] AS id, pts AS ts, pvc AS vc FROM {_CSV_SQL} WHERE {_CSV_VALID}
UNION ALL
SELECT topic, partition, "offset", json_extract_string(value, '$.id') AS id,
       CAST(json_extract(value, '$.ts') AS BIGINT) AS ts, {_JSON_VC} AS vc
FROM {_JSON_SQL} WHERE {_JSON_VALID.format(ts_ok="tst IN ('BIGINT', 'UBIGINT')", id_ok="idt = 'VARCHAR'")}
"""


def sensor_stream_union(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of the reading table and the readings parsed from the feed."""
    readings = load_table(spark, base, "sensor_readings").select(
        F.lit("readings").alias("source"), "id", "ts", "vc")
    fed = merged_feed(spark, base)[0].select(F.lit("feed").alias("source"), "id", "ts", "vc")
    return readings.unionByName(fed)


SENSOR_STREAM_UNION_SQL = f"""
SELECT 'readings' AS source, id, ts, vc FROM sensor_readings
UNION ALL
SELECT 'feed' AS source, id, ts, vc FROM ({FEED_FORMAT_MERGE_SQL})
"""


def decode_envelope(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(JSON records with bus metadata and value_ts, records without an integer ts)."""
    r = _records(spark, base, "sensor_json").withColumn("value_ts", feed.json_int_field(F.col("value"), "ts"))
    out = r.select("topic", "partition", "offset", "key", "value_ts")
    bad = r.where(F.col("value_ts").isNull()).select(*QUARANTINE)
    return out, bad


def feed_envelope_decode(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every JSON record with its metadata and the event time projected from the value."""
    return _kept(*decode_envelope(spark, base), folder)


FEED_ENVELOPE_DECODE_SQL = f"""
SELECT topic, partition, "offset", key,
       CASE WHEN jt = 'OBJECT' AND tst IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(value, '$.ts') AS BIGINT) END
         AS value_ts
FROM {_JSON_SQL}
"""


def json_relay(spark: SparkSession, base: str,
               partitions: int = RELAY_PARTITIONS) -> tuple[DataFrame, DataFrame]:
    """(messages for the output topic, quarantine) from the JSON topic.

    Missing or null fields stay null; each message is re-encoded as a JSON
    object and assigned an output partition in turn.
    """
    parsed = feed.parse_sensor_json(_records(spark, base, "sensor_json"), require_fields=False)
    ok, bad = feed.split_valid(parsed, ["partition", "offset", "id", "ts", "vc"], QUARANTINE)
    out = ok.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                    topics.json_value("id", "ts", "vc").alias("value"),
                    topics.round_robin_partition(F.col("offset") + F.col("partition"), partitions)
                    .alias("partition"))
    return out, bad


def sensor_json_topic_relay(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """JSON sensor messages as they go to a four-partition topic."""
    return _kept(*json_relay(spark, base), folder)


def sensor_topic_routing(spark: SparkSession, base: str) -> DataFrame:
    """One message per reading, addressed to the topic named by its sensor id.

    The value is a JSON object of id, ts and vc (null kept), so all three
    read back unchanged.
    """
    r = load_table(spark, base, "sensor_readings")
    return r.select("seq", F.col("id").alias("topic"), topics.json_value("id", "ts", "vc").alias("value"))


def sensor_totals(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(per-sensor running total as kept in the sensor table, quarantine) from the CSV topic."""
    ok, bad = parse_csv_feed(spark, base)
    totals = ok.groupBy("id").agg(
        F.min_by("ts", F.struct("offset", "partition")).alias("ts"),
        F.sum(F.col("vc").cast("long")).alias("vc_sum"))
    return totals, bad


def sensor_totals_upsert(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Final content of the sensor table upserted with running totals."""
    return _kept(*sensor_totals(spark, base), folder)


SENSOR_TOTALS_UPSERT_SQL = f"""
SELECT f[1] AS id, arg_min(pts, ("offset", partition)) AS ts, CAST(sum(pvc) AS BIGINT) AS vc_sum
FROM {_CSV_SQL} WHERE {_CSV_VALID} GROUP BY f[1]
"""


def one_sensor(spark: SparkSession, base: str, sensor: str) -> DataFrame:
    """One sensor's readings, shaped as rows of the CSV target table (id, ts, vc)."""
    return load_table(spark, base, "sensor_readings").where(F.col("id") == sensor).select("id", "ts", "vc")


def sensor_csv_filter_export(spark: SparkSession, base: str, sensor: str = "sensor_1", folder: str | None = None) -> DataFrame:
    """One sensor's readings, inserted into a CSV table in a new ``folder`` and read from it."""
    folder = folder or new_folder(spark, "csv")
    table = f"sensor_csv_{uuid.uuid4().hex}"
    rows = export_sensor_csv(spark, base, folder, sensor, table)
    spark.sql(f"DROP TABLE {table}")  # only its name: the files stay
    return read_csv(spark, folder, rows.schema)


SENSOR_CSV_FILTER_EXPORT_SQL = "SELECT id, ts, vc FROM sensor_readings WHERE id = 'sensor_1'"

SENSOR_TOPIC_ROUTING_SQL = """
SELECT seq, id AS topic, CAST(to_json({'id': id, 'ts': ts, 'vc': vc}) AS VARCHAR) AS value FROM sensor_readings
"""

SENSOR_JSON_TOPIC_RELAY_SQL = f"""
SELECT partition AS source_partition, "offset" AS source_offset,
       CAST(to_json({{'id': CASE WHEN idt = 'VARCHAR' THEN json_extract_string(value, '$.id') END,
                      'ts': CAST(json_extract(value, '$.ts') AS BIGINT), 'vc': {_JSON_VC}}}) AS VARCHAR) AS value,
       CAST(("offset" + partition) % 4 AS INTEGER) AS partition
FROM {_JSON_SQL} WHERE {_JSON_VALID.format(ts_ok="(tst IS NULL OR tst IN ('BIGINT', 'UBIGINT', 'NULL'))", id_ok="(idt IS NULL OR idt IN ('VARCHAR', 'NULL'))")}
"""


def export_sensor_csv(spark: SparkSession, base: str, target: str, sensor: str = "sensor_1",
                      table: str = "sensor_csv_export") -> DataFrame:
    """Declare the reading table and a headerless CSV target table in SQL, then append one sensor.

    The target is an external CSV table at ``target`` with a declared schema;
    each call appends new files to it.  Returns the rows inserted.
    """
    rows = one_sensor(spark, base, sensor)
    load_table(spark, base, "sensor_readings").createOrReplaceTempView("sensor_readings")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (id STRING, ts BIGINT, vc INT)
                  USING csv OPTIONS (header 'false', quote '\\u0000') LOCATION '{target}'""")
    spark.sql(f"INSERT INTO {table} SELECT id, ts, vc FROM sensor_readings WHERE id = '{sensor}'")
    return rows
