"""One alert table, kept by detectors that follow the login and sensor logs as streams.

Everything that a stopped run needs to go on lies in one folder: the alerts, the
last event of every subject, the readings seen, and the streams' checkpoints.
Files of a log must arrive in ``seq`` order; within a file any order will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ordered
from tidewater.plans.sensor_ops import sustained_rise
from tidewater.streaming.jobs import read_snapshot, replace_snapshot, to_parquet

ALERT = "subject string, seq long, alert_time timestamp"
EVENT = f"{ALERT}, ts long, hit boolean"


def _append(alerts: DataFrame, path: str) -> None:
    """Append the alerts that the table lacks, so that a repeated batch adds nothing."""
    spark = alerts.sparkSession
    spark.createDataFrame([], ALERT).write.mode("append").parquet(path)
    known = spark.read.schema(ALERT).parquet(path).alias("known")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("subject", "seq", "alert_time")]
    alerts.alias("new").join(known, same, "left_anti").write.mode("append").parquet(path)


def watch_pairs(events: DataFrame, folder: str, detector: str, within: int | None = None):
    """Alert at every ``hit`` whose subject's event directly before, by ``seq``, is a hit too.

    ``events`` is a stream with the columns of ``EVENT``. With ``within``, both
    must be less than that apart in ``ts``, either way. Each batch is compared
    with the last earlier event of every subject, which the folder keeps.
    """
    last_events = f"{folder}/last/{detector}"

    def each(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("batch", F.lit(number).cast("long"))
        if number:
            earlier = spark.read.schema(f"{EVENT}, batch long").parquet(last_events).where(F.col("batch") < number)
            rows = rows.unionByName(_last(earlier))
        rows = rows.persist()
        pairs = ordered.with_neighbors(rows, ["subject"], ["seq"], ordered.order_buckets(rows, "seq"),
                                       ["ts", "hit"], back=1)
        near = F.lit(True) if within is None else F.abs(F.col("ts") - F.col("prev1.ts")) < within
        found = pairs.where((F.col("batch") == number) & F.col("hit") & F.col("prev1.hit") & near)
        _append(found.select("subject", "seq", "alert_time"), f"{folder}/alerts/detector={detector}")
        _last(rows).withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(last_events)
        rows.unpersist()

    return (events.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoints/{detector}")
            .trigger(availableNow=True).start())


def _last(events: DataFrame) -> DataFrame:
    row = F.struct(*events.columns)
    return events.groupBy("subject").agg(F.max_by(row, "seq").alias("_row")).select("_row.*")


def watch(logins: DataFrame, readings: DataFrame, folder: str, within_s: int = 2, limit: int = 10) -> None:
    """Read what both streams have to offer and append the alerts of neighbouring events.

    Call it again with the same folder to go on after a stop or with new files.
    """
    failures = logins.select(F.col("user_id").cast("string").alias("subject"), "seq",
                             F.timestamp_seconds("ts").alias("alert_time"), "ts",
                             (F.col("event_type") == "fail").alias("hit"))
    breaches = readings.select(F.col("id").alias("subject"), "seq", F.timestamp_millis("ts").alias("alert_time"),
                               "ts", (F.col("vc") > limit).alias("hit"))
    running = [watch_pairs(failures, folder, "login_failures", within_s),
               watch_pairs(breaches, folder, "level_breach"),
               to_parquet(readings, f"{folder}/readings", f"{folder}/checkpoints/readings")]
    for query in running:
        query.awaitTermination()


def close(spark: SparkSession, folder: str) -> None:
    """Bring the alerts of sustained rises up to the present end of the sensor log.

    A late or further reading may move or cancel every later rise of its sensor,
    so all readings so far give a new version of this part of the table.
    """
    rises = sustained_rise(spark.read.parquet(f"{folder}/readings"))
    replace_snapshot(rises.select(F.lit("sustained_rise").alias("detector"), F.col("id").alias("subject"),
                                  F.lit(None).cast("long").alias("seq"), F.timestamp_millis("alert_ts").alias("alert_time")),
                     f"{folder}/rises")


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table: detector, subject, seq and alert_time."""
    pairs = (spark.read.schema(f"{ALERT}, detector string").parquet(f"{folder}/alerts")
             .select("detector", "subject", "seq", "alert_time"))
    rises = read_snapshot(spark, f"{folder}/rises")
    return pairs if rises is None else pairs.unionByName(rises)
