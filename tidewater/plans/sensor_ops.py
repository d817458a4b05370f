"""More sensor jobs: alerts, control settings, routing, cube and UDF aggregates."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.udfs import mean_of, top_two_native
from tidewater.operators import ordered, windows
from tidewater.operators.chains import PARTS, follow
from tidewater.operators.joins import as_of
from tidewater.session import cut, new_folder
from tidewater.sources.tables import follow_table, load_table
from tidewater.streaming import in_order, jobs

ORDER = ["ts", "seq"]


def readings(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "sensor_readings")


# ---------------------------------------------------------------------------
# Alerts
# ---------------------------------------------------------------------------

def delayed_high_alerts(spark: SparkSession, base: str, limit: int = 20,
                        delay_ms: int = 5000) -> DataFrame:
    """A reading above ``limit`` schedules an alert ``delay_ms`` of event time later.

    Readings of a sensor that schedule the same instant share one alert;
    every scheduled alert fires by the end of input.
    """
    high = readings(spark, base).where(F.col("vc") > limit)
    return (high.groupBy("id", (F.col("ts") + delay_ms).alias("alert_ts"))
            .agg(F.count(F.lit(1)).alias("trigger_count")))


DELAYED_HIGH_ALERTS_SQL = """
SELECT id, ts + 5000 AS alert_ts, count(*) AS trigger_count FROM sensor_readings WHERE vc > 20 GROUP BY id, ts + 5000
"""


def processing_time_alerts(spark: SparkSession, base: str, limit: int = 20, delay_s: int = 5) -> DataFrame:
    """Alerts ``delay_s`` seconds of wall-clock time after a high reading is processed.

    The readings are streamed to their present end, and the job ends once every
    alert was due.
    """
    folder = new_folder(spark, "processing-alerts")
    due = jobs.processing_time_alerts_stream(follow_table(spark, base, "sensor_readings"), limit, delay_s * 1000)
    jobs.run_until_quiet(due, f"{folder}/alerts", f"{folder}/checkpoint")
    return spark.read.schema(due.schema).parquet(f"{folder}/alerts")


def ingest_time_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with the wall-clock instant the job processed it."""
    return readings(spark, base).withColumn("ingest_time", F.current_timestamp())


def _next_armed(rows: pd.DataFrame, span: int) -> pd.DataFrame:
    """For each reading that may arm a deadline, the reading that arms the next one: null if none does.

    ``rows`` are whole stretches of readings with the time of the one after each; those not ``own`` only serve the others.
    A sensor's first reading here may arm a deadline.  Unless it is its ``first`` of all, so may those up to the first one
    ``span`` later, as a deadline armed before them can last that long.  All others only do if one of these leads to them.
    """
    rows = rows.sort_values(["id", "ts"])
    ids, ts, vc = (rows[c].tolist() for c in ("id", "ts", "vc"))
    first = rows["first"].to_numpy()
    ends = [len(rows)] * len(rows)
    higher: list[int] = []
    for i in range(len(rows)):
        if i and ids[i] != ids[i - 1]:
            higher.clear()
        while higher and vc[higher[-1]] > vc[i]:
            ends[higher.pop()] = i - 1
        higher.append(i)
    armed = np.zeros(len(rows) + 1, bool)
    last = open_until = 0
    for i in range(len(rows)):
        last = max(last, i)
        while last + 1 < len(rows) and ids[last + 1] == ids[i] and ts[last + 1] < ts[i] + span:
            last += 1
        ends[i] = min(ends[i], last)
        if not i or ids[i] != ids[i - 1]:
            armed[i], open_until = True, ts[i] if first[i] else ts[i] + span
        elif ts[i - 1] < open_until:
            armed[i] = True
        if armed[i]:
            armed[ends[i] + 1] = True
    following = rows["following"].to_numpy()[ends]
    rows = rows.assign(next_ts=pd.arrays.IntegerArray(following, following <= rows["ts"].to_numpy()[ends]))
    return rows.loc[rows["own"] & armed[:-1], ["id", "ts", "first", "next_ts"]]


def sustained_rise(df: DataFrame, span_ms: int = 5000) -> DataFrame:
    """Alert when a sensor's level does not fall below its baseline for ``span_ms``.

    The first reading arms a deadline ``ts + span`` with its level as
    baseline; a strictly lower reading re-arms both; an equal or higher one
    changes nothing.  A reading at or past the deadline fires it and starts
    over; an armed deadline also fires after the last reading.

    Of readings of one instant only the lowest matters.  Which reading would
    arm the next deadline depends on those of the next ``span_ms`` alone, so it
    is found time range by time range, and only readings that may arm one are
    kept.  Those that do are a chain of such links, followed across all ranges:
    a sensor that never pauses is as many tasks as its time has ranges.
    """
    r = cut(df.where(F.col("vc").isNotNull()).groupBy("id", "ts").agg(F.min("vc").alias("vc")))
    b = ordered.order_buckets(r, "ts")
    near = ordered.with_neighbors(r, ["id"], ["ts"], b, [], back=1, forward=1).dropna(subset=["id", "ts"])
    here = b.of(F.col("ts"))
    ranges = F.sequence(F.greatest(b.of(F.col("ts") - span_ms), F.lit(0).cast("long")), here)
    stretches = near.select("id", "ts", "vc", F.col("prev1").isNull().alias("first"), F.coalesce("next1.ts", "ts").alias("following"),
                            here.alias("_here"), F.explode(ranges).alias("_range"))
    links = (stretches.withColumn("own", F.col("_here") == F.col("_range")).drop("_here")
             .groupBy("_range", F.pmod(F.hash("id"), F.lit(PARTS)))
             .applyInPandas(lambda rows: _next_armed(rows, span_ms), "id string, ts long, first boolean, next_ts long"))
    links = cut(links.withColumn("next", F.when(F.col("next_ts").isNotNull(), F.struct(F.col("next_ts").alias("ts")))))
    deadline = F.col("ts") + span_ms
    return (follow(links, ["id"], ["ts"]).where(F.col("next_ts").isNull() | (F.col("next_ts") >= deadline))
            .select("id", deadline.alias("alert_ts")))


def sensor_rise_watch(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Sustained rises, alerted while the log runs: as soon as the watermark has passed an alert's deadline.

    The watermark stays a minute behind the latest reading.  ``folder`` holds the alerts and the progress; name that of a
    stopped run to resume it.
    """
    folder = folder or new_folder(spark, "rises")
    log = follow_table(spark, base, "sensor_readings")
    in_order.use_disk_state(log)
    jobs.to_parquet(in_order.rises(log), f"{folder}/alerts", f"{folder}/checkpoint").awaitTermination()
    return spark.read.schema("id string, alert_ts long").parquet(f"{folder}/alerts")


def sustained_rise_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Sensors whose level did not fall below its baseline for five seconds."""
    return sustained_rise(readings(spark, base))


SUSTAINED_RISE_ALERTS_SQL = """
WITH RECURSIVE r AS (
  SELECT id, ts, vc, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS n
  FROM sensor_readings WHERE vc IS NOT NULL),
armed AS (
  SELECT id, ts, vc, n FROM r WHERE n = 1
  UNION ALL
  SELECT a.id, arg_min(r.ts, r.n), arg_min(r.vc, r.n), min(r.n)
  FROM armed a JOIN r ON r.id = a.id AND r.n > a.n AND (r.vc < a.vc OR r.ts >= a.ts + 5000) GROUP BY a.id)
SELECT id, ts + 5000 AS alert_ts FROM armed WINDOW w AS (PARTITION BY id ORDER BY n)
QUALIFY coalesce(lead(ts) OVER w >= ts + 5000, true)
"""

SENSOR_RISE_WATCH_SQL = f"""
SELECT * FROM ({SUSTAINED_RISE_ALERTS_SQL}) WHERE alert_ts <= (SELECT max(ts) - 60000 FROM sensor_readings WHERE vc IS NOT NULL)
"""


# ---------------------------------------------------------------------------
# Control settings, routing and fan-out
# ---------------------------------------------------------------------------

BRANCHES = ("1", "2", "3")


def apply_setting_rules(spark: SparkSession, base: str) -> DataFrame:
    """Tag each reading with the branch of the latest setting in force at its time.

    The setting table is measured and, when small, broadcast to every task.
    """
    r = readings(spark, base)
    rules = load_table(spark, base, "setting_changes")
    tagged = as_of(r, rules, "ts", "ts", "change_id", "setting", "_setting")
    branch = F.when(F.col("_setting").isin(*BRANCHES), F.col("_setting")).otherwise(F.lit("default"))
    return tagged.select("seq", "id", "ts", "vc", branch.alias("branch"))


APPLY_SETTING_RULES_SQL = """
SELECT r.seq, r.id, r.ts, r.vc,
       CASE WHEN s.setting IN ('1', '2', '3') THEN s.setting ELSE 'default' END AS branch
FROM sensor_readings r ASOF LEFT JOIN
  (SELECT ts, arg_max(setting, change_id) AS setting FROM setting_changes GROUP BY ts) s
  ON r.ts >= s.ts
"""

ROUTES = (("sensor_1", "main"), ("sensor_2", "second"))


def route(df: DataFrame, key: str = "id", cases=ROUTES, default: str = "other") -> DataFrame:
    """Add ``route``: the first case whose key matches exactly, else ``default``."""
    expr = F.lit(default)
    for value, name in reversed(cases):
        expr = F.when(F.col(key) == value, F.lit(name)).otherwise(expr)
    return df.withColumn("route", expr)


def split_routes(df: DataFrame, key: str = "id", cases=ROUTES, default: str = "other") -> dict[str, DataFrame]:
    """One DataFrame per route (main output and side outputs)."""
    tagged = route(df, key, cases, default)
    names = [n for _, n in cases] + [default]
    return {n: tagged.where(F.col("route") == n) for n in names}


def reading_level_split(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Every reading with the route it takes: main, second or other.

    In one pass over the readings, each route is written to its own folder ``route=…`` below a new ``folder``.
    """
    routed = route(readings(spark, base)).select("seq", "id", "ts", "vc", "route")
    folder = folder or new_folder(spark, "routes")
    routed.write.partitionBy("route").parquet(folder)
    return spark.read.schema(routed.schema).parquet(folder)


READING_LEVEL_SPLIT_SQL = """
SELECT seq, id, ts, vc, CASE WHEN id = 'sensor_1' THEN 'main' WHEN id = 'sensor_2' THEN 'second' ELSE 'other' END AS route
FROM sensor_readings
"""


def reading_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """Two rows per reading: the level doubled (pos 0) and squared (pos 1)."""
    r = readings(spark, base).where(F.col("vc").isNotNull())
    v = F.col("vc").cast("long")
    return r.select("seq", "id", F.posexplode(F.array(v + v, v * v)).alias("pos", "value")) \
        .select("seq", "id", F.col("pos").cast("int").alias("pos"), "value")


READING_FAN_OUT_SQL = """
SELECT seq, id, 0 AS pos, CAST(vc AS BIGINT) + vc AS value FROM sensor_readings WHERE vc IS NOT NULL
UNION ALL
SELECT seq, id, 1 AS pos, CAST(vc AS BIGINT) * vc AS value FROM sensor_readings WHERE vc IS NOT NULL
"""


# ---------------------------------------------------------------------------
# User-defined aggregates
# ---------------------------------------------------------------------------

def top_two_per_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Each sensor's two highest levels as ranked rows, duplicates kept."""
    return top_two_native(readings(spark, base))


TOP_TWO_PER_SENSOR_SQL = """
SELECT id, CAST(rk AS INTEGER) AS rk, vc FROM (
  SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rk FROM sensor_readings WHERE vc IS NOT NULL)
WHERE rk <= 2
"""


def sensor_mean(spark: SparkSession, base: str) -> DataFrame:
    """Mean level per sensor from the (sum, count) accumulator."""
    return readings(spark, base).groupBy("id").agg(mean_of(F.col("vc")).alias("vc_avg"))


SENSOR_MEAN_SQL = "SELECT id, CAST(sum(vc) AS DOUBLE) / count(vc) AS vc_avg FROM sensor_readings GROUP BY id"


# ---------------------------------------------------------------------------
# Cube
# ---------------------------------------------------------------------------

DIMENSIONS = ("a", "b", "c", "d")


def window_cube(spark: SparkSession, base: str, size_ms: int = 5000) -> DataFrame:
    """Per five-second window, score totals for all sixteen groupings of a, b, c, d.

    The window is part of every grouping set, never rolled up itself;
    ``grouping_id`` has bit 8 for a down to 1 for d when that dimension is
    rolled up.  A null dimension value is a value of its own.
    """
    t = windows.tumble(load_table(spark, base, "cube_facts"), "ts", size_ms)
    sets = [["_ws", *combo] for k in range(len(DIMENSIONS) + 1)
            for combo in itertools.combinations(DIMENSIONS, k)]
    g = t.groupingSets(sets, "_ws", *DIMENSIONS).agg(
        F.grouping_id("_ws", *DIMENSIONS).cast("int").alias("grouping_id"),
        windows.null_sum(F.col("score")).alias("score_sum"),
        F.count(F.lit(1)).alias("row_count"))
    return g.select(F.timestamp_millis("_ws").alias("window_start"),
                    F.timestamp_millis(F.col("_ws") + size_ms).alias("window_end"),
                    "grouping_id", *DIMENSIONS, "score_sum", "row_count")


WINDOW_CUBE_SQL = """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(grouping_id(a, b, c, d) AS INTEGER) AS grouping_id, a, b, c, d,
       CAST(sum(score) AS BIGINT) AS score_sum, count(*) AS row_count
FROM (SELECT *, ts - (ts % 5000 + 5000) % 5000 AS ws FROM cube_facts)
GROUP BY ws, CUBE (a, b, c, d)
"""


FAULT_CODE = -1


def sensor_fault_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive fault readings (-1) per sensor in event-time order.

    A run starts at a fault whose previous reading is not a fault (a null
    level breaks a run) and is numbered by a running maximum of run starts,
    so the hottest sensor is still split over tasks.  One row per run: id,
    first and last ts, and the number of faults.
    """
    r = readings(spark, base)
    b = ordered.order_buckets(r, "ts")
    nb = ordered.with_neighbors(r, ["id"], ORDER, b, ["vc"], back=1)
    fault = F.coalesce(F.col("vc") == FAULT_CODE, F.lit(False))
    prev_fault = F.coalesce(F.col("prev1.vc") == FAULT_CODE, F.lit(False))
    starts = nb.withColumn("_start", F.when(fault & ~prev_fault, F.struct("ts", "seq"))).drop("prev1")
    runs = ordered.running_aggregates(starts, ["id"], ORDER, b,
                                      [ordered.Running("_run", "max_struct", F.col("_start"))])
    return (runs.where(fault).groupBy("id", "_run")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("fault_count"))
            .select("id", "first_ts", "last_ts", "fault_count"))


SENSOR_FAULT_RUNS_SQL = """
WITH g AS (
  SELECT *, CASE WHEN vc = -1 AND NOT coalesce(lag(vc) OVER w = -1, false) THEN 1 ELSE 0 END AS brk
  FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq) AS rid FROM g)
SELECT id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS fault_count
FROM s WHERE vc = -1 GROUP BY id, rid
"""
